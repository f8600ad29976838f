"""Join stored CRM objects to their parents using dotted paths such as ``lead.owner``."""

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, get, lit, struct, when

from crmloom.functions.columns import coalesce_zero
from crmloom.functions.query_text import extract_dotted_paths
from crmloom.operators.joins import get_shuffle_partition_count
from crmloom.operators.lookup import HotIds, semi_join_parent, lookup_parent_fields
from crmloom.sources.files import Location
from crmloom.sources.schemas import (
    FIXED_SIZE_TABLES,
    Relationship,
    id_column,
    get_parent_relationships,
)
from crmloom.sources.stored import Crm

# The (child table, relationship name) pairs that the reports join on.
REPORT_LINKS = (
    ("opportunity", "account"),
    ("opportunity", "owner"),
    ("opportunity", "record_type"),
    ("forecast", "account"),
    ("forecast", "created_by"),
    ("lead_history", "lead"),
    ("crm_lead", "owner"),
)


class UnknownPathError(LookupError):
    """Raised when a path references a parent or field that the object does not have."""


def with_parents(
    crm: Crm, table: str, df: DataFrame, paths: Iterable[str]
) -> DataFrame:
    """Add the parents in ``paths`` to rows of ``table`` as struct columns that include the id.

    A null or unmatched foreign key yields a null struct and never drops the row. Only the requested
    parents are joined, and Spark prunes their unused columns.
    """
    subpaths_by_parent: dict[str, list[str]] = {}
    for path in paths:
        name, *rest = path.split(".", 1)
        subpaths_by_parent.setdefault(name, []).extend(rest)
    for name, subpaths in subpaths_by_parent.items():
        link = _get_link(table, name)
        parent_df = with_parents(crm, link.parent, crm[link.parent], subpaths)
        hot_ids = _get_hot_parent_ids(crm, link)
        parent_struct = {name: struct("*")}
        df = lookup_parent_fields(
            df, link.column, parent_df, id_column(link.parent), hot_ids, **parent_struct
        )
    return df


def with_parent_fields(
    crm: Crm, table: str, df: DataFrame, /, **fields: str
) -> DataFrame:
    """Add flat columns from parents, for example ``owner_name="lead.owner.user_name"``."""
    joined = with_parents(crm, table, df, _get_parent_paths(fields.values()))
    return joined.select(
        *df.columns, *(col(path).alias(name) for name, path in fields.items())
    )


def filter_by_parent(
    crm: Crm, table: str, df: DataFrame, link_name: str, condition: Column
) -> DataFrame:
    """Keep rows whose ``link_name`` parent exists and meets ``condition`` on its own columns."""
    link = _get_link(table, link_name)
    parent_df = crm[link.parent].filter(condition)
    return semi_join_parent(df, link.column, parent_df, id_column(link.parent))


def scan_object(
    crm: Crm,
    table: str,
    fields: Sequence[str],
    where: str | None = None,
    separator: str = ".",
) -> DataFrame:
    """Return an object's matching rows as a flat table, with a column named after each field path.

    The SQL predicate ``where`` may reference any field of the object or its parents, selected or
    not. Spark pushes each part of the predicate down to the table it references.
    """
    where = where or "true"
    parent_paths = _get_parent_paths([*fields, *extract_dotted_paths(crm.spark, where)])
    joined = with_parents(crm, table, crm[table], parent_paths)
    try:
        return joined.filter(where).select(
            *(col(path).alias(path.replace(".", separator)) for path in fields)
        )
    except AnalysisException as error:
        if not error.getCondition().startswith(
            ("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")
        ):
            raise
        raise UnknownPathError(
            f"{table} has no such field: {error.getMessage()}"
        ) from None


def audit_links(crm: Crm, links: Iterable[tuple[str, str]] = REPORT_LINKS) -> DataFrame:
    """Check referential integrity: count child rows, null foreign keys and orphans per link.

    The child and parent keys of all links are unioned and aggregated by id, which avoids joins.
    """
    relationships = [_get_link(table, name) for table, name in links]
    # Seed a placeholder row per link so it appears in the output even if its tables are empty.
    keys_df = crm.spark.range(len(relationships), numPartitions=1).selectExpr(
        "int(id) AS link_no", "string(NULL) AS id", "0 AS uses", "false AS found"
    )
    for link_index, link in enumerate(relationships):
        child_keys = crm[link.child].selectExpr(
            str(link_index), link.column, "1", "false"
        )
        parent_keys = crm[link.parent].selectExpr(
            str(link_index), id_column(link.parent), "0", "true"
        )
        keys_df = keys_df.union(child_keys).union(parent_keys)

    link_names = lit([f"{link.child}.{link.column}" for link in relationships])
    is_null = col("id").isNull()
    is_orphan = ~is_null & ~col("found")
    return (
        keys_df.groupBy("link_no", "id")
        .agg(F.sum("uses").alias("uses"), bool_or("found").alias("found"))
        .groupBy(get(link_names, "link_no").alias("link"))
        .agg(
            F.sum("uses").alias("row_count"),
            coalesce_zero(F.sum(when(is_null, col("uses")))).alias("null_count"),
            coalesce_zero(F.sum(when(is_orphan, col("uses")))).alias("orphan_count"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _get_hot_parent_ids(crm: Crm, link: Relationship) -> HotIds:
    """Return a link's hot keys. Fixed-size parents skip sampling: Spark broadcasts them by default."""
    if link.parent in FIXED_SIZE_TABLES:
        return HotIds([], id_column(link.child))
    cache_key = Location(
        crm.spark, crm.path(link.child)
    ).modified_at(), get_shuffle_partition_count(crm[link.child])
    return _sample_hot_ids(crm.spark, crm.folder, link.child, *cache_key)[link.column]


@lru_cache(maxsize=256)
def _sample_hot_ids(
    spark: SparkSession, folder: str, table: str, *valid_for: int
) -> dict[str, HotIds]:
    """Sample hot keys for all of a table's links in one pass, cached until ``valid_for`` changes."""
    links_to_sample = (
        link
        for link in get_parent_relationships(table).values()
        if link.parent not in FIXED_SIZE_TABLES
    )
    foreign_keys = [link.column for link in links_to_sample]
    return HotIds.of_each(Crm(spark, folder)[table], foreign_keys, id_column(table))


def _get_link(table: str, name: str) -> Relationship:
    links = get_parent_relationships(table)
    if name not in links:
        valid_names = ", ".join(links) or "none"
        raise UnknownPathError(
            f"{table} has no parent '{name}'; its parents are: {valid_names}"
        )
    return links[name]


def _get_parent_paths(field_paths: Iterable[str]) -> list[str]:
    return [path.rpartition(".")[0] for path in field_paths if "." in path]
