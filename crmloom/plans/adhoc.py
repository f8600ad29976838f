"""Ad hoc Spark SQL queries over the stored objects, with dotted paths to parent fields.

Each object reference is joined only to the parents that the query accesses through it. Objects are
exposed to the query as common table expressions, so the session's views are not affected.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, isnotnull, struct, when

from crmloom.functions.columns import make_names_unique, quoted
from crmloom.functions.fiscal import FiscalYear
from crmloom.functions.query_text import parse_query
from crmloom.plans.objects import with_parents
from crmloom.plans.query_names import NameResolver, ParentPath, QueryError
from crmloom.plans.query_paths import QueryPaths, apply_edits
from crmloom.plans.service_conditions import translate_service_conditions
from crmloom.sources.stored import Crm

# A result field, as (name parts, column).
_Field = tuple[tuple[str, ...], Column]


def run_query(
    crm: Crm,
    text: str,
    parameters: Mapping[str, Any] | None = None,
    service_names: bool = False,
    year: FiscalYear | None = None,
    separator: str = ".",
    nested: bool = False,
) -> DataFrame:
    """Run a query, binding ``parameters`` to its ``:name`` markers.

    An unqualified name always refers to the object's own field, and ``*`` selects only those. A
    parent field is named by its full path in every clause and subquery, unless it has an alias. In
    the result, path parts are joined by ``separator`` and duplicate column names are numbered.

    With ``nested``, a parent's fields are returned as a struct, which is null if the parent is null
    or unknown. Grouped and distinct rows have no single parent, so their struct is null if all its
    fields are null.

    With a ``year``, ``:fy_start`` is its first day and ``:fy_end`` the day after its last. With
    ``service_names``, the query uses the CRM service's API names and condition syntax, as in
    ``SELECT Id, Account__r.Name FROM Forecast__c WHERE Account__c != null AND Date__c =
    THIS_FISCAL_YEAR``.
    """
    resolver = NameResolver(service_names)
    text = text.strip().removesuffix(";")
    year_bounds = {"fy_start": year.start, "fy_end": year.end} if year else {}
    try:
        query = QueryPaths(text, parse_query(crm.spark, text), resolver)
        required_ids = [
            parts
            for path in query.answer.selected
            for parts in resolver.ids_along(path)
            if nested
        ]
        id_paths = [
            path
            for parts in required_ids
            if (path := query.answer.supply(resolver, parts))
        ]
        condition_edits = (
            translate_service_conditions(text, query.expressions, year)
            if service_names
            else []
        )
        object_views = {
            name: _build_object_view(crm, relation.table, resolver, relation.hidden)
            for name, relation in query.objects.items()
        }
        statement = _prepend_object_ctes(
            apply_edits(text, condition_edits + query.edits()), list(object_views)
        )
        result_df = crm.spark.sql(
            statement, year_bounds | dict(parameters or {}), **object_views
        )
    except (AnalysisException, QueryError) as error:
        message = error.getMessage() if isinstance(error, AnalysisException) else error
        raise QueryError(f"{message}\n{resolver.describe()}") from None

    parts_by_name = {
        path.name: path.parts
        for relation in query.objects.values()
        for path in relation.hidden
    }
    hidden_paths = {path.parts for path in query.answer.hidden}
    positional_df = result_df.toDF(*(f"_{i}" for i in range(len(result_df.columns))))
    fields = [
        (parts_by_name.get(name, (name,)), positional_df[i])
        for i, name in enumerate(result_df.columns)
    ]
    visible_fields = [
        (parts, value) for parts, value in fields if parts not in hidden_paths
    ]
    if nested:
        parent_ids = {path.parts[:-1]: dict(fields)[path.parts] for path in id_paths}
        return positional_df.select(*_nest_fields(visible_fields, parent_ids))
    return positional_df.select(*_assign_unique_aliases(visible_fields, separator))


def _build_object_view(
    crm: Crm, table: str, resolver: NameResolver, paths: Iterable[ParentPath]
) -> DataFrame:
    """Select an object's own fields, plus one column for each of ``paths``."""

    def get_field_columns(table_name: str, *prefix: str) -> list[Column]:
        fields = resolver.own_fields(table_name).items()
        return [col(".".join([*prefix, column])).alias(name) for column, name in fields]

    def build_path_column(path: ParentPath) -> Column:
        stored_col = col(".".join(path.stored))
        if path.is_parent:
            return when(
                stored_col.isNotNull(),
                struct(*get_field_columns(path.tables[-1], *path.stored)),
            )
        return stored_col

    parent_paths = [".".join(path.stored[: len(path.tables)]) for path in paths]
    joined_df = with_parents(crm, table, crm[table], parent_paths)
    return joined_df.select(
        *get_field_columns(table),
        *(build_path_column(path).alias(path.name) for path in paths),
    )


def _prepend_object_ctes(statement: str, object_names: Sequence[str]) -> str:
    if not object_names:
        return statement
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{name}}})" for name in object_names
    )
    escaped = statement.replace("{", "{{").replace("}", "}}")
    return f"WITH {ctes} ({escaped}\n)"


def _assign_unique_aliases(
    fields: Sequence[_Field], separator: str = ""
) -> list[Column]:
    """Give each column a unique alias. On a collision, own fields take priority over parent fields."""
    priority_order = sorted(range(len(fields)), key=lambda i: len(fields[i][0]) > 1)
    aliases = dict(
        zip(
            priority_order,
            make_names_unique(separator.join(fields[i][0]) for i in priority_order),
        )
    )
    return [value.alias(aliases[i]) for i, (_, value) in enumerate(fields)]


def _nest_fields(
    fields: Sequence[_Field],
    parent_ids: Mapping[tuple[str, ...], Column],
    depth: int = 1,
) -> list[Column]:
    """Build the columns at ``depth``, nesting each parent in a struct at its first field's position."""
    output_fields, seen_parents = [], set()
    for parts, value in fields:
        parent = parts[:depth]
        if parts == parent:
            output_fields.append((parent[-1:], value))
        elif parent not in seen_parents:
            seen_parents.add(parent)
            child_fields = [
                field
                for field in fields
                if field[0][:depth] == parent and field[0] != parent
            ]
            presence_cols = (
                [parent_ids[parent]]
                if parent in parent_ids
                else [field[1] for field in child_fields]
            )
            parent_exists = array_contains(array(*map(isnotnull, presence_cols)), True)
            parent_struct = struct(*_nest_fields(child_fields, parent_ids, depth + 1))
            output_fields.append((parent[-1:], when(parent_exists, parent_struct)))
    return _assign_unique_aliases(output_fields)
