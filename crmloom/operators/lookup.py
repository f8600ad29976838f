"""Many-to-one lookup joins.

These are equi-joins without hints. Spark broadcasts the parent if its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise. Known hot ids are
salted; adaptive query execution handles any remaining skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from crmloom.operators.joins import SALTS_PER_TASK, get_shuffle_partition_count

SAMPLED_SHARE = 0.01
_PARENT_ID = "_parent_id"
_SALT = "_salt"


@dataclass(frozen=True)
class HotIds:
    """Skewed parent ids, and the child column that is hashed to salt their rows."""

    ids: list
    spread_by: str

    @classmethod
    def of(cls, df: DataFrame, column: str, spread_by: str) -> "HotIds":
        """Detect the hot ids of a single column."""
        return cls.of_each(df, [column], spread_by)[column]

    @classmethod
    def of_each(
        cls, df: DataFrame, columns: Sequence[str], spread_by: str
    ) -> dict[str, "HotIds"]:
        """Detect the hot ids of each column in a single pass over a sample.

        An id is hot if its rows would fill more than half of an average shuffle partition, so a
        column has fewer than two hot ids per partition.
        """
        max_hot_ids = 2 * get_shuffle_partition_count(df)
        sample_df = df.select(*columns).sample(SAMPLED_SHARE, seed=0)
        # Each row also emits a null at position 0, whose count is the sample size.
        exploded_df = sample_df.select(posexplode(array(lit(None), *columns)))
        frequencies_df = (
            exploded_df.groupBy("pos", "col").count().orderBy(desc("count"))
        )
        top_counts = frequencies_df.take(max_hot_ids * len(columns) + 1)
        hot_ids = {column: cls([], spread_by) for column in columns}
        for position, value, count in top_counts:
            if value is not None and count * max_hot_ids > top_counts[0]["count"]:
                hot_ids[columns[position - 1]].ids.append(value)
        return hot_ids


def lookup_parent_fields(
    df: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    hot: HotIds | None = None,
    /,
    **fields: Column | str,
) -> DataFrame:
    """Left-join ``fields`` from ``parent``, matching ``foreign_key`` to the unique ``parent_key``.

    Rows with a null or unmatched id are kept and get null fields. With ``hot``, rows with a hot or
    null id are salted across all tasks, and those few parent rows are replicated for each salt.
    """
    field_cols = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in fields.items()
    )
    lookup_df = parent.select(col(parent_key).alias(_PARENT_ID), *field_cols)
    condition = col(foreign_key) == col(_PARENT_ID)
    if hot is not None:
        num_salts = SALTS_PER_TASK * get_shuffle_partition_count(df)

        def get_salt_count(id_col: str) -> Column:
            is_hot = isnull(id_col) | col(id_col).isin(hot.ids)
            return when(is_hot, num_salts).otherwise(1)

        lookup_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), get_salt_count(_PARENT_ID) - 1))
        )
        condition &= pmod(F.hash(hot.spread_by), get_salt_count(foreign_key)) == col(
            _SALT
        )
    return df.join(lookup_df, condition, "left").drop(_PARENT_ID, _SALT)


def semi_join_parent(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Keep the rows whose ``foreign_key`` matches an id in ``parent``."""
    parent_ids_df = parent.select(col(parent_key).alias(_PARENT_ID))
    return df.join(parent_ids_df, col(foreign_key) == col(_PARENT_ID), "left_semi")
