"""Last-write-wins deduplication and upsert filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from crmloom.functions.columns import quoted


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort lowest.

    Partial aggregation reduces each task's rows to one per key before the shuffle, so hot keys do
    not cause skew.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        max_by(expr(f"struct({value_cols})"), struct(*order_by)).alias("_latest")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def filter_newer_than_stored(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer than the stored row for their key.

    Keys must be unique on both sides. Adds a ``replaced`` struct holding the stored row, or null if
    there is none. Stale and duplicate rows are dropped, so upserting the result is idempotent and
    independent of arrival order.
    """
    existing_df = stored_df.select(
        *keys, struct(*order_by).alias("_stored_order"), struct("*").alias("replaced")
    )
    stored_order = col("_stored_order")
    return (
        incoming_df.join(existing_df, list(keys), "left")
        .filter(stored_order.isNull() | (struct(*order_by) > stored_order))
        .selectExpr(*map(quoted, incoming_df.columns), "replaced")
    )
