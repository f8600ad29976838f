"""Exact integer quantiles without sorting an entire group in a single task."""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

_BUCKET_BITS = 14


def compute_exact_quantiles(
    histogram_df: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles for each non-null key, with one named column per quantile.

    Quantile q of n sorted values is the value at rank ceil(qn). ``histogram_df`` has one row per
    key and value; null values are ignored. Values are first counted in buckets of width 16,384, and
    only the buckets that contain a quantile are then sorted.
    """
    values_df = histogram_df.dropna(subset=value_col).withColumn(
        "_bucket", shiftright(value_col, _BUCKET_BITS)
    )

    def reaches_rank(cumulative_count: Column, quantile: Fraction) -> Column:
        return (
            cumulative_count * quantile.denominator
            >= col("_total") * quantile.numerator
        )

    key_window = Window.partitionBy(key)
    offset, size = col("_before"), col("_size")
    contains_quantile = (
        reaches_rank(offset + size, q) & ~reaches_rank(offset, q)
        for q in quantiles.values()
    )
    buckets_df = (
        values_df.groupBy(key, "_bucket")
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_total", F.sum(size).over(key_window))
        .withColumn("_before", F.sum(size).over(key_window.orderBy("_bucket")) - size)
        .filter(reduce(or_, contains_quantile))
    )
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(value_col)
    return (
        values_df.join(buckets_df, [key, "_bucket"])
        .withColumn("_seen", offset + F.sum(count_col).over(bucket_window))
        .groupBy(key)
        .agg(
            *(
                F.min(when(reaches_rank(col("_seen"), quantile), col(value_col))).alias(
                    name
                )
                for name, quantile in quantiles.items()
            )
        )
    )
