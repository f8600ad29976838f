"""Range partitioning into roughly equal slices, with boundaries that are literals in the query plan.

Unlike the bounds of ``repartitionByRange``, these boundaries can be shared by several tables and
are stable across task retries. They affect only how the work is distributed, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

ROWS_PER_SLICE = 100_000
# Caps the sample size and the total per-slice state. Larger inputs get larger slices.
MAX_SLICES = 20_000
_SMALLEST_SLICE = 1_000
_SAMPLES_PER_SLICE = 16
_SMALLEST_SAMPLE = 2_000


def compute_slice_boundaries(
    df: DataFrame, place: Column, key_hash: Column
) -> list[Row]:
    """Sample up to ``MAX_SLICES`` evenly spaced boundaries of the sort key ``place``.

    Each returned row holds the boundary as JSON, along with its ``key_hash``.
    """
    row_count = df.count()
    min_slices = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _SMALLEST_SLICE
    )
    num_slices = min(max(math.ceil(row_count / ROWS_PER_SLICE), min_slices), MAX_SLICES)
    if num_slices < 2:
        return []
    sample_size = min(max(num_slices * _SAMPLES_PER_SLICE, _SMALLEST_SAMPLE), row_count)
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return (
        df.sample(sample_size / row_count, seed=0)
        .select(place.alias("place"), key_hash.alias("key_hash"))
        .agg(sort_array(collect_list(struct("place", "key_hash"))).alias("sample"))
        .select(posexplode("sample").alias("position", "row"))
        .filter((col("position") + 1) % (sample_size // num_slices) == 0)
        .select(to_json("row.place", json_options).alias("place"), "row.key_hash")
        .take(MAX_SLICES)
    )


def with_slice_id(
    df: DataFrame, name: str, place: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add each row's slice id: the number of boundaries at or before its sort key ``place``.

    Uses a binary search that determines one bit of the id per step.
    """
    df = df.withColumns({"_place": place, name: lit(0)})
    array_type = ArrayType(df.schema["_place"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        pivots = from_json(
            lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), array_type
        )
        is_upper_half = get(pivots, name) <= col("_place")
        df = df.withColumn(name, col(name) * 2 + when(is_upper_half, 1).otherwise(0))
    return df.drop("_place")
