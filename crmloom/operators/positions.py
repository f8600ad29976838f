"""Row numbering for an ordered DataFrame without moving it to a single partition."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from crmloom.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Add a zero-based index in the current row order, and return the result with its row count.

    The rows are materialized so that indexes stay stable across retries. Only one count per
    partition is collected to the driver.
    """
    indexed_df = materialize(
        df.withColumn(index_col, monotonically_increasing_id()), "positions"
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    row_index = lit(offsets)[partition_id] + col(index_col) % (1 << _ROW_BITS)
    return indexed_df.withColumn(index_col, row_index), sum(row_counts.values())
