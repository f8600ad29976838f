"""Union and pivot helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def stack(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    batches = list(batches)
    if not batches:
        raise ValueError("There is no batch to stack")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_with_batch_name(batches: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union the batches like ``stack``, prepending a column with each row's batch name."""
    return stack(
        df.select(lit(name).alias(name_col), "*") for name, df in batches.items()
    )


def get_pivot_values(df: DataFrame, column: str) -> list:
    """Return the sorted, distinct, non-null values of a pivot column.

    Like ``pivot``, raises an error if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        df.select(column).dropna().distinct().limit(max_values + 1).collect()
    )
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values; see spark.sql.pivotMaxValues"
        )
    return sorted(row[0] for row in distinct_rows)
