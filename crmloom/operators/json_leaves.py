"""Count the leaf fields of JSON objects with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    is_variant_null,
    lit,
    parse_json,
    to_json,
    when,
)

from crmloom.operators.reshape import stack
from crmloom.sources.scratch import materialize

_LEVELS_PER_PASS = 4


def count_leaves(
    df: DataFrame, group_col: str, variant_col: str, skip_key: str
) -> DataFrame:
    """Return ``present_count`` and ``null_count`` per group and dotted ``field_path`` of a variant.

    Scalars, arrays and nulls are leaves. Empty objects have no leaves, and ``skip_key`` is ignored
    at every depth. Each pass flattens several nesting levels without a shuffle and keeps only the
    counts. More deeply nested objects are deferred to the next pass.
    """
    pending_df = df.select(
        group_col,
        lit(None).cast("string").alias("field_path"),
        col(variant_col).alias("value"),
        lit(1).alias("copies"),
    )
    leaf_dfs = []
    while True:
        counts_df = materialize(
            _expand_and_count(pending_df, group_col, skip_key), "json-leaves"
        )
        leaf_dfs.append(counts_df.filter(col("deeper").isNull()))
        nested_df = counts_df.filter(col("deeper").isNotNull())
        if nested_df.isEmpty():
            break
        value = parse_json("deeper").alias("value")
        pending_df = nested_df.select(group_col, "field_path", value, "copies")
    return (
        stack(leaf_dfs)
        .filter(col("field_path").isNotNull())
        .groupBy(group_col, "field_path")
        .agg(
            F.sum("copies").alias("present_count"),
            F.sum(when(col("is_null"), col("copies")).otherwise(0)).alias("null_count"),
        )
    )


def _expand_and_count(df: DataFrame, group_col: str, skip_key: str) -> DataFrame:
    for _ in range(_LEVELS_PER_PASS):
        df = _expand_one_level(df, group_col, skip_key)
    return df.groupBy(
        group_col,
        "field_path",
        is_variant_null("value").alias("is_null"),
        when(_cast_value_to_map().isNotNull(), to_json("value")).alias("deeper"),
    ).agg(F.sum("copies").alias("copies"))


def _expand_one_level(df: DataFrame, group_col: str, skip_key: str) -> DataFrame:
    """Explode each object into one row per member, leaving leaf rows unchanged."""
    leaf = when(col("members").isNull(), col("value")).alias("leaf")
    return (
        df.withColumn("members", _cast_value_to_map())
        .select(group_col, "field_path", "copies", leaf, "members")
        .select("*", explode_outer("members").alias("key", "member"))
        .filter(col("leaf").isNotNull() | (col("key") != skip_key))
        .select(
            group_col,
            coalesce(concat("field_path", lit("."), "key"), "key", "field_path").alias(
                "field_path"
            ),
            coalesce("leaf", "member").alias("value"),
            "copies",
        )
    )


def _cast_value_to_map() -> Column:
    return col("value").try_cast("map<string, variant>")
