"""Joins for tables with wide rows or heavy skew, where one key may hold a third of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    pmod,
    struct,
    xxhash64,
)

# Each Bloom filter block has eight 64-bit words, and a key sets one bit in each word.
_BLOCK_WORDS = [f"_word{i}" for i in range(8)]
KEYS_PER_BLOCK = 32
# Extra blocks are cheap and nearly eliminate false positives for small key sets.
_SPARE_BLOCKS = 1 << 10
# Caps the broadcast size of the filter's bits at 128 MB.
MAX_FILTER_BLOCKS = 1 << 21
# At this many keys per block, the false positive rate would be about two thirds.
_USELESS_FROM = 192
SALTS_PER_TASK = 4


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    join_key = struct(*keys)
    keyed_df = right_df.withColumn("_key", join_key).drop(*keys)
    return left_df.join(keyed_df, join_key == col("_key"), how).drop("_key")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salt_cols: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add the group aggregates in ``totals`` to each row and drop groups that fail ``having``.

    A window function would shuffle a whole group to one task. Instead, the totals are pre-aggregated
    and joined back using a salt derived from ``salt_cols``. They are replicated only to the salts
    that the group uses, so small groups cost no more than in a plain join. ``df`` is read twice.
    """
    groups_df = aggregate_with_salts(df, keys, totals, salt_cols)
    return salted_join(
        df, groups_df if having is None else groups_df.filter(having), keys, salt_cols
    )


def aggregate_with_salts(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Return one row per group with its ``totals`` and set of salts, for use in ``salted_join``."""
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    grouped = _with_salt(df, salt_cols).groupBy(*keys)
    return grouped.agg(*agg_exprs, collect_set("_salt").alias("_salt"))


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups_df``, its optionally filtered result from ``aggregate_with_salts``."""
    replicated_df = groups_df.withColumn("_salt", explode("_salt"))
    return null_safe_join(
        _with_salt(df, salt_cols), replicated_df, [*keys, "_salt"], how
    ).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, salting each key's rows across all tasks."""
    salted_df = _with_salt(df, salt_cols)
    replicated_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``members`` and rows whose key definitely is not.

    A blocked Bloom filter is probed without shuffling ``df``, so only the first result needs a
    shuffle for an exact join. The filter is sized by counting ``members``, which should therefore be
    cheap to read twice. The false positive rate is about 0.1% up to 67 million members and 1% at
    100 million. Above 400 million, no filter is built and all rows are treated as possible matches.
    """
    num_members = members.count()
    num_blocks = min(num_members // KEYS_PER_BLOCK + _SPARE_BLOCKS, MAX_FILTER_BLOCKS)
    if num_members > num_blocks * _USELESS_FROM:
        return df, df.limit(0)
    block_idx = F.expr(f"pmod(xxhash64({key}), {num_blocks})")
    bit_masks = {
        word: f"shiftleft(1L, int(xxhash64({key}, 1) >> {6 * i} & 63))"
        for i, word in enumerate(_BLOCK_WORDS)
    }
    agg_exprs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_filter_df = members.groupBy(block_idx.alias("_block")).agg(*agg_exprs)
    probed_df = df.join(broadcast(bloom_filter_df), block_idx == col("_block"), "left")
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return (
        probed_df.filter(f"({all_bits_set}) IS TRUE").drop("_block", *_BLOCK_WORDS),
        probed_df.filter(f"({all_bits_set}) IS NOT TRUE").drop("_block", *_BLOCK_WORDS),
    )


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``right_df``, shuffling only the left rows whose first join key may have a match."""
    candidates_df, unmatched_df = split_by_bloom_filter(left_df, right_df, keys[0])
    return null_safe_join(candidates_df, right_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    salt = pmod(xxhash64(*salt_cols), SALTS_PER_TASK * get_shuffle_partition_count(df))
    return df.withColumn("_salt", salt.cast("int"))
