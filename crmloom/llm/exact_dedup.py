"""Exact deduplication that narrows candidates by length, then prefix hash, then full hash."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from crmloom.llm.cluster import stage
from crmloom.llm.corpus import DOC_KEY, ascii_lower, deduplicate_docs, select_texts
from crmloom.operators.joins import (
    null_safe_join,
    split_by_bloom_filter,
    with_group_totals,
)
from crmloom.sources.scratch import release_materialized


def text_sha256(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text."""
    return sha2(ascii_lower(text), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 128,
) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing, keeping the largest id in each group.

    Returns ``doc_id``, ``text_hash``, ``keep_id``, ``group_size`` and ``kept`` for every row. A
    text is fully normalized and hashed only if another text has the same length and the same first
    ``prefix_chars`` characters. The text column is never shuffled.

    Null and empty texts form one group. Null ids rank lowest. Repeated rows each count towards
    ``group_size`` and share the same ``kept`` value.
    """
    texts = select_texts(docs, id_col, text_col)
    prefix_hash = xxhash64(ascii_lower(substring("text", 1, prefix_chars)))
    signatures = texts.select(
        *DOC_KEY, octet_length("text").alias("length"), prefix_hash.alias("prefix_hash")
    )
    signatures = stage(signatures, "outlines")
    same_length = _filter_duplicate_keys(signatures, ["length"])
    same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix_hash"])

    candidates, _ = split_by_bloom_filter(texts, same_prefix, "doc_id")
    digests = candidates.select(*DOC_KEY, unhex(text_sha256("text")).alias("digest"))
    digests = stage(digests, "digests")
    release_materialized(same_length, same_prefix)
    aggregates = {"keep_id": F.max("doc_id"), "group_size": count("*")}
    duplicates = with_group_totals(
        digests, ["digest"], aggregates, DOC_KEY, col("group_size") > 1
    )

    keep_id = coalesce("keep_id", "doc_id")
    return null_safe_join(
        signatures, duplicates.drop("digest").distinct(), DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group of equal texts, preserving all columns."""
    duplicates = find_exact_duplicates(docs, id_col, text_col).filter(
        col("group_size") > 1
    )
    return deduplicate_docs(docs, stage(duplicates, "copies"), id_col, text_col)


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once."""
    duplicates = with_group_totals(
        df, keys, {"n": count("*")}, DOC_KEY, having=col("n") > 1
    )
    return stage(duplicates.drop("n"), "survivors")
