"""Columns shared by all corpus operators, and helpers to filter documents by their results."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from crmloom.functions.columns import quoted
from crmloom.operators.joins import split_by_bloom_filter

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"


def column(name: str) -> Column:
    """Return the column with this literal name, which may contain dots or spaces."""
    return col(quoted(name))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, a non-null ``text`` and any ``extra_cols``."""
    text = coalesce(column(text_col), lit(""))
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def drop_rejected_docs(
    docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows of ``docs`` that are not in ``rejected``, preserving all columns."""
    candidates, unmatched = _split_by_doc_id(docs, rejected, id_col, text_col)
    return _anti_join_rejected(candidates, rejected).union(unmatched.select("row.*"))


def deduplicate_docs(
    docs: DataFrame, duplicate_groups: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Keep one row per document marked ``kept`` in ``duplicate_groups`` and drop the other
    documents listed there. Rows of ``docs`` that are not listed pass through."""
    candidates, unmatched = _split_by_doc_id(docs, duplicate_groups, id_col, text_col)
    deduplicated = _anti_join_rejected(
        candidates.dropDuplicates(["identity"]), duplicate_groups.filter(~col("kept"))
    )
    return deduplicated.union(unmatched.select("row.*"))


def _split_by_doc_id(
    docs: DataFrame, doc_ids: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    keyed_docs = select_texts(docs, id_col, text_col, struct("*").alias("row"))
    keyed_docs = keyed_docs.select("doc_id", struct(*DOC_KEY).alias("identity"), "row")
    return split_by_bloom_filter(keyed_docs, doc_ids, "doc_id")


def _anti_join_rejected(keyed_docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_keys = rejected.select(struct(*DOC_KEY).alias("identity"))
    return keyed_docs.join(rejected_keys, "identity", "left_anti").select("row.*")
