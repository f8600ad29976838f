"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "text_hash",
    "row",
    "identity",
    "kept",
    "score",
    "copy",
    "size",
    "_salt",
    "_key",
    "a.b",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def make_random_words(seed, count):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def text(seed, count):
    return " ".join(make_random_words(seed, count))


def thue_morse(*pair):
    """Return a Thue-Morse sequence, whose polynomial hash collides with that of its complement."""
    return [pair[i.bit_count() % 2] for i in range(2_048)]


def make_edge_case_rows():
    """Return null, empty, blank and very long texts, null IDs, a reused ID and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, text("long", 60_000)),
        (9005, "x" * 50_000),
        (None, text("unnamed", 70)),
        (None, text("also unnamed", 70)),
        (9006, text("one", 70)),
        (9006, text("other", 70)),
        (9007, text("twice", 70)),
        (9007, text("twice", 70)),
    ]


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
