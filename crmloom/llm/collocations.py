"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    when,
)

from crmloom.llm.cluster import stage
from crmloom.llm.corpus import column
from crmloom.llm.word_graph import count_phrases
from crmloom.operators.joins import salted_lookup
from crmloom.operators.sequences import Sequences

UNKNOWN_LANGUAGE = "und"
_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per ``lang``, with a 1-based ``rank``.

    Texts are split into segments at ``.,;:!?`` and line breaks, then tokenized on spaces and tabs,
    with ASCII letters lowercased. A ``phrase`` lies within one segment and occurs
    ``a >= min_count`` times among the language's ``n`` words. Its ``score`` is the minimum Dice
    coefficient, in integer millionths, over its splits into two parts that occur ``l`` and ``r``
    times; the first split wins ties. A phrase is dropped if a longer one that meets ``min_count``
    accounts for at least ``absorbed_percent`` of its occurrences. Score ties are broken by
    descending ``a``, then by phrase.

    A null language becomes ``und``, and null text is treated as empty. Duplicate rows are each
    counted. Very long texts are processed in overlapping chunks of a million characters, so their
    word graphs use no more memory than that of any other block.
    """
    if max_words < 2:
        raise ValueError("max_words must be at least 2")
    texts = docs.select(
        coalesce(column(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    return rank_collocations(
        count_phrases(texts, max_words, min_count), absorbed_percent, top
    )


def rank_collocations(counts: DataFrame, absorbed_percent: int, top: int) -> DataFrame:
    """Score and rank the output of ``count_phrases``, as described in ``mine_collocations``."""
    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    candidates = counts.select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    ).filter(size("words") > 1)
    scored = stage(
        _with_weakest_split(
            _drop_subsumed_phrases(candidates, absorbed_percent), counts
        ),
        "scores",
    )
    with_sort_keys = scored.withColumns(
        {"weakness": -col("score"), "rarity": -col("a")}
    )
    ordered = Sequences.of(with_sort_keys, ["lang"], ["weakness", "rarity", "phrase"])
    ranked = ordered.with_position("rank").rows.filter(col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, absorbed_percent: int) -> DataFrame:
    """Drop phrases with at least ``absorbed_percent`` of their occurrences in one longer phrase.

    Checking one-word extensions is enough, since no longer extension can be more frequent.
    """
    subphrase_length = size("words") - 1
    subphrases = explode(
        array(
            _subphrase(lit(1), subphrase_length), _subphrase(lit(2), subphrase_length)
        )
    )
    extension_counts = (
        candidates.filter(subphrase_length > 1)
        .select("lang", subphrases.alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = isnull("longer") | (
        100 * _widen_count("longer") < absorbed_percent * _widen_count("a")
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_pos = col("cut")
    num_words = size("words")
    sides = posexplode(
        array(_subphrase(lit(1), split_pos), _subphrase(split_pos + 1, num_words))
    )
    parts = candidates.withColumn(
        "cut", explode(sequence(lit(1), num_words - 1))
    ).select("lang", "phrase", "a", split_pos, sides.alias("side", "part"))
    part_counts = counts.withColumnRenamed("phrase", "part")
    left_count, right_count = (
        F.max(when(col("side") == side, col("count"))) for side in (0, 1)
    )
    dice = call_function(
        "div",
        2 * _SCORE_SCALE * _widen_count("a"),
        _widen_count("l") + _widen_count("r"),
    )
    return (
        salted_lookup(parts, part_counts, ["lang", "part"], ["phrase"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", split_pos)
        .agg(left_count.alias("l"), right_count.alias("r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(dice.alias("score"), split_pos, "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def _subphrase(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal so that multiplying it does not overflow."""
    return col(count_col).cast("decimal(20, 0)")
