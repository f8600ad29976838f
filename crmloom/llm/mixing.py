"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, which is its expected number of copies. The rates minimize
relative entropy from a rate of 1, subject to each source's target word count and a cap. They have
the form ``min(cap, exp(tilt * size))``, with one Lagrange multiplier ``tilt`` per source. Newton's
method solves the convex dual, computing the gradient and curvature in one aggregation per step.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crmloom.functions.columns import make_names_unique, coalesce_zero
from crmloom.llm.cluster import stage
from crmloom.llm.corpus import DOC_KEY, column, select_texts, word_count
from crmloom.operators.joins import (
    null_safe_join,
    salted_lookup,
    split_by_bloom_filter,
    get_shuffle_partition_count,
)
from crmloom.sources.scratch import frees_scratch

# Relative convergence tolerance for Newton's method. Rounding absorbs the remaining error.
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
# A rate whose fractional part does not exceed this is never rounded up.
_EPSILON = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has the columns ``source`` and ``weight``. A total of ``budget`` times the corpus
    word count is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and any excess is redistributed to the other sources by weight. Returns
    ``doc_id``, ``text_hash``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the document's ``rate``, ``copies`` (the rate rounded up or down) and ``taken`` (the
    sampled word count). Each source ends up within half a document of its target, and the result is
    deterministic for a given ``seed``.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Texts with no words get zero copies. Duplicate rows
    are rounded individually.
    """
    texts = select_texts(docs, id_col, text_col, column(source_col).alias("source"))
    sizes = stage(
        texts.select(*DOC_KEY, "source", word_count("text").alias("size")), "sizes"
    )
    histogram = stage(
        sizes.filter("size > 0").groupBy("source", "size").count(), "size-counts"
    )
    sources = null_safe_join(
        histogram.groupBy("source").agg(
            F.sum(col("size") * col("count")).alias("source_size"),
            F.min("size").alias("smallest"),
        ),
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    ).withColumn("weight", coalesce_zero("weight").cast("double"))

    targets = _with_targets(stage(sources, "sources"), budget, max_copies)
    tilts = _solve_tilts(histogram, targets, max_copies)
    guaranteed_words = F.sum(
        floor(_sampling_rate(max_copies)) * col("size") * col("count")
    )
    source_params = (
        null_safe_join(histogram, tilts, ["source"])
        .groupBy("source", "source_size", "target", "tilt")
        .agg((col("target") - guaranteed_words).alias("shortfall"))
    )
    rates = salted_lookup(sizes, source_params, ["source"], DOC_KEY).withColumn(
        "rate", when(col("size") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    )
    return _round_rates(stage(rates, "rates"), seed).select(
        *DOC_KEY,
        "source",
        "size",
        coalesce_zero("source_size").alias("source_size"),
        coalesce_zero("target").alias("target"),
        "rate",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, adding a one-based ``copy`` index.

    If ``docs`` already has a ``copy`` column, the new one is named ``copy_2``. Rows with zero
    copies are filtered out map-side, so their texts are not shuffled.
    """
    join_key = struct(*DOC_KEY, "source").alias("identity")
    extra_cols = (column(source_col).alias("source"), struct("*").alias("row"))
    copy_counts = plan.filter("copies > 0").groupBy(*DOC_KEY, "source")
    copy_counts = stage(copy_counts.agg(F.sum("copies").alias("copies")), "copies")
    candidates, _ = split_by_bloom_filter(
        select_texts(docs, id_col, text_col, *extra_cols), copy_counts, "doc_id"
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        candidates.select(join_key, "row")
        .join(copy_counts.select(join_key, "copies"), "identity")
        .dropDuplicates(["identity"])
        .select(
            "row.*", copy_index.alias(make_names_unique([*docs.columns, "copy"])[-1])
        )
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent < math.log(max_copies), exp(exponent)).otherwise(
        float(max_copies)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess of capped sources."""
    capacity = col("source_size") * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            coalesce_zero(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


@frees_scratch
def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` by bracketed Newton's method on log expected word count."""
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    ratio = target / col("source_size")
    min_tilt = lit(-math.inf)
    max_tilt = math.log(2 * max_copies) / col("smallest")
    initial_tilt = (
        when(ratio >= max_copies, max_tilt).when(ratio > 0, 0.0).otherwise(min_tilt)
    )
    state = targets.select(
        "source",
        "source_size",
        "target",
        initial_tilt.alias("tilt"),
        ((least(log(ratio), lit(0.0)) - 1) / col("smallest")).alias("low"),
        max_tilt.alias("high"),
    )

    expected_words = _sampling_rate(max_copies) * col("size") * col("count")
    below_cap = tilt * col("size") <= math.log(max_copies)
    has_converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + (log(target) - log(expected)) * try_divide(
        expected, "curvature"
    )
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    for _ in range(_MAX_NEWTON_STEPS):
        moments = (
            null_safe_join(histogram, state, ["source"])
            .groupBy("source", "source_size", "target", "tilt", "low", "high")
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(when(below_cap, expected_words * col("size"))).alias("curvature"),
            )
        )
        updates = {
            "tilt": when(has_converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
        }
        state = stage(
            moments.withColumns(updates | {"is_solved": has_converged}), "tilts"
        )
        if state.filter(~col("is_solved")).isEmpty():
            return state
    raise ArithmeticError(
        f"The rates did not converge in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Round rates by Pareto sampling: rank documents by a random key weighted by the fractional
    part of their rate, then round up in that order until the source's word ``shortfall`` is met.

    The keys are range-bucketed (``stretch``) so no bucket exceeds one task's share of a source.
    """
    fraction = col("rate") - floor("rate")
    is_eligible = fraction > _EPSILON
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / float(
        2**52
    )
    sort_key = _logit(uniform) - when(is_eligible, _logit(fraction)).otherwise(0.0)
    bucketed = rates.withColumns(
        {
            "draw": sort_key,
            "stretch": floor(sort_key * get_shuffle_partition_count(rates) / 4),
            "offered": when(is_eligible, col("size")).otherwise(0),
        }
    )

    preceding_rows = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source").orderBy("stretch").rowsBetween(*preceding_rows)
    )
    bucket_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("draw")
        .rowsBetween(*preceding_rows)
    )
    bucket_offsets = bucketed.groupBy("source", "stretch").agg(
        coalesce_zero(F.sum(F.sum("offered")).over(source_window)).alias(
            "before_stretch"
        )
    )
    preceding_words = col("before_stretch") + coalesce_zero(
        F.sum("offered").over(bucket_window)
    )
    should_round_up = is_eligible & (
        preceding_words + col("size") / 2 < col("shortfall")
    )
    return null_safe_join(bucketed, bucket_offsets, ["source", "stretch"]).withColumn(
        "copies", floor("rate") + should_round_up.cast("long")
    )


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
