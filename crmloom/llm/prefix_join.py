"""Sort-merge range join that matches keys to all of their prefixes.

In byte order, the keys that start with ``p`` lie in the interval from ``p`` to ``p`` followed by
the byte 0xFF, which never occurs in UTF-8. Any two such intervals are nested or disjoint, so one
sweep over the sorted keys and interval endpoints finds all matches using a stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from crmloom.operators.slices import compute_slice_boundaries, with_slice_id

_PUSH, _PROBE, _POP = 1, 0, -1


def with_prefix_stack(
    probes: DataFrame, prefixes: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each probe's ``key`` with ``stack``, the values of its prefixes, shortest first.

    ``prefixes`` has one row per ``prefix``, with its ``value``. Rows are range-partitioned into
    balanced slices that are swept in parallel. Probes are salted with ``salt_col``, so a hot key is
    spread over many slices. Each interval is replicated to every slice it overlaps, which lets each
    sweep start with an empty stack. Neither side is broadcast.
    """
    prefix = col("prefix").cast("binary")
    lower_bound = _place(prefix)
    upper_bound = _place(concat(prefix, lit(b"\xff")))
    probe_position = _place(col("key").cast("binary"), xxhash64(salt_col))
    probes = probes.withColumns({"place": probe_position, "step": lit(_PROBE)}).drop(
        "key"
    )

    positions = probes.select("place").union(prefixes.select(lower_bound))
    boundaries = list(
        dict.fromkeys(
            row.place
            for row in compute_slice_boundaries(positions, col("place"), lit(0))
        )
    )
    intervals = with_slice_id(
        with_slice_id(prefixes, "first", lower_bound, boundaries),
        "last",
        upper_bound,
        boundaries,
    )
    endpoint_events = array(
        _sweep_event(lower_bound, _PUSH), _sweep_event(upper_bound, _POP)
    )
    endpoints = intervals.withColumn(
        "slice", explode(sequence("first", "last"))
    ).select("slice", "value", inline(endpoint_events))

    sweep_window = (
        Window.partitionBy("slice")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(sweep_window)
    max_depth = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    pushed_value = when(col("step") == _PUSH, col("value"))
    stack_levels = [
        last(when(col("depth") == level, pushed_value), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        with_slice_id(probes, "slice", col("place"), boundaries)
        .unionByName(endpoints, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "slice")
        .withColumn("depth", depth.cast("int"))
        .withColumn("stack", F.slice(array(*stack_levels), 1, col("depth")))
        .filter(col("step") == _PROBE)
        .drop("slice", "place", "step", "value", "depth")
    )


def _place(key: Column, tiebreaker: Column | None = None) -> Column:
    """Build a sweep sort key. Without a ``tiebreaker`` it sorts before all probes of that key."""
    tiebreaker = lit(None).cast("long") if tiebreaker is None else tiebreaker
    return struct(key.alias("key"), tiebreaker.alias("tie"))


def _sweep_event(position: Column, step: int) -> Column:
    return struct(position.alias("place"), lit(step).alias("step"))
