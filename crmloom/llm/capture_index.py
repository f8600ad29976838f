"""Index the captures of many archives with an external merge sort by URL key and capture time.

Each archive's captures are sorted within their input partition and written as a sorted run. Spark
then range-partitions the runs evenly, and each task merges its slices with a loser tree. The sort
key ends with the record's file and offset, so a hot URL's captures spread over several partitions.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.llm.cluster import Batches, map_batches, stage
from crmloom.llm.corpus import ascii_lower
from crmloom.llm.words import append_columns
from crmloom.operators.joins import with_group_totals

# Approximate number of captures that each merge task holds in memory.
CAPTURES_PER_RANGE = 20_000
_ORDER = ("url_key", "captured_at", "tie", "file", "offset")
_Item = TypeVar("_Item")


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: ``com,example)/a?b`` for ``https://www.Example.com/A?b#c``.

    The scheme, user info, default port, leading ``www`` and fragment are dropped.
    """
    prefix_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?"
    url_pattern = prefix_pattern + r"([^/?#]*?)(?::80|:443)?(?=[/?#]|$)/?([^#]*)"
    host, path_and_query = (
        regexp_extract(ascii_lower(url), url_pattern, group) for group in (1, 2)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","), lit(")/"), path_and_query
    )


def build_capture_histories(records: DataFrame) -> DataFrame:
    """Rank the ``records`` from ``read_archives`` by ``url_key``, capture time and page id.

    Returns the input columns except the payload, plus ``url_key``, the global ``position``, the
    ``capture_no`` within the URL's history (both 1-based), and the URL's total number of
    ``captures``. A null URL, time or id sorts first; duplicate records are ordered by file and
    offset.
    """
    captures = (
        records.drop("payload")
        .fillna("", ["url", "captured_at"])
        .withColumns(
            {
                "url_key": url_key(col("url")),
                "tie": coalesce("page_id", lit(-(1 << 63))),
            }
        )
    )
    runs = stage(captures.sortWithinPartitions(*_ORDER), "capture-runs")
    partitioned = runs.repartitionByRange(
        max(math.ceil(runs.count() / CAPTURES_PER_RANGE), 1), *_ORDER
    )
    merged = map_batches(
        partitioned, _merge_range, f"{runs.schema.toDDL()}, in_range long"
    )
    merged = stage(merged.withColumn("range_no", spark_partition_id()), "capture-index")

    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = merged.groupBy("range_no").agg(
        coalesce_zero(F.sum(count("*")).over(preceding_window)).alias("before")
    )
    indexed = merged.join(range_offsets, "range_no").withColumn(
        "position", expr("before + in_range")
    )
    aggregates = {"first": F.min("position"), "captures": count("*")}
    return (
        with_group_totals(indexed, ["url_key"], aggregates, ["position"])
        .withColumn("capture_no", col("position") - col("first") + 1)
        .drop("tie", "range_no", "in_range", "before", "first")
    )


def merge_sorted_runs(runs: Sequence[Iterator[_Item]]) -> Iterator[_Item]:
    """Merge ``k`` sorted runs with a loser tree, in ``log2(k)`` comparisons per item.

    Each internal node stores the run that lost the comparison there. After the winning run yields
    its item, only the comparisons on its leaf-to-root path are repeated.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_range(batches: Batches) -> Batches:
    """Merge a partition's concatenated sorted runs; a new run starts wherever the key decreases."""
    if not (batch_list := list(batches)):
        return
    captures = pa.concat_batches(batch_list)
    keys = list(
        zip(*(captures[name].to_pylist() for name in _ORDER), range(len(captures)))
    )
    run_starts = (i for i in range(1, len(keys)) if keys[i] < keys[i - 1])
    runs = [
        iter(keys[start:end]) for start, end in pairwise([0, *run_starts, len(keys)])
    ]
    sorted_captures = captures.take([key[-1] for key in merge_sorted_runs(runs)])
    yield append_columns(sorted_captures, in_range=np.arange(1, len(keys) + 1))
