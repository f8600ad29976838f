"""Test the skew-resistant operators against plain Python, on their small- and large-input paths."""

import itertools
import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    parse_json,
    spark_partition_id,
    when,
)

from crmloom.operators import joins, slices
from crmloom.operators.chains import find_roots, traverse_chains
from crmloom.operators.joins import (
    sparse_left_join,
    split_by_bloom_filter,
    with_group_totals,
)
from crmloom.operators.json_leaves import count_leaves
from crmloom.operators.lookup import HotIds, lookup_parent_fields
from crmloom.operators.pagerank import pagerank
from crmloom.operators.quantiles import compute_exact_quantiles
from crmloom.operators.range_join import range_join
from crmloom.operators.reshape import get_pivot_values, stack
from crmloom.operators.sequences import Sequences
from crmloom.operators.timeline import aggregate_around_anchors
from tests.support import SHUFFLE_ONLY_CONF, to_multiset, get_max_partition_fraction

fast_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(params=[3, 11, 100_000])
def ordered_rows(request, spark, monkeypatch):
    """Return ordered, distinct rows and ``Sequences`` built from a shuffled copy with duplicates."""
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", request.param)
    rng = random.Random(request.param)
    rows = []
    for key, run_count in [("a", 1), ("b", 3), ("hot", 14), ("z", 2), (None, 4)]:
        for _ in range(run_count):
            state = rng.choice(["x", "y", None])
            for _ in range(rng.choice([1, 1, 2, 25])):
                rows.append((key, len(rows) // 3, len(rows), state))
    shuffled_rows = rng.sample(rows + rows[::5], len(rows + rows[::5]))
    df = spark.createDataFrame(
        shuffled_rows, "key string, time int, id int, state string"
    )
    return rows, Sequences.of(df, ["key"], ["time", "id"])


def by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, lambda row: row[0])]


def test_sequences_add_positions_and_previous_values(ordered_rows):
    rows, sequences = ordered_rows
    expected = [
        (*row, row[2] + 1, index + 1, {"id": row[2] - 1} if index else None)
        for group in by_key(rows)
        for index, row in enumerate(group)
    ]
    numbered = sequences.with_position("overall", across_keys=True).with_position(
        "in_key"
    )
    assert to_multiset(numbered.with_previous("previous", "id").rows) == to_multiset(
        expected
    )


def test_periods_span_slice_boundaries(ordered_rows):
    rows, sequences = ordered_rows
    expected = []
    for group in by_key(rows):
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[3])]
        for period_no, (run, next_run) in enumerate(
            itertools.pairwise([*runs, None]), 1
        ):
            key, start, _, state = run[0]
            expected.append(
                (key, period_no, state, start, next_run and next_run[0][1], len(run))
            )
    assert to_multiset(sequences.periods(["state"])) == to_multiset(expected)


def test_hot_key_with_tied_times_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1_000)
    df = spark.range(20_000).select(lit("hot").alias("key"), lit(1).alias("time"), "id")
    numbered_df = (
        Sequences.of(df, ["key"], ["time", "id"]).with_position("position").rows
    )
    result = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.position == row.id + 1 for row in result)
    assert max(Counter(row.task for row in result).values()) < 3_000


@pytest.mark.usefixtures("as_if_large")
def test_sequences_deduplicate_heavily_repeated_rows(spark):
    df = spark.range(300).select(
        lit("a").alias("key"), least("id", lit(20)).alias("id")
    )
    numbered_df = Sequences.of(df, ["key"], ["id"]).with_position("position").rows
    assert to_multiset(numbered_df) == to_multiset([("a", i, i + 1) for i in range(21)])


@pytest.mark.parametrize("hot_id", [7, -1, None], ids=["known", "unknown", "null"])
def test_lookup_spreads_hot_parent_across_partitions(spark, configure, hot_id):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    parent_id = when(col("id") % 2 == 0, hot_id).otherwise(col("id"))
    df = spark.range(20_000).withColumn("parent_id", parent_id)
    hot_ids = HotIds.of(df, "parent_id", "id")
    joined_df = lookup_parent_fields(
        df, "parent_id", spark.range(20_000), "id", hot_ids, found="id"
    )
    result = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(result) == 20_000
    assert all(
        row.found == (None if row.parent_id == -1 else row.parent_id) for row in result
    )
    assert max(Counter(row.task for row in result).values()) < 5_000


@pytest.mark.parametrize("hot_key", [-1, None])
def test_group_totals_spread_hot_key_across_partitions(spark, configure, hot_key):
    configure(SHUFFLE_ONLY_CONF)
    key = when(col("id") < 3_000, hot_key).otherwise(expr("id div 2"))
    df = spark.range(9_001).withColumn("key", key)
    totals_df = with_group_totals(
        df, ["key"], {"n": F.count("*")}, ["id"], col("n") > 1
    )
    assert to_multiset(totals_df.select("n")) == to_multiset(
        [(3_000,)] * 3_000 + [(2,)] * 6_000
    )
    assert get_max_partition_fraction(totals_df) < 2 / 8


def test_bloom_filter_has_no_false_negatives(spark):
    left_df = spark.range(50_000).selectExpr("nullif(id, 100) AS id")
    right_df = spark.range(0, 50_000, 100).selectExpr(
        "nullif(id, 100) AS id", "id AS mark"
    )
    candidates_df, _ = split_by_bloom_filter(left_df, right_df, "id")
    assert 500 <= candidates_df.count() < 520
    assert to_multiset(
        sparse_left_join(left_df, right_df, ["id"]).select("mark")
    ) == to_multiset((None if i % 100 else i,) for i in range(50_000))


@pytest.mark.parametrize("keys_per_block, most", [(32, 0.003), (48, 0.015), (200, 1)])
def test_bloom_filter_false_positive_rate_at_max_size(
    spark, monkeypatch, keys_per_block, most
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 1_000)
    keys_df = spark.range(1_000 * keys_per_block)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(-100_000, 1_000), keys_df, "id"
    )
    assert 1_000 <= candidates_df.count() <= 1_000 + 100_000 * most
    assert candidates_df.count() + unmatched_df.filter("id < 0").count() == 101_000


def test_single_sample_detects_hot_ids_in_multiple_columns(spark):
    df = spark.range(90_000).selectExpr(
        "id",
        "if(id % 3 = 0, 7, id) AS a",
        "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN 9 END AS b",
    )
    hot_ids_by_column = HotIds.of_each(df, ["id", "a", "b"], "id")
    assert {
        column: sorted(hot_ids.ids) for column, hot_ids in hot_ids_by_column.items()
    } == {"id": [], "a": [7], "b": [8, 9]}


keys = st.sampled_from(["a", "b", None])
days = st.none() | st.dates(date(2024, 2, 26), date(2024, 3, 3))
nullable_datetimes = st.none() | st.datetimes(
    datetime(2024, 2, 24), datetime(2024, 3, 5)
)


@fast_settings
@given(
    anchors=st.lists(st.tuples(keys, days), min_size=8),
    events=st.lists(
        st.tuples(keys, nullable_datetimes, st.none() | st.integers(-9, 9)), min_size=20
    ),
    within=st.sampled_from([None, 1, 3]),
)
def test_aggregate_around_anchors_matches_brute_force(spark, anchors, events, within):
    def aggregate_window(key, day, min_offset, max_offset):
        amounts = [
            amount or 0
            for event_key, time, amount in events
            if event_key == key
            and time
            and min_offset <= (time.date() - day).days <= max_offset
        ]
        return len(amounts), sum(amounts)

    window_days = within or math.inf
    totals_df = aggregate_around_anchors(
        spark.createDataFrame(anchors, "key string, day date"),
        spark.createDataFrame(events, "key string, time timestamp_ntz, value int"),
        ["key"],
        anchor_day="day",
        event_time="time",
        amount="value",
        within_days=within,
    )
    assert to_multiset(totals_df) == to_multiset(
        (
            key,
            day,
            *aggregate_window(key, day, 0, window_days - 1),
            *aggregate_window(key, day, -window_days, -1),
        )
        for key, day in set(anchors)
        if key and day
    )


@pytest.mark.parametrize("low, high", [("low", None), (None, "high"), ("low", "high")])
def test_range_join_with_skewed_months(spark, low, high):
    rng = random.Random(4)

    def random_key():
        return rng.choice(["hot"] * 6 + ["a", "b", None])

    def random_time():
        return datetime(2024, 1, 1) + timedelta(
            rng.choice([0, 15.5, 30, 30.9, 31, 59, 60, 400])
        )

    ranges = [
        (random_key(), i, random_time().date(), random_time().date()) for i in range(30)
    ]
    events = [(random_key(), i, random_time()) for i in range(150)]
    null_range = ("hot", -1, None, None)
    joined_df = range_join(
        spark.createDataFrame(
            [*ranges, null_range], "k string, r int, low date, high date"
        ),
        spark.createDataFrame(
            [*events, ("hot", -1, None)], "k string, e int, at timestamp_ntz"
        ),
        "k",
        event_time="at",
        from_day=low,
        before_day=high,
        rows_per_piece=5,
    )
    assert to_multiset(joined_df.select("r", "e")) == to_multiset(
        (range_id, event_id)
        for range_key, range_id, start, end in ranges
        for event_key, event_id, event_time in events
        if range_key and range_key == event_key
        if (not low or event_time.date() >= start)
        and (not high or event_time.date() < end)
    )


@pytest.mark.parametrize("range_count, event_count", [(10, 2_000), (2_000, 10)])
def test_range_join_spreads_hot_key_across_partitions(spark, range_count, event_count):
    def make_hot_key_df(count, day, *columns):
        return spark.createDataFrame(
            [("hot", n, day) for n in range(count)], ["k", *columns]
        )

    ranges_df = make_hot_key_df(range_count, date(2024, 1, 1), "r", "low")
    events_df = make_hot_key_df(event_count, date(2024, 2, 2), "e", "at")
    joined_df = range_join(
        ranges_df, events_df, "k", event_time="at", from_day="low", rows_per_piece=20
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize("depth", [3, 4, 16, 70])
def test_find_roots(spark, depth):
    chain = {f"n{level}": f"n{level - 1}" for level in range(depth + 1)}
    cyclic = {"self": "self", "c1": "c2", "c2": "c3", "c3": "c1", "below": "c2"}
    parents = chain | cyclic | {"alone": None}
    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node string, parent string")
    )
    assert to_multiset(roots_df) == to_multiset(
        [(node, "n0", level) for level, node in enumerate(chain)]
        + [(node, None, None) for node in cyclic]
        + [("alone", "alone", 0)]
    )


@pytest.mark.parametrize("with_loop", [False, True])
def test_traverse_chains(spark, with_loop):
    def make_chain(length, end):
        return dict(
            itertools.pairwise(["first", *(f"p{n}" for n in range(1, length)), end])
        )

    chains = {
        "ends": make_chain(16, None),
        "dangles": make_chain(5, "missing") | {"stranded": "p2"},
        "loops": make_chain(21, "p7" if with_loop else None)
        | {"x": "y", "y": "x", "before": "first"},
        "returns": make_chain(3, "first"),
        "stands": {"first": "first"},
        "headless": {"p1": "p2", "p2": None},
    }
    rng = random.Random(0)
    edges, expected = [], []
    for chain, successors in chains.items():
        weights = {node: rng.randrange(9) for node in successors}
        visited, node, total = {}, "first", 0
        while node in successors and node not in visited:
            visited[node] = (len(visited) + 1, total)
            node, total = successors[node], total + weights[node]
        edges += [(chain, node, successors[node], weights[node]) for node in successors]
        expected += [
            (chain, node, *visited.get(node, (None, None))) for node in successors
        ]
    edges_df = spark.createDataFrame(
        edges, "chain string, node string, next string, weight int"
    )
    assert to_multiset(traverse_chains(edges_df, "first")) == to_multiset(expected)


@pytest.mark.parametrize(
    "weights",
    [
        [
            [0, 3, 1, 1, 0],
            [1, 0, 2, 4, 0],
            [5, 1, 0, 2, 0],
            [0, 0, 0, 0, 0],
            [2, 0, 0, 0, 0],
        ],
        [[0, 1, 2, 3, 4]] + [[0, 0, 0, 0, 0]] * 4,
    ],
    ids=["mixed", "star"],
)
def test_pagerank_matches_linear_system_solution(spark, weights):
    weights = np.array(weights)
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(5, 0.2) for row in weights]
    )
    expected = np.linalg.solve(np.eye(5) - 0.85 * transitions.T, np.full(5, 0.15 / 5))
    edges = [
        (str(src), str(dst), int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    scores = pagerank(edges_df, tolerance=1e-12).orderBy("node").collect()
    assert [row.score for row in scores] == pytest.approx(expected, abs=1e-11)


def test_compute_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.randrange(-50_000, 900_000) for _ in range(500)],
        "tied": [rng.choice([16_383, 16_384]) for _ in range(10)],
        "single": [7],
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(
        [*counts, ("tied", None, 9)], "key string, v long, n long"
    )
    quantiles = {"half": Fraction(1, 2), "most": Fraction(9, 10), "all": Fraction(1)}
    assert to_multiset(
        compute_exact_quantiles(histogram_df, "key", "v", "n", quantiles)
    ) == to_multiset(
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )


def test_count_leaves_handles_deeply_nested_json(spark):
    nested = {"leaf": None, "skip": {"x": 1}, "empty": {}}
    for _ in range(10):
        nested = {"d": nested}
    documents = [
        nested,
        nested,
        {"a.b": '{"text": 1}', "a": {"b": None}, "list": [{"x": 1}]},
        {},
    ]
    df = spark.createDataFrame(
        [("g", json.dumps(document)) for document in documents], ["g", "v"]
    )
    counts_df = count_leaves(
        df.withColumn("v", parse_json("v")), "g", "v", skip_key="skip"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("g", "d." * 10 + "leaf", 2, 2), ("g", "a.b", 2, 1), ("g", "list", 1, 0)]
    )


def test_stack_unions_by_name_and_keeps_duplicates(spark):
    batches = ["SELECT 1 AS a, 2 AS b", "SELECT 2 AS b, 1 AS a", "SELECT 3 AS c"]
    assert to_multiset(stack(map(spark.sql, batches))) == to_multiset(
        [(1, 2, None)] * 2 + [(None, None, 3)]
    )


def test_too_many_pivot_values_raise_instead_of_truncating(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert get_pivot_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="over 3 values"):
        get_pivot_values(spark.range(4), "id")
