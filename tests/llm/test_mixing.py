"""Test source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import Counter

import pytest

from crmloom.llm.mixing import apply_mix, plan_mix
from tests.llm.support import documents, make_edge_case_rows, words_of
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = [
    ("hot", 1),
    ("tiny", 3),
    ("middle", 1),
    ("middle", 1),
    (None, 1),
    ("unwanted", 0),
    ("gone", 5),
]


@pytest.fixture(scope="module")
def mix(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400
        + ["middle"] * 250
        + [None] * 120
        + ["tiny"] * 5
        + ["unwanted", "unlisted"]
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(5, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (*row, "hot" if row[0] == 9004 else "tiny") for row in make_edge_case_rows()
    ]
    docs_df = documents(spark, rows, SCHEMA)
    weights_df = spark.createDataFrame(WEIGHTS, "source string, weight int")
    return rows, docs_df, weights_df, plan_mix(docs_df, weights_df)


def test_plan_meets_source_targets(mix):
    rows, _, _, plan_df = mix
    sizes = Counter()
    for _, content, source in rows:
        sizes[source] += len(words_of(content))
    words_per_weight = (sizes.total() - 3 * sizes["tiny"]) / 4
    targets = {
        "hot": words_per_weight,
        "middle": 2 * words_per_weight,
        None: words_per_weight,
        "tiny": 3 * sizes["tiny"],
    }

    plan_rows = plan_df.collect()
    assert to_multiset((row.doc_id, row.size) for row in plan_rows) == to_multiset(
        (doc_id, len(words_of(content))) for doc_id, content, _ in rows
    )
    for source, size in sizes.items():
        source_rows, target = [
            row for row in plan_rows if row.source == source
        ], targets.get(source, 0)
        assert all(
            (row.source_size, row.target) == pytest.approx((size, target))
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-5
        )
        max_rounded_size = max(
            (row.size for row in source_rows if row.rate % 1 > 1e-9), default=0
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_rounded_size / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in plan_rows
    )


def test_plan_is_independent_of_partitioning(mix, configure):
    _, docs_df, weights_df, plan_df = mix
    expected = to_multiset(plan_df.select("doc_id", "copies"))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        to_multiset(
            plan_mix(docs_df.repartition(5), weights_df).select("doc_id", "copies")
        )
        == expected
    )


def test_apply_mix_emits_each_copy_once(mix):
    _, docs_df, _, plan_df = mix
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == [*docs_df.columns, "copy_2"]
    assert max(to_multiset(mixed_df).values()) == 1
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)
    )


def test_targets_and_rates_match_water_filling_and_bisection(spark):
    rng = random.Random(1)
    counts = {"a": 4, "b": 25, "c": 90, "d": 200}
    weights = {"a": 4, "b": 2, "c": 3, "d": 1}
    sizes = {
        source: [rng.randint(20, 200) for _ in range(n)] for source, n in counts.items()
    }
    caps, targets, iterations = (
        {source: 3 * sum(doc_sizes) for source, doc_sizes in sizes.items()},
        {},
        0,
    )
    while remaining := sizes.keys() - targets.keys():
        words_per_weight = (sum(caps.values()) / 3 - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            name: caps[name]
            for name in remaining
            if words_per_weight * weights[name] > caps[name]
        }
        targets |= capped or {
            name: words_per_weight * weights[name] for name in remaining
        }
        iterations += 1

    def solve_rates(source):
        low, high = -1.0, 1.0
        for _ in range(60):
            tilt = (low + high) / 2
            rate_by_size = {
                size: min(3, math.exp(tilt * size)) for size in sizes[source]
            }
            is_below_target = (
                sum(rate_by_size[size] * size for size in sizes[source])
                < targets[source]
            )
            low, high = (tilt, high) if is_below_target else (low, tilt)
        return rate_by_size

    texts = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = documents(spark, ((n, *row) for n, row in enumerate(texts)), SCHEMA)
    plan_df = plan_mix(
        docs_df, spark.createDataFrame(weights.items(), "source string, weight int")
    )
    expected = {source: solve_rates(source) for source in sizes}
    assert iterations == 3
    for row in plan_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.rate == pytest.approx(expected[row.source][row.size], rel=1e-3)
