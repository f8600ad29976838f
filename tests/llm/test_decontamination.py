"""Test SimHash against a bit-counting reference and decontamination on synthetic documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, arrays_overlap, expr

from crmloom.llm import decontamination, simhash
from crmloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from tests.llm.support import documents, make_edge_case_rows, make_random_words, text
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def test_fingerprint_is_bitwise_majority(spark):
    def bitwise_majority(hashes):
        bits = (
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        return sum(1 << bit for bit in bits)

    rng, sizes = random.Random(0), [1, 3, 6, 48]
    rows = [([-1] * 50,), ([rng.randrange(-(2**63), 2**63) for _ in range(50)],)]
    hashes_df = spark.createDataFrame(rows, "hashes array<long>")
    for row in hashes_df.withColumn(
        "prints", simhash.window_fingerprints("hashes", "2", sizes)
    ).collect():
        assert [fingerprint % 2**64 for fingerprint in row.prints] == [
            bitwise_majority(row.hashes[2 : 2 + n]) for n in sizes
        ]


def test_fingerprints_within_hamming_radius_share_a_key(spark):
    rng = random.Random(0)
    flip_masks = [
        (sum(1 << bit for bit in rng.sample(range(63), 7)),) for _ in range(2_000)
    ]
    pairs_df = spark.createDataFrame(flip_masks, "flips long").selectExpr(
        "xxhash64(flips) a", "a ^ flips b"
    )
    probes = array(*map(expr, simhash.probe_keys(2, "b")))
    assert pairs_df.filter(
        ~arrays_overlap(simhash.index_keys("2", "a", 7), probes)
    ).isEmpty()


@pytest.mark.parametrize("keys", [10**6, 0], ids=["broadcast", "shuffle"])
def test_finds_items_of_any_length_at_any_offset(spark, monkeypatch, keys):
    monkeypatch.setattr(decontamination, "BROADCAST_KEYS", keys)
    items = {size: text(f"item {size}", size) for size in (2, 10, 11, 14, 23, 50, 130)}
    contaminated = {
        size * 10
        + offset: (
            f"{text(offset, offset)}\n“{item.upper()}”, {text(size, offset % 2 * 20)}",
            size,
            offset,
        )
        for size, item in items.items()
        for offset in range(5)
    }
    edited = make_random_words("item 130", 130)
    edited[60] = "changed"
    clean_rows = [
        (1, " ".join(make_random_words("item 50", 30))),
        (2, " ".join(sorted(make_random_words("item 50", 50)))),
        *make_edge_case_rows(),
    ]
    rows = [(doc_id, content) for doc_id, (content, _, _) in contaminated.items()]
    docs_df = documents(spark, [*rows, (None, " ".join(edited)), *clean_rows])
    benchmark_df = spark.createDataFrame(
        [*items.items(), (23, items[23]), (0, None), (1, "?")], ITEMS_SCHEMA
    )

    passages_df = find_benchmark_passages(docs_df, benchmark_df)
    passages_df = spark.createDataFrame(passages_df.collect(), passages_df.schema)
    expected = [
        (doc_id, size, 1.0, offset)
        for doc_id, (_, size, offset) in contaminated.items()
    ]
    assert to_multiset(passages_df.drop("text_hash")) == to_multiset(
        [*expected, (None, 130, 121 / 126, 0)]
    )
    assert to_multiset(drop_contaminated(docs_df, passages_df)) == to_multiset(
        documents(spark, clean_rows)
    )
    unflagged_df = (
        flag_contaminated(docs_df, passages_df)
        .filter("NOT contaminated")
        .select("doc_id", "item_ids")
    )
    assert to_multiset(unflagged_df) == to_multiset(
        (doc_id, []) for doc_id, _ in clean_rows
    )


@pytest.mark.parametrize("radius, recall", [(7, 0.95), (15, 1)], ids=["most", "all"])
def test_finds_edited_copies_meeting_similarity_threshold(spark, radius, recall):
    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(5))))

    def compute_similarity(words, item, start):
        shared = count_shingles(words[start : start + len(item)]) & count_shingles(item)
        return shared.total() / (len(item) - 4)

    # The items and their deliberately corrupted copies are synthetic test data.
    rng = random.Random(0)
    items = {size: make_random_words(f"item {size}", size) for size in range(9, 70, 2)}
    items[1] = make_random_words("refrain", 7) * 4 + make_random_words("verse", 20)
    copies = {}
    for item_id, item in items.items():
        for n in range(20):
            pos = rng.randrange(len(item))
            edited = [
                [*item[:pos], "changed", *item[pos + 1 :]],
                [*item[:pos], "added", *item[pos:]],
                [*item[:pos], *item[pos + 1 :]],
                [*item[:pos], *item[max(pos - 7, 0) :]],
                item[: -1 - pos // 4],
            ][n % 5]
            copies[item_id * 100 + n] = [
                *make_random_words(n, n),
                *edited,
                *make_random_words(-n - 1, n % 3 * 5),
            ]
    best_scores = {
        doc_id: max(
            compute_similarity(words, items[doc_id // 100], start)
            for start in range(len(words))
        )
        for doc_id, words in copies.items()
    }

    docs_df = documents(
        spark, ((doc_id, " ".join(words)) for doc_id, words in copies.items())
    )
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    matches = find_benchmark_passages(docs_df, benchmark_df, radius=radius).collect()
    expected = {doc_id: score for doc_id, score in best_scores.items() if score >= 0.8}
    similarities = {row.doc_id: row.similarity for row in matches}
    assert similarities.keys() <= expected.keys()
    assert len(similarities.items() & expected.items()) >= recall * len(expected)
    for row in matches:
        assert (
            compute_similarity(copies[row.doc_id], items[row.item_id], row.first_word)
            == row.similarity
        )


def test_shared_prefix_does_not_inflate_candidate_count(spark, monkeypatch):
    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    candidate_counts = []
    original_verify = decontamination._verified
    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    prefixes = [text("question", 8), text("instructions", 70)]
    items = [(n, f"{prefixes[n % 2]} {text(f'item {n}', 30)}") for n in range(200)]
    rows = [
        (n, f"{text(n, n % 7)} {prefixes[n % 2]} {text(f'other {n}', 40)}")
        for n in range(100)
    ]
    docs_df = documents(
        spark, [*rows, (100, f"so {items[4][1]}"), (101, f"and so {items[5][1]}")]
    )
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_multiset(matches_df.select("doc_id", "item_id")) == to_multiset(
        [(100, 4), (101, 5)]
    )
    assert sum(candidate_counts) < 100


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scan_codegen_stays_below_jit_method_size_limit(spark, configure, capsys, ansi):
    configure({"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": ansi})
    items = [(size, text(size, size + 3)) for size in simhash.LONG_WINDOWS.sizes]
    docs_df = documents(spark, [(1, "text")])
    find_benchmark_passages(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 2_000 < max(map(int, method_sizes)) < 8_000
