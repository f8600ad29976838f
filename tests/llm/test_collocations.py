"""Test word graph phrase counts and collocation ranking against brute-force references."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from crmloom.llm import word_graph
from crmloom.llm.collocations import mine_collocations, rank_collocations
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, text
from tests.support import to_multiset

TEXTS_SCHEMA = "lang string, text string"


def phrase_counts(rows, max_words=4):
    counts = Counter()
    for lang, content in rows:
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(content)):
            words = re.findall("[^ \t]+", segment)
            counts.update(
                ("und" if lang is None else lang, *words[start : start + size])
                for start in range(len(words))
                for size in range(min(max_words, len(words) - start) + 1)
            )
    return counts


def make_corpus():
    rng = random.Random(0)
    parts = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "\uffff",
        "x\xa0y",
        "\t",
        ".",
        ",",
        "\n",
        "\f",
        "?!",
    ]
    parts += ["new york", "on the other hand", "la la la la la"]
    rows = [
        (
            rng.choice(["en", "und", "", None]),
            " ".join(rng.choices(parts, k=rng.randrange(60))),
        )
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:20],
        ("mute", " . "),
        *(("odd", content) for _, content in make_edge_case_rows()),
    ]


@pytest.mark.parametrize("sampled", [0.0, 0.01, 1.0])
@pytest.mark.parametrize("max_words, min_count", [(2, 3), (4, 1), (4, 4), (5, 2)])
def test_phrase_counts_match_reference(
    spark, configure, monkeypatch, max_words, min_count, sampled
):
    monkeypatch.setattr(word_graph, "SAMPLED_SHARE", sampled)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts_df = spark.createDataFrame(make_corpus(), TEXTS_SCHEMA).fillna(
        {"lang": "und", "text": ""}
    )
    assert to_multiset(
        word_graph.count_phrases(texts_df, max_words, min_count)
    ) == to_multiset(
        (lang, " ".join(words), count)
        for (lang, *words), count in phrase_counts(make_corpus(), max_words).items()
        if count >= min_count
    )


def test_duplicates_are_aggregated_and_unary_paths_compacted():
    batch = pa.record_batch({"lang": ["en"] * 50, "text": [text(0, 1_000)] * 50})
    (graph,) = word_graph._build_compacted_graphs([batch], 4)
    paths = graph.to_pydict()
    words = " ".join(paths["words"]).split()
    assert set(paths["weight"]) == {50} and words.count(".") == 1
    # The 998 edges are compacted into about half as many paths.
    assert len(words) - 4 * (words.count(",") + 1) + 1 == 998 and words.count(",") < 550


@pytest.mark.parametrize("order, part_chars", [(2, 1), (4, 1), (4, 23), (5, 200)])
def test_chunking_preserves_phrase_counts(monkeypatch, order, part_chars):
    monkeypatch.setattr("crmloom.llm.words.PART_CHARS", part_chars)
    long_text = " ".join(
        [
            text(1, 40),
            "...  ",
            *(content for _, content in make_corpus()[:8]),
            text(2, 40),
        ]
    )
    rows = [("de", text(3, 9)), ("en", long_text)]
    actual = Counter()
    batch = pa.record_batch(list(zip(*rows)), ["lang", "text"])
    graphs = list(word_graph._build_compacted_graphs([batch], order))
    for counts in word_graph._count_candidate_phrases(
        pa.concat_batches(graphs), order, 1
    ):
        for row in counts.to_pylist():
            actual[row["lang"], *filter(None, row["phrase"].split(" "))] += row["count"]
    assert len(graphs) > 4 and actual == phrase_counts(rows, order)


def test_ranking_matches_reference(spark):
    counts = phrase_counts(make_corpus())
    expected = []
    candidates = {
        key: count for key, count in counts.items() if len(key) > 2 and count >= 5
    }
    for (lang, *words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            key[0] == lang
            and f" {phrase} " in f" {' '.join(key[1:])} "
            and 100 * longer_count >= 80 * count
            for key, longer_count in candidates.items()
            if len(key) > len(words) + 1
        ):
            splits = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                splits, key=lambda split_counts: 2_000_000 * count // sum(split_counts)
            )
            expected.append(
                (
                    lang,
                    phrase,
                    count,
                    *weakest_split,
                    counts[lang,],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    expected.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    assert to_multiset(
        mine_collocations(
            documents(spark, make_corpus(), TEXTS_SCHEMA), min_count=5, top=40
        )
    ) == to_multiset(
        (lang, rank, *row[1:])
        for lang in ("en", "und", "", "odd")
        for rank, row in enumerate([row for row in expected if row[0] == lang][:40], 1)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    max_long = 2**63 - 1
    counts = [
        ("en", "", max_long),
        ("en", "a", max_long),
        ("en", "b", max_long),
        ("en", "a b", max_long - 1),
    ]
    counts_df = spark.createDataFrame(counts, "lang string, phrase string, count long")
    assert rank_collocations(counts_df, 80, 5).first().score == 999_999
