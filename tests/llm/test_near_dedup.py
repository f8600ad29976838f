"""Test near-duplicate detection against brute-force pairwise similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crmloom.llm import near_dedup
from crmloom.llm.components import connected_components
from crmloom.llm.probminhash import (
    Shingles,
    compute_signatures,
    similarity,
    compute_similarity_bounds,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_words,
    text,
    words_of,
)
from tests.support import to_multiset


def shingles_of(content):
    words = words_of(content)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x, y):
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for replacement in make_random_words(seed, num_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def test_signatures_estimate_probability_jaccard():
    repeated_text = text("chorus", 12)
    texts = [
        f"{text(1, 60)} {repeated_text}",
        f"{text(1, 45)} {repeated_text} {repeated_text} {repeated_text} {text(2, 9)}",
    ]
    exact = probability_jaccard(*map(shingles_of, texts))
    shingles = Shingles.of(texts, 5)
    assert similarity(shingles, 0, 1) == pytest.approx(exact)
    assert exact <= compute_similarity_bounds(shingles)[0, 1] < 1
    first, second = compute_signatures(shingles, 4_000)
    assert (first == second).mean() == pytest.approx(exact, abs=0.025)
    assert (compute_signatures(Shingles.of(texts[:1], 5), 4_000) == first).all()


@pytest.mark.parametrize("part_chars", [1, 17, 300])
def test_chunking_preserves_shingles_and_signatures(monkeypatch, part_chars):
    texts = [
        f" {text(1, 90)}\n\n{text(1, 70)}  ",
        "",
        *(text(2, count) for count in range(4, 9)),
    ]
    unchunked = Shingles.of(texts, 5)
    expected = compute_signatures(unchunked, 160)
    monkeypatch.setattr("crmloom.llm.words.PART_CHARS", part_chars)
    monkeypatch.setattr("crmloom.llm.probminhash.SHINGLES_AT_ONCE", 16)
    assert all(map(np.array_equal, Shingles.of(texts, 5), unchunked))
    assert np.array_equal(compute_signatures(unchunked, 160), expected)


def test_clusters_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TEXTS_PER_BLOCK", 4)
    rng = random.Random(0)
    variants = [make_random_words("base", 70)]
    for seed in range(70):
        variants.append(
            apply_random_edits(rng.choice(variants), seed, rng.choice([1, 1, 2, 3]))
        )
    boilerplate = [f"{text('header', 50)} {text(seed, 12)}" for seed in range(100, 125)]
    texts = [
        *map(" ".join, variants),
        *boilerplate,
        "Two words",
        "two\nWORDS",
        "two others",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    shingles, labels = [shingles_of(content) for _, content in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        has_overlap = not shingles[a].keys().isdisjoint(shingles[b].keys())
        if has_overlap and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = []
    for (doc_id, _), doc_label in zip(rows, labels):
        ids = [
            other_id for (other_id, _), label in zip(rows, labels) if label == doc_label
        ]
        expected.append((doc_id, min(ids), len(ids), doc_id == min(ids)))
    assert 10 < len(set(labels[: len(variants)])) < 50
    result_df = near_dedup.find_near_duplicates(documents(spark, rows))
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(expected)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (300, 300),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    )
