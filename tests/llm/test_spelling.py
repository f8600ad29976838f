"""Test spelling variant grouping against a brute-force pairwise comparison on synthetic words."""

import random
import re

import pytest

from crmloom.llm import spelling
from crmloom.llm.spelling import group_spelling_variants, extract_letter_runs
from tests.llm.support import ascii_lower, documents, make_edge_case_rows
from tests.support import to_multiset


def is_near_match(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_spelling_variants(counts):
    neighbors = {
        word: [other for other in counts if is_near_match(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, counts):
    counts_df = documents(spark, counts.items(), "`my.word` string, n int")
    return counts_df.selectExpr("*", "explode(sequence(1, n)) AS word")


@pytest.mark.parametrize("block_words, min_length", [(1024, 7), (3, 1)])
def test_variant_groups_match_brute_force(
    spark, monkeypatch, configure, block_words, min_length
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(0)
    words = (
        "".join(rng.choices("aé😀", [6, 5, 1], k=rng.randint(1, 10)))
        for _ in range(1_200)
    )
    counts = {word: rng.choice([1, 2, 20, 200]) for word in words}
    counts |= {
        "x" * 3_000: 20,
        "y" + "x" * 2_999: 2,
        "x" * 3_001: 2,
        "xy" + "x" * 2_998: 3,
    }
    counts |= {
        "spelling": 2_000,
        "spellink": 200,
        "spelink": 20,
        "smelink": 2,
        "spelilng": 2,
    }
    input_df = make_occurrences_df(spark, counts | {None: 5, "": 5})
    expected = reference_spelling_variants(
        {w: n for w, n in counts.items() if len(w) >= min_length and n > 1}
    )
    assert ("smelink", "spelink", "spelling", 2, 1, 20) in expected
    assert to_multiset(
        group_spelling_variants(input_df, "my.word", min_length)
    ) == to_multiset(expected)


def test_words_with_common_prefix_are_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 150)
    vocabulary_df = spark.range(1_000, 10_000).selectExpr(
        "concat('samestem', id) word", "2L n"
    )
    block_sizes = dict(
        spelling._build_candidate_blocks(vocabulary_df)
        .groupBy("block")
        .count()
        .collect()
    ).values()
    # A word only shares a block for zones that cover one of its four digits, at each of two lengths.
    assert max(block_sizes) <= 150 and sum(block_sizes) <= 4 * 2 * 9_000


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    rows = [(1, "ÉCOLE-Größe×2 naïveŒuvre_ab x"), *make_edge_case_rows()]
    assert to_multiset(
        extract_letter_runs(documents(spark, rows), min_length=2)
    ) == to_multiset(
        (doc_id, run)
        for doc_id, content in rows
        for run in re.findall("[a-zÀ-ÿ]+", ascii_lower(content))
        if len(run) >= 2
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(make_occurrences_df(spark, {}), dominance=1)
