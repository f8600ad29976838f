"""Test deduplication of lines, paragraphs and inline passages against sequential references."""

import random
import re
from itertools import accumulate, groupby, pairwise

import pytest

from crmloom.llm.passage_dedup import PassageConfig, remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_words,
    text,
    thue_morse,
    words_of,
)
from tests.support import to_multiset


@pytest.mark.parametrize("kind, boundary", [("line", r"\n"), ("paragraph", r"\n\s*\n")])
def test_keeps_first_occurrence_of_each_line_or_paragraph(spark, kind, boundary):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        "Héllo 😀 there",
        "héllo  😀 THERE\r",
        *(text(seed, 3) for seed in range(9)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(7))))
        for doc_id in range(60)
    ]
    seen, expected = set(), {}
    for doc_id, content in rows:
        expected[doc_id] = []
        for unit in map(tuple, map(words_of, re.split(boundary, content))):
            expected[doc_id] += () if unit in seen else unit
            seen.add(unit)
    config = PassageConfig(kind, min_words=1, inside_lines=False)
    cleaned = remove_repeated_passages(
        documents(spark, reversed(rows)), units=config
    ).collect()
    assert {row.doc_id: words_of(row.text) for row in cleaned} == expected


def test_removes_inline_passages_and_preserves_other_text(spark):
    passages = [text(f"passage {size}", size) for size in (50, 51, 120)]
    texts_by_id = {
        doc_id: f"😀 {text(doc_id, doc_id)} {passages[doc_id % 3]} {text(-doc_id - 99, 30)}"
        for doc_id in range(30)
    }
    short_repeats = [
        (100 + n, f"{text(100 + n, 60)}\n{text('footer', 30)}") for n in range(3)
    ]
    expected_unchanged = [
        *list(texts_by_id.items())[:3],
        *short_repeats,
        *make_edge_case_rows(),
    ]
    cleaned = remove_repeated_passages(
        documents(spark, [*list(texts_by_id.items())[3:], *expected_unchanged])
    ).collect()

    unchanged = [(row.doc_id, row.text) for row in cleaned if not row.removed_spans]
    assert to_multiset(unchanged) == to_multiset(
        (doc_id, content or "") for doc_id, content in expected_unchanged
    )
    assert len(cleaned) == len(expected_unchanged) + 27
    for row in (row for row in cleaned if row.removed_spans):
        ((start, end),), original = row.removed_spans, texts_by_id[row.doc_id]
        assert (
            row.text == original[:start] + original[end:]
            and row.removed_chars == end - start
        )
        assert original[start:end] in passages[row.doc_id % 3]
        assert row.removed_words == len(original[start:end].split())
        assert row.removed_words >= len(passages[row.doc_id % 3].split()) - 30


def test_removed_spans_match_exact_passage_boundaries(spark):
    rng = random.Random(0)
    source = make_random_words("source", 400)
    # Some anchors first occur in a partial copy, while a full copy contains all the other excerpts.
    rows = [
        (0, " ".join(source[100:160])),
        (1, " ".join(source)),
        (2, " ".join(source)),
    ]
    expected = {0: [], 1: [rows[0][1]], 2: [rows[2][1]]}
    for doc_id in [*range(3, 60), None]:
        offset = rng.randrange(300)
        passage = " ".join(source[offset : offset + rng.randint(50, 100)])
        prefix, suffix = (
            text(f"{side} {doc_id}", rng.choice([0, 3, 40])) for side in "ab"
        )
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
        expected[doc_id] = [passage]
    repeated_passage = text("echo", 55)
    rows.append((60, f"{repeated_passage} and again {repeated_passage} at last"))
    expected[60] = [repeated_passage]

    cleaned = remove_repeated_passages(documents(spark, rows)).collect()
    assert {
        row.doc_id: [
            dict(rows)[row.doc_id][start:end] for start, end in row.removed_spans
        ]
        for row in cleaned
    } == expected


def reference_passage_dedup(rows, min_words):
    seen_lines, seen_windows = set(), set()
    for doc_id, content in rows:
        words = words_of(content)
        lines = pairwise(
            [0, *accumulate(len(words_of(line)) for line in content.split("\n"))]
        )
        windows = ((pos, pos + min_words) for pos in range(len(words) - min_words + 1))
        repeated = set()
        for spans, seen in ((lines, seen_lines), (windows, seen_windows)):
            for start, end in spans:
                repeated.update(
                    range(start, end) if tuple(words[start:end]) in seen else ()
                )
                seen.add(tuple(words[start:end]))
        runs = (
            list(run) for _, run in groupby(range(len(words)), repeated.__contains__)
        )
        retained_positions = (
            pos
            for run in runs
            for pos in run
            if pos not in repeated or len(run) < min_words
        )
        yield doc_id, [words[pos] for pos in retained_positions]


@pytest.mark.parametrize(
    "units", [PassageConfig(), PassageConfig(min_words=6)], ids=["default", "short"]
)
def test_matches_sliding_window_reference(spark, units):
    rng = random.Random(1)
    source = make_random_words("source", 20_000)

    def make_random_passage():
        offset = rng.randrange(len(source))
        size = rng.choice([5, 20, 34, 35, 36, 40, 49, 120])
        return " ".join(
            rng.choice([source[offset : offset + size]] * 9 + [["la", "li"] * size])
        )

    rows = [
        (n, rng.choice([" ", "\n"]).join(make_random_passage() for _ in range(3)))
        for n in range(150)
    ]
    for size in range(30, 121):
        for doc_id in (1_000 + size, 2_000 + size):
            rows.append(
                (doc_id, f"{text(doc_id, 9)} {text(f'twice {size}', size)} end{doc_id}")
            )
    rows += [
        (3_000, text(1, 20)),
        (3_001, text(2, 20)),
        (3_002, f"{text(2, 20)}\n{text(1, 20)}"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), units=units).collect()
    expected = dict(reference_passage_dedup(sorted(rows), units.min_words))
    assert {row.doc_id: words_of(row.text) for row in cleaned} == expected
    assert all(len(expected[2_000 + size]) == 10 for size in range(35, 121))


def test_thue_morse_complements_are_not_duplicates(spark):
    lines = [
        separator.join(thue_morse(*pair))
        for separator in ("", " ")
        for pair in ("ab", "ba")
    ]
    config = PassageConfig(min_words=1, inside_lines=False)
    cleaned_df = remove_repeated_passages(
        documents(spark, enumerate(lines)), units=config
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(lines)
    )
