"""Test exact deduplication against an in-memory grouping by full text."""

from collections import defaultdict

from crmloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, text
from tests.support import to_multiset

COMMON_PREFIX = text("start", 40)
ROWS = [
    *enumerate(
        [
            f"{COMMON_PREFIX} a",
            f"{COMMON_PREFIX} A",
            f"{COMMON_PREFIX} b",
            "École",
            "éCOLE",
            "ÉCOLE",
            "ab",
            "ab ",
        ]
    ),
    (None, "AB"),
    *make_edge_case_rows(),
]


def test_duplicate_groups_match_full_text_grouping(spark):
    groups = defaultdict(list)
    for doc_id, content in ROWS:
        groups[ascii_lower(content)].append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected += [
            (member_id, keep_id, len(ids), member_id == keep_id) for member_id in ids
        ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, ROWS)).drop("text_hash")
    ) == to_multiset(expected)


def test_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS).withColumnsRenamed(
        {"doc_id": "my.id", "text": "body"}
    )
    deduped_df = drop_exact_duplicates(docs_df, "my.id", "body")
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert sorted(ascii_lower(row.body) for row in rows) == sorted(
        {ascii_lower(content) for _, content in ROWS}
    )
    assert {0, 3, 9001}.isdisjoint(row["my.id"] for row in rows)
