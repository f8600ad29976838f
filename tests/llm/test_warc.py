"""Test WARC round trips and the merged capture index, using synthetic pages and corruption."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from crmloom.llm import capture_index, warc
from crmloom.llm.warc import read_archives, write_archives
from tests.llm.support import documents, text
from tests.support import to_multiset

SCHEMA = "page_id long, url string, html string, seen timestamp_ntz"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/", WARC_LIKE_PAYLOAD, None),
    (
        2,
        "http://a.example/x\r\nInjected: 1",
        WARC_LIKE_PAYLOAD,
        datetime(2024, 3, 10, 2, 30),
    ),
    (None, "", WARC_LIKE_PAYLOAD, None),
    (3, None, None, None),
    (4, "http://b.example/", "", None),
    (0, "http://b.example/long", text("long", 200_000), None),
    *[(5, "http://b.example/twice", "twice", None)] * 2,
]


@pytest.mark.parametrize(
    "min_bytes, refers_to", [(0, {1: 2, None: 2, 3: 4}), (1, {1: 2, None: 2})]
)
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, min_bytes, refers_to
):
    write_archives(
        documents(spark, PAGES, SCHEMA),
        tmp_path,
        date_col="seen",
        min_revisit_bytes=min_bytes,
    )
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"cut off")
    records = read_archives(spark, tmp_path).collect()

    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in refers_to
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = ("revisit", None) if is_revisit else ("response", payload)
        expected.append(
            (page_id, refers_to.get(page_id), digest, len(payload), *type_and_payload)
        )
    assert to_multiset(expected) == to_multiset(
        (
            r.page_id,
            r.refers_to,
            r.payload_digest,
            r.payload_bytes,
            r.record_type,
            r.payload,
        )
        for r in records
    )
    (dated_record,) = (record for record in records if record.page_id == 2)
    gzip_member = (tmp_path / dated_record.file).read_bytes()[
        dated_record.offset : dated_record.offset + dated_record.length
    ]
    assert gzip.decompress(gzip_member).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert (
        dated_record.url.endswith("x%0D%0AInjected:%201")
        and dated_record.captured_at == "2024-03-10T02:30:00Z"
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda raw: raw[:-9],
        lambda raw: b"",
        lambda raw: gzip.compress(gzip.decompress(raw).replace(b"abc", b"abd")),
    ],
    ids=["cut", "emptied", "altered"],
)
def test_detects_corrupt_archive(spark, tmp_path, damage):
    write_archives(documents(spark, [(1, "u", "abc", None)], SCHEMA), tmp_path)
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(damage(archive.read_bytes()))
    with pytest.raises(PythonException, match="DamagedArchiveError"):
        read_archives(spark, tmp_path).collect()


def test_large_payloads_are_read_in_smaller_batches():
    large_record = {"payload": bytes(warc.BATCH_BYTES // 2)}
    records = iter([large_record] * 4 + [{"payload": None}] * 600)
    assert [len(warc._next_batch(records)) for _ in range(5)] == [2, 2, 512, 88, 0]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 30))))
def test_loser_tree_merges_sorted_runs(runs):
    merged = capture_index.merge_sorted_runs([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(item for run in runs for item in run)


def test_capture_histories_span_archives_and_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 25)
    hot_urls = ["https://WWW.Example.com:443/Hot#top", "http://user@example.com/hot"]
    pages = [
        (
            n,
            hot_urls[n % 2] if n % 3 else f"http://é{n % 7}.example.org?q",
            "x",
            datetime(2024, 1, 1 + n * 7 % 20),
        )
        for n in range(200)
    ]
    write_archives(documents(spark, pages, SCHEMA), tmp_path, date_col="seen")
    histories_df = capture_index.build_capture_histories(read_archives(spark, tmp_path))
    index_rows = histories_df.orderBy("position").collect()

    url_keys = {
        n: "com,example)/hot" if n % 3 else f"org,example,é{n % 7})/?q"
        for n in range(200)
    }
    running_counts = Counter()
    totals = Counter(url_keys.values())
    expected = []
    for position, (key, _, n) in enumerate(
        sorted((url_keys[n], captured_at, n) for n, _, _, captured_at in pages), 1
    ):
        running_counts[key] += 1
        expected.append((position, n, key, running_counts[key], totals[key]))
    assert [
        (r.position, r.page_id, r.url_key, r.capture_no, r.captures) for r in index_rows
    ] == expected
