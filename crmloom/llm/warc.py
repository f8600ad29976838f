"""Read and write pages as WARC 1.1 archives (ISO 28500), with payload deduplication.

Each record is a separate gzip member, so it can be fetched by file offset alone. Each write lists
its archives in a manifest, so orphaned files left by failed tasks are never read.
"""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crmloom.llm.cluster import (
    BATCH_BYTES,
    Batches,
    resolve_file_system,
    map_batches,
    stage,
)
from crmloom.llm.corpus import column
from crmloom.operators.joins import sparse_left_join, with_group_totals
from crmloom.sources.files import Location

MAX_ARCHIVE_BYTES = 1 << 28
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_CONTROL_OR_BLANK = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_DOUBLE_CRLF = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 15
_RECORDS_PER_BATCH = 512


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or a record fails its length or digest check."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date_col: str | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row to a new ``output_dir``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records that refer to it. Only revisit
    candidates are shuffled. ``date_col`` is the capture time, as a timezone-naive UTC timestamp.

    Null HTML defaults to an empty payload, a null URL to ``about:blank`` and a missing date to
    1970-01-01. Null ids sort lowest. Spaces and control characters in URLs are percent-encoded.
    Rows with the same id, URL, date and payload produce identical records.
    """
    output_dir = Location(pages.sparkSession, output_dir).uri()
    date = (
        column(date_col).cast("timestamp_ntz").cast("string") if date_col else lit(None)
    )
    date = concat(translate(substring(date, 1, 19), " ", "T"), lit("Z"))
    captures = pages.select(
        column(id_col).cast("long").alias("page_id"),
        coalesce(column(url_col), lit("about:blank")).alias("url"),
        coalesce(date, lit(_UNKNOWN_DATE)).alias("date"),
        coalesce(column(html_col), lit("")).cast("binary").alias("payload"),
    ).withColumn("record_id", _record_id())

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for chunk in _split_batch(batch)
            for row in chunk.to_pylist()
        )
        members = (
            gzip.compress(_serialize_record(**row), _COMPRESSION_LEVEL, mtime=0)
            for row in rows
        )
        for first_member in members:
            file_name = f"{uuid4().hex}.warc.gz"
            record_count = _write_archive_file(
                f"{output_dir}/{file_name}", chain([first_member], members)
            )
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    revisits = stage(_find_revisits(captures, min_revisit_bytes), "revisits")
    records = sparse_left_join(captures, revisits, ["page_id", "record_id"])
    map_batches(records, write_partition, "file string, records long").write.parquet(
        f"{output_dir}/manifest"
    )


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the output of ``write_archives`` as one row per record, with schema ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) always describe the full payload. For a
    revisit record, ``payload`` is null and ``refers_to`` is the page id of its response. Each
    response is verified against its digest, and a corrupt archive raises ``DamagedArchiveError``.
    A task buffers about 6 MB of payloads at a time, or a single payload if that is larger.
    """
    input_dir = Location(spark, input_dir).uri()

    def read_partition(batches: Batches) -> Batches:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            file_name = archive["file"]
            fs, path = resolve_file_system(f"{input_dir}/{file_name}")
            with fs.open_input_stream(path, compression=None) as stream:
                rows = (
                    _parse_record(record, payloads)
                    | {"file": file_name, "offset": offset, "length": length}
                    for offset, length, record in _iter_gzip_members(stream)
                )
                remaining = archive["records"]
                while chunk := _next_batch(rows):
                    remaining -= len(chunk)
                    yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)
            if remaining:
                raise DamagedArchiveError(f"{path} lacks {remaining} of its records")

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return map_batches(
        partitioned_by_file, read_partition, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )


def _record_id() -> Column:
    """Build a name-based UUID, so task retries and revisit records derive the same id for a page."""
    uuid_name = to_json(
        struct("page_id", "url", "date", xxhash64("payload").alias("payload"))
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(uuid_name), uuid_pattern, "<urn:uuid:$1-$2-3$3-a$4-$5>")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the captures with a duplicate payload, each with the ``response`` that stores it."""
    metadata_cols = ["page_id", "record_id", "url", "date"]
    eligible = captures.where(octet_length("payload") >= min_bytes)
    digests = stage(
        eligible.select(*metadata_cols, unhex(sha2("payload", 256)).alias("digest")),
        "payloads",
    )
    aggregations = {"response": F.max(struct(*metadata_cols)), "n": F.count("*")}
    return (
        with_group_totals(
            digests, ["digest"], aggregations, ["record_id"], col("n") > 1
        )
        .where(col("record_id") != col("response.record_id"))
        .select("page_id", "record_id", "response")
        .distinct()
    )


def _split_batch(batch: pa.RecordBatch) -> Batches:
    return (
        batch.slice(offset, _RECORDS_PER_BATCH)
        for offset in range(0, len(batch), _RECORDS_PER_BATCH)
    )


def _next_batch(rows: Iterator[dict]) -> list[dict]:
    """Consume records until the batch reaches its record count or payload size limit."""
    batch, payload_bytes = [], 0
    for row in rows:
        batch.append(row)
        payload_bytes += len(row["payload"] or b"")
        if len(batch) == _RECORDS_PER_BATCH or payload_bytes >= BATCH_BYTES:
            break
    return batch


def _serialize_record(
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    record_id: str,
    response: dict | None,
) -> bytes:
    http_header = f"{_HTTP_HEADERS}\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _DOUBLE_CRLF + (b"" if response else payload)
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response["record_id"],
            "WARC-Refers-To-Target-URI": _escape_url(response["url"]),
            "WARC-Refers-To-Date": response["date"],
            "Refers-To-Page-ID": response["page_id"],
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def _parse_record(record: bytes, keep_payload: bool) -> dict:
    warc_header, _, block = record.removesuffix(_DOUBLE_CRLF).partition(_DOUBLE_CRLF)
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    fields = _fields(warc_header)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if (
        len(block) != int(fields["content-length"])
        or is_response
        and _payload_digest(payload) != digest
    ):
        raise DamagedArchiveError(
            f"Record {fields['warc-record-id']} is not what its header says"
        )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "captured_at": fields["warc-date"],
        "page_id": page_id and int(page_id),
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(_fields(http_header)["content-length"])
        ),
        "payload": payload if is_response and keep_payload else None,
    }


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}


def _write_archive_file(uri: str, members: Iterable[bytes]) -> int:
    """Write gzip members until none remain or the archive is full. Return the number written."""
    fs, path = resolve_file_system(uri)
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as file:
        for count, member in enumerate(members, 1):
            file.write(member)
            if file.tell() >= MAX_ARCHIVE_BYTES:
                break
    return count


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise DamagedArchiveError(f"The record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _escape_url(url: str) -> str:
    return _CONTROL_OR_BLANK.sub(lambda match: quote(match[0]), url)


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()
