"""Multi-stage shuffle of large numbers of small integer records, packed into compressed blocks.

A *record* is one column of a 2-D array. If each task wrote one packed block per destination, those
blocks would shrink to single records as the corpus, and with it the number of destinations, grows.
Instead, a block of records is split into at most ``FAN_OUT`` packed blocks, each addressed to a
range of destinations. The next shuffle stage merges the packed blocks of a range into full-size
blocks and splits those into narrower ranges.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from crmloom.llm.cluster import Batches, map_batches
from crmloom.llm.words import run_starts

FAN_OUT = 512
RECORDS_PER_BLOCK = 300_000
PACKED_BLOCK_SCHEMA = "address int, records int, parcel binary"


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with a fixed number of ``fields`` to their destination partitions."""

    fields: int
    destinations: int
    # Hashes records; a record's destination is its hash modulo the number of destinations.
    hash_of: Callable[[np.ndarray], np.ndarray]
    # Sorts records by at least their first field, and may pre-aggregate those with the same key.
    tidy: Callable[[np.ndarray], np.ndarray]
    fan_out: int = FAN_OUT

    @property
    def ranges(self) -> list[int]:
        """The number of destinations per address at each shuffle stage. The last is always 1."""
        num_stages = max(math.ceil(math.log(self.destinations, self.fan_out)), 1)
        return [
            math.ceil(self.destinations ** (1 / num_stages)) ** leg
            for leg in reversed(range(num_stages))
        ]

    def send(self, records: np.ndarray, leg: int = 0) -> pa.RecordBatch:
        """Partition records by address and serialize them as ``PACKED_BLOCK_SCHEMA`` rows."""
        records = self.tidy(records)
        addresses = self.hash_of(records) % self.destinations // self.ranges[leg]
        # A block's addresses lie in a contiguous range, so their low bits distinguish them.
        order = np.argsort(addresses.astype(np.uint16), kind="stable")
        bounds = np.append(run_starts(addresses[order]), len(order))
        return pa.record_batch(
            {
                "address": np.int32(addresses[order[bounds[:-1]]]),
                "records": np.int32(np.diff(bounds)),
                "parcel": pa.array(
                    _serialize_records(records.take(order, axis=1), bounds), pa.binary()
                ),
            }
        )

    def receive(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(address, records)`` blocks from packed blocks that are sorted by address."""
        buffer, num_buffered, last_address = [], 0, None
        for batch in batches:
            for address, num_records, payload in zip(*batch.to_pydict().values()):
                if buffer and (
                    address != last_address or num_buffered >= RECORDS_PER_BLOCK
                ):
                    yield last_address, _deserialize_records(buffer, self.fields)
                    buffer, num_buffered = [], 0
                buffer.append((num_records, payload))
                num_buffered = num_buffered + num_records
                last_address = address
        if buffer:
            yield last_address, _deserialize_records(buffer, self.fields)

    def forward(self, batches: Batches, leg: int) -> Batches:
        """Merge incoming packed blocks and repack them for shuffle stage ``leg``."""
        return (self.send(records, leg) for _, records in self.receive(batches))

    def relay(self, packed_blocks: DataFrame) -> DataFrame:
        """Run the remaining shuffle stages until each packed block has a single destination."""
        for leg in range(1, len(self.ranges)):
            packed_blocks = map_batches(
                repartition_by_address(packed_blocks),
                partial(self.forward, leg=leg),
                PACKED_BLOCK_SCHEMA,
            )
        return packed_blocks


def repartition_by_address(packed_blocks: DataFrame) -> DataFrame:
    """Repartition and sort by address. Adaptive query execution splits skewed addresses."""
    return packed_blocks.hint("rebalance", "address").sortWithinPartitions("address")


def _serialize_records(records: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each range of records as a header of per-field minimums and byte widths, followed
    by the compressed residuals, split into byte planes. The first field is delta-encoded.
    """
    if not records.size:
        return []
    minimums = np.minimum.reduceat(records, bounds[:-1], axis=1)
    residuals = records - minimums.repeat(np.diff(bounds), axis=1)
    residuals[0, 1:] = np.maximum(np.diff(residuals[0]), 0)
    widths = np.array(
        [(int(max_value).bit_length() + 7) // 8 for max_value in residuals.max(axis=1)]
    )
    planes = _byte_planes(residuals)[np.arange(8) < widths[:, None]]
    headers = np.hstack([minimums.T, np.broadcast_to(widths, minimums.T.shape)])
    compress = zstandard.ZstdCompressor(1).compress
    return [
        header.tobytes() + compress(planes[:, begin:end].tobytes())
        for header, (begin, end) in zip(headers, pairwise(bounds.tolist()))
    ]


def _deserialize_records(
    packed_blocks: Sequence[tuple[int, bytes]], num_fields: int
) -> np.ndarray:
    header_bytes, packed_blocks = 16 * num_fields, [
        (size, payload) for size, payload in packed_blocks if size
    ]
    sizes = np.array([size for size, _ in packed_blocks], np.int64)
    headers = np.frombuffer(
        b"".join(payload[:header_bytes] for _, payload in packed_blocks), np.int64
    )
    minimums, widths = headers.reshape(-1, 2, num_fields).transpose(1, 0, 2)
    has_plane = np.arange(8) < widths[:, :, None]
    starts = np.cumsum(sizes) - sizes
    planes = np.zeros((num_fields, 8, sizes.sum()), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    for (size, payload), plane_mask, start in zip(
        packed_blocks, has_plane, starts.tolist()
    ):
        decompressed = np.frombuffer(decompress(payload[header_bytes:]), np.uint8)
        planes[plane_mask, start : start + size] = decompressed.reshape(-1, size)

    records = np.zeros((num_fields, sizes.sum()), np.int64)
    for field, byte in np.argwhere(has_plane.any(axis=0)):
        _byte_planes(records)[field, byte] = planes[field, byte]
    np.cumsum(records[0], out=records[0])
    records[0] -= records[0, starts].repeat(sizes)
    return records + minimums.T.repeat(sizes, axis=1)


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a view of the records' bytes, indexed by field, byte position and record."""
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
