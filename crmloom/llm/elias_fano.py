"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups.

The low bits of each value are stored verbatim. Its high bits plus its position give the index of a
bit to set in a second array. This takes about ``2 + log2(max_value / count)`` bits per value.
"""

import numpy as np


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as 64-bit words that ``EliasFano`` can read in place."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    values = values.astype(np.uint64)
    positions = np.arange(count, dtype=np.uint64)

    low = np.zeros(count * width // 64 + 2, np.uint64)
    bits = values & ((1 << width) - 1)
    bit_offsets = positions * width
    word_idx = (bit_offsets >> 6).view(np.int64)
    shift = bit_offsets & 63
    np.add.at(low, word_idx, bits << shift)
    np.add.at(low, word_idx + 1, bits >> (64 - shift))

    high = np.zeros((((max_value >> width) + count) // 64 + 1) * 64, bool)
    high[(values >> width) + positions] = True
    header = np.array([count, width, max_value], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """An encoded sequence that is queried directly from ``words`` without decompression."""

    def __init__(self, words: np.ndarray) -> None:
        self.count, self._width, self._largest = map(int, words[:3])
        self._low, self._high = np.split(
            words[3:], [self.count * self._width // 64 + 2]
        )
        popcounts = np.bitwise_count(self._high).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = np.arange(len(popcounts)) * 64 - self._ones_before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._ones_before, positions, side="right") - 1
        bit_idx = _select(self._high[word_idx], positions - self._ones_before[word_idx])
        return (word_idx * 64 + bit_idx - positions) << self._width | self._low_bits(
            positions
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target's first occurrence using successor search, or -1 if
        the target is not in the sequence."""
        bucket = np.minimum(targets, self._largest) >> self._width
        left = np.where(bucket > 0, self._bucket_end(np.maximum(bucket - 1, 0)), 0)
        end = self._bucket_end(bucket)
        target_bits = targets & ((1 << self._width) - 1)
        right = end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low_bits(mid) < target_bits[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        is_found = (
            (targets <= self._largest)
            & (left < end)
            & (self._low_bits(left) == target_bits)
        )
        return np.where(is_found, left, -1)

    def _bucket_end(self, buckets: np.ndarray) -> np.ndarray:
        """Return the number of values whose high bits are at most each of ``buckets``."""
        word_idx = np.searchsorted(self._zeros_before, buckets, side="right") - 1
        return (
            word_idx * 64
            + _select(~self._high[word_idx], buckets - self._zeros_before[word_idx])
            - buckets
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = self._low[word_idx] >> shift | self._low[word_idx + 1] << (64 - shift)
        return bits.view(np.int64) & ((1 << self._width) - 1)


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word."""
    remaining_ones = np.bitwise_count(words) - ranks.astype(np.uint8)
    position = np.zeros(len(words), np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        position += (
            np.bitwise_count(words >> (position + step)) >= remaining_ones
        ) * np.uint8(step)
    return position
