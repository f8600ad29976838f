"""Vectorized tokenization and word hashing for operators that process Arrow batches."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crmloom.llm.cluster import Batches

# To bound memory usage, a task processes this much text at a time, or a single longer text.
BLOCK_BYTES = 1 << 21
# Operations with a high memory cost per character split longer texts into chunks of about this size.
PART_CHARS = 1 << 20
_ROW_BYTES = 1 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
# Modulo 2**64, long Thue-Morse patterns collide under every base, so longer ranges use xxHash.
_MAX_POLYNOMIAL_LENGTH = 64


def blocks(batches: Batches, limit: int = BLOCK_BYTES) -> Batches:
    """Split batches into blocks of about ``limit`` bytes of ``text``, counting 1 KiB minimum per row."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), _ROW_BYTES, dtype=np.int64
        )
        yield from pieces(batch, sizes, limit)


def iter_small_blocks(batches: Batches) -> Batches:
    """Yield smaller blocks, for work that keeps several arrays per word and gains nothing from batching."""
    return blocks(batches, BLOCK_BYTES // 8)


def pieces(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int, *group_keys: np.ndarray
) -> Batches:
    """Split a batch where cumulative row ``sizes`` cross a multiple of ``limit`` or a group key changes."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = reduce(np.union1d, map(run_starts, (chunk_ids, *group_keys)))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def split_text(text: str, pattern: re.Pattern) -> Iterator[tuple[str, bool]]:
    """Split a text into chunks of about ``PART_CHARS``, yielding ``(chunk, overlaps_next)`` pairs.

    A chunk ends with a match of ``pattern``, whose first group is repeated at the start of the next.
    """
    start = 0
    while match := pattern.search(text, start + PART_CHARS):
        overlap = match[1] or ""
        yield text[start : match.end()], bool(overlap)
        start = match.end() - len(overlap)
    yield text[start:], False


def build_word_overlap_pattern(overlap_words: int) -> re.Pattern:
    """Build a split pattern whose chunks share ``overlap_words`` words and each have at least one more."""
    return re.compile(rf"\s\S++((?:\s++\S++){{{overlap_words}}})(?=\s++\S)", re.ASCII)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive groups, return each element's group index and offset within it."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose rows are ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_string_array(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array whose rows are the UTF-8 bytes ``content[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(content))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.column_names, *columns]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps distinct integers to pseudorandom values."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


@cache
def non_blanks() -> np.ndarray:
    """Return the alphabet that splits words on ASCII whitespace and case-folds A-Z.

    An alphabet is a lookup table from code point to a pseudorandom value, or 0 for word separators.
    """
    case_folded = np.arange(sys.maxunicode + 1)
    case_folded[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet = splitmix64(case_folded)
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def letters_and_digits() -> np.ndarray:
    """Return the case-insensitive alphabet whose words consist of Unicode letters, marks and digits."""
    code_points = [
        c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LMN"
    ]
    alphabet = np.zeros(sys.maxunicode + 1, np.uint64)
    alphabet[code_points] = splitmix64(
        np.array([ord(chr(c).lower()[0]) for c in code_points])
    )
    return alphabet


class RangeHasher:
    """Computes a 64-bit hash of any short range in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._values, size = values, len(values)
        coarse, fine = _build_power_tables(_BASE, size)
        self._sums = np.outer(coarse, fine).ravel()[: size + 1]
        self._sums[0] = 0
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._coarse, self._fine = _build_power_tables(_INVERSE_BASE, size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of ``values[start:end]`` for each start and end."""
        inverse_powers = self._coarse[starts >> 8] * self._fine[starts & 255]
        hashes = splitmix64((self._sums[ends] - self._sums[starts]) * inverse_powers)
        long_idx = np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH)
        long_ranges = (
            self._values[start:end]
            for start, end in zip(starts[long_idx], ends[long_idx])
        )
        hashes[long_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_ranges), np.uint64
        )
        return hashes


class WordOffsets:
    """Word offsets into a concatenation of texts, each followed by a newline.

    ``starts``, ``ends`` and ``text_no`` have one entry per word. Text ``i`` covers the words from
    ``bounds[i]`` up to ``bounds[i + 1]`` and starts at character offset ``origins[i]``.
    """

    def __init__(
        self, texts: Sequence[str], starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self.starts, self.ends = starts, ends
        self.origins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)


class TokenizedTexts(WordOffsets):
    """Texts tokenized with a given alphabet, with one entry in ``hashes`` per word."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        values = alphabet[self.codes]
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        super().__init__(texts, boundaries[0::2], boundaries[1::2])
        self.characters = RangeHasher(values)
        self.hashes = self.characters.of(self.starts, self.ends)


def _build_power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Build tables such that ``coarse[n >> 8] * fine[n & 255]`` equals ``base ** n`` modulo 2**64."""
    fine = np.full(256, base, np.uint64)
    coarse = np.full(max_exponent // 256 + 1, pow(base, 256, 1 << 64), np.uint64)
    fine[0] = coarse[0] = 1
    return np.cumprod(coarse), np.cumprod(fine)
