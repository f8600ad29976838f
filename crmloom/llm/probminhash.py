"""Weighted word shingles, ProbMinHash signatures, and exact probability Jaccard similarity.

The probability Jaccard similarity of weight vectors ``x`` and ``y`` is the sum, over their shared
shingles ``i``, of ``1 / sum(max(x / x[i], y / y[i]))``. If no shingle repeats, it equals the
ordinary Jaccard similarity. It is also the collision probability of each signature register
(Ertl, 2020).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from crmloom.llm.words import (
    RangeHasher,
    TokenizedTexts,
    non_blanks,
    run_starts,
    splitmix64,
    spread,
    split_text,
    build_word_overlap_pattern,
)

# The text index and shingle hash are packed into one integer so a single sort orders by both.
_HASH_BITS = 50
_COLUMNS_PER_CHUNK = 4096
SHINGLES_AT_ONCE = 1 << 18


class Shingles(NamedTuple):
    """Distinct shingles of a batch of texts, sorted by text and hash and weighted by count."""

    text_no: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], size: int) -> "Shingles":
        """Build shingles of ``size`` words. A shorter or empty text yields a single shingle."""
        keys = np.concatenate(list(_iter_shingle_keys(texts, size)))
        keys.sort()
        key_starts = run_starts(keys)
        keys, weights = keys[key_starts], np.diff(key_starts, append=len(keys))
        text_idx = (keys >> _HASH_BITS).view(np.int64)
        keys &= (1 << _HASH_BITS) - 1
        return cls(
            text_idx,
            keys,
            weights,
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    def shares(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        return (
            self.weights / np.add.reduceat(self.weights, self.bounds[:-1])[self.text_no]
        )

    def of_text(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.weights[span]


def _iter_shingle_keys(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """Yield arrays of packed (text index, hash) keys. Very long texts are hashed in chunks."""
    overlap_pattern = build_word_overlap_pattern(size - 1)
    first_chunks = []
    for i, text in enumerate(texts):
        chunks = (chunk for chunk, _ in split_text(text, overlap_pattern))
        first_chunks.append(next(chunks))
        yield from (
            _compute_shingle_keys([chunk], size) | i << _HASH_BITS for chunk in chunks
        )
    yield _compute_shingle_keys(first_chunks, size)


def _compute_shingle_keys(texts: Sequence[str], size: int) -> np.ndarray:
    words = TokenizedTexts(texts, non_blanks())
    text_idx, offset = spread(np.maximum(words.counts - size + 1, 1))
    starts = words.bounds[text_idx] + offset
    ends = np.minimum(starts + size, words.bounds[text_idx + 1])
    hashes = RangeHasher(words.hashes).of(starts, ends) >> (64 - _HASH_BITS)
    return text_idx.astype(np.uint64) << _HASH_BITS | hashes


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return the hash of the shingle with the earliest arrival time for each text and register.

    Each shingle generates arrivals at random registers as a Poisson process, seeded by its hash
    and with its weight as the rate. Sampling stops once its arrival time exceeds the maximum over
    the text's registers, which for a long text happens after the first arrival.
    """
    size = (len(shingles.bounds) - 1) * num_registers
    min_times = np.full(size, np.inf)
    signatures = np.zeros(size, np.uint64)
    for i in range(0, len(shingles.hashes), SHINGLES_AT_ONCE):
        _update_registers(
            shingles,
            slice(i, i + SHINGLES_AT_ONCE),
            num_registers,
            min_times,
            signatures,
        )
    return signatures.reshape(-1, num_registers)


def _update_registers(
    shingles: Shingles,
    span: slice,
    num_registers: int,
    min_times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Update ``min_times`` and ``signatures`` in place where a shingle in ``span`` arrives first."""
    text_idx = shingles.text_no[span]
    hashes = shingles.hashes[span]
    weights = shingles.weights[span]
    elapsed, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(num_draws, num_draws + 1 + num_draws // 3)
        random = splitmix64(hashes + splitmix64(draw_indices)[:, None])
        wait_times = -np.log(((random >> 24) + 1) * 2.0**-40) / weights
        times = elapsed + np.cumsum(wait_times, axis=0)
        slots = text_idx * num_registers + (
            (random & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = times == min_times[slots]
        signatures[slots[is_min]] = np.broadcast_to(hashes, is_min.shape)[is_min]

        elapsed = times[-1]
        num_draws = num_draws + len(draw_indices)
        active = np.flatnonzero(
            elapsed < min_times.reshape(-1, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        weights = weights[active]
        elapsed = elapsed[active]


def compute_band_keys(
    shingles: Shingles, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return an LSH key for each text and band, hashed from the band's index and registers."""
    num_registers = num_bands * rows_per_band
    salted = splitmix64(
        compute_signatures(shingles, num_registers)
        + splitmix64(np.arange(num_registers))
    )
    return salted.reshape(-1, num_bands, rows_per_band).sum(axis=2).view(np.int64)


def similarity(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Return the exact probability Jaccard similarity of two texts."""
    (x_hashes, x), (y_hashes, y) = shingles.of_text(left_idx), shingles.of_text(
        right_idx
    )
    _, x_idx, y_idx = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    # When sorted by x / y, the maximum is the y term up to each shingle and the x term after it.
    order = np.argsort(x[x_idx] / y[y_idx])
    shared_x = x[x_idx][order]
    shared_y = y[y_idx][order]
    y_terms = y.sum() - shared_y.sum() + np.cumsum(shared_y)
    x_terms = x.sum() - np.cumsum(shared_x)
    return float(np.sum(1 / (x_terms / shared_x + y_terms / shared_y)))


def compute_similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Return pairwise upper bounds on text similarity, which are exact if no shingle repeats.

    The bound is ``1 / (1 / a + 1 / b - 1)``, where ``a`` and ``b`` are the fractions of each
    text's weight that fall on shared shingles.
    """
    num_texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    doc_freqs = np.diff(run_starts(shingles.hashes[order]), append=len(order))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    col_idx, _ = spread(doc_freqs[doc_freqs > 1])
    text_idx = shingles.text_no[order]
    fractions = shingles.shares()[order]

    overlap = np.zeros((num_texts, num_texts))
    for chunk in np.split(
        np.arange(len(col_idx)), run_starts(col_idx // _COLUMNS_PER_CHUNK)
    )[1:]:
        matrix = np.zeros((num_texts, col_idx[chunk[-1]] % _COLUMNS_PER_CHUNK + 1))
        matrix[text_idx[chunk], col_idx[chunk] % _COLUMNS_PER_CHUNK] = fractions[chunk]
        overlap += matrix @ np.sign(matrix).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / overlap + 1 / overlap.T - 1)
