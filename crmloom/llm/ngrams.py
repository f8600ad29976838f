"""Sorting and counting of n-grams. Each n-gram *key* is one column of a 2-D array of word ids."""

import numpy as np


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``keys`` in lexicographic order, along with the indices that sort them."""
    vocab_size = int(keys.max(initial=0)) + 1
    composite_key = keys[0]
    for ids in keys[1:]:
        # A single integer key sorts faster. Dense ranking preserves order if it would overflow.
        if (int(composite_key.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            composite_key = np.unique(composite_key, return_inverse=True)[1]
        composite_key = composite_key * vocab_size + ids
    order = np.argsort(composite_key)
    return keys.take(order, axis=1), order


def find_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``keys`` and the sum of ``counts`` for each."""
    keys, order = sort_keys(keys)
    group_starts = find_group_starts(keys)
    return keys.take(group_starts, axis=1), np.add.reduceat(counts[order], group_starts)
