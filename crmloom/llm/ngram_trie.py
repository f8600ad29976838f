"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

For a trigram ``u v w``, the first level holds the contexts ``v``, the second their successors
``w``, and the third the words ``u`` that precede each bigram. Each level consists of two monotone
sequences: pointers to the start of each parent's children, and labels, which are the child ids
offset by the last label before the parent's range. A child is looked up by a successor search for
that base plus its id.

Probabilities are smoothed with hierarchical Dirichlet priors (MacKay and Peto, 1995):

    P(w | v)   = (c(v w)   + m(v) * P(w))       / (c(v)   + m(v))
    P(w | u v) = (c(u v w) + M    * P(w | v))   / (c(u v) + M)

The backoff weight ``M / (c(u v) + M)`` depends only on the bigram ``u v``. It is stored with that
bigram and applied when scoring ``v``, so scoring a word needs only the shard of its bigram ``v w``.
"""

from collections.abc import Callable

import numpy as np

from crmloom.llm import elias_fano
from crmloom.llm.elias_fano import EliasFano
from crmloom.llm.ngrams import find_group_starts
from crmloom.llm.words import run_starts

UnigramProbabilityFn = Callable[[np.ndarray], np.ndarray]

# End-of-text marker, also used twice as padding before the first word.
BOUNDARY_ID = 0
_TRIGRAM_PRIOR = 2000.0
_NUM_LEVELS = 3
_CODEBOOK_SIZE = 256


def pack_trigrams(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Pack trigrams into a key array with one column per trigram and one row per trie level."""
    return np.array([v, w, u], np.int64)


def build_trie(
    keys: np.ndarray,
    counts: np.ndarray,
    unigram_prob: UnigramProbabilityFn,
    num_tokens: int,
) -> np.ndarray:
    """Serialize sorted, distinct trigrams and their counts into the 64-bit words of a trie file.

    ``unigram_prob`` maps ids to unigram probabilities, estimated from ``num_tokens`` tokens.
    """
    sections, nodes, fanouts = [], keys, []
    for _ in range(_NUM_LEVELS):
        group_starts = find_group_starts(nodes[:-1])
        sections[:0] = _encode_level(nodes[-1], group_starts)
        fanouts.append(np.diff(group_starts, append=nodes.shape[1]))
        nodes = nodes[:-1].take(group_starts, axis=1)

    group_starts = np.cumsum(fanouts[0]) - fanouts[0]
    v, w = keys[:2].take(group_starts, axis=1)
    bigram_counts = np.add.reduceat(counts, group_starts)
    context_counts = unigram_prob(v) * num_tokens
    prior = _bigram_prior(context_counts)
    bigram = (bigram_counts + prior * unigram_prob(w)) / (context_counts + prior)
    backoff = np.where(
        w == BOUNDARY_ID, 1, _TRIGRAM_PRIOR / (bigram_counts + _TRIGRAM_PRIOR)
    )
    # The first word of a text has no context beyond the boundary marker.
    has_context = keys[0] != BOUNDARY_ID
    trigram = np.repeat(bigram, fanouts[0]) + has_context * counts / _TRIGRAM_PRIOR
    sections += [_quantise(np.log10(values)) for values in (bigram, backoff, trigram)]

    section_offsets = np.cumsum([len(sections) + 1, *map(len, sections)]).astype(
        np.uint64
    )
    return np.concatenate([section_offsets, *sections])


class Trie:
    """A model shard, queried in place from its serialized bytes."""

    def __init__(self, buffer: memoryview) -> None:
        data = np.frombuffer(buffer, np.uint64)
        sections = np.split(data, data[: data[0]].astype(np.int64))[1:-1]
        sequences = [EliasFano(section) for section in sections[: 2 * _NUM_LEVELS]]
        self._pointers = sequences[0::2]
        self._labels = sequences[1::2]
        self._bigram, self._backoff, self._trigram = sections[2 * _NUM_LEVELS :]

    def log_gains(
        self, keys: np.ndarray, unigram_prob: UnigramProbabilityFn, num_tokens: int
    ) -> np.ndarray:
        """Return, per trigram, the log10 ratio of its last word's probability to that word's unigram
        probability, including the backoff weight its last two words apply to the next word.
        """
        bigram_starts = find_group_starts(keys[:2])
        v, w = keys[:2].take(bigram_starts, axis=1)
        context_starts = run_starts(v)
        context_idx = self._child(
            0, np.zeros(len(context_starts), np.int64), v[context_starts]
        )
        bigram_idx = self._child(
            1, np.repeat(context_idx, np.diff(context_starts, append=len(v))), w
        )

        context_counts = unigram_prob(v) * num_tokens
        log_baseline = np.log10(unigram_prob(w))
        prior = _bigram_prior(context_counts)
        log_p = np.log10(prior / (context_counts + prior)) + log_baseline
        seen = np.flatnonzero(bigram_idx >= 0)
        log_p[seen] = _dequantise(self._bigram, bigram_idx[seen])
        log_baseline[seen] -= _dequantise(self._backoff, bigram_idx[seen])

        run_lengths = np.diff(bigram_starts, append=keys.shape[1])
        log_p = np.repeat(log_p, run_lengths)
        trigram_idx = self._child(2, np.repeat(bigram_idx, run_lengths), keys[2])
        seen = np.flatnonzero(trigram_idx >= 0)
        log_p[seen] = _dequantise(self._trigram, trigram_idx[seen])
        return log_p - np.repeat(log_baseline, run_lengths)

    def _child(self, level: int, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given id, or -1 if either is missing."""
        pointers = self._pointers[level]
        labels = self._labels[level]
        children = np.full(len(ids), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        if labels.count:
            group_starts = run_starts(parents[valid_idx])
            parent = parents[valid_idx[group_starts]]
            run_lengths = np.diff(group_starts, append=len(valid_idx))
            begin = pointers[parent]
            end = pointers[parent + 1]
            base = np.where(begin > 0, labels[np.maximum(begin - 1, 0)] + 1, 0)
            positions = labels.find(np.repeat(base, run_lengths) + ids[valid_idx])
            children[valid_idx] = np.where(
                positions < np.repeat(end, run_lengths), positions, -1
            )
        return children


def _bigram_prior(context_counts: np.ndarray) -> np.ndarray:
    """Return ``m(v)``, which grows sublinearly, like a context's number of distinct successors."""
    return 200 + 4 * context_counts**0.75


def _encode_level(ids: np.ndarray, group_starts: np.ndarray) -> list[np.ndarray]:
    pointers = np.append(group_starts, len(ids))
    spans = ids[pointers[1:] - 1] + 1
    labels = np.repeat(np.cumsum(spans) - spans, np.diff(pointers)) + ids
    return [elias_fano.encode(pointers), elias_fano.encode(labels)]


def _quantise(values: np.ndarray) -> np.ndarray:
    """Encode values as a codebook of 256 equal-width bin means, followed by one byte per value."""
    min_value = values.min(initial=0)
    max_value = values.max(initial=0)
    codes = (
        (values - min_value) / (max_value - min_value or 1) * (_CODEBOOK_SIZE - 1)
    ).astype(np.uint8)
    codebook = np.bincount(codes, values, _CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, None, _CODEBOOK_SIZE), 1
    )
    return np.concatenate(
        [codebook.view(np.uint64), np.pad(codes, (0, -len(codes) % 8)).view(np.uint64)]
    )


def _dequantise(section: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return section[:_CODEBOOK_SIZE].view(np.float64)[
        section[_CODEBOOK_SIZE:].view(np.uint8)[positions]
    ]
