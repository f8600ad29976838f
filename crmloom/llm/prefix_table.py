"""Left-to-right byte-pair encoding (BPE), using a table of the last token of each prefix.

Two tokens are *compatible* if applying the merges to their concatenation yields exactly those two
tokens. A token sequence is the encoding of its text if and only if all adjacent pairs are
compatible (Berglund and van der Merwe, 2023). So, of the tokens that end a prefix, only one is
compatible with the last token of the shorter prefix before it. An Aho-Corasick automaton enumerates
these candidate tokens, longest first.

The automaton is vectorized to process many segments of UTF-8 text at once.
"""

from collections.abc import Iterator, Mapping
from functools import cache
from itertools import groupby, pairwise

import numpy as np

# Token ids start at 1. This id marks a byte of an out-of-vocabulary character.
NO_TOKEN = 0
_COMPATIBILITY_CACHE_BITS = 20
# Below this many segments, a scalar loop is faster than vectorized processing.
_MIN_VECTORIZED_BATCH = 32


class PrefixTable:
    """BPE tokenizer equivalent to repeatedly merging the highest-scoring pair, leftmost on ties.

    Every character of a token must itself be a token.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        token_ids = {token: token_id for token_id, token in enumerate(scores, 1)}
        self._lengths = np.array([1, *(len(token.encode()) for token in scores)])
        merges = {
            token_ids[token[:split]] << 32 | token_ids[token[split:]]: score
            for token, score in scores.items()
            for split in range(1, len(token))
            if token[:split] in token_ids and token[split:] in token_ids
        }
        self._merges, self._merge_scores = map(np.array, zip(*sorted(merges.items())))
        self._verdicts = np.full(1 << _COMPATIBILITY_CACHE_BITS, -1)

        # Each step in a token's merge trace holds its first and last parts and next merge score.
        steps = [(NO_TOKEN, NO_TOKEN, -np.inf)]
        first_steps = [0]
        reachable = {}
        for token, token_id in token_ids.items():
            first_steps.append(len(steps))
            steps += (
                (token_ids[head], token_ids[tail], score)
                for head, tail, score in _trace_merges(token, scores)
            )
            if steps[-1][0] == token_id:
                reachable[token.encode()] = token_id
        self._first_steps = np.array(first_steps)
        self._heads, self._tails, self._next_scores = map(np.array, zip(*steps))
        self._moves, self._longest, self._shorter = _build_automaton(
            reachable, len(self._lengths)
        )
        self._is_cut = np.ones(1 << 16, bool)
        self._is_cut[
            [a << 8 | b for token in scores for a, b in pairwise(token.encode())]
        ] = False

    def can_cut(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: adjacent byte pairs that occur in no token."""
        return self._is_cut[text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]]

    def tokens(
        self, text_bytes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the segments between ``bounds``; return token ids and their last-byte offsets.

        Tokens are recovered by backtracking from the end of each segment.
        """
        table = self._last_tokens(text_bytes, bounds)
        is_end = np.zeros(len(text_bytes), bool)
        starts, ends = bounds[:-1], bounds[1:] - 1
        while len(ends) >= _MIN_VECTORIZED_BATCH:
            is_end[ends] = True
            ends = ends - self._lengths[table[ends]]
            active = np.flatnonzero(ends >= starts)
            starts, ends = starts[active], ends[active]
        last_tokens, lengths, is_end_view = map(
            memoryview, (table, self._lengths, is_end)
        )
        for start, end in zip(starts.tolist(), ends.tolist()):
            while end >= start:
                is_end_view[end] = True
                end -= lengths[last_tokens[end]]
        ends = np.flatnonzero(is_end)
        return table[ends], ends

    def _last_tokens(self, text_bytes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token of the segment prefix that ends at that byte."""
        table = np.zeros(len(text_bytes), np.int64)
        starts = bounds[:-1]
        ends = bounds[1:]
        states = np.zeros(len(starts), np.int64)
        offset = 0
        while len(starts) >= _MIN_VECTORIZED_BATCH:
            positions = starts + offset
            states = self._moves[states << 8 | text_bytes[positions]]
            candidates = self._longest[states]
            while len(positions):
                table[positions], lengths = candidates, self._lengths[candidates]
                prev_tokens = table[positions - lengths] * (lengths <= offset)
                incompatible = np.flatnonzero(
                    ~self._are_compatible(prev_tokens, candidates)
                )
                positions = positions[incompatible]
                candidates = self._shorter[candidates[incompatible]]
            offset += 1
            active = np.flatnonzero(starts + offset < ends)
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        for start, end, state in zip(starts, ends, states):
            self._finish_alone(text_bytes[start:end], table[start:end], offset, state)
        return table

    def _finish_alone(
        self, segment: np.ndarray, table: np.ndarray, offset: int, state: int
    ) -> None:
        is_compatible = cache(
            lambda *pair: self._are_compatible(*np.array([pair]).T)[0]
        )
        arrays = self._moves, self._longest, self._shorter, self._lengths, table
        transitions, longest_match, suffix_links, lengths, last_tokens = map(
            memoryview, arrays
        )
        for pos, byte in enumerate(segment[offset:].tobytes(), offset):
            state = transitions[state << 8 | byte]
            token = longest_match[state]
            while lengths[token] <= pos and not is_compatible(
                last_tokens[pos - lengths[token]], token
            ):
                token = suffix_links[token]
            last_tokens[pos] = token

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility, memoizing results in a direct-mapped cache."""
        pairs = left << 32 | right
        slots = (left * 0x9E377 + right) & (len(self._verdicts) - 1)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        new_entries = pairs[misses] << 1 | self._stay_apart(left[misses], right[misses])
        entries[misses] = self._verdicts[slots[misses]] = new_entries
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both tokens' merges in order and check that no merge would cross the boundary."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_steps[left]
        right = self._first_steps[right]
        while len(pending):
            boundary_pairs = self._tails[left] << 32 | self._heads[right]
            merge_idx = self._merges.searchsorted(boundary_pairs, side="right") - 1
            cross_score = np.where(
                self._merges[merge_idx] == boundary_pairs,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            compatible[pending] = (cross_score <= left_score) | (
                cross_score < right_score
            )
            active = compatible[pending] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return compatible


def _trace_merges(
    token: str, scores: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Merge a token's characters until no merge applies. Before each merge and at the end, yield
    the first part, the last part and the score of the next merge."""
    parts, best_score = list(token), 0.0
    while best_score > -np.inf:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ] or [-np.inf]
        best_score = max(pair_scores)
        yield parts[0], parts[-1], best_score
        best_idx = pair_scores.index(best_score)
        parts[best_idx : best_idx + 2] = ["".join(parts[best_idx : best_idx + 2])]


def _build_automaton(
    token_ids: Mapping[bytes, int], vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Build the Aho-Corasick tables: transitions by state and byte, each state's longest matching
    token, and each token's longest proper suffix that is also a token."""
    prefixes = {token[:end] for token in token_ids for end in range(len(token) + 1)}
    states = {
        prefix: state for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
    }
    transitions = np.zeros((len(states), 256), np.int32)
    failure_links = np.zeros(len(states), np.int32)
    longest_match = np.full(len(states), NO_TOKEN)
    suffix_links = np.full(vocab_size, NO_TOKEN)
    for _, level in groupby(filter(None, states), len):
        edges = [
            (states[p[:-1]], p[-1], states[p], token_ids.get(p, NO_TOKEN))
            for p in level
        ]
        parent, byte, state, token_id = np.array(edges).T
        failure_links[state] = transitions[parent, byte]
        transitions[parent, byte] = state
        transitions[state] = transitions[failure_links[state]]
        suffix_links[token_id] = longest_match[failure_links[state]]
        longest_match[state] = np.where(
            token_id == NO_TOKEN, longest_match[failure_links[state]], token_id
        )
    return transitions.ravel(), longest_match, suffix_links
