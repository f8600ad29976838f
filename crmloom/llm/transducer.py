"""Compile a BPE tokenizer into a deterministic finite-state transducer that counts tokens.

A state consists of the kind of pre-token being read and its pending bytes, whose tokens are not
final yet. A transition consumes one character and outputs the number of tokens it finalizes. Token
length is bounded, so the number of states is finite, but far too large to enumerate. Like a lazy
DFA in a regex engine, the transducer therefore compiles each transition on first use and caches it
in a bounded table.

Finalizing tokens early relies on one property of BPE: if a word is split at a token boundary, each
part tokenizes the same way it did within the word.
"""

import json
import math
import unicodedata
from functools import lru_cache
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer, normalizers

START = 0
# Placeholder for a special token. It is a lone surrogate, so it cannot occur in valid text.
_SPECIAL = "\ud800"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Kinds, stored as the first character of a state. Whitespace and digits end a pre-token, so no
# state has either of those kinds.
_LETTER, _OTHER, _APOSTROPHE, _DIGIT, _BLANK = "LOADB"
_CODE_BITS, _SLOT_BITS = 21, 22


def check_supported(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if ``Transducer`` cannot compile the given tokenizer definition."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    if not (
        model.get("end_of_word_suffix")
        and not model.get("continuing_subword_prefix")
        and pre_tokenizers[0].get("pattern") == {"Regex": _SPLIT_PATTERN}
        and normalizer_types == ["NFC", "Replace", "Lowercase"]
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with marked word ends can be compiled"
        )


class Transducer:
    """Lazily compiled transitions, cached in an open-addressing hash table shared across texts."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._word_end = config["model"]["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = (
            token.removesuffix(self._word_end) for token in config["model"]["vocab"]
        )
        self._beginnings = {
            token[:size] for token in tokens for size in range(1, len(token) + 1)
        }
        self._symbols = lru_cache(maxsize=None)(self._classify)
        self._tokens = lru_cache(maxsize=1 << 16)(self._merge)
        self._reset()

    def prepare(self, text: str) -> str:
        """Preprocess text for the transducer: replace special tokens with a placeholder, normalize
        to NFC, and append a space that returns the transducer to ``START``."""
        for special in self._specials:
            text = text.replace(special, _SPECIAL)
        if not unicodedata.is_normalized("NFC", text):
            text = _SPECIAL.join(
                map(normalizers.NFC().normalize_str, text.split(_SPECIAL))
            )
        return text + " "

    def trim(self, state_id: int) -> int:
        """If the cache exceeds its memory budget, evict all transitions and all states except
        ``START`` and ``state_id``. Return the id to use for that state afterwards."""
        state = self._states[state_id]
        if self._size > 1 << _SLOT_BITS - 1:
            self._reset()
            if state_id != START:
                self._numbers[state] = len(self._states)
                self._states.append(state)
        return self._numbers[state]

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point; return the next states and final token counts."""
        keys = states.astype(np.int64) << _CODE_BITS | code_points
        slots, misses = self._find(keys)
        if len(misses):
            self._compile(np.unique(keys[misses]))
            slots, _ = self._find(keys)
        return self._moves[slots].T

    def _reset(self) -> None:
        self._states, self._numbers = [""], {"": START}
        self._allocate(_SLOT_BITS)

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._moves = np.full(1 << bits, -1), np.zeros(
            (1 << bits, 2), np.int32
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (its insertion slot if absent) and the indices of missing keys."""
        slots = (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )
        mismatched = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing := probing[self._keys[slots[probing]] >= 0]):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots, mismatched[self._keys[slots[mismatched]] < 0]

    def _store(self, keys: np.ndarray, transitions: np.ndarray) -> None:
        if self._size + len(keys) > 0.75 * len(self._keys):
            occupied = self._keys >= 0
            keys = np.append(keys, self._keys[occupied])
            transitions = np.vstack([transitions, self._moves[occupied]])
            self._allocate(len(keys).bit_length() + 1)
        self._size += len(keys)
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = transitions[inserted]
            keys = keys[~inserted]
            transitions = transitions[~inserted]

    def _compile(self, keys: np.ndarray) -> None:
        transitions = []
        for key in keys.tolist():
            state, count = self._states[key >> _CODE_BITS], 0
            for kind, spelling in self._symbols(chr(key & (1 << _CODE_BITS) - 1)):
                state, num_finalized = self._read(state, kind, spelling)
                count += num_finalized
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
            transitions.append((self._numbers[state], count))
        self._store(keys, np.array(transitions, np.int32))

    def _classify(self, character: str) -> list[tuple[str, str]]:
        """Normalize a character and return the kind and bytes of each resulting character. Uses the
        tokenizer's own pre-tokenizer so that classification follows its Unicode version.
        """
        if character == _SPECIAL:
            return [(_SPECIAL, "")]
        pre_tokenize = self._splitter.pre_tokenize_str
        symbols = []
        for normalized in self._normalizer.normalize_str(character):
            matching_kinds = [
                kind
                for kind, probe in ((_LETTER, "a"), (_OTHER, "!"))
                if len(pre_tokenize(probe + normalized)) == 1
            ]
            pre_tokens = pre_tokenize(normalized)
            symbols.append(
                ((*matching_kinds, _DIGIT)[0], pre_tokens[0][0])
                if pre_tokens
                else (_BLANK, "")
            )
        return symbols

    def _read(self, state: str, kind: str, spelling: str) -> tuple[str, int]:
        state_kind = state[:1]
        pending = state[1:]
        count = 0
        if state_kind == _APOSTROPHE:
            candidate = pending + spelling
            if candidate in _CONTRACTIONS:
                return "", self._piece_size(candidate)
            if kind == _LETTER and any(
                contraction.startswith(candidate) for contraction in _CONTRACTIONS
            ):
                return _APOSTROPHE + candidate, 0
            state_kind = _OTHER
            if pending != "'":
                state_kind = _LETTER
                pending = pending[1:]
                count = self._piece_size("'")

        if kind != state_kind:
            count = count + self._piece_size(pending)
            pending = ""
            if kind not in (_LETTER, _OTHER):
                return "", count + (kind == _SPECIAL) + self._piece_size(spelling)
            if spelling == "'":
                return _APOSTROPHE + spelling, count
        finalized = self._settled(pending + spelling)
        return kind + (pending + spelling)[sum(map(len, finalized)) :], count + len(
            finalized
        )

    def _settled(self, pending: str) -> tuple[str, ...]:
        """Return the leading tokens that are final wherever the last byte's token starts."""
        starts = (i for i in range(len(pending)) if pending[i:] in self._beginnings)
        return commonprefix([self._tokens(pending[:i], "") for i in starts])

    def _piece_size(self, pre_token: str) -> int:
        return len(self._tokens(pre_token, self._word_end))

    def _merge(self, pre_token: str, suffix: str) -> tuple[str, ...]:
        """Apply BPE by repeatedly merging the adjacent pair with the lowest rank."""
        tokens = [*pre_token[:-1], pre_token[-1] + suffix] if pre_token else []
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(pair, math.inf) for pair in zip(tokens, tokens[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tuple(tokens)
