"""SQL expressions for sliding-window SimHash and multi-index Hamming search.

A bit of a window's fingerprint is set if the majority of its word hashes have that bit set. The 64
counters are packed into the lanes of a few 64-bit integers (SWAR), so each word costs about a dozen
integer operations in generated code, and windows that start at the same word share partial sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, flatten, lit, transform, xxhash64

_BLOCKS, _BLOCK_BITS = 4, 16
_EVERY_NIBBLE = 0x1111111111111111
_EVERY_BYTE = 0x0101010101010101
# Bits are first counted in 4-bit lanes, over word groups too small to overflow into the sign bit.
_RUN_WORDS = 4


@dataclass(frozen=True)
class Windows:
    """Sliding windows of several ``sizes``, in words, starting every ``stride`` words."""

    sizes: Sequence[int]
    stride: int

    def size_for(self, length: Column) -> Column:
        """Return the largest window size that every ``length``-word passage contains, or null."""
        return array_max(
            F.filter(lit(list(self.sizes)), lambda n: n + self.stride - 1 <= length)
        )


# The JVM does not JIT-compile methods over 8,000 bytes, which limits each scan to six sizes.
LONG_WINDOWS = Windows((8, 12, 20, 28, 40, 48), stride=4)
SHORT_WINDOWS = Windows((1, 2, 3, 4, 6, 8), stride=1)


def word_hashes(words: Column | str) -> Column:
    """Hash each element of the ``words`` array."""
    return transform(words, lambda word: xxhash64(word))


def window_fingerprints(hashes: str, start: str, sizes: Sequence[int]) -> Column:
    """Return an array with one SimHash per window size, each starting at ``hashes[start]``."""
    return F.expr(
        f"array({', '.join(_fingerprint_sql(hashes, start, size) for size in sizes)})"
    )


def probe_keys(size_idx: int, fingerprint: str) -> list[str]:
    """Return one join key per 16-bit fingerprint block, tagged with the block and window size."""
    return [_key(size_idx, block, fingerprint) for block in range(_BLOCKS)]


def index_keys(size_idx: str, fingerprint: str, radius: int) -> Column:
    """Return index keys that match a probe key of any fingerprint within Hamming ``radius``.

    By the pigeonhole principle, one of the four blocks differs in at most ``radius // 4`` bits.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    block_keys = array(
        *(F.expr(_key(size_idx, block, fingerprint)) for block in range(_BLOCKS))
    )
    return flatten(
        transform(
            block_keys,
            lambda key: transform(lit(flip_masks), lambda mask: key.bitwiseXOR(mask)),
        )
    )


def _key(size_idx: int | str, block: int, fingerprint: str) -> str:
    bits = _shift_and_mask_sql(fingerprint, block * _BLOCK_BITS, (1 << _BLOCK_BITS) - 1)
    return f"shiftleft({size_idx} * {_BLOCKS} + {block}, {_BLOCK_BITS}) + {bits}"


def _fingerprint_sql(hashes: str, start: str, size: int) -> str:
    hash_exprs = [f"coalesce(get({hashes}, {start} + {i}), 0L)" for i in range(size)]
    groups = [hash_exprs[i : i + _RUN_WORDS] for i in range(0, size, _RUN_WORDS)]
    # Adding this bias to a byte lane carries into bit 6 exactly when the count is a majority.
    bias = (63 - size // 2) * _EVERY_BYTE
    lanes = []
    for bit in range(8):
        nibble_sums = (
            " + ".join(
                _shift_and_mask_sql(expr, bit % 4, _EVERY_NIBBLE) for expr in group
            )
            for group in groups
        )
        counts = " + ".join(
            _shift_and_mask_sql(expr, bit // 4 * 4, 15 * _EVERY_BYTE)
            for expr in nibble_sums
        )
        majority = _shift_and_mask_sql(f"{counts} + {bias}L", 6, _EVERY_BYTE)
        lanes.append(f"shiftleft({majority}, {bit})")
    return " | ".join(lanes)


def _shift_and_mask_sql(value: str, shift: int, mask: int) -> str:
    return f"(shiftright({value}, {shift}) & {mask}L)"
