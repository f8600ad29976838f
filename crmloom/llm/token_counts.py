"""Count tokens without materializing them by running text chunks through a transducer in lockstep.

Each chunk is summarized by a *state map*, which gives the exit state and the number of tokens
emitted for each possible entry state. A parallel scan composes these maps, so neither long texts
nor long words have to be processed sequentially.
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from crmloom.llm.cluster import Batches, map_batches
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts
from crmloom.llm.transducer import START, Transducer, check_supported
from crmloom.llm.words import BLOCK_BYTES, blocks, append_columns
from crmloom.sources.files import Location

CHUNK_CHARS = 64
# A typical block is scanned in one pass; one with a very long text is split into segments this long.
STRETCH_CHARS = BLOCK_BYTES * 3 // 2
_STATE_BITS = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library. Counts match that library
    with no added special tokens, truncation or padding; a special token that appears in the text
    counts as one token. Null, empty or blank text has zero tokens. Very long texts, even those
    without spaces, are scanned in segments of three million characters, so only the text itself is
    held in memory in full.
    """
    spark = docs.sparkSession
    tokenizer_json = Location(spark, tokenizer_file).read_text()
    check_supported(tokenizer_json)
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def count_partition(batches: Batches) -> Batches:
        transducer = _get_transducer(definition.value)
        for block in blocks(batches):
            counts = count_tokens_per_text(transducer, block["text"].to_pylist())
            yield append_columns(block.select([*DOC_KEY, "n_bytes"]), n_tokens=counts)

    texts = select_texts(docs, id_col, text_col).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return map_batches(
        texts, count_partition, f"{DOC_KEY_SCHEMA}, n_bytes long, n_tokens long"
    )


def count_tokens_per_text(transducer: Transducer, texts: list[str]) -> np.ndarray:
    """Return the number of tokens in each of ``texts``."""
    prepared = [transducer.prepare(text) for text in texts]
    content = "".join(prepared)
    text_offsets = np.cumsum([0, *map(len, prepared)])
    counts = np.zeros(len(texts), np.int64)
    state = START
    for start in range(0, len(content), STRETCH_CHARS):
        segment = content[start : start + STRETCH_CHARS]
        bounds = (text_offsets - start).clip(0, len(segment))
        emitted, state = _count_segment_tokens(
            transducer, segment, bounds, transducer.trim(state)
        )
        counts += emitted
    return counts


def _count_segment_tokens(
    transducer: Transducer, stretch: str, bounds: np.ndarray, state: int
) -> tuple[np.ndarray, int]:
    """Scan a segment from ``state`` and return the token counts between the text ``bounds`` and
    the final state."""
    code_points = np.frombuffer(stretch.encode("utf-32-le", "surrogatepass"), np.uint32)

    # A space resets any state to START, so move splits back to just after a space where possible.
    is_reset = np.append(True, code_points == ord(" "))
    grid = np.arange(0, len(code_points), CHUNK_CHARS)
    resets = np.flatnonzero(is_reset)
    prev_reset = resets[np.searchsorted(resets, grid, side="right") - 1]
    splits = np.union1d(
        np.where(grid - prev_reset < CHUNK_CHARS // 2, prev_reset, grid), bounds
    )

    entries, exits, counts = _build_state_maps(transducer, code_points, splits, state)
    terminals, suffix_sums = _scan_state_maps(np.searchsorted(entries, exits), counts)
    text_entries = np.searchsorted(
        entries, np.searchsorted(splits, bounds) << _STATE_BITS | START
    )
    return -np.diff(suffix_sums[text_entries]), entries[terminals[0]] % (
        1 << _STATE_BITS
    )


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> Transducer:
    """Return the worker process's cached transducer, which successive tasks reuse and extend."""
    return Transducer(definition)


def _build_state_maps(
    transducer: Transducer,
    code_points: np.ndarray,
    splits: np.ndarray,
    initial_state: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted (chunk, state) entries, their next-chunk entries, and their token counts.

    Every chunk but the first is run from ``START``, and then from every other exit state of the
    previous chunk. Runs from different states converge quickly, so each map has few entries.
    Terminal entries after the last chunk point to themselves.
    """
    num_chunks = len(splits) - 1
    pending = np.arange(num_chunks) << _STATE_BITS | START
    pending[0] = initial_state
    maps = np.empty((3, 0), np.int64)
    while len(pending):
        chunk, state = np.divmod(pending, 1 << _STATE_BITS)
        state, count = _run_chunks(
            transducer, code_points, splits[chunk], splits[chunk + 1], state
        )
        exits = chunk + 1 << _STATE_BITS | state
        maps = np.hstack([maps, [pending, exits, count]])
        pending = np.setdiff1d(exits[chunk + 1 < num_chunks], maps[0])
    terminals = np.unique(maps[1, maps[1] >> _STATE_BITS == num_chunks])
    maps = np.hstack([maps, [terminals, terminals, np.zeros_like(terminals)]])
    return tuple(maps[:, np.argsort(maps[0])])


def _run_chunks(
    transducer: Transducer,
    code_points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run all chunks through the transducer in lockstep and return final states and token counts."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths, states = starts[order], (ends - starts)[order], states[order]
    counts = np.zeros(len(order), np.int64)
    for offset, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        states[:num_active], emitted = transducer.step(
            states[:num_active], code_points[starts[:num_active] + offset]
        )
        counts[:num_active] += emitted
    inverse_order = np.argsort(order)
    return states[inverse_order], counts[inverse_order]


def _scan_state_maps(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's terminal entry and the total token count along the path, using pointer
    jumping. Each pass composes maps over twice as many chunks."""
    while not np.array_equal(next_successors := successors[successors], successors):
        successors, counts = next_successors, counts + counts[successors]
    return successors, counts
