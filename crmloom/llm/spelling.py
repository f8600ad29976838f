"""Group spelling variants by mapping words to a much more frequent form at edit distance 1.

One edit changes a word's letter-count vector by a squared distance of at most two, and a Gram
matrix gives these distances for a whole block of words. Candidate pairs are then verified exactly.

A *block* holds words of two adjacent lengths that match outside a segment of character positions,
and emits only the pairs whose first mismatch is inside that segment. The segment of an oversized
block is bisected until the block is small enough, so each pair is found exactly once and the work
scales linearly with the vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.llm.cluster import Batches, map_batches, stage
from crmloom.llm.corpus import ascii_lower, column, select_texts
from crmloom.llm.words import run_starts, spread, append_columns
from crmloom.operators.chains import find_roots
from crmloom.operators.joins import with_group_totals
from crmloom.operators.reshape import stack
from crmloom.sources.scratch import frees_scratch

# Larger blocks are split. A block with a single-position segment has at most one word per letter.
BLOCK_WORDS = 1024
_TILE_WORDS = 192
_LETTERS_VERIFIED_AT_ONCE = 1 << 21
_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_letter_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of at least ``min_length`` Latin-1 letters.

    Only A to Z are lowercased. Null text yields no rows, and input rows are not deduplicated.
    """
    runs = regexp_extract_all("text", lit(f"{_LETTER}{{{min_length},}}"), 0)
    exploded = select_texts(docs, id_col, text_col).select(
        "doc_id", explode(runs).alias("run")
    )
    return exploded.select("doc_id", ascii_lower("run").alias("word"))


@frees_scratch
def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``n >= min_count``.

    ``n`` is the word's frequency, and ``n_near`` counts its neighbors: words that differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbor, with ties
    broken by code point order, provided its count ``form_n`` is at least ``dominance`` times ``n``;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has
    no form.

    Each input row is one occurrence. Null and empty words are ignored, and there is no maximum
    word length.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, or forms could lead in circles")
    words = occurrences.select(column(word_col).alias("word"))
    counts = (
        words.filter(F.length("word") >= max(min_length, 1)).groupBy("word").count()
    )
    vocabulary = stage(
        counts.toDF("word", "n").filter(col("n") >= min_count), "spellings"
    )

    top_neighbor = F.min(struct((-col("near_n")).alias("rarity"), "near", "near_n"))
    neighbors = find_near_words(vocabulary).groupBy("word")
    neighbors = neighbors.agg(count("*").alias("n_near"), top_neighbor.alias("best"))
    form = when(col("best.near_n") >= dominance * col("n"), col("best"))
    with_forms = vocabulary.join(neighbors, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    with_forms = stage(with_forms, "forms")
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
    return stage(with_roots, "spelling-variants")


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """Pair each ``word`` with every neighbor ``near`` at edit distance 1 and its count ``near_n``.

    ``vocabulary`` must contain distinct words with their counts in ``n``.
    """

    def find_pairs(batches: Batches) -> Batches:
        for tile in _iter_tiles(batches):
            left, right = _find_one_edit_pairs(tile)
            words = tile.take(np.append(left, right))
            neighbors = tile.take(np.append(right, left))
            yield append_columns(
                words.select(["word"]), near=neighbors["word"], near_n=neighbors["n"]
            )

    partitioned = _build_candidate_blocks(vocabulary).repartition("block")
    sorted_df = partitioned.sortWithinPartitions("length", "block")
    return map_batches(sorted_df, find_pairs, "word string, near string, near_n long")


def _build_candidate_blocks(vocabulary: DataFrame) -> DataFrame:
    """Return one row per word and ``block``, excluding singleton blocks.

    A block's ``length`` is that of its longer words, and its segment spans ``start`` to ``end``.
    """
    lengths = explode(array(F.length("word"), F.length("word") + 1))
    pending = vocabulary.select("word", "n", lengths.alias("length"))
    pending = pending.withColumns({"start": lit(0), "end": col("length")})
    completed = []
    needs_split = (col("members") > BLOCK_WORDS) & (col("end") - col("start") > 1)
    while not completed or not pending.isEmpty():
        aggs = {"members": count("*")}
        has_pairs = col("members") > 1
        with_sizes = with_group_totals(
            _bisect_segments(pending), ["block"], aggs, ["word"], has_pairs
        )
        with_sizes = stage(with_sizes, "word-blocks")
        completed.append(with_sizes.filter(~needs_split).drop("members"))
        pending = with_sizes.filter(needs_split)
    return stack(completed)


def _bisect_segments(words: DataFrame) -> DataFrame:
    start = col("start")
    end = col("end")
    middle = expr("int((start + end) div 2)")
    halves = F.stack(lit(2), start, middle, middle, end).alias("start", "end")
    prefix = F.left("word", start)
    suffix = F.right("word", col("length") - end)
    return (
        words.select("word", "n", "length", halves)
        .filter(start < end)
        .withColumn("block", xxhash64("length", start, end, prefix, suffix))
    )


def _iter_tiles(batches: Batches) -> Batches:
    """Rebatch sorted rows into tiles of complete blocks with the same ``length``.

    This lets small blocks share one matrix multiplication.
    """
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        block_starts = run_starts(rows["block"].to_numpy())
        splits = block_starts[run_starts(block_starts // _TILE_WORDS)]
        splits = np.union1d(splits, run_starts(rows["length"].to_numpy()))
        yield from map(rows.slice, splits, np.diff(splits))
        remainder = [rows.slice(splits[-1])]
    yield from remainder


def _find_one_edit_pairs(tile: pa.RecordBatch) -> np.ndarray:
    """Return a 2 x N array of ``tile`` row indices for word pairs at edit distance 1.

    A pair is included only if both words share a block and first differ within its segment.
    """
    words = tile["word"].to_pylist()
    length = tile["length"][0].as_py()
    block, start, end = (tile[name].to_numpy() for name in ("block", "start", "end"))
    word_lengths = np.array(list(map(len, words)))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    word_idx, char_idx = spread(word_lengths)
    left, right = np.nonzero(_squared_distances(word_idx, code_points) <= 2)
    is_long = word_lengths == length
    is_ordered = is_long[left] & ((left < right) | ~is_long[right])
    candidates = np.array([left, right])[:, is_ordered & (block[left] == block[right])]

    # A shorter word is compared left-aligned before the edit and right-aligned after it.
    left_aligned, right_aligned = np.full((2, len(words), length), -1, np.int32)
    left_aligned[word_idx, char_idx] = right_aligned[
        word_idx, char_idx + ~is_long[word_idx]
    ] = code_points
    match_masks = []
    for left, right in _chunk_pairs(
        candidates, max(_LETTERS_VERIFIED_AT_ONCE // length, 1)
    ):
        edit_pos = np.argmax(left_aligned[left] != left_aligned[right], axis=1)
        differs = (right_aligned[left] != right_aligned[right]) & (
            np.arange(length) > edit_pos[:, None]
        )
        match_masks.append(
            ~differs.any(axis=1) & (start[left] <= edit_pos) & (edit_pos < end[left])
        )
    return candidates[:, np.concatenate(match_masks)]


def _squared_distances(word_idx: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between letter-count vectors, which are exact in float64."""
    alphabet, letter_idx = np.unique(code_points, return_inverse=True)
    counts = np.zeros((word_idx[-1] + 1, len(alphabet)))
    np.add.at(counts.ravel(), word_idx * len(alphabet) + letter_idx, 1.0)
    gram = counts @ counts.T
    return np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram


def _chunk_pairs(pairs: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (pairs[:, i : i + size] for i in range(0, pairs.shape[1] + 1, size))


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form or is the form of another word."""
    endpoints = F.stack(lit(2), "word", "form", "form", lit(None)).alias(
        "node", "parent"
    )
    nodes = with_forms.filter(isnotnull("form")).select(endpoints).groupBy("node")
    roots = find_roots(stage(nodes.agg(F.max("parent").alias("parent")), "form-links"))
    return roots.select(col("node").alias("word"), "root")
