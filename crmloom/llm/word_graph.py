"""Count the phrases (n-grams) of a corpus using a weighted de Bruijn graph.

An *edge* is a phrase of the maximum length, weighted by its count. It connects its prefix *node*
(all words but the last) to its suffix node (all words but the first). Each text segment is
terminated by an end marker, so its last node also has an outgoing edge. Only edges are counted in
the text: a node's count is the total weight of its outgoing edges, and the nodes are the edges of
the next lower-order graph, after a correction for segment ends.

Each task aggregates the edges of a text block and compacts unary paths, so that their edges share
words. Paths are sorted by the longest word in their nodes, a *minimizer* that adjacent nodes tend
to share (Chikhi et al., 2016). This co-locates all outgoing edges of a node, so infrequent edges,
the vast majority, can be pruned early. Minimizers that are skewed in a sample are salted across
many tasks, and Spark sums their partial counts. The sample only affects partitioning: the counts
are exact regardless of its contents.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from crmloom.llm.cluster import Batches, map_batches, stage
from crmloom.llm.ngrams import sum_counts_by_key, find_group_starts, sort_keys
from crmloom.llm.words import (
    BLOCK_BYTES,
    to_list_array,
    to_string_array,
    blocks,
    hash_strings,
    pieces,
    spread,
    split_text,
)
from crmloom.operators.joins import get_shuffle_partition_count
from crmloom.sources.scratch import frees_scratch

SAMPLED_SHARE = 0.01
_PIECE_BREAKS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_BREAK = np.isin(np.arange(256), list(_PIECE_BREAKS))
_IS_IN_WORD = ~np.isin(np.arange(256), list(_PIECE_BREAKS + _BLANKS))
# Word IDs within a block start at 1, leaving 0 for the end marker.
_END_MARK = 0
# A path is serialized as its words followed by one of these terminators, which are never words.
_GOES_ON, _CLOSES = ",", "."
_PATHS_PER_ROW = 8
_PATH_SCHEMA = "minimizer int, lang string, weight int, words string"


@frees_scratch
def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Returns a ``count`` per ``lang`` and
    ``phrase``. The count of the empty phrase is the total number of words.
    """

    def build_graphs(batches: Batches) -> Batches:
        return _build_compacted_graphs(batches, max_words)

    texts = texts.select("lang", "text")
    sample_df = map_batches(
        texts.sample(SAMPLED_SHARE, seed=0), build_graphs, _PATH_SCHEMA
    )
    skewed_minimizers = _find_skewed_minimizers(sample_df)

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in _rebalance_batches(batches):
            yield from _count_candidate_phrases(
                batch, max_words, min_count, skewed_minimizers
            )

    salt = when(col("minimizer").isin(skewed_minimizers), F.hash("words"))
    paths_df = map_batches(texts, build_graphs, _PATH_SCHEMA)
    sorted_df = paths_df.repartition("minimizer", salt).sortWithinPartitions(
        "minimizer"
    )
    partial_df = map_batches(
        sorted_df, compute_partial_counts, "lang string, phrase string, count long"
    )
    counts_df = (
        stage(partial_df, "flows")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
    )
    return stage(counts_df.filter(col("count") >= min_count), "phrase-counts")


def _find_skewed_minimizers(paths_df: DataFrame) -> list[int]:
    """Return the minimizers whose row count exceeds half the average shuffle partition size.

    There are always fewer than two of these per partition.
    """
    limit = 2 * get_shuffle_partition_count(paths_df)
    counts = dict(
        paths_df.rollup("minimizer").count().orderBy(desc("count")).take(limit + 1)
    )
    total = counts.pop(None, 0)
    return [minimizer for minimizer, count in counts.items() if count * limit > total]


def _build_compacted_graphs(batches: Batches, order: int) -> Batches:
    """Yield the compacted graph of each block.

    Only the last text in a block can be very long, so only that one is split into chunks.
    """
    pattern = _split_pattern(order)
    for block in blocks(batches):
        languages, (*texts, last_text) = block["lang"], block["text"].to_pylist()
        for chunk, overlaps_next in split_text(last_text, pattern):
            yield _build_unary_paths(languages, [*texts, chunk], order, overlaps_next)
            languages, texts = languages[-1:], []


def _split_pattern(order: int) -> re.Pattern:
    """Build the regex that splits a text after a segment or after an edge.

    When the split follows an edge, both chunks include that edge's suffix node.
    """
    delimiters = _PIECE_BREAKS.decode()
    whitespace = _BLANKS.decode()
    word = f"[^{delimiters}{whitespace}]++"
    return re.compile(
        f"[{delimiters}]|[{whitespace}]{word}((?:[{whitespace}]++{word}){{{order - 1}}})"
    )


def _build_unary_paths(
    languages: pa.StringArray, texts: Sequence[str], order: int, overlaps_next: bool
) -> pa.RecordBatch:
    """Build the graph of ``texts``, leaving the last segment unterminated if ``overlaps_next``.
    Each row holds the ``words`` of a few paths that share ``minimizer``, ``lang`` and ``weight``.
    """
    words, text_idx, segment_sizes = _tokenize_texts(texts)
    encoded_words = words.dictionary_encode()
    encoded_langs = languages.dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    lang_idx = encoded_langs.indices.to_numpy()[text_idx]
    is_complete = np.arange(len(segment_sizes)) < len(segment_sizes) - overlaps_next
    _, starts, edges = _build_edges(codes, segment_sizes, is_complete, order)
    keys, sort_idx = sort_keys(np.vstack([lang_idx[starts], edges]))
    group_starts = find_group_starts(keys)
    weights = np.zeros(len(starts), np.int32)
    weights[np.minimum.reduceat(sort_idx, group_starts)] = np.diff(
        group_starts, append=len(starts)
    )
    starts = starts[weights > 0]
    edges = edges[:, weights > 0]
    weights = weights[weights > 0]

    # The two edges of a unary node always co-occur, so their first occurrences are adjacent.
    minimizers = _compute_minimizers(_ranks(encoded_words.dictionary), edges[:-1])
    labels = np.array([minimizers, lang_idx[starts], weights])
    is_terminal = edges[-1] == _END_MARK
    num_skipped = starts - np.arange(len(starts))
    heads = find_group_starts(
        np.vstack([labels, num_skipped, np.cumsum(is_terminal) - is_terminal])
    )
    heads, tails = np.array([heads, np.roll(heads, -1) - 1])[
        :, np.lexsort(labels[:, heads])
    ]
    sizes = starts[tails] - starts[heads] + np.count_nonzero(edges[:, tails], axis=0)
    path_idx, offsets = spread(sizes)
    terminators = len(encoded_words.dictionary) + is_terminal[tails]
    tokens = np.insert(
        codes[starts[heads][path_idx] + offsets], np.cumsum(sizes), terminators
    )
    tokens = pa.concat_arrays(
        [encoded_words.dictionary, pa.array([_GOES_ON, _CLOSES])]
    ).take(tokens)
    return _paths_to_batch(
        labels[:, heads], tokens, sizes + 1, encoded_langs.dictionary
    )


def _paths_to_batch(
    labels: np.ndarray,
    words: pa.StringArray,
    sizes: np.ndarray,
    languages: pa.StringArray,
) -> pa.RecordBatch:
    _, offsets = spread(np.diff(find_group_starts(labels), append=len(sizes)))
    row_starts = np.flatnonzero(offsets % _PATHS_PER_ROW == 0)
    minimizer, lang_idx, weight = labels.take(row_starts, axis=1)
    bounds = np.append((np.cumsum(sizes) - sizes)[row_starts], len(words))
    columns = [
        minimizer,
        languages.take(lang_idx),
        weight,
        pc.binary_join(to_list_array(words, bounds), " "),
    ]
    return pa.record_batch(columns, ["minimizer", "lang", "weight", "words"])


def _tokenize_texts(
    texts: Sequence[str],
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the words of ``texts``, each word's text index, and each segment's word count."""
    lowercased = [text.encode().lower() + b"\n" for text in texts]
    content = np.frombuffer(b"".join(lowercased), np.uint8)
    is_in_word = _IS_IN_WORD[content]
    starts, ends = np.flatnonzero(np.diff(is_in_word, prepend=False)).reshape(-1, 2).T
    words = to_string_array(content[is_in_word], np.append(0, np.cumsum(ends - starts)))
    text_sizes, segment_sizes = (
        np.diff(np.searchsorted(starts, boundaries), prepend=0)
        for boundaries in (
            np.cumsum(list(map(len, lowercased))),
            np.flatnonzero(_IS_BREAK[content]),
        )
    )
    return (
        words,
        np.repeat(np.arange(len(texts)), text_sizes),
        segment_sizes[segment_sizes > 0],
    )


def _build_edges(
    codes: np.ndarray, sizes: np.ndarray, is_terminal: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand paths of ``sizes`` words into edges, each with a path index, a start and a column of
    word IDs. If a path ends a segment (``is_terminal``), its last edge is padded with end markers.
    """
    path_idx, offsets = spread(np.maximum(sizes - order + 1 + is_terminal, 1))
    starts = (np.cumsum(sizes) - sizes)[path_idx] + offsets
    remaining = sizes[path_idx] - offsets
    word_ids = np.pad(codes.astype(np.int64) + 1, (0, order))
    return (
        path_idx,
        starts,
        np.array([word_ids[starts + i] * (i < remaining) for i in range(order)]),
    )


def _ranks(dictionary: pa.StringArray) -> np.ndarray:
    """Return a rank per word ID: the word's length in the high bits and its hash in the low bits."""
    lengths = pc.binary_length(dictionary).to_numpy().astype(np.uint64)
    return np.insert(lengths << 32 | hash_strings(dictionary) >> 32, _END_MARK, 0)


def _compute_minimizers(ranks: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the hash of each node's longest word, which is likely to be its rarest."""
    return ranks[nodes].max(axis=0).astype(np.int32)


def _rebalance_batches(batches: Batches) -> Batches:
    """Split and merge path batches so that each holds about ``BLOCK_BYTES`` of text."""
    buffer = []
    for batch in batches:
        for chunk in pieces(
            batch, pc.binary_length(batch["words"]).to_numpy(), BLOCK_BYTES
        ):
            buffer.append(chunk)
            if sum(buffered["words"].nbytes for buffered in buffer) >= BLOCK_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _count_candidate_phrases(
    paths: pa.RecordBatch,
    order: int,
    min_count: int,
    skewed_minimizers: Sequence[int] = (),
) -> Batches:
    """Yield partial counts of potentially frequent phrases from a batch of sorted paths.

    Only the batch's first and last minimizers and the ``skewed_minimizers`` can have paths in other
    batches. The edge and node counts of all other minimizers are complete within this batch.
    """
    tokens = pc.split_pattern(paths["words"], " ")
    encoded_langs = paths["lang"].dictionary_encode()
    encoded_tokens = tokens.flatten().dictionary_encode()
    codes = encoded_tokens.indices.to_numpy()
    row_idx = tokens.value_parent_indices().to_numpy()
    is_continued, is_terminal = (
        codes == encoded_tokens.dictionary.index(token).as_py()
        for token in (_GOES_ON, _CLOSES)
    )
    path_ends = np.flatnonzero(is_continued | is_terminal)
    sizes = np.diff(path_ends, prepend=-1) - 1
    path_idx, _, edges = _build_edges(
        np.delete(codes, path_ends), sizes, is_terminal[path_ends], order
    )
    keys = np.vstack(
        [encoded_langs.indices.to_numpy()[row_idx[path_ends]][path_idx], edges]
    )
    weights = paths["weight"].to_numpy().astype(np.int64)[row_idx[path_ends]][path_idx]
    ranks = _ranks(encoded_tokens.dictionary)
    partial_minimizers = [*paths["minimizer"].to_numpy()[[0, -1]], *skewed_minimizers]
    for phrases, counts in _iter_phrase_counts_by_length(keys, weights):
        if len(phrases) >= order:
            may_be_partial = np.isin(
                _compute_minimizers(ranks, phrases[1:order]), partial_minimizers
            )
            is_candidate = (counts >= min_count) | may_be_partial
            phrases = phrases[:, is_candidate]
            counts = counts[is_candidate]
        words = encoded_tokens.dictionary.take(phrases[1:].T.ravel() - 1)
        phrase_strings = pc.binary_join(
            to_list_array(words, np.arange(len(counts) + 1) * len(phrases[1:])), " "
        )
        lang = encoded_langs.dictionary.take(phrases[0])
        yield pa.record_batch({"lang": lang, "phrase": phrase_strings, "count": counts})


def _iter_phrase_counts_by_length(
    edges: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrases and counts of each length, from the longest down to the empty phrase.

    Each array column holds a language index followed by word IDs.
    """
    while len(edges) > 1:
        edges, weights = sum_counts_by_key(edges, weights)
        is_phrase = edges[-1] != _END_MARK
        yield edges[:, is_phrase], weights[is_phrase]
        # At the next lower order, a segment gains an edge: its terminal edge minus the first word.
        is_terminal = ~is_phrase & (edges[-2] != _END_MARK) & (len(edges) > 3)
        corrections = np.delete(edges[:, is_terminal], 1, axis=0)
        edges = np.hstack([edges[:-1], corrections])
        weights = np.append(weights, weights[is_terminal])
    yield sum_counts_by_key(edges, weights)
