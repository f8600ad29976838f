"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, which are normalised and hashed. Units are grouped by digest across the
corpus; the first occurrence by document and offset is kept, and the others are removed.

A passage pasted into the middle of a line changes that line's digest, so every sliding *window* of
the minimum duplicate length is also a unit. To avoid emitting one row per window, each window
selects an *anchor*, its n-gram with the smallest hash (winnowing; Schleimer et al., 2003), and
consecutive windows with the same anchor are hashed together as a *run*. Equal windows have equal
anchors, so they lie either in equal runs or in different runs with the same anchor. Only the latter
are compared window by window.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.llm.cluster import Batches, map_batches, stage
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts
from crmloom.llm.words import (
    RangeHasher,
    TokenizedTexts,
    non_blanks,
    run_starts,
    iter_small_blocks,
    spread,
    append_columns,
)
from crmloom.operators.joins import (
    null_safe_join,
    sparse_left_join,
    split_by_bloom_filter,
    with_group_totals,
)
from crmloom.sources.scratch import frees_scratch, release_materialized

_POSITION_COLUMNS = [*DOC_KEY, "word"]
_SPAN_COLUMNS = [*_POSITION_COLUMNS, "words", "start", "length"]
_UNIT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, digest long, word int, words int, start int, length int"
)


@dataclass(frozen=True)
class PassageConfig:
    """The unit of deduplication and the minimum length of a duplicate to remove.

    Adjacent duplicates count together towards ``min_words``. With ``inside_lines``, every duplicate
    passage of at least that length is removed in full, regardless of line boundaries. Without it,
    and with ``min_words=1``, this is plain line or paragraph deduplication.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 35
    inside_lines: bool = True


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    units: PassageConfig = PassageConfig(),
) -> DataFrame:
    """Remove passages that occur earlier in the same text or in a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, the remaining ``text``, ``removed_words``, ``removed_chars``
    and ``removed_spans``, whose ``start`` and ``end`` are character offsets into the original text.
    Units are compared word by word, with A to Z lowercased and the whitespace between words
    ignored.

    Null, empty and blank texts have no units. Null ids sort last. Duplicate rows count as one
    document and are not deduplicated against each other. Each text is hashed whole regardless of
    length, using about 40 bytes of memory per character.
    """
    texts = select_texts(docs, id_col, text_col)
    with_spans = sparse_left_join(texts, _find_repeated_spans(texts, units), DOC_KEY)
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return with_spans.select(
        *DOC_KEY,
        _remove_spans(col("text"), col("removed_spans")).alias("text"),
        coalesce_zero("removed_words").alias("removed_words"),
        removed_chars.cast("long").alias("removed_chars"),
        "removed_spans",
    )


@frees_scratch
def _find_repeated_spans(texts: DataFrame, units: PassageConfig) -> DataFrame:
    """Return ``removed_spans`` and ``removed_words`` for each document with spans to remove."""
    candidates = _find_candidate_repeats(_hash_units(texts, units), "anchor")
    flagged = stage(_with_is_repeat(candidates, "is_run", "digest"), "ranked-units")
    release_materialized(candidates)
    duplicates = flagged.filter("is_repeat").select(*_SPAN_COLUMNS)
    if units.inside_lines:
        runs = flagged.filter("is_run AND NOT is_repeat")
        colliding_runs = with_group_totals(
            runs, ["anchor"], {"n": count("*")}, _POSITION_COLUMNS, col("n") > 1
        )
        windows = _find_candidate_repeats(
            _hash_windows(texts, colliding_runs, units.min_words), "digest"
        )
        duplicates = duplicates.union(
            _with_is_repeat(windows, "digest")
            .filter("is_repeat")
            .select(*_SPAN_COLUMNS)
        )
    return stage(_merge_spans(duplicates, units.min_words), "spans")


@frees_scratch
def _find_candidate_repeats(hashed: DataFrame, key: str) -> DataFrame:
    """Return units with a duplicate ``key``, plus Bloom filter false positives. Only the keys are
    shuffled."""
    hashed = stage(hashed, "units")
    duplicate_keys = stage(
        hashed.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )
    return stage(split_by_bloom_filter(hashed, duplicate_keys, key)[0], "suspect-units")


def _with_is_repeat(hashed: DataFrame, *keys: str) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *_POSITION_COLUMNS)
    with_earliest = with_group_totals(
        hashed, keys, {"earliest": F.min(sort_key)}, _POSITION_COLUMNS
    )
    return with_earliest.withColumn("is_repeat", sort_key > col("earliest")).drop(
        "earliest"
    )


def _hash_windows(texts: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Expand ``runs`` into one hashed unit per window of ``window_size`` words."""

    def hash_batches(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            words = TokenizedTexts(block["text"].to_pylist(), non_blanks())
            starts, lengths = (
                field.to_numpy() for field in block["runs"].flatten().flatten()
            )
            starts = starts + words.bounds[:-1].repeat(
                block["runs"].value_lengths().to_numpy()
            )
            run_idx, offsets = spread(lengths - window_size + 1)
            window_starts = starts[run_idx] + offsets
            yield _build_unit_batch(
                block,
                words,
                RangeHasher(words.hashes),
                window_starts,
                window_starts + window_size,
            )

    runs_by_doc = runs.groupBy(*DOC_KEY).agg(
        collect_set(struct("word", "words")).alias("runs")
    )
    runs_by_doc = stage(runs_by_doc, "contested-runs")
    candidate_texts, _ = split_by_bloom_filter(texts, runs_by_doc, "doc_id")
    return map_batches(
        null_safe_join(candidate_texts, runs_by_doc, DOC_KEY),
        hash_batches,
        _UNIT_SCHEMA,
    )


def _hash_units(texts: DataFrame, units: PassageConfig) -> DataFrame:
    """Return one row per line or run, with its ``digest``, first ``word``, number of ``words``,
    ``start``, ``length`` and ``anchor`` hash. A line is its own anchor."""

    def hash_batches(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            words = TokenizedTexts(block["text"].to_pylist(), non_blanks())
            hasher = RangeHasher(words.hashes)
            line_starts = _find_line_starts(words, units.kind)
            lines = _build_unit_batch(
                block, words, hasher, line_starts[:-1], line_starts[1:]
            )
            yield append_columns(
                lines, anchor=lines["digest"], is_run=np.zeros(len(lines), bool)
            )
            if units.inside_lines and words.counts.max() >= units.min_words:
                starts, ends, anchors = _find_anchor_runs(
                    words, hasher, units.min_words
                )
                runs = _build_unit_batch(block, words, hasher, starts, ends)
                yield append_columns(
                    runs, anchor=anchors, is_run=np.ones(len(runs), bool)
                )

    return map_batches(
        texts, hash_batches, f"{_UNIT_SCHEMA}, anchor long, is_run boolean"
    )


def _build_unit_batch(
    block: pa.RecordBatch,
    words: TokenizedTexts,
    hasher: RangeHasher,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> pa.RecordBatch:
    text_idx = words.text_no[start_idx]
    return append_columns(
        block.select(DOC_KEY).take(text_idx),
        digest=hasher.of(start_idx, end_idx).view(np.int64),
        word=np.int32(start_idx - words.bounds[text_idx]),
        words=np.int32(end_idx - start_idx),
        start=np.int32(words.starts[start_idx] - words.origins[text_idx]),
        length=np.int32(words.ends[end_idx - 1] - words.starts[start_idx]),
    )


def _find_line_starts(words: TokenizedTexts, kind: str) -> np.ndarray:
    """Return the first word index of each line or paragraph, followed by the end of the last."""
    line_idx = np.searchsorted(np.flatnonzero(words.codes == ord("\n")), words.starts)
    min_newlines = {"line": 1, "paragraph": 2}[kind]
    return np.union1d(
        np.flatnonzero(np.diff(line_idx) >= min_newlines) + 1, words.bounds
    )


def _find_anchor_runs(
    words: TokenizedTexts, hasher: RangeHasher, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start index, end index and anchor hash of each run of same-anchor windows."""
    ngrams_per_window = window_size // 2 + 1
    starts = np.arange(len(words.hashes) - window_size + ngrams_per_window)
    hashes = hasher.of(starts, starts + window_size - ngrams_per_window + 1).view(
        np.int64
    )
    indexed_hashes = hashes >> 32 << 32 | starts
    window_mins = indexed_hashes[: len(indexed_hashes) - ngrams_per_window + 1].copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(
            window_mins,
            indexed_hashes[shift : shift + len(window_mins)],
            out=window_mins,
        )
    windows = np.flatnonzero(
        words.text_no[: len(window_mins)] == words.text_no[window_size - 1 :]
    )
    anchors = window_mins[windows] & 0xFFFFFFFF
    group_starts = run_starts(anchors)
    return (
        windows[group_starts],
        windows[np.roll(group_starts, -1) - 1] + window_size,
        hashes[anchors[group_starts]],
    )


def _assign_span_ids(duplicates: DataFrame) -> DataFrame:
    """Assign the same ``span_no`` to overlapping and adjacent units within each document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("word", "words")
    end_word = col("word") + col("words")
    prev_max_end = F.max(end_word).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.withColumn("opens", col("word") > prev_max_end)
    return flagged.withColumn("span_no", count_if("opens").over(doc_window))


def _merge_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping and adjacent units; drop spans under ``min_words``."""
    end_word = col("word") + col("words")
    span = struct(
        F.min("start").alias("start"), F.max(col("start") + col("length")).alias("end")
    )
    return (
        _assign_span_ids(duplicates)
        .groupBy(*DOC_KEY, "span_no")
        .agg(span.alias("span"), (F.max(end_word) - F.min("word")).alias("span_words"))
        .filter(col("span_words") >= min_words)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list("span")).alias("removed_spans"),
            F.sum("span_words").alias("removed_words"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans``, which must be sorted and disjoint, from ``text``."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))
    segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(size(spans) == 0, text).otherwise(array_join(segments, ""))
