"""Toxic span tagging with a conditional random field (CRF), and document toxicity scoring.

The tagger is trained on texts with annotated spans. If only document-level labels are available,
use ``mark_toxic_words`` to derive the spans first.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.llm.cluster import Batches, map_batches, prepare_workers, stage
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, column, select_texts
from crmloom.llm.crf import FEATURES, Crf, minimise, sigmoid, softplus
from crmloom.llm.words import (
    WordOffsets,
    TokenizedTexts,
    to_list_array,
    letters_and_digits,
    run_starts,
    splitmix64,
    iter_small_blocks,
    spread,
    split_text,
    append_columns,
)
from crmloom.sources.scratch import frees_scratch

SPANS_TYPE = "array<struct<start: int, end: int>>"
# Very long texts are split after whitespace or punctuation, into chunks that do not overlap.
_SPLIT_PATTERN = re.compile(r"[\s!-/:-@、。]()")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Training texts are split into chains of this many words; scoring treats each text as one chain.
_CHAIN_WORDS = 16
_TAGGER_PENALTY = 0.02
# With these coefficients, a single high-confidence toxic word classifies a text as toxic.
_CALIBRATION_PRIOR = np.array([-4.0, 8.0, 0.0])
_CALIBRATION_PENALTY = 0.1
# Minimum fraction of the documents containing a cue that must be toxic.
_MIN_CUE_PRECISION = 0.7
# P-value thresholds for a cue occurring only in toxic documents by chance.
_SUSPICIOUS, _CERTAIN = 4e-3, 1e-6


def mark_toxic_words(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 30_000,
) -> DataFrame:
    """Derive examples (``text``, ``spans``) from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``max_documents`` labelled documents by a hash of their id. In the toxic ones,
    marks the words that match a *cue*: a word or stem strongly associated with toxic documents.
    All cues found in the sample are used.

    Null labels and ids are ignored. An id with conflicting labels is treated as toxic.
    """
    label_sample = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    label_sample = label_sample.agg((F.max("toxic") == 1).alias("toxic"))
    label_sample = label_sample.orderBy(xxhash64("doc_id")).limit(max_documents)
    labelled = select_texts(docs, id_col, text_col).join(
        broadcast(label_sample), "doc_id"
    )
    labelled = stage(labelled.select("text_hash", "text", "toxic"), "labelled")
    cues = _select_toxic_cues(labelled)

    def mark_spans(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            words = _tokenize_block(block)
            in_toxic_text = np.asarray(block["toxic"])[words.text_no]
            is_marked = in_toxic_text & np.isin(_hash_word_forms(words), cues).any(
                axis=0
            )
            yield append_columns(
                block.select(["text"]),
                spans=_build_spans(words, *_find_tagged_runs(words, is_marked)),
            )

    return map_batches(labelled, mark_spans, f"text string, spans {SPANS_TYPE}")


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic coefficients (``scale``) that map its marginals to a score."""

    tagger: Crf
    scale: np.ndarray


@frees_scratch
def fit_toxicity(
    examples: DataFrame, max_chains: int = 24_000, max_documents: int = 30_000
) -> ToxicityModel:
    """Train a model on a ``text`` column and its toxic ``spans``, given as character offsets.

    Texts are split into short word chains, and the tagger is fitted on at most ``max_chains`` of
    them: one third with a span, one third without, and one third hard examples (those with the
    largest error after an initial fit on the first two). The calibration is fitted on at most
    ``max_documents`` full texts.

    Null and out-of-bounds spans are ignored. With no examples, the model flags nothing as toxic.
    """
    valid_spans = F.filter(
        "spans", lambda span: (span.start >= 0) & (span.end <= F.length("text"))
    )
    examples = examples.select(
        coalesce("text", lit("")).alias("text"),
        coalesce(valid_spans, array()).cast(SPANS_TYPE).alias("spans"),
    )
    examples = stage(examples, "examples")
    tagger = _fit_tagger(
        stage(_build_chains(examples).distinct(), "chains"), max_chains
    )
    return ToxicityModel(tagger, _fit_calibration(examples, tagger, max_documents))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, a ``score`` from 0 to 1 and toxic ``spans`` for each row.

    A span is a run of words that each have a toxic probability above 0.5, as character offsets. The
    score combines the marginals of all words with the text length. Null texts and texts without
    words score 0. Each text is tagged as one chain regardless of length. Features are extracted in
    chunks of a million characters, so only the text and a few numbers per word stay in memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            scores, spans = _score_block(block, broadcast_model.value)
            yield append_columns(block.select(DOC_KEY), score=scores, spans=spans)

    schema = f"{DOC_KEY_SCHEMA}, score double, spans {SPANS_TYPE}"
    return map_batches(select_texts(docs, id_col, text_col), score_batches, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Filter ``docs`` to rows scoring below ``threshold``, keeping all columns. No shuffle."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        blocks = iter_small_blocks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        _score_block(block, broadcast_model.value)[0]
                        for block in blocks
                    ),
                ]
            )
        )

    return docs.filter(toxicity(coalesce(column(text_col), lit(""))) < threshold)


def _fit_tagger(chains: DataFrame, max_chains: int) -> Crf:
    stratum_size = max_chains // 3
    sample_key = xxhash64("text")
    has_span = array_contains("tags", True)
    sample = pa.concat_tables(
        chains.filter(stratum).orderBy(sample_key).limit(stratum_size).toArrow()
        for stratum in (has_span, ~has_span)
    )
    if not len(sample):
        return Crf(np.full(FEATURES, -10, np.float32), 0.0)
    initial_tagger = chains.sparkSession.sparkContext.broadcast(
        Crf.fit(*_to_crf_inputs(sample), _TAGGER_PENALTY)
    )

    def compute_errors(batches: Batches) -> Batches:
        for batch in batches:
            features, has_previous, tags = _to_crf_inputs(batch)
            errors = np.abs(
                initial_tagger.value.marginals(features, has_previous) - tags
            )
            yield append_columns(
                batch, error=np.maximum.reduceat(errors, np.flatnonzero(~has_previous))
            )

    chain_errors = map_batches(
        chains, compute_errors, f"{chains.schema.toDDL()}, error double"
    )
    hard_examples = (
        chain_errors.orderBy(desc("error"), sample_key)
        .limit(stratum_size)
        .drop("error")
        .toArrow()
    )
    return Crf.fit(
        *_to_crf_inputs(pa.concat_tables([sample, hard_examples])), _TAGGER_PENALTY
    )


def _fit_calibration(
    examples: DataFrame, tagger: Crf, max_documents: int
) -> np.ndarray:
    """Fit a logistic regression that predicts whether a text has a span, with L2 regularization
    towards ``_CALIBRATION_PRIOR``."""
    broadcast_tagger = examples.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            features = _calibration_features(*_tag_block(block, broadcast_tagger.value))
            yield append_columns(
                block.drop_columns("text"), evidence=pa.array(list(features))
            )

    texts = examples.select(
        "text", xxhash64("text").alias("draw"), (size("spans") > 0).alias("toxic")
    )
    features_df = map_batches(
        texts, extract_features, "draw long, toxic boolean, evidence array<double>"
    )
    sample = features_df.orderBy("draw", "toxic").limit(max_documents).toArrow()
    features = np.asarray(pc.list_flatten(sample["evidence"])).reshape(
        -1, len(_CALIBRATION_PRIOR)
    )
    is_toxic = np.asarray(sample["toxic"], bool)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - _CALIBRATION_PRIOR
        log_loss = softplus(logits).sum() - logits[is_toxic].sum()
        gradient = (sigmoid(logits) - is_toxic) @ features
        return (
            log_loss + _CALIBRATION_PENALTY / 2 * delta @ delta,
            gradient + _CALIBRATION_PENALTY * delta,
        )

    return minimise(loss, _CALIBRATION_PRIOR)


def _score_block(
    block: pa.RecordBatch, model: ToxicityModel
) -> tuple[np.ndarray, pa.ListArray]:
    words, marginals = _tag_block(block, model.tagger)
    scores = sigmoid(_calibration_features(words, marginals) @ model.scale) * (
        words.counts > 0
    )
    return scores, _build_spans(words, *_find_tagged_runs(words, marginals > 0.5))


def _tag_block(block: pa.RecordBatch, tagger: Crf) -> tuple[WordOffsets, np.ndarray]:
    """Return a block's word offsets and marginals. Words are scored by chunk and tagged jointly."""
    texts = block["text"].to_pylist()
    scored_chunks = []
    offset = 0
    for chunk, _ in split_text("\n".join(texts), _SPLIT_PATTERN):
        words = TokenizedTexts([chunk], letters_and_digits())
        scored_chunks.append(
            (
                words.starts + offset,
                words.ends + offset,
                tagger.scores(_word_features(words)),
            )
        )
        offset += len(chunk)
    starts, ends, scores = map(np.concatenate, zip(*scored_chunks))
    scored_chunks.clear()
    word_offsets = WordOffsets(texts, starts, ends)
    return word_offsets, tagger.marginals_from(scores, _has_previous_word(word_offsets))


def _calibration_features(words: WordOffsets, marginals: np.ndarray) -> np.ndarray:
    """Return one row per text: an intercept, and ``log1p`` of the toxic and total word counts.
    Marginals are squared so that many low probabilities in a long text do not accumulate.
    """
    toxic_counts = np.bincount(words.text_no, marginals**2, len(words.counts))
    return np.column_stack(
        [np.ones(len(words.counts)), np.log1p(toxic_counts), np.log1p(words.counts)]
    )


def _tokenize_block(block: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(block["text"].to_pylist(), letters_and_digits())


def _hash_word_forms(words: TokenizedTexts) -> np.ndarray:
    """Return one column per word with the hashes of the word and its stems, which are shared across
    inflections. The hash is 0 where the word is no longer than the stem length."""
    forms = np.zeros((1 + len(_STEM_LENGTHS), len(words.hashes)), np.uint64)
    forms[0] = words.hashes
    for row, length in enumerate(_STEM_LENGTHS, 1):
        long_word_idx = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[long_word_idx]
        forms[row, long_word_idx] = ~words.characters.of(starts, starts + length)
    return forms.view(np.int64)


def _word_features(words: TokenizedTexts) -> np.ndarray:
    """Return one column per word: a bias feature and one hashed feature per word form."""
    forms = np.pad(_hash_word_forms(words).astype(np.int32), ((1, 0), (0, 0)))
    return (forms ^ np.arange(len(forms), dtype=np.int32)[:, None]) & (FEATURES - 1)


def _find_tagged_runs(
    words: WordOffsets, is_tagged: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each run of tagged words within a text."""
    tagged_idx = np.flatnonzero(is_tagged)
    starts = run_starts(
        tagged_idx - np.arange(len(tagged_idx)) + words.text_no[tagged_idx]
    )
    return tagged_idx[starts], tagged_idx[np.roll(starts, -1) - 1]


def _build_spans(
    words: WordOffsets, first_word: np.ndarray, last_word: np.ndarray
) -> pa.ListArray:
    text_starts = words.origins[words.text_no[first_word]]
    offsets = [
        np.int32(words.starts[first_word] - text_starts),
        np.int32(words.ends[last_word] - text_starts),
    ]
    spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    return to_list_array(spans, np.searchsorted(first_word, words.bounds))


@frees_scratch
def _select_toxic_cues(labelled: DataFrame) -> np.ndarray:
    """Select the word forms whose association with toxic documents is highly significant, or that
    are the best-supported candidate in more than one toxic document.

    A form's support is its number of distinct neighbouring words in toxic documents, so duplicate
    documents do not inflate it.
    """
    toxic_rate = labelled.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    contexts = stage(_extract_form_contexts(labelled.filter("toxic")), "toxic-forms")
    support = col("support")
    p_value = F.pow(toxic_rate, "support")
    neighbour_count = least(size(collect_set("before")), size(collect_set("after")))
    candidates = (
        contexts.groupBy("form")
        .agg(neighbour_count.alias("support"))
        .filter(p_value <= _SUSPICIOUS)
        .join(_count_document_frequencies(labelled.filter("NOT toxic")), "form", "left")
        .filter(support >= _MIN_CUE_PRECISION * (support + coalesce_zero("documents")))
    )
    candidates = stage(candidates.select("support", "form"), "suspect-forms")
    top_cue_per_doc = (
        contexts.join(candidates, "form")
        .groupBy("text_hash")
        .agg(F.max(struct(support, "form")).alias("cue"))
    )
    recurring_cues = (
        top_cue_per_doc.groupBy("cue").count().filter("count > 1").select("cue.*")
    )
    cues = candidates.filter(p_value <= _CERTAIN).union(recurring_cues)
    return cues.select("form").toArrow()["form"].to_numpy()


def _find_first_occurrences(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct forms in each text and the word index where each first occurs."""
    forms = _hash_word_forms(words)
    form_idx, word_idx = np.nonzero(forms)
    _, first_idx = np.unique(
        forms[form_idx, word_idx] + splitmix64(words.text_no[word_idx]).view(np.int64),
        return_index=True,
    )
    return forms[form_idx[first_idx], word_idx[first_idx]], word_idx[first_idx]


def _extract_form_contexts(texts: DataFrame) -> DataFrame:
    def extract_contexts(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            words = _tokenize_block(block)
            forms, word_idx = _find_first_occurrences(words)
            padded = np.insert(words.hashes.view(np.int64), words.bounds, 0)
            before, after = (
                padded[word_idx + words.text_no[word_idx] + shift] for shift in (0, 2)
            )
            text_hashes = block.select(["text_hash"]).take(words.text_no[word_idx])
            yield append_columns(text_hashes, form=forms, before=before, after=after)

    return map_batches(
        texts, extract_contexts, "text_hash long, form long, before long, after long"
    )


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    def count_forms(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            form_counts = np.unique(
                _find_first_occurrences(_tokenize_block(block))[0], return_counts=True
            )
            yield pa.record_batch(list(form_counts), ["form", "documents"])

    partial_counts = map_batches(texts, count_forms, "form long, documents long")
    return partial_counts.groupBy("form").agg(F.sum("documents").alias("documents"))


def _build_chains(examples: DataFrame) -> DataFrame:
    """Split examples into one row per chain, with its ``text`` and per-word ``tags``."""

    def split_into_chains(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            words, joined_text = _tokenize_block(block), "\n".join(
                block["text"].to_pylist()
            )
            starts, ends = (
                field.to_numpy() for field in block["spans"].flatten().flatten()
            )
            text_starts = np.repeat(words.origins[:-1], block["spans"].value_lengths())
            first_word = np.searchsorted(words.ends, starts + text_starts, side="right")
            span_idx, pos_in_span = spread(
                np.maximum(
                    np.searchsorted(words.starts, ends + text_starts) - first_word, 0
                )
            )
            tags = np.zeros(len(words.hashes), bool)
            tags[first_word[span_idx] + pos_in_span] = True

            bounds = np.append(
                np.flatnonzero(spread(words.counts)[1] % _CHAIN_WORDS == 0), len(tags)
            )
            char_ranges = zip(
                words.starts[bounds[:-1]].tolist(), words.ends[bounds[1:] - 1].tolist()
            )
            texts = pa.array(
                (joined_text[start:end] for start, end in char_ranges), pa.string()
            )
            yield pa.record_batch({"text": texts, "tags": to_list_array(tags, bounds)})

    return map_batches(examples, split_into_chains, "text string, tags array<boolean>")


def _to_crf_inputs(
    chains: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert chains to the features, previous-word mask and tags that ``Crf`` expects."""
    tokenized_blocks = map(
        _tokenize_block, iter_small_blocks(pa.table(chains).to_batches())
    )
    features, has_previous = zip(
        *(
            (_word_features(words), _has_previous_word(words))
            for words in tokenized_blocks
        )
    )
    return (
        np.hstack(features),
        np.hstack(has_previous),
        np.asarray(pc.list_flatten(chains["tags"])),
    )


def _has_previous_word(words: WordOffsets) -> np.ndarray:
    return np.diff(words.text_no, prepend=-1) == 0
