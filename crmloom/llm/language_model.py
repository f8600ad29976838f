"""Train a trigram language model on a corpus and score texts with it.

The model grows with the corpus, so it is never loaded on a single machine. Trigrams are sharded by
a hash of their last two words, which spreads even the most frequent word across all shards. Each
shard is one trie file. Both training and scoring shuffle trigrams to their shard in packed blocks
(see ``crmloom.llm.parcels``). A scoring task memory-maps only the shard that its blocks address.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from crmloom.llm import ngram_trie
from crmloom.llm.cluster import (
    BATCH_BYTES,
    Batches,
    resolve_file_system,
    map_batches,
    read_file_buffer,
    stage,
)
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts
from crmloom.llm.ngram_trie import BOUNDARY_ID, Trie
from crmloom.llm.ngrams import sum_counts_by_key, find_group_starts, sort_keys
from crmloom.llm.parcels import (
    FAN_OUT,
    PACKED_BLOCK_SCHEMA,
    RECORDS_PER_BLOCK,
    ShuffleRouter,
    repartition_by_address,
)
from crmloom.llm.vocabulary import (
    Lexicon,
    count_tokens,
    assign_token_ids,
    tokenize_block,
)
from crmloom.llm.words import to_list_array, blocks, pieces, splitmix64, append_columns
from crmloom.operators.reshape import stack
from crmloom.sources.files import Location
from crmloom.sources.scratch import (
    frees_scratch,
    release_materialized,
    create_scratch_folder,
)

# Approximate tokens per shard. Building a shard takes about 120 bytes of memory per token.
TOKENS_PER_SHARD = 1_500_000
# Number of scoring passes, so that only a fraction of the lookup requests is on disk at a time.
WAVES = 2
# Gains are summed as integer multiples of this unit, so results do not depend on summation order.
_GAIN_UNIT = 2.0**-16
_TEXT = [*DOC_KEY, "trains"]
_TEXT_SCHEMA = f"{DOC_KEY_SCHEMA}, trains boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, consisting of a vocabulary table and a folder of trie shards."""

    folder: str
    vocabulary: DataFrame
    lexicon: Broadcast
    shards: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``train_language_model``."""
        folder = Location(spark, folder).uri()
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        lexicon = spark.sparkContext.broadcast(Lexicon.of(vocabulary))
        return cls(
            folder, vocabulary, lexicon, spark.read.parquet(f"{folder}/shards").count()
        )


@frees_scratch
def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count the unigrams, bigrams and trigrams in ``docs`` and write the model to a new ``folder``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. No
    n-grams are pruned. Duplicate rows are each counted, and a null text is a single end token.
    If ``folder`` is omitted, the model is stored only for the lifetime of the application.
    """
    texts = select_texts(docs, id_col, text_col, lit(True).alias("trains"))
    model = _write_vocabulary(texts, folder)
    _write_tries(_encode_texts(texts, model), model)
    return model


@frees_scratch
def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each row's text.

    The output also has ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``base_score``, the unigram log10 probability with add-0.5 smoothing. A null or
    empty text is a single end token. A model trained on an empty corpus scores every text as 0.
    Texts are never truncated, and scoring one takes about 15 bytes of memory per character.
    """
    texts = select_texts(docs, id_col, text_col, lit(False).alias("trains"))
    return _score_encoded_texts(_encode_texts(texts, model), model)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``train_filter`` and score all rows, encoding each text once."""
    texts = select_texts(docs, id_col, text_col, train_filter.alias("trains"))
    model = _write_vocabulary(texts.filter("trains"), folder)
    encoded = _encode_texts(texts, model)
    _write_tries(encoded.filter("trains"), model)
    scores = _score_encoded_texts(encoded, model)
    release_materialized(encoded)
    return model, scores


@frees_scratch
def _write_vocabulary(texts: DataFrame, folder: str | None) -> LanguageModel:
    spark = texts.sparkSession
    folder = Location(
        spark, folder or create_scratch_folder(spark, "language-model")
    ).uri()
    assign_token_ids(stage(count_tokens(texts), "token-counts")).write.parquet(
        f"{folder}/vocabulary"
    )
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    lexicon = Lexicon.of(vocabulary)
    num_shards = max(math.ceil(lexicon.tokens / TOKENS_PER_SHARD), 1)
    return LanguageModel(
        folder, vocabulary, spark.sparkContext.broadcast(lexicon), num_shards
    )


@frees_scratch
def _write_tries(encoded: DataFrame, model: LanguageModel) -> None:
    lexicon, folder = model.lexicon, model.folder
    router = ShuffleRouter(4, model.shards, _pair_hash, _sum_counts_by_key, FAN_OUT)

    def emit_counts(batches: Batches) -> Batches:
        for keys, row_ids in _iter_trigram_blocks(batches):
            yield router.send(np.vstack([keys, np.ones_like(row_ids)]))

    def build_shard(batches: Batches) -> Batches:
        shard, trigram_counts = _merge_counts(router.receive(batches))
        unigrams = lexicon.value
        trie = ngram_trie.build_trie(
            trigram_counts[:-1], trigram_counts[-1], unigrams.shares, unigrams.tokens
        )
        _write_atomically(_trie_path(folder, shard), trie)
        stats = {"trigrams": [trigram_counts.shape[1]], "bytes": [trie.nbytes]}
        yield pa.record_batch({"shard": [shard], **stats})

    packed_blocks = router.relay(
        map_batches(encoded.select("row", "ids"), emit_counts, PACKED_BLOCK_SCHEMA)
    )
    # Add an empty block per shard so that shards with no trigrams still get a file.
    empty_blocks = encoded.sparkSession.range(model.shards).selectExpr(
        "int(id)", "0", "X''"
    )
    by_shard = packed_blocks.union(empty_blocks).repartitionById(
        model.shards, "address"
    )
    shard_stats = map_batches(
        by_shard, build_shard, "shard long, trigrams long, bytes long"
    )
    stage(shard_stats, "shards").write.parquet(f"{folder}/shards")


@frees_scratch
def _score_encoded_texts(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    splits = (encoded.filter(pmod(F.hash("row"), WAVES) == i) for i in range(WAVES))
    gains = stack(
        stage(_compute_context_gains(split, model), "context-gains") for split in splits
    )
    score = col("base_score") + col("gain") * _GAIN_UNIT
    scores = encoded.join(gains, "row").select(
        *DOC_KEY,
        "n_tokens",
        "n_known",
        "base_score",
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
    return stage(scores, "scores")


@frees_scratch
def _encode_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Encode each text as a ``row`` id, token ``ids``, ``n_tokens``, ``n_known`` and ``base_score``.

    Frequent tokens are looked up in the broadcast lexicon, and the rest by a vocabulary join.
    """
    lexicon = model.lexicon

    def encode_frequent_tokens(batches: Batches) -> Batches:
        for block in blocks(batches, BATCH_BYTES):
            unique_tokens, codes, offsets = tokenize_block(block)
            ids = np.int32(lexicon.value.frequent.get_indexer(unique_tokens))[codes]
            missing_positions = np.flatnonzero(ids < 0)
            yield append_columns(
                block.select(_TEXT),
                ids=to_list_array(ids, offsets),
                rare=to_list_array(
                    unique_tokens[codes[missing_positions]],
                    np.searchsorted(missing_positions, offsets),
                ),
            )

    def fill_missing_ids(batches: Batches) -> Batches:
        return (
            _fill_rare_ids(block, lexicon.value) for block in _iter_id_blocks(batches)
        )

    schema = f"{_TEXT_SCHEMA}, ids array<int>, rare array<long>"
    partially_encoded = _stage_with_row_ids(
        map_batches(texts, encode_frequent_tokens, schema), "frequent-ids"
    )
    rare_ids = (
        partially_encoded.select("row", posexplode("rare").alias("gap", "token"))
        .join(model.vocabulary, "token")
        .repartition("row")
        .groupBy("row")
        .agg(collect_list(struct("gap", "id")).alias("found"))
        .select(
            "row", col("found.gap").alias("gaps"), col("found.id").alias("rare_ids")
        )
    )
    # Id arrays are much larger in memory than on disk, so neither side is safe to broadcast.
    joined = partially_encoded.drop("rare").join(
        stage(rare_ids, "rare-ids").hint("merge"), "row", "left"
    )
    schema = f"{_TEXT_SCHEMA}, n_tokens long, n_known long, base_score double, ids array<long>"
    return _stage_with_row_ids(
        map_batches(joined, fill_missing_ids, schema), "encoded-texts"
    )


def _stage_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    return stage(df.withColumn("row", monotonically_increasing_id()), label)


def _fill_rare_ids(block: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    """Fill the missing ids indexed by ``gaps`` from ``rare_ids`` and compute unigram scores."""
    ids = block["ids"].flatten().to_numpy().astype(np.int64)
    offsets = np.cumsum([0, *block["ids"].value_lengths().to_pylist()])
    missing_positions = np.flatnonzero(ids < 0)
    missing_offsets = np.repeat(
        np.searchsorted(missing_positions, offsets[:-1]),
        block["gaps"].value_lengths().fill_null(0).to_numpy(),
    )
    known_positions = missing_positions[
        missing_offsets + block["gaps"].flatten().to_numpy()
    ]
    ids[missing_positions] = lexicon.unseen_id
    ids[known_positions] = block["rare_ids"].flatten().to_numpy()
    return append_columns(
        block.select(_TEXT),
        n_tokens=np.diff(offsets),
        n_known=np.add.reduceat(lexicon.counts(ids) > 0, offsets[:-1], dtype=np.int64),
        base_score=np.add.reduceat(np.log10(lexicon.shares(ids)), offsets[:-1]),
        ids=to_list_array(ids, offsets),
    )


def _compute_context_gains(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each ``row``'s log10 probability gain over its unigram score, in ``_GAIN_UNIT``."""
    lexicon, folder = model.lexicon, model.folder
    request_router = ShuffleRouter(4, model.shards, _pair_hash, _sort_records, FAN_OUT)
    response_router = ShuffleRouter(
        2, math.ceil(model.shards / 4), _row_hash, _sum_counts_by_key, FAN_OUT
    )

    def emit_requests(batches: Batches) -> Batches:
        return (
            request_router.send(np.vstack(block))
            for block in _iter_trigram_blocks(batches)
        )

    def lookup_gains(batches: Batches) -> Batches:
        open_trie = lru_cache(maxsize=1)(
            lambda shard: Trie(read_file_buffer(_trie_path(folder, shard)))
        )
        for shard, requests in request_router.receive(batches):
            yield response_router.send(
                _lookup_trigram_gains(requests, open_trie(shard), lexicon.value)
            )

    def sum_gains(batches: Batches) -> Batches:
        for _, responses in response_router.receive(batches):
            yield pa.record_batch(list(_sum_counts_by_key(responses)), ["row", "gain"])

    requests = request_router.relay(
        map_batches(encoded.select("row", "ids"), emit_requests, PACKED_BLOCK_SCHEMA)
    )
    responses = response_router.relay(
        map_batches(repartition_by_address(requests), lookup_gains, PACKED_BLOCK_SCHEMA)
    )
    gains = map_batches(
        repartition_by_address(responses), sum_gains, "row long, gain long"
    )
    return gains.groupBy("row").agg(F.sum("gain").alias("gain"))


def _lookup_trigram_gains(
    requests: np.ndarray, trie: Trie, lexicon: Lexicon
) -> np.ndarray:
    """Return a (row id, gain) pair for each (trigram, row id) request."""
    keys, order = sort_keys(requests[:-1])
    group_starts = find_group_starts(keys)
    gains = trie.log_gains(
        keys.take(group_starts, axis=1), lexicon.shares, lexicon.tokens
    )
    quantized_gains = np.rint(gains / _GAIN_UNIT).astype(np.int64)
    return np.array(
        [
            requests[-1][order],
            quantized_gains.repeat(np.diff(group_starts, append=len(order))),
        ]
    )


def _iter_id_blocks(batches: Batches) -> Batches:
    for batch in batches:
        yield from pieces(
            batch, batch["ids"].value_lengths().to_numpy(), RECORDS_PER_BLOCK
        )


def _iter_trigram_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks containing the packed trigram ending at each token and its text's row id."""
    for block in _iter_id_blocks(batches):
        ids = block["ids"].flatten().to_numpy()
        row_ids = (
            block["row"].to_numpy().repeat(block["ids"].value_lengths().to_numpy())
        )
        lag1 = np.roll(ids, 1)
        lag2 = np.where(lag1 == BOUNDARY_ID, BOUNDARY_ID, np.roll(lag1, 1))
        # A block is split further only if it contains a very long text.
        num_chunks = max(len(ids) // RECORDS_PER_BLOCK, 1)
        for *words, chunk_row_ids in zip(
            *(np.array_split(arr, num_chunks) for arr in (lag2, lag1, ids, row_ids))
        ):
            yield ngram_trie.pack_trigrams(*words), chunk_row_ids


def _pair_hash(records: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(records[0]).view(np.int64) + records[1])


def _row_hash(records: np.ndarray) -> np.ndarray:
    return splitmix64(records[0])


def _sort_records(records: np.ndarray) -> np.ndarray:
    keys, order = sort_keys(records[:-1])
    return np.vstack([keys, records[-1][order]])


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    return np.vstack(sum_counts_by_key(records[:-1], records[-1]))


def _merge_counts(
    shard_blocks: Iterator[tuple[int, np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Return the shard id and its trigram counts, merging incrementally to bound memory use."""

    def merge_buffer() -> np.ndarray:
        records = np.hstack(buffer)
        buffer.clear()
        return _sum_counts_by_key(records)

    buffer, unmerged_count = [], 0
    for shard, records in shard_blocks:
        buffer.append(records)
        unmerged_count += records.shape[1]
        if unmerged_count > TOKENS_PER_SHARD:
            buffer, unmerged_count = [merge_buffer()], 0
    return shard, merge_buffer()


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard}.trie"


def _write_atomically(uri: str, words: np.ndarray) -> None:
    """Write to a unique temp file, then rename. Task retries are safe: they write the same bytes."""
    fs, path = resolve_file_system(uri)
    temp_path = f"{path}.{uuid4().hex}"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as file:
        file.write(words)
    fs.move(temp_path, path)
