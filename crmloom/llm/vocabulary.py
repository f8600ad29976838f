"""Language model vocabulary: exact unigram counts and the token ids used in n-grams."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from crmloom.llm.cluster import BATCH_BYTES, Batches, map_batches
from crmloom.llm.ngram_trie import BOUNDARY_ID
from crmloom.llm.words import blocks, hash_strings
from crmloom.operators.positions import with_row_index

# Words above this fraction of all tokens are frequent, so there are at most about a million of them.
# Their ids are broadcast; the ids of all other words are looked up with a join.
FREQUENT_SHARE = 2.0**-20
# The end-of-text token is the hash of the empty string.
_END_TOKEN = int(hash_strings(pa.array([""])).view(np.int64)[0])


def tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode a block. Return the 64-bit hashes of its distinct tokens, the
    dictionary index at each position, and the offsets of the text boundaries."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(block["text"]), "", " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.flatten().dictionary_encode()
    hashes = hash_strings(tokens.dictionary).view(np.int64)
    return hashes, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``count``."""

    def count_per_block(batches: Batches) -> Batches:
        for block in blocks(batches, BATCH_BYTES):
            hashes, indices, _ = tokenize_block(block)
            yield pa.record_batch({"token": hashes, "count": np.bincount(indices)})

    partial_counts = map_batches(
        texts.select("text"), count_per_block, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def assign_token_ids(counts: DataFrame) -> DataFrame:
    """Assign each ``token`` a unique ``id``: the end token first, then by descending ``count``."""
    ranked = counts.orderBy(col("token") != _END_TOKEN, desc("count"), "token")
    return with_row_index(ranked, "id")[0]


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary summary available to every task: frequent token ids and the count of every id.

    Tokens with the same count have consecutive ids, and a corpus of ``n`` tokens has fewer than
    ``sqrt(2 n)`` distinct counts, so run-length encoding stores all counts compactly.
    """

    frequent: pd.Index
    # First id and token count of each run of ids with equal count. The last run is ``unseen_id``.
    first_ids: np.ndarray
    run_counts: np.ndarray
    tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Lexicon":
        """Build a lexicon from a DataFrame with ``token``, ``count`` and ``id`` columns."""
        is_end = col("token") == _END_TOKEN
        totals = vocabulary.agg(
            F.sum("count"), count("*"), F.sum(when(is_end, col("count")))
        )
        num_tokens, vocab_size, num_end_tokens = (
            total or 0 for total in totals.first()
        )
        words = vocabulary.where(~is_end)
        frequent = (
            words.where(col("count") > num_tokens * FREQUENT_SHARE)
            .toArrow()
            .sort_by("id")
        )
        runs = (
            words.groupBy("count").agg(F.min("id").alias("id")).toArrow().sort_by("id")
        )
        return cls(
            pd.Index(np.insert(frequent["token"].to_numpy(), BOUNDARY_ID, _END_TOKEN)),
            np.concatenate(
                [[BOUNDARY_ID], runs["id"].to_numpy(), [max(vocab_size, 1)]]
            ),
            np.concatenate([[num_end_tokens], runs["count"].to_numpy(), [0]]),
            num_tokens,
            vocab_size,
        )

    @property
    def unseen_id(self) -> int:
        """The id for out-of-vocabulary words. It appears in no bigram or trigram of the model."""
        return int(self.first_ids[-1])

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id in the training data."""
        return self.run_counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def shares(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each id, with additive smoothing of 0.5."""
        return (self.counts(ids) + 0.5) / (
            self.tokens + 0.5 * (self.distinct_tokens + 1)
        )
