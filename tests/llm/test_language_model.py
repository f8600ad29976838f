"""Test the sharded trie language model against a dictionary-based reference."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crmloom.llm import elias_fano, language_model, ngram_trie, ngrams, vocabulary
from crmloom.llm.language_model import (
    LanguageModel,
    score_texts,
    train_and_score,
    train_language_model,
)
from crmloom.llm.parcels import FAN_OUT, RECORDS_PER_BLOCK, ShuffleRouter
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_words,
    thue_morse,
    words_of,
)
from tests.support import to_multiset

END = ""


def extract_trigrams(content):
    tokens = [END, END, *words_of(content), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def make_corpus(seed, count):
    """Yield (doc_id, text) rows from a Markov chain with a few likely successors per word."""
    rng = random.Random(seed)
    words = make_random_words("words", 300)
    for doc_id in range(count):
        steps = np.cumsum(
            rng.choices([1, 2, 7, 100], [20, 9, 3, 1], k=rng.randrange(200))
        )
        content = " ".join(words[step % 300] for step in steps)
        yield seed * 1_000 + doc_id, f"{content} Only{seed}.{doc_id}"


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 70) | st.integers(0, 2**44)),
    st.lists(st.integers(0, 2**45)),
)
def test_elias_fano_round_trip_and_lookup(values, extra_targets):
    values.sort()
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded[np.arange(len(values))].tolist() == values
    targets = [*values, *extra_targets, *range(80)]
    expected = [values.index(target) if target in values else -1 for target in targets]
    assert encoded.find(np.array(targets)).tolist() == expected


@pytest.mark.parametrize(
    "tokens, fan_out", [(9_000, 512), (3_000, 3)], ids=["direct", "relayed"]
)
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, tokens, fan_out):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", tokens)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    monkeypatch.setattr(vocabulary, "FREQUENT_SHARE", 0.003)
    training = [*make_corpus(1, 400), (1, None)]
    unseen = list(make_corpus(2, 30))
    trigram_counts = Counter(
        trigram for _, content in training for trigram in extract_trigrams(content)
    )
    bigram_counts = Counter(trigram[1:] for trigram in trigram_counts.elements())
    unigram_counts = Counter(trigram[2] for trigram in trigram_counts.elements())
    context_counts = Counter(trigram[:2] for trigram in trigram_counts.elements())

    def unigram_prob(w):
        return (unigram_counts[w] + 0.5) / (
            unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        )

    def trigram_prob(u, v, w):
        smoothed_count = unigram_prob(v) * unigram_counts.total()
        prior = 200 + 4 * smoothed_count**0.75
        bigram_prob = (bigram_counts[v, w] + prior * unigram_prob(w)) / (
            smoothed_count + prior
        )
        return (
            bigram_prob
            if v == END
            else (trigram_counts[u, v, w] + 2000 * bigram_prob)
            / (context_counts[u, v] + 2000)
        )

    train_language_model(documents(spark, training), str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.shards == len(list(tmp_path.glob("tries/*.trie"))) > 3
    rows = [*training[:30], *unseen, *make_edge_case_rows()]
    scored = score_texts(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in (row for row in scored if row.doc_id not in (None, 9006)):
        doc_trigrams = extract_trigrams(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(doc_trigrams),
            sum(w in unigram_counts for _, _, w in doc_trigrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram_prob(w)) for _, _, w in doc_trigrams)
        )
        exact_score = sum(
            math.log10(trigram_prob(*trigram)) for trigram in doc_trigrams
        )
        assert row.score == pytest.approx(
            exact_score, abs=0.02 + 0.003 * len(doc_trigrams)
        )
    held_out = [row for row in scored if row.doc_id in dict(unseen)]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_rare_words_have_distinct_ids_and_contexts(spark, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Use enough synthetic words to cause collisions if IDs were drawn from a million values.
    training = [(n, f"before seen{n} after " * (n % 3 + 1)) for n in range(6_000)]
    unseen = [(-1 - n, f"before unseen{n} after") for n in range(3_000)]

    def score_with_threshold(frequent_share):
        monkeypatch.setattr(vocabulary, "FREQUENT_SHARE", frequent_share)
        model = train_language_model(documents(spark, training))
        scored_df = score_texts(documents(spark, [*training, *unseen]), model)
        return model, dict(scored_df.select("doc_id", "score").collect())

    model, scores_by_id = score_with_threshold(0.01)
    assert len({round(scores_by_id[doc_id], 9) for doc_id, _ in unseen}) == 1
    assert scores_by_id == pytest.approx(score_with_threshold(0)[1])
    assert len(model.lexicon.value.frequent) == 3
    assert sorted(row.id for row in model.vocabulary.collect()) == list(range(6_003))


def test_train_and_score_matches_separate_steps(spark):
    known, complement = ("".join(thue_morse(*pair)) for pair in ("ab", "ba"))
    docs_df = documents(
        spark, [*make_corpus(1, 50), (2, f"\t{known} \n"), (3, complement), (None, "x")]
    )
    is_training = docs_df.doc_id % 2 == 0
    _, scores_df = train_and_score(docs_df, is_training)
    assert to_multiset(scores_df) == to_multiset(
        score_texts(docs_df, train_language_model(docs_df.filter(is_training)))
    )
    assert to_multiset(
        scores_df.filter("doc_id < 9").select("doc_id", "n_known")
    ) == to_multiset([(2, 2), (3, 1)])


def make_trigram_route(shards):
    return ShuffleRouter(
        4, shards, language_model._pair_hash, language_model._sort_records
    )


@pytest.mark.parametrize(
    "shards, legs", [(45, 1), (2_700, 2), (90_000, 2), (9_000_000, 3)]
)
def test_shuffle_fan_out_is_bounded_for_any_shard_count(shards, legs):
    router = replace(make_trigram_route(shards), hash_of=lambda records: records[0])
    assert len(router.ranges) == legs
    for hop, reachable_shards in enumerate([shards, *router.ranges[:-1]]):
        block = np.random.default_rng(0).integers(
            0, reachable_shards, (4, RECORDS_PER_BLOCK)
        )
        sent = router.send(block, hop)
        assert len(sent) <= FAN_OUT
        received = list(router.receive([sent]))
        assert all(
            (part[0] // router.ranges[hop] == destination).all()
            for destination, part in received
        )
        combined = np.hstack([part for _, part in received])
        assert (combined[:, np.lexsort(combined)] == block[:, np.lexsort(block)]).all()


def test_ids_beyond_32_bits_do_not_collide():
    def compute_log_gains(step):
        ids = np.random.default_rng(0).integers(0, 12, (2, 3, 900)) * step
        keys, counts = ngrams.sum_counts_by_key(ids[0], np.ones(900, np.int64))
        router = make_trigram_route(1)
        ((_, received),) = router.receive([router.send(np.vstack([keys, counts]))])
        keys, counts = received[:-1], received[-1]
        unigrams = (lambda ids: (ids // step + 1) / 78, 900)
        trie = ngram_trie.Trie(ngram_trie.build_trie(keys, counts, *unigrams).data)
        return trie.log_gains(ngrams.sort_keys(ids[1])[0], *unigrams).tolist()

    assert compute_log_gains(1 << 34) == compute_log_gains(1)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
        (3, 0, 0, 0)
    )
