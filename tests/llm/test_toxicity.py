"""Test the CRF against brute force, and learning synthetic toxic words from document labels."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from crmloom.llm import crf, toxicity
from crmloom.llm.crf import Crf
from crmloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    mark_toxic_words,
    score_toxicity,
)
from crmloom.llm.words import TokenizedTexts, letters_and_digits
from tests.llm.support import documents, make_edge_case_rows, make_random_words
from tests.support import to_multiset

TOXIC_WORDS = ["zorgwit", "SNÄRF", "quuxhead"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 2, 9)
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=9)))
    weights = np.exp(
        tag_sequences @ scores
        + coupling * (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ has_previous[1:]
    )
    marginals = Crf(scores, coupling).marginals(np.arange(9)[None], has_previous)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum(), abs=1e-7)


def test_gradient_matches_finite_differences(monkeypatch):
    def reference_loss(params):
        scores = tag_sequences @ params[features[0]] + params[-1] * adjacent_pairs
        return np.log(np.exp(scores).sum()) - scores[0b011001] + 0.05 * params @ params

    features = np.array([[0, 1, 2, 1, 0, 2]])
    has_previous = np.array([0, 1, 1, 1, 0, 1], bool)
    tag_sequences = np.array(list(itertools.product([False, True], repeat=6)))
    loss_fns = []
    adjacent_pairs = (
        tag_sequences[:, 1:] & tag_sequences[:, :-1] & has_previous[1:]
    ).sum(axis=1)
    monkeypatch.setattr(
        crf, "minimise", lambda loss, start: loss_fns.append(loss) or start
    )
    Crf.fit(features, has_previous, tag_sequences[0b011001], penalty=0.1)
    params = np.array([0.3, -1.0, 0.8, 1.5])
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-5
        for step in np.eye(4) * 1e-5
    ]
    loss_value, gradient = loss_fns[0](params)
    assert [loss_value, *gradient] == pytest.approx(
        [reference_loss(params), *numerical_gradient], abs=1e-6
    )


def test_scores_match_brute_force(spark):
    def reference_score(content):
        features = toxicity._word_features(
            TokenizedTexts([content], letters_and_digits())
        )
        tag_sequences = np.array(
            list(itertools.product([0, 1], repeat=features.shape[1]))
        )
        adjacent_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        potentials = np.exp(
            tag_sequences @ weights[features].sum(axis=0) + 1.5 * adjacent_pairs
        )
        marginals = potentials @ tag_sequences / potentials.sum()
        doc_features = [1, np.log1p(marginals @ marginals), np.log1p(len(marginals))]
        return 1 / (1 + np.exp(-coefficients @ doc_features))

    weights = np.random.default_rng(0).normal(0, 1, crf.FEATURES)
    coefficients = np.array([-2, 3, -0.5])
    texts = [" ".join(make_random_words(size, size)) for size in range(1, 11)]
    model = toxicity.ToxicityModel(Crf(weights, 1.5), coefficients)
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).select(
        "doc_id", "score"
    )
    assert dict(scored_df.collect()) == pytest.approx(
        dict(enumerate(map(reference_score, texts)))
    )


@pytest.mark.parametrize("part_chars", [1, 7, 200])
def test_scores_and_spans_are_independent_of_chunk_size(monkeypatch, part_chars):
    weights = np.random.default_rng(0).normal(0, 1, crf.FEATURES)
    model = toxicity.ToxicityModel(Crf(weights, 1.5), np.array([-2, 1, -0.5]))
    texts = [
        separator.join(make_random_words(separator, 150))
        for separator in (" ", "。", "’", ", 😀")
    ] + ["", " ", "a"]
    batch = pa.record_batch({"text": texts})
    scores, spans = toxicity._score_block(batch, model)
    monkeypatch.setattr("crmloom.llm.words.PART_CHARS", part_chars)
    chunked_scores, chunked_spans = toxicity._score_block(batch, model)
    assert len(spans.flatten()) and chunked_spans.equals(spans)
    assert chunked_scores.tolist() == scores.tolist()


def test_learns_coupling_from_consecutive_tags():
    tags = np.repeat(np.random.default_rng(0).random(400) < 0.3, 5)
    model = Crf.fit(
        np.zeros((1, len(tags)), int), np.arange(len(tags)) > 0, tags, penalty=0.01
    )
    assert model.coupling > 3


def test_learns_toxic_words_and_locates_spans(spark):
    rng = random.Random(0)
    benign_words = make_random_words("harmless", 400)

    def make_post(is_toxic):
        words = rng.choices(benign_words, k=40) + rng.choices(
            TOXIC_WORDS, k=2 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    duplicated_post = f"{make_post(True)} bystander"
    training_rows = [
        *((n, make_post(n % 5 == 0)) for n in range(300)),
        *((n, duplicated_post) for n in range(300, 400, 5)),
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in training_rows] + [
        (None, 1),
        (9002, None),
        (9001, 0),
        (0, 0),
    ]
    examples = mark_toxic_words(
        documents(spark, training_rows + make_edge_case_rows()),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    model = fit_toxicity(examples)

    toxic_text = f"😀 {make_post(False)} “Zorgwit”, {make_post(False)} snärf!"
    clean_rows = [
        (1, make_post(False)),
        (2, f"bystander {make_post(False)} bystander"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, [(0, toxic_text), *clean_rows])
    scored_rows = score_toxicity(docs_df, model).collect()
    (toxic_row,) = (row for row in scored_rows if row.score >= 0.7)
    assert [toxic_text[start:end] for start, end in toxic_row.spans] == [
        "Zorgwit",
        "snärf",
    ]
    assert len(scored_rows) == len(clean_rows) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)} == {0}
    assert to_multiset(drop_toxic(docs_df, model, 0.7)) == to_multiset(
        documents(spark, clean_rows)
    )
