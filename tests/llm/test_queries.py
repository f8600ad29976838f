"""Test the named corpus queries and the pipeline on sample and empty tables."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from crmloom.llm import queries
from crmloom.llm.__main__ import QUERIES, main
from crmloom.llm.cluster import stage
from tests.llm.support import ascii_lower, words_of
from tests.support import to_multiset

TABLES = ["documents", "labels", "benchmark", "pages"]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.phrase_collocations, queries.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["duplicates", "urls", "phrases"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, sample).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_cli_writes_query_result(spark, sample, tmp_path, capsys):
    main(["archived_pages", "--data", sample, "--output", str(tmp_path)])
    output_df = spark.read.parquet(capsys.readouterr().out.strip()).select(
        "page_id", "payload_bytes"
    )
    pages = read_column_by_id(sample, "pages", "html")
    assert dict(output_df.collect()) == {
        page_id: len(html.encode()) for page_id, html in pages.items()
    }


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample):
    scored = queries.language_model_scores(spark, sample).toPandas().set_index("doc_id")
    assert scored.held_out.to_dict() == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in scored.index
    }
    texts = read_column_by_id(sample, "documents", "text")
    assert scored.n_tokens.to_dict() == {
        doc_id: len(words_of(content)) + 1 for doc_id, content in texts.items()
    }
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.8


def test_toxicity_accuracy_and_recall_on_held_out_texts(spark, sample):
    scored = queries.toxicity_scores(spark, sample).toPandas()
    scored["toxic"] = scored.doc_id.map(read_column_by_id(sample, "labels", "toxic"))
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.75


def test_token_counts_match_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    texts = read_column_by_id(sample, "documents", "text")
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    result_df = queries.token_counts(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in zip(texts, counts)
    )


def test_piece_digests_match_sentencepiece(spark, sample):
    def sha256_hex(content):
        return hashlib.sha256(content.encode()).hexdigest()

    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL_FILE}"
    )
    texts = read_column_by_id(sample, "documents", "text")
    result_df = queries.piece_round_trips(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    )


def test_source_mix_meets_targets_within_tolerance(spark, sample):
    mix = queries.source_mix(spark, sample).toPandas().set_index("doc_id")
    texts = read_column_by_id(sample, "documents", "text")
    assert mix["size"].to_dict() == {
        doc_id: len(words_of(content)) for doc_id, content in texts.items()
    }
    assert mix.taken.dtype == "int64" and (mix.taken <= 3 * mix["size"]).all()
    for _, group in mix.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2


def test_duplicates_share_a_cluster_and_repeated_text_is_removed(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    first_id_by_text = {
        content: doc_id for doc_id, content in sorted(texts.items(), reverse=True)
    }
    cluster_ids = dict(
        queries.near_duplicates(spark, sample).select("doc_id", "class_id").collect()
    )
    assert all(
        cluster_ids[doc_id] == cluster_ids[first_id_by_text[content]] <= doc_id
        for doc_id, content in texts.items()
    )
    cleaned = dict(
        queries.repeated_passages(spark, sample).select("doc_id", "text").collect()
    )
    duplicate_ids = [
        doc_id
        for doc_id, content in texts.items()
        if doc_id != first_id_by_text[content] and len(words_of(content)) >= 35
    ]
    assert (
        cleaned.keys() == texts.keys()
        and duplicate_ids
        and not any(words_of(cleaned[doc_id]) for doc_id in duplicate_ids)
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample):
    items = sorted(read_column_by_id(sample, "benchmark", "text").items())
    flagged_df = queries.benchmark_contamination(spark, sample).select(
        "doc_id", "item_ids"
    )
    assert dict(flagged_df.collect()) == {
        doc_id: [item_id for item_id, item in items if item in content]
        for doc_id, content in read_column_by_id(sample, "documents", "text").items()
    }


def test_assigns_source_weights_round_robin(spark):
    sources_df = spark.createDataFrame(
        [("b",), (None,), ("é",), ("B",), ("a",), ("a",)], "source string"
    )
    assert dict(queries.assign_cyclic_weights(sources_df).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_each_pipeline_stage_produces_expected_output(spark, sample):
    docs_df = source_df = queries.read_table(spark, sample, "documents")
    stage_outputs = {"input": dict(docs_df.select("doc_id", "text").collect())}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = stage(transform(spark, docs_df, sample), name)
        stage_outputs[name] = dict(docs_df.select("doc_id", "text").collect())

    toxic_labels = read_column_by_id(sample, "labels", "toxic")
    outcomes = Counter(
        (label, doc_id in stage_outputs["toxicity"])
        for doc_id, label in toxic_labels.items()
    )
    assert outcomes[1, False] > 4 * outcomes[1, True]
    assert outcomes[0, True] > 50 * outcomes[0, False]
    last_id_by_text = {
        ascii_lower(content): doc_id
        for doc_id, content in sorted(stage_outputs["toxicity"].items())
    }
    assert stage_outputs["exact_dedup"].keys() == set(last_id_by_text.values())
    assert stage_outputs["near_dedup"].keys() < stage_outputs["exact_dedup"].keys()
    items = read_column_by_id(sample, "benchmark", "text").values()
    contaminated_ids = {
        doc_id
        for doc_id, content in stage_outputs["near_dedup"].items()
        if any(item in content for item in items)
    }
    assert (
        contaminated_ids
        and stage_outputs["decontamination"].keys()
        == stage_outputs["near_dedup"].keys() - contaminated_ids
    )
    assert stage_outputs["mixing"].keys() < stage_outputs["decontamination"].keys()
    total_words = sum(
        len(words_of(content)) for content in stage_outputs["decontamination"].values()
    )
    assert sum(len(words_of(row.text)) for row in docs_df.collect()) == pytest.approx(
        total_words, rel=0.03
    )
