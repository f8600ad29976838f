"""Test the corpus pipeline end to end on synthetic edge-case rows."""

from pathlib import Path

import corpus_pipeline
from crmloom.sources.files import Location
from crmloom.sources.scratch import get_checkpoint_root
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
)
from tests.support import to_multiset


def test_pipeline_handles_edge_cases_and_deletes_intermediate_checkpoints(
    spark, tmp_path, monkeypatch
):
    rows = make_edge_case_rows()
    (
        _,
        empty,
        blank,
        long_doc,
        one_word,
        null_id,
        other_null_id,
        contaminated,
        same_id,
        duplicate,
        _,
    ) = rows
    tables = {
        "documents": documents(spark, rows).selectExpr("*", "string(null) AS source"),
        "labels": spark.createDataFrame(
            [(None, 1), (9001, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [contaminated, (None, None)], DOCS_SCHEMA
        ).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def record_inputs(transform):
        def wrapper(spark, docs_df, data_dir):
            stage_inputs.append(to_multiset(docs_df))
            return transform(spark, docs_df, data_dir)

        return wrapper

    def build_expected(rows, *extra_values):
        return to_multiset(
            (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES), None, *extra_values)
            for row in rows
        )

    stage_inputs = []
    checkpoint_root = Location(spark, get_checkpoint_root(spark))
    stages = [
        (name, record_inputs(transform)) for name, transform in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    existing_entries = checkpoint_root.names()
    result_df = corpus_pipeline.run(spark, str(tmp_path))

    clean_rows = [long_doc, one_word, null_id, other_null_id, same_id, duplicate]
    assert stage_inputs == [
        build_expected(rows),
        build_expected(rows),
        build_expected([*clean_rows, empty, contaminated, blank]),
        build_expected([*clean_rows, empty, contaminated]),
        build_expected([*clean_rows, empty]),
    ]
    assert result_df.columns == [*tables["documents"].columns, "copy_2"]
    assert to_multiset(result_df) == build_expected(clean_rows, 1)
    new_entries = [
        name
        for name in checkpoint_root.names()
        if name not in existing_entries and "library" not in name
    ]
    assert new_entries == [Path(result_df.inputFiles()[0]).parents[1].name]
