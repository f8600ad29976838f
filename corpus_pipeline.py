"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, resample.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables.

Every stage processes the full text without truncation, treats null text as empty, and returns empty
output for empty input. Extra columns are passed through regardless of their names. Rows with a null
or duplicate id are distinguished by their text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crmloom.llm.cluster import stage
from crmloom.llm.decontamination import drop_contaminated, find_benchmark_passages
from crmloom.llm.exact_dedup import drop_exact_duplicates
from crmloom.llm.mixing import apply_mix, plan_mix
from crmloom.llm.near_dedup import drop_near_duplicates
from crmloom.llm.queries import (
    TOXICITY_THRESHOLD,
    assign_cyclic_weights,
    read_table,
    train_toxicity_model,
)
from crmloom.llm.toxicity import drop_toxic
from crmloom.sources.scratch import frees_scratch, release_materialized


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Documents with no words are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null ids rank lowest. Fully duplicated rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last. Documents with no words form one cluster, as do duplicates of a row.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Documents with no words are kept, and benchmark items with no words never match.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_passages(docs, benchmark))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, with one row per numbered copy.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Once a stage is written, its intermediate tables and the previous stage's output are released,
    so the scratch directory holds the documents of at most two stages.
    """

    @frees_scratch
    def write_stage(
        name: str, transform: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        return stage(transform(spark, docs, sf_dir), name)

    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        stage_output = write_stage(name, transform, docs)
        release_materialized(docs)
        docs = stage_output
    return docs
