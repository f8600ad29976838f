"""Cluster utilities for the operators: durable staging tables, shared files and code shipping."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from crmloom.session import default_settings
from crmloom.sources.scratch import materialize
from crmloom.workers import ship_library

Batches = Iterator[pa.RecordBatch]

# Each batch has several off-heap copies, both in transit to Python and in the Python worker.
BATCH_BYTES = 6 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder, read it back and clean up its shuffle files.

    If an executor is lost, downstream stages recompute from the written table.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with default_settings(df.sparkSession, shuffle_cleanup_conf):
        return materialize(df, purpose)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` in small batches; executors need not have this library installed."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers and limit their Arrow batch size.

    The limit stays set because evaluation is lazy. An existing session limit is not overridden.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark-style URI to a PyArrow file system and path for use in a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_file_buffer(uri: str) -> pa.Buffer:
    """Read a file into a buffer: memory-mapped if locally mounted, otherwise downloaded."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        return file.read_buffer()
