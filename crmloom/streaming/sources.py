"""Streaming sources for CRM tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from crmloom.sources.files import Location
from crmloom.sources.schemas import SCHEMAS
from crmloom.sources.scratch import create_scratch_folder
from crmloom.sources.stored import Crm

MAX_BYTES_PER_BATCH = 8 << 30


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema declared for ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay(crm: Crm, table: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table in ``num_batches`` micro-batches, or more if they would be too large.

    A folder, partitioned or not, is streamed in place. Spark cannot stream a single-file table, so
    it is first split into multiple files in scratch space.
    """
    df = crm[table]
    folder = Location(crm.spark, crm.path(table))
    if folder.is_file():
        split_path = f"{create_scratch_folder(crm.spark, 'replay')}/{table}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(split_path)
        folder = Location(crm.spark, split_path)
    batch_bytes = min(folder.size() // num_batches + 1, MAX_BYTES_PER_BATCH)
    reader = crm.spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder.path)
