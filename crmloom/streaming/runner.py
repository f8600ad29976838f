"""Helpers for starting checkpointed, resumable streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crmloom.session import default_settings
from crmloom.sources.files import Location
from crmloom.sources.tables import TableFolder

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Late data is never dropped, so state never expires and belongs on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each store preallocates megabytes it never uses, and a join has four stores per task.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Spark rejects chained stateful operators over watermark correctness, but no watermarks are used.
_CHAINED_STATEFUL_OPS_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# On a mounted file system, Spark's default manager spawns several processes per checkpoint file.
_FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start(
    writer: DataStreamWriter, output: TableFolder, name: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume the stream ``name``, checkpointing alongside its tables in ``output``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes the available input and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = get_checkpoint_location(output, name).path
    checkpoint_conf = _FILESYSTEM_CHECKPOINT_CONF if output.location.is_local() else {}
    # A streaming query copies the session configuration when it starts.
    with default_settings(
        output.spark, _ROCKSDB_STATE_CONF | _CHAINED_STATEFUL_OPS_CONF | checkpoint_conf
    ):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def get_checkpoint_location(output: TableFolder, name: str) -> Location:
    """Return the checkpoint folder of the stream ``name``."""
    return output.location / f"_checkpoints/{name}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written to several tables, then unpersist it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
