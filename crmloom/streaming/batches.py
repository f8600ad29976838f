"""Plain Parquet changelog tables, to which a stream appends the rows changed by each micro-batch.

Each batch is written to its own partition, so a batch that Spark retries after a restart overwrites
its own rows. The stream never reads the table. Readers take the row with the highest ``batch`` per
key. Periodic compaction keeps the read cost proportional to the number of keys rather than to the
length of the history.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from crmloom.operators.latest import get_latest_per_key
from crmloom.sources.tables import Table, TableFolder
from crmloom.streaming.runner import start

BATCH_COLUMN = "batch"


def start_changelog_stream(
    changes_df: DataFrame, mode: str, output: TableFolder, name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a stream that appends the rows emitted in output ``mode`` to a table."""
    table = output.table(name)
    writer = changes_df.writeStream.foreachBatch(
        lambda rows, batch: add_batch(table, rows, batch)
    )
    return start(writer.outputMode(mode), output, name, every)


def add_batch(table: Table, rows: DataFrame, batch: int) -> None:
    """Write one micro-batch to its partition atomically."""
    if batch == 0 and max(table.partitions(BATCH_COLUMN), default=0) > 0:
        raise RuntimeError(
            f"{table.path} holds later batches than the stream has reached: "
            "its checkpoint was lost or belongs to another table"
        )
    table.replace_partitions(
        rows.withColumn(BATCH_COLUMN, lit(batch).cast("long")), BATCH_COLUMN, [batch]
    )


@dataclass(frozen=True)
class BatchTable:
    """A changelog table in which the current row for each ``key`` is the last one by ``order``."""

    name: str
    key: Sequence[str]
    order: Sequence[str] = (BATCH_COLUMN,)

    def current_rows(
        self,
        output: TableFolder,
        among: Column | None = None,
        columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, after applying the optional ``among`` filter.

        If ``columns`` is given, only those present in the table are read, along with the key and
        order columns. A later ``select`` would not prune columns, because the latest row is
        selected as a whole.
        """
        rows = output.read(self.name)
        if among is not None:
            rows = rows.filter(among)
        if columns is not None:
            rows = rows.drop(
                *set(rows.columns).difference(self.key, self.order, columns)
            )
        return get_latest_per_key(rows, self.key, self.order).drop(BATCH_COLUMN)

    def fold(self, output: TableFolder) -> None:
        """Compact all batches except the last into one partition with one row per key.

        The current rows are unchanged, even if compaction is interrupted. The last batch stays
        separate because Spark may still retry it. The table's stream must be stopped first.
        """
        table = output.table(self.name)
        batch_ids = table.partitions(BATCH_COLUMN)
        if len(batch_ids) <= 2:
            return
        rows = table.read()
        is_last_batch = col(BATCH_COLUMN) == batch_ids[-1]
        deduplicated_df = get_latest_per_key(
            rows.filter(~is_last_batch), self.key, self.order
        )
        compacted_df = deduplicated_df.withColumn(
            BATCH_COLUMN, lit(batch_ids[-2]).cast("long")
        )
        table.replace_partitions(
            compacted_df.unionByName(rows.filter(is_last_batch)), BATCH_COLUMN
        )
