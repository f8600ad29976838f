"""Streaming ingestion of saved API response pages."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crmloom.session import run_concurrently
from crmloom.sources.pages import (
    VERSION_ORDER_COLUMNS,
    decode_pages,
    get_latest_records,
    get_nested_records,
    get_unreadable_pages,
    with_parsed_times,
)
from crmloom.sources.service import SERVICE_OBJECTS, ServiceObject, build_record_schema
from crmloom.sources.tables import TableFolder
from crmloom.streaming.batches import BatchTable, add_batch
from crmloom.streaming.runner import cached, start

QUARANTINED_PAGES = "Quarantined Pages"

_QUARANTINE_TABLE = BatchTable(QUARANTINED_PAGES, ["page_id"])
_RECORD_TABLES = {
    obj.name: BatchTable(obj.name, [obj.id_column], VERSION_ORDER_COLUMNS)
    for obj in SERVICE_OBJECTS
}
BATCH_TABLES = (_QUARANTINE_TABLE, *_RECORD_TABLES.values())


def keep_object_tables(
    pages: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Append each object's flattened, typed records to a table named after the object.

    Pages may arrive out of order or more than once. Unreadable pages go to ``Quarantined Pages``,
    and pages of unknown objects are ignored. Read the result with ``read_object_records``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            decode_pages(batch_df, build_record_schema(SERVICE_OBJECTS))
        ) as decoded_df:
            add_batch(
                output.table(QUARANTINED_PAGES),
                get_unreadable_pages(decoded_df),
                batch_id,
            )
            records_df = with_parsed_times(
                get_nested_records(decoded_df), SERVICE_OBJECTS
            )
            writes = (
                partial(
                    add_batch,
                    output.table(obj.name),
                    get_latest_records(records_df, obj),
                    batch_id,
                )
                for obj in SERVICE_OBJECTS
            )
            run_concurrently(output.spark, writes)

    supported_df = pages.filter(
        col("object_name").isin([obj.name for obj in SERVICE_OBJECTS])
    )
    return start(
        supported_df.writeStream.foreachBatch(write_batch), output, "Page Ingest", every
    )


def read_object_records(
    output: TableFolder,
    service_object: ServiceObject,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return the latest version of each ingested record, with its page and position.

    If ``columns`` is given, only those fields and the ID are read.
    """
    return _RECORD_TABLES[service_object.name].current_rows(output, columns=columns)


def read_quarantined_pages(output: TableFolder) -> DataFrame:
    """Return the unreadable pages, deduplicated by page ID."""
    return _QUARANTINE_TABLE.current_rows(output)
