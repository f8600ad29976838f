"""Write query results in the service's API format: ordered, nested records on paginated responses.

The pages are stored like fetched pages, so any job that reads saved pages can consume them.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from crmloom.functions.times import format_timestamp
from crmloom.operators.positions import with_row_index
from crmloom.plans.adhoc import run_query
from crmloom.sources.pages import FIRST_PAGE, decode_pages, get_nested_records
from crmloom.sources.schemas import SCHEMAS, TIMESTAMP
from crmloom.sources.scratch import frees_scratch
from crmloom.sources.stored import Crm
from crmloom.sources.tables import Table, TableFolder

PAGES_TABLE = "response_pages.parquet"
PAGE_SIZE = 2_000


class PagedResponse(NamedTuple):
    """The stored pages of a query result, and the schema of its records."""

    pages: Table
    record_type: StructType

    def records(self) -> DataFrame:
        """Read back each ``record`` with its ``page_no`` and its ``record_no`` within the page."""
        records = get_nested_records(decode_pages(self.pages.read(), self.record_type))
        return records.select(col("page_id").alias("page_no"), "record_no", "record")


@frees_scratch
def write_reply_pages(
    crm: Crm,
    text: str,
    folder: str,
    page_size: int = PAGE_SIZE,
    object_name: str = "Answer",
    parameters: Mapping[str, Any] | None = None,
    **options: Any,
) -> PagedResponse:
    """Overwrite the pages in ``folder`` with a single run holding the full query result, in order.

    Only the last page can have fewer than ``page_size`` records, and an empty result produces one
    empty page. Pages are tagged with ``object_name``. ``options`` are passed to ``run_query``.
    """
    if page_size < 1:
        raise ValueError(f"A page must hold at least one record, not {page_size}")
    result = run_query(crm, text, parameters, nested=True, **options)
    records = result.select(_to_api_format(struct("*"), result.schema).alias("record"))
    json_records = records.select(
        to_json("record", {"ignoreNullFields": "false"}).alias("record")
    )
    table = TableFolder(crm.spark, folder).table(PAGES_TABLE)
    table.replace(
        _paginate_records(
            *with_row_index(json_records, "position"), page_size, object_name
        )
    )
    return PagedResponse(table, records.schema["record"].dataType.toNullable())


def _to_api_format(value: Column, data_type: DataType) -> Column:
    """Format the timestamps in ``value`` as API strings, including in nested parent records."""
    if isinstance(data_type, StructType):
        fields = (
            _to_api_format(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return format_timestamp(value) if data_type == TIMESTAMP else value


def _paginate_records(
    records: DataFrame, total: int, page_size: int, object_name: str
) -> DataFrame:
    """Group records into response pages, each named after the offset of its first record."""

    def get_page_name(offset: Column) -> Column:
        return when(offset == 0, FIRST_PAGE).otherwise(concat(lit("from-"), offset))

    if not total:
        records = records.sparkSession.range(1).selectExpr(
            "'' AS record", "id AS position"
        )
    offset = col("offset")
    position = col("position")
    sorted_records = sort_array(collect_list(struct(position, "record")))["record"]
    pages = records.groupBy((position - position % page_size).alias("offset"))
    is_last_page = offset + page_size >= total
    cursor = format_string(
        '"nextRecordsUrl":"/query/%s",', get_page_name(offset + page_size)
    )
    body = format_string(
        f'{{"totalSize":{total},"done":%s,%s"records":[%s]}}',
        is_last_page,
        when(is_last_page, "").otherwise(cursor),
        array_join(sorted_records, ","),
    )
    return pages.agg(
        (call_function("div", offset, lit(page_size)) + 1).alias("page_id"),
        lit(1).alias("run_id"),
        lit(object_name).alias("object_name"),
        get_page_name(offset).alias("page_name"),
        lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}")
        .cast(TIMESTAMP)
        .alias("fetched_at"),
        body.alias("body"),
    ).to(SCHEMAS["response_pages"])
