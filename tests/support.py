"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from crmloom.sources.files import Location
from crmloom.sources.schemas import SCHEMAS

# Disable auto-broadcast and AQE so that joins shuffle, as they would between two large tables.
SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def write_rows(path, table, rows):
    """Write dicts to a single Parquet file with the table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder, **tables):
    """Write every CRM table to ``folder``. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_df(spark, table, rows):
    return spark.createDataFrame(list(rows), SCHEMAS[table])


def make_page(
    page_id, name, records, next_page=None, object_name="Opportunity", run_id=1
):
    """Build an API response page row. ``records`` is either a list of records or the raw body."""
    body = records
    if isinstance(records, list):
        cursor = {"nextRecordsUrl": f"/query/{next_page}"} if next_page else {}
        body = json.dumps({"totalSize": len(records), **cursor, "records": records})
    return {
        "page_id": page_id,
        "run_id": run_id,
        "object_name": object_name,
        "page_name": name,
        "fetched_at": datetime(2025, 1, 1),
        "body": body,
    }


def run_duckdb_sql(statement, data_dir):
    """Run DuckDB SQL against the CRM tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list of tuples to a Counter for unordered comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(_normalize_value(tuple(row)) for row in rows)


def get_final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_at_commit(table, committed=False):
    """Return a context manager that makes a write to ``table`` raise ``Stop`` at commit time.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_move_to = Location.move_to

    def failing_move_to(location, target):
        is_commit = f"/_incoming/{table}/" in location.path
        if committed or not is_commit:
            original_move_to(location, target)
        if is_commit:
            raise Stop

    return mock.patch.object(Location, "move_to", failing_move_to)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_counts = Counter(
        df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.8g}" if not abs(value) < 1e-9 else "0"
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
