"""Exports to folders of JSON Lines files, with null fields written explicitly."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from crmloom.functions.times import format_date, format_timestamp
from crmloom.plans.adhoc import run_query
from crmloom.plans.objects import with_parents
from crmloom.sources.stored import Crm
from crmloom.sources.tables import Table, TableFolder

DEAL_EXPORT_TABLE = "Deal Export"
QUERY_RESULT_TABLE = "Answer"


def export_deals(crm: Crm, folder: str) -> Table:
    """Export all deals as nested records, using the service's field names and time formats.

    A parent struct is null if its foreign key is null or unmatched.
    """
    deals = with_parents(crm, "opportunity", crm["opportunity"], ["account", "owner"])
    records = deals.select(
        col("opportunity_id").alias("Id"),
        col("opportunity_name").alias("Name"),
        format_timestamp(col("created_date")).alias("CreatedDate"),
        format_date(col("close_date")).alias("CloseDate"),
        col("amount").alias("Amount"),
        _build_parent_struct("account", Name="account_name").alias("Account"),
        _build_parent_struct(
            "owner", Name="user_name", UserRegion__c="user_region"
        ).alias("Owner"),
    )
    return _write_export(records, folder, DEAL_EXPORT_TABLE)


def export_query_result(
    crm: Crm,
    text: str,
    parameters: Mapping[str, Any] | None,
    folder: str,
    **options: Any
) -> Table:
    """Run an ad hoc query and export its full result. ``options`` are passed to ``run_query``."""
    return _write_export(
        run_query(crm, text, parameters, **options), folder, QUERY_RESULT_TABLE
    )


def _build_parent_struct(parent_col: str, **fields: str) -> Column:
    columns = (col(parent_col)[field].alias(name) for name, field in fields.items())
    return when(isnotnull(parent_col), struct(*columns))


def _write_export(df: DataFrame, folder: str, table_name: str) -> Table:
    table = TableFolder(df.sparkSession, folder, "json").table(table_name)
    table.replace(df)
    return table
