"""Queries that write named tables and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs import reports
from crmloom.jobs.exports import export_deals
from crmloom.jobs.reports import ATTRIBUTION_TABLE, DEALS_TABLE, FORECASTS_TABLE
from crmloom.operators.reshape import union_with_batch_name
from crmloom.plans import extracts
from crmloom.plans.roster import get_current_members
from crmloom.queries import shared_sql as sql
from crmloom.queries.attribution import WON_FORECAST_ATTRIBUTION_SQL
from crmloom.queries.defaults import REPORTING_YEAR, resolve_output_folder
from crmloom.sources.roster import ROSTER_TABLE, read_roster
from crmloom.sources.stored import Crm


def scan_named_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the roster as the CSV table ``Sales Members``; read one entry per member from it."""
    folder = resolve_output_folder(spark, output, "csv")
    folder.write({ROSTER_TABLE: Crm(spark, data_dir)["sales_members"]})
    return get_current_members(read_roster(spark, folder.path))


SCAN_NAMED_TABLE_SQL = f"""
WITH {sql.MEMBERS_CTE} SELECT member_id, row_no, member_name, team, times_listed FROM members
"""


def sink_replace_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all deals and forecasts, overwrite the deals with won deals, and read both back."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output, file_format)
    folder.write({DEALS_TABLE: crm["opportunity"], FORECASTS_TABLE: crm["forecast"]})
    folder.write({DEALS_TABLE: crm["opportunity"].filter(extracts.is_won())})
    columns_by_table = {
        DEALS_TABLE: ["opportunity_id AS record_id", "opportunity_name AS title"],
        FORECASTS_TABLE: ["forecast_id AS record_id", "product_family AS title"],
    }
    tables = {
        name: folder.read(name).selectExpr(*columns, "created_date", "amount")
        for name, columns in columns_by_table.items()
    }
    return union_with_batch_name(tables, "table_name")


SINK_REPLACE_TABLE_SQL = """
SELECT 'Opportunity Data' AS table_name, opportunity_id AS record_id, opportunity_name AS title,
       created_date, amount
FROM opportunity WHERE stage_name = 'Closed Won'
UNION ALL
SELECT 'Forecast Data', forecast_id, product_family, created_date, amount FROM forecast
"""


def sink_report_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the three attribution report tables from stored tables and return the written rows."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output, file_format)
    won_deals = extracts.extract_won_deals(crm, year)
    forecasts = extracts.extract_forecasts(crm)
    reports.write_attribution_tables(folder, won_deals, forecasts)
    columns_by_table = {
        DEALS_TABLE: ["Id", "`Account.Name`", "Amount"],
        FORECASTS_TABLE: ["Id", "`Account__r.Name`", "Amount__c"],
        ATTRIBUTION_TABLE: ["Oppo Id", "`Account.Name`", "Attributable Forecasts"],
    }
    tables = {
        name: folder.read(name)
        .select(*columns)
        .toDF("record_id", "account_name", "amount")
        for name, columns in columns_by_table.items()
    }
    return union_with_batch_name(tables, "table_name")


SINK_REPORT_BUNDLE_SQL = f"""
WITH report AS ({WON_FORECAST_ATTRIBUTION_SQL})
SELECT 'Final_raw' AS table_name, oppo_id AS record_id, account_name,
       attributable_forecasts AS amount
FROM report
UNION ALL
SELECT DISTINCT 'Opportunity Data', oppo_id, account_name, oppo_revenue FROM report
UNION ALL
SELECT 'Forecast Data', forecast_id, account_name, amount
FROM forecast LEFT JOIN crm_account USING (account_id) WHERE account_id IS NOT NULL
"""


def sink_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all deals as nested JSON Lines and return each raw line with its parsed values."""
    table = export_deals(
        Crm(spark, data_dir), resolve_output_folder(spark, output).path
    )
    record = from_json("value", table.read().schema, {"mode": "FAILFAST"})
    return (
        spark.read.text(table.path)
        .withColumn("record", record)
        .selectExpr(
            "record.Id AS opportunity_id",
            "record.Name AS opportunity_name",
            "record.CreatedDate AS created_text",
            "record.CloseDate AS close_text",
            "record.Amount AS amount",
            "record.Account.Name AS account_name",
            "record.Owner.Name AS owner_name",
            "record.Owner.UserRegion__c AS owner_region",
            "value AS json_line",
        )
    )
