"""Streaming jobs that replay complete stored tables and return the final output table.

Each call starts a new stream with its own scratch folder. To monitor a landing folder and resume
from a checkpoint, call the ``keep_`` functions in ``crmloom.streaming`` or use ``crmloom stream``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from crmloom.functions.fiscal import FiscalYear
from crmloom.operators.reshape import union_with_batch_name
from crmloom.plans.extracts import get_won_deals
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import REPORTING_YEAR, resolve_output_folder
from crmloom.queries.ownership import LEAD_OWNERSHIP_SQL
from crmloom.sources.service import SERVICE_OBJECTS
from crmloom.sources.stored import Crm
from crmloom.streaming import deals, leads, pages
from crmloom.streaming.sources import replay


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed response pages into one typed table per object and return the records."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    pages.keep_object_tables(replay(crm, "response_pages"), folder).awaitTermination()
    columns = ["account_id", "lead_id", "created_date", "amount"]
    tables = {
        obj.name: pages.read_object_records(folder, obj, columns).withColumnRenamed(
            obj.id_column, "record_id"
        )
        for obj in SERVICE_OBJECTS
    }
    parent_id = coalesce("account_id", "lead_id").alias("parent_id")
    return union_with_batch_name(tables, "object_name").select(
        "object_name", "record_id", "page_id", parent_id, "created_date", "amount"
    )


STREAM_PAGE_INGEST_SQL = f"""
WITH {sql.LATEST_RECORDS_CTE}
SELECT object_name, r ->> 'Id' AS record_id, page_id, r ->> parent_field AS parent_id,
       {sql.parse_timestamp_sql("r ->> 'CreatedDate'")} AS created_date,
       CAST(r ->> amount_field AS DECIMAL(18, 2)) AS amount
FROM last_copies JOIN {sql.KEY_FIELDS} USING (object_name)
"""


def stream_lead_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each lead's latest SDR, sales and admin owner from the change log stream."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    history_stream = replay(crm, "lead_history")
    leads.keep_lead_owners(
        history_stream, crm["sales_members"], folder
    ).awaitTermination()
    return leads.lead_owners(folder)


STREAM_LEAD_OWNERSHIP_SQL = LEAD_OWNERSHIP_SQL


def stream_team_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily handovers between teams from the change log stream."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    history_stream = replay(crm, "lead_history")
    leads.keep_team_handovers(
        history_stream, crm["sales_members"], folder
    ).awaitTermination()
    return leads.team_handovers(folder)


STREAM_TEAM_HANDOVERS_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE}, {sql.MEMBERS_CTE}
SELECT CAST(created_date AS DATE) AS change_day, coalesce(o.team, 'Unmapped') AS old_team,
       coalesce(n.team, 'Unmapped') AS new_team, count(*) AS change_count,
       count(*) FILTER (field_name = 'ownerAssignment') AS assigned_count
FROM timed
LEFT JOIN members o ON o.member_id = old_value
LEFT JOIN members n ON n.member_id = new_value
GROUP BY ALL
"""


def stream_reassignment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect leads caught in routing loops: bursts of owner changes in quick succession."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    leads.keep_reassignment_bursts(
        replay(crm, "lead_history"), folder
    ).awaitTermination()
    return leads.reassignment_bursts(folder)


STREAM_REASSIGNMENT_BURSTS_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE},
marked AS (
    SELECT lead_id, created_date, created_date > INTERVAL 30 MINUTE + lag(created_date) OVER (
               PARTITION BY lead_id ORDER BY created_date) AS after_break
    FROM timed),
numbered AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (PARTITION BY lead_id ORDER BY created_date) AS burst
    FROM marked)
SELECT lead_id, min(created_date) AS first_change, max(created_date) AS last_change,
       count(*) AS change_count
FROM numbered GROUP BY lead_id, burst HAVING count(*) >= 3
"""


def stream_forecast_attribution(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Incrementally update each won deal's forecast label from the forecast stream."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    deals.keep_deal_labels(
        get_won_deals(crm, year), replay(crm, "forecast"), folder
    ).awaitTermination()
    return deals.deal_labels(folder)


STREAM_FORECAST_ATTRIBUTION_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT opportunity_id, later_count, earlier_count, forecast_type FROM {sql.labelled("won")}
"""


def stream_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-stage totals as deals in the feed change stage or are deleted."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    deals.keep_stage_totals(replay(crm, "opportunity_feed"), folder).awaitTermination()
    return folder.read(deals.STAGE_TOTALS)


STREAM_STAGE_TOTALS_SQL = f"""
WITH {sql.LATEST_DEAL_VERSIONS_CTE}
SELECT stage_name, currency_iso_code, count(*) AS deal_count,
       sum(coalesce(amount, 0)) AS total_amount
FROM latest WHERE is_deleted IS NOT TRUE GROUP BY ALL
"""


def stream_win_followups(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Match won deals in the feed to subsequent forecasts using a stream-stream join."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark)
    feed = replay(crm, "opportunity_feed")
    forecasts = replay(crm, "forecast")
    deals.start_win_followups_stream(feed, forecasts, folder, days).awaitTermination()
    return deals.win_followups(folder)


STREAM_WIN_FOLLOWUPS_SQL = """
SELECT DISTINCT delivery_id, forecast_id, opportunity_id, account_id, modified_at, f.created_date,
       f.amount, f.currency_iso_code
FROM opportunity_feed JOIN forecast f USING (account_id)
WHERE stage_name = 'Closed Won' AND is_deleted IS NOT TRUE AND opportunity_id IS NOT NULL
  AND f.created_date >= modified_at AND f.created_date < modified_at + INTERVAL 30 DAY
"""
