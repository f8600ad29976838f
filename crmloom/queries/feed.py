"""Queries that clean the deal feed and merge it into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions import nested, times
from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs import refresh
from crmloom.plans import feed
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import (
    FISCAL_START_MONTH,
    REPORTING_YEAR,
    resolve_output_folder,
)
from crmloom.sources.stored import Crm

STAGE_PERIODS = "Stage Periods"
FIELD_HISTORY = "Deal Field History"
TRACKED_FIELDS = (
    "account_id",
    "stage_name",
    "close_date",
    "amount",
    "owner_id",
    "currency_iso_code",
    "is_deleted",
)

_NESTED_FIELDS = ["account_ref", "owner_ref", "tag_list"]


def strip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop API metadata from the feed's nested records, preserving their structure."""
    feed_df = Crm(spark, data_dir)["opportunity_feed"]
    nested_df = feed_df.select(
        "delivery_id", "opportunity_id", "attributes", *_NESTED_FIELDS
    )
    return nested.strip_metadata(nested_df)


STRIP_METADATA_SQL = """
SELECT delivery_id, opportunity_id,
       CASE WHEN f.account_ref IS NOT NULL THEN {
           'name': f.account_ref.name,
           'parent': CASE WHEN f.account_ref.parent IS NOT NULL
                          THEN {'name': f.account_ref.parent.name} END} END AS account_ref,
       CASE WHEN f.owner_ref IS NOT NULL
            THEN {'name': f.owner_ref.name, 'user_region': f.owner_ref.user_region}
       END AS owner_ref,
       tag_list
FROM opportunity_feed f
"""


def flatten_nested(
    spark: SparkSession, data_dir: str, separator: str = "__"
) -> DataFrame:
    """Flatten the feed's nested records into one column per leaf field."""
    nested_df = Crm(spark, data_dir)["opportunity_feed"].select(
        "delivery_id", *_NESTED_FIELDS
    )
    return nested.flatten(nested_df, separator)


FLATTEN_NESTED_SQL = """
SELECT delivery_id,
       account_ref.attributes.type AS account_ref__attributes__type,
       account_ref.attributes.url AS account_ref__attributes__url,
       account_ref.name AS account_ref__name,
       account_ref.parent.attributes.type AS account_ref__parent__attributes__type,
       account_ref.parent.attributes.url AS account_ref__parent__attributes__url,
       account_ref.parent.name AS account_ref__parent__name,
       owner_ref.attributes.type AS owner_ref__attributes__type,
       owner_ref.attributes.url AS owner_ref__attributes__url,
       owner_ref.name AS owner_ref__name,
       owner_ref.user_region AS owner_ref__user_region,
       tag_list
FROM opportunity_feed
"""


def parse_timestamp(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each feed row's raw ``created_date`` and its parsed timestamp (null if malformed)."""
    feed_df = Crm(spark, data_dir)["opportunity_feed"]
    created_at = times.parse_timestamp(feed_df["created_date"], strict)
    return feed_df.select("delivery_id", "created_date", created_at.alias("created_at"))


PARSE_TIMESTAMP_SQL = f"""
SELECT delivery_id, created_date, {sql.parse_timestamp_sql("created_date")} AS created_at
FROM opportunity_feed
"""


def parse_date(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each feed row's raw ``close_date`` and its parsed date (null if malformed)."""
    feed_df = Crm(spark, data_dir)["opportunity_feed"]
    close_day = times.parse_date(feed_df["close_date"], strict)
    return feed_df.select("delivery_id", "close_date", close_day.alias("close_day"))


PARSE_DATE_SQL = f"""
SELECT delivery_id, close_date, {sql.parse_date_sql("close_date")} AS close_day FROM opportunity_feed
"""


def parse_record_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each delivery's created and close dates, flagging missing or malformed values."""
    return feed.parse_delivery_dates(Crm(spark, data_dir)["opportunity_feed"], strict)


PARSE_RECORD_DATES_SQL = f"""
SELECT DISTINCT delivery_id, {sql.parse_timestamp_sql("created_date")} AS created_at,
       CASE WHEN coalesce(created_date, '') = '' THEN 'missing'
            WHEN created_at IS NULL THEN 'malformed' ELSE 'ok' END AS created_status,
       {sql.parse_date_sql("close_date")} AS close_day,
       CASE WHEN coalesce(close_date, '') = '' THEN 'missing'
            WHEN close_day IS NULL THEN 'malformed' ELSE 'ok' END AS close_status
FROM opportunity_feed
"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest delivery per deal, with dates parsed and deletes kept."""
    return feed.get_latest_deliveries(Crm(spark, data_dir)["opportunity_feed"])


DEDUP_KEEP_LAST_SQL = f"""
WITH {sql.LATEST_DEAL_VERSIONS_CTE}
SELECT opportunity_id, account_id, opportunity_name, stage_name,
       {sql.parse_timestamp_sql("created_date")} AS created_date,
       {sql.parse_date_sql("close_date")} AS close_date,
       amount, owner_id, record_type_id, currency_iso_code, opportunity_type, ramp_up_years,
       business_line, modified_at, delivery_id, is_deleted IS TRUE AS is_deleted
FROM latest
"""


def opportunity_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the deal table, initializing it on the first run."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    if not folder.table(refresh.DEALS_TABLE).exists():
        refresh.write_deal_snapshot(folder, crm["opportunity"])
    refresh.merge_deal_feed(folder, crm["opportunity_feed"])
    return refresh.read_current_deals(folder)


OPPORTUNITY_UPSERT_SQL = f"""
WITH delivered AS ({DEDUP_KEEP_LAST_SQL})
SELECT *, 'kept' AS change_kind FROM opportunity ANTI JOIN delivered USING (opportunity_id)
UNION ALL
SELECT * EXCLUDE (modified_at, delivery_id, is_deleted),
       if(opportunity_id IN (SELECT opportunity_id FROM opportunity), 'updated', 'inserted')
FROM delivered WHERE NOT is_deleted
"""


def opportunity_stage_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history table of deal stages and read it back."""
    table = resolve_output_folder(spark, output).table(STAGE_PERIODS)
    table.replace(feed.build_stage_periods(Crm(spark, data_dir)["opportunity_feed"]))
    return table.read()


OPPORTUNITY_STAGE_PERIODS_SQL = """
WITH versions AS (
    SELECT DISTINCT opportunity_id, modified_at, delivery_id, stage_name,
           coalesce(is_deleted, false) AS is_deleted
    FROM opportunity_feed WHERE opportunity_id IS NOT NULL AND modified_at IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY opportunity_id ORDER BY modified_at, delivery_id) AS n,
           row_number() OVER (PARTITION BY opportunity_id, stage_name, is_deleted
                              ORDER BY modified_at, delivery_id) AS n_in_state
    FROM versions),
islands AS (
    SELECT opportunity_id, stage_name, is_deleted, min(n) AS first_n,
           min(modified_at) AS valid_from, count(*) AS version_count
    FROM numbered GROUP BY opportunity_id, stage_name, is_deleted, n - n_in_state)
SELECT opportunity_id, row_number() OVER in_order AS period_no, stage_name, is_deleted, valid_from,
       lead(valid_from) OVER in_order AS valid_to, version_count
FROM islands WINDOW in_order AS (PARTITION BY opportunity_id ORDER BY first_n)
"""


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage transitions in the feed to show funnel progression and reverted wins."""
    return feed.count_stage_transitions(Crm(spark, data_dir)["opportunity_feed"])


STAGE_TRANSITIONS_SQL = """
WITH versions AS (
    SELECT DISTINCT opportunity_id, modified_at, delivery_id, stage_name FROM opportunity_feed
    WHERE opportunity_id IS NOT NULL AND modified_at IS NOT NULL AND is_deleted IS NOT TRUE),
moves AS (
    SELECT opportunity_id, lag(stage_name) OVER w AS from_stage, stage_name AS to_stage
    FROM versions WINDOW w AS (PARTITION BY opportunity_id ORDER BY modified_at, delivery_id)
    QUALIFY row_number() OVER w > 1 AND from_stage IS DISTINCT FROM to_stage)
SELECT from_stage, to_stage, count(*) AS move_count, count(DISTINCT opportunity_id) AS deal_count
FROM moves GROUP BY ALL
"""


def close_date_slippage(
    spark: SparkSession, data_dir: str, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Find deals whose close date has changed since the snapshot, possibly across fiscal years."""
    crm = Crm(spark, data_dir)
    return feed.find_close_date_changes(
        crm["opportunity"], crm["opportunity_feed"], start_month
    )


CLOSE_DATE_SLIPPAGE_SQL = f"""
SELECT opportunity_id, o.close_date AS old_close_date, d.close_date AS new_close_date, d.stage_name,
       CAST(d.close_date - o.close_date AS INTEGER) AS days_moved,
       CAST(datediff('year', o.close_date - INTERVAL 3 MONTH, d.close_date - INTERVAL 3 MONTH)
            AS INTEGER) AS fiscal_years_moved
FROM opportunity o JOIN ({DEDUP_KEEP_LAST_SQL}) d USING (opportunity_id)
WHERE NOT is_deleted AND d.close_date <> o.close_date
"""


def attribution_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
) -> DataFrame:
    """Refresh the stored won-deal labels from the feed and return the label changes."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    if not folder.table(refresh.DEAL_LABELS_TABLE).exists():
        refresh.write_deal_labels(folder, crm, year)
    return refresh.refresh_deal_labels(folder, crm, crm["opportunity_feed"], year)


ATTRIBUTION_REFRESH_SQL = f"""
WITH {sql.WON_DEALS_CTE}, won_now AS (SELECT * FROM ({OPPORTUNITY_UPSERT_SQL}) WHERE {sql.IS_WON_IN_YEAR})
SELECT opportunity_id, stored.forecast_type AS old_type, rebuilt.forecast_type AS new_type
FROM {sql.labelled("won")} stored FULL JOIN {sql.labelled("won_now")} rebuilt USING (opportunity_id)
WHERE stored.forecast_type IS DISTINCT FROM rebuilt.forecast_type
"""


def opportunity_field_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fields: Sequence[str] = TRACKED_FIELDS,
) -> DataFrame:
    """Write a field-level change log from the feed's full-row deal versions and read it back."""
    crm = Crm(spark, data_dir)
    table = resolve_output_folder(spark, output).table(FIELD_HISTORY)
    table.replace(
        feed.detect_field_changes(crm["opportunity"], crm["opportunity_feed"], fields)
    )
    return table.read()


OPPORTUNITY_FIELD_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT opportunity_id, delivery_id, modified_at, account_id, stage_name, amount,
           owner_id, currency_iso_code, {sql.parse_date_sql("close_date")} AS close_date,
           is_deleted IS TRUE AS is_deleted
    FROM opportunity_feed WHERE opportunity_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, false AS is_deleted FROM opportunity),
fields AS (
    SELECT delivery_id, opportunity_id, modified_at, unnest({list(TRACKED_FIELDS)}) AS field_name,
           unnest([{
               ", ".join(f"CAST({field} AS VARCHAR)" for field in TRACKED_FIELDS)
           }]) AS new_value
    FROM versions)
SELECT delivery_id, field_name, opportunity_id, modified_at,
       lag(new_value) OVER in_order AS old_value, new_value
FROM fields
WINDOW in_order AS (
    PARTITION BY opportunity_id, field_name
    ORDER BY modified_at NULLS FIRST, delivery_id NULLS FIRST)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
"""
