"""End-to-end jobs: reports and extracts from saved API response pages, and ad hoc queries."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs import reports
from crmloom.jobs.bridge import BRIDGE_TABLE, write_open_deal_bridge
from crmloom.jobs.exports import export_query_result
from crmloom.jobs.load import NESTED_PARENTS, load_objects
from crmloom.jobs.reply_pages import PAGE_SIZE, write_reply_pages
from crmloom.jobs.scorecard import SCORECARD_TABLE, write_scorecard
from crmloom.jobs.whole_runs import OTHER_RECORDS_TABLE, write_whole_runs
from crmloom.operators.reshape import stack, union_with_batch_name
from crmloom.plans.ownership import SameTeam
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import (
    FISCAL_START_MONTH,
    HOUSE_ACCOUNT_ID,
    REPORTING_YEAR,
    resolve_output_folder,
)
from crmloom.queries.pages import PAGE_CHAIN_ORDER_SQL
from crmloom.sources.pages import read_pages
from crmloom.sources.service import OPPORTUNITY, SERVICE_OBJECTS
from crmloom.sources.stored import Crm


def won_forecast_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write the three-table attribution report from saved pages and return its main table."""
    folder = resolve_output_folder(spark, output)
    reports.write_attribution_report(read_pages(spark, data_dir), folder, year, strict)
    return folder.read(reports.ATTRIBUTION_TABLE).toDF(*reports.ATTRIBUTION_HEADERS)


_PAGE_EXTRACT_CTES = f"""{sql.LATEST_RECORDS_CTE},
deals AS (
    SELECT * FROM (SELECT {sql.DEAL_FIELDS} FROM last_copies WHERE object_name = 'Opportunity')
    WHERE record_type_name = 'Main Opportunity' AND close_date {sql.IN_FISCAL_YEAR}),
forecasts AS (SELECT {sql.FORECAST_FIELDS} FROM last_copies WHERE object_name = 'Forecast__c')"""

WON_FORECAST_REPORT_SQL = f"""
WITH {_PAGE_EXTRACT_CTES}, won AS (SELECT * FROM deals WHERE stage_name = 'Closed Won')
{sql.attribution_report("won", "forecasts")}
"""


def lead_owner_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    same_team: SameTeam = "old",
    strict: bool = False,
) -> DataFrame:
    """Write the ownership report from saved change log pages and the roster, and read it back."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    pages_df = read_pages(spark, data_dir)
    members_df = crm["sales_members"]
    reports.write_ownership_report(pages_df, members_df, folder, same_team, strict)
    return folder.read(reports.OWNERSHIP_TABLE).toDF(*reports.OWNERSHIP_HEADERS)


LEAD_OWNER_REPORT_SQL = f"""
WITH {sql.LATEST_RECORDS_CTE}, {sql.MEMBERS_CTE},
changes AS (
    SELECT * FROM (SELECT {sql.HISTORY_FIELDS} FROM last_copies WHERE object_name = 'LeadHistory')
    WHERE {sql.IS_OWNER_CHANGE} AND lead_id IS NOT NULL)
{sql.ownership_report()}
"""


def deal_and_forecast_extracts(
    spark: SparkSession,
    data_dir: str,
    year: FiscalYear = REPORTING_YEAR,
    excluded_accounts: Collection[str] = (HOUSE_ACCOUNT_ID,),
    strict: bool = False,
) -> DataFrame:
    """Union the year's not-won deals with non-excluded accounts' forecasts, from saved pages."""
    pages_df = read_pages(spark, data_dir)
    extracts = reports.extract_deals_and_forecasts(
        pages_df, year, excluded_accounts, strict
    )
    deals_df = extracts.deals.selectExpr(
        "opportunity_id AS record_id",
        "account_id",
        "account_name",
        "created_date",
        "close_date AS due_date",
        "amount",
        "currency_iso_code",
        "owner_id AS user_id",
        "owner_name AS user_name",
        "owner_region AS region",
        "business_line",
        "opportunity_name",
        "stage_name",
        "opportunity_type",
        "ramp_up_years",
    )
    forecasts_df = extracts.forecasts.withColumnsRenamed(
        {
            "forecast_id": "record_id",
            "forecast_date": "due_date",
            "created_by_id": "user_id",
            "created_by_name": "user_name",
            "account_region": "region",
        }
    )
    return union_with_batch_name(
        {"deals": deals_df, "forecasts": forecasts_df}, "extract_name"
    )


DEAL_AND_FORECAST_EXTRACTS_SQL = f"""
WITH {_PAGE_EXTRACT_CTES}
SELECT 'deals' AS extract_name, opportunity_id AS record_id, account_id, account_name, created_date,
       close_date AS due_date, amount, currency_iso_code, owner_id AS user_id,
       owner_name AS user_name, owner_region AS region, business_line, opportunity_name, stage_name,
       opportunity_type, ramp_up_years, NULL AS product_family
FROM deals WHERE stage_name IS DISTINCT FROM 'Closed Won'
UNION ALL
SELECT 'forecasts', forecast_id, account_id, account_name, created_date, forecast_date, amount,
       currency_iso_code, created_by_id, created_by_name, account_region, business_line,
       NULL, NULL, NULL, NULL, product_family
FROM forecasts WHERE account_id <> '{HOUSE_ACCOUNT_ID}'
"""

# Spark SQL: recent lead changes, grouped by field and by the lead's current owner.
CHANGES_BY_OWNER_QUERY = """
SELECT field_name, owner_name, owner_region, count(*) AS change_count,
       count(DISTINCT lead_id) AS lead_count, max(created_date) AS last_change
FROM (SELECT DISTINCT history_id, lead_id, field_name, created_date,
             lead.owner.user_name AS owner_name, lead.owner.user_region AS owner_region
      FROM lead_history
      WHERE created_date >= :since)
GROUP BY ALL
"""


def adhoc_query(
    spark: SparkSession,
    data_dir: str,
    query: str = CHANGES_BY_OWNER_QUERY,
    parameters: Mapping[str, Any] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a query with dotted parent paths, export the result as JSON and read it back."""
    parameters = {"since": REPORTING_YEAR.start} if parameters is None else parameters
    output_path = resolve_output_folder(spark, output).path
    return export_query_result(
        Crm(spark, data_dir), query, parameters, output_path
    ).read()


ADHOC_QUERY_SQL = """
SELECT field_name, user_name AS owner_name, user_region AS owner_region, count(*) AS change_count,
       count(DISTINCT h.lead_id) AS lead_count, max(created_date) AS last_change
FROM (SELECT DISTINCT * FROM lead_history WHERE created_date >= TIMESTAMP '2024-04-01') h
LEFT JOIN crm_lead l ON l.lead_id = h.lead_id
LEFT JOIN crm_user u ON u.user_id = l.owner_id
GROUP BY ALL
"""

# Spark SQL: a fiscal year's main deals, with their account, parent account and owner.
FISCAL_YEAR_DEALS_QUERY = """
SELECT opportunity_id, account.parent.account_id, account.parent.account_name, account_id,
       account.account_name, opportunity_name, close_date, amount, owner.user_name
FROM opportunity
WHERE record_type.record_type_name = 'Main Opportunity'
  AND close_date >= :fy_start AND close_date < :fy_end
"""
PREVIOUS_YEAR = FiscalYear(as_of=date(2024, 2, 29), start_month=FISCAL_START_MONTH)


def adhoc_fiscal_extract(
    spark: SparkSession,
    data_dir: str,
    query: str = FISCAL_YEAR_DEALS_QUERY,
    year: FiscalYear = PREVIOUS_YEAR,
    output: str | None = None,
    separator: str = "__",
) -> DataFrame:
    """Run a query for a fiscal year and export the result, naming parent columns by full path."""
    crm = Crm(spark, data_dir)
    output_path = resolve_output_folder(spark, output).path
    return export_query_result(
        crm, query, None, output_path, year=year, separator=separator
    ).read()


ADHOC_FISCAL_EXTRACT_SQL = f"""
SELECT opportunity_id, p.account_id AS account__parent__account_id,
       p.account_name AS account__parent__account_name, o.account_id,
       a.account_name AS account__account_name, opportunity_name, close_date, amount,
       user_name AS owner__user_name
FROM opportunity o
LEFT JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN crm_account p ON p.account_id = a.parent_account_id
LEFT JOIN crm_user ON user_id = owner_id
WHERE {sql.IS_MAIN_RECORD_TYPE} AND close_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
"""

# Uses the service's field names: all deals, sorted by deal name, which is not a selected field.
DEALS_BY_NAME_QUERY = """
SELECT Id, Account.Id, Account.Name, Owner.Name, Amount FROM Opportunity
ORDER BY Name DESC NULLS LAST, Id
"""


def adhoc_reply_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Write the sorted deals as nested records in a paginated response, and read them back.

    Use ``write_reply_pages`` to do the same for an arbitrary query.
    """
    crm = Crm(spark, data_dir)
    output_path = resolve_output_folder(spark, output).path
    response = write_reply_pages(
        crm,
        DEALS_BY_NAME_QUERY,
        output_path,
        page_size,
        OPPORTUNITY.name,
        service_names=True,
    )
    return response.records().selectExpr(
        "record.Id AS opportunity_id",
        "page_no",
        "record_no",
        "CAST(record.Account AS struct<id: string, name: string>) AS account",
        "CAST(record.Owner AS struct<name: string>) AS owner",
        "record.Amount AS amount",
    )


ADHOC_REPLY_PAGES_SQL = """
SELECT opportunity_id, place // 2000 + 1 AS page_no, CAST(place % 2000 + 1 AS INTEGER) AS record_no,
       CASE WHEN a.account_id IS NOT NULL
            THEN {'id': a.account_id, 'name': account_name} END AS account,
       CASE WHEN user_id IS NOT NULL THEN {'name': user_name} END AS owner, amount
FROM (SELECT *, row_number() OVER (
          ORDER BY opportunity_name DESC NULLS LAST, opportunity_id) - 1 AS place
      FROM opportunity) o
LEFT JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN crm_user ON user_id = owner_id
"""


def complete_run_extract(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write typed tables for complete runs only, and return their records numbered per run."""
    folder = resolve_output_folder(spark, output)
    write_whole_runs(read_pages(spark, data_dir), folder, strict)
    known_object_dfs = (
        folder.read(obj.name).withColumnRenamed(obj.id_column, "record_id")
        for obj in SERVICE_OBJECTS
    )
    return stack([*known_object_dfs, folder.read(OTHER_RECORDS_TABLE)]).select(
        "run_id",
        "record_no",
        "page_id",
        "object_name",
        "record_id",
        coalesce("account_id", "lead_id").alias("parent_id"),
        "created_date",
        "amount",
    )


COMPLETE_RUN_EXTRACT_SQL = f"""
WITH {sql.RECORD_VERSIONS_CTE},
walked AS (
    SELECT * FROM saves JOIN ({PAGE_CHAIN_ORDER_SQL}) USING (run_id, page_name)
    WHERE readable AND page_no IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, page_name))
SELECT run_id, records_before + record_no AS record_no, page_id, object_name,
       r ->> 'Id' AS record_id, r ->> parent_field AS parent_id,
       {sql.parse_timestamp_sql("r ->> 'CreatedDate'")} AS created_date,
       CAST(r ->> amount_field AS DECIMAL(18, 2)) AS amount
FROM walked JOIN copies USING (page_id, object_name) LEFT JOIN {sql.KEY_FIELDS} USING (object_name)
WHERE run_id IN (SELECT run_id FROM walked WHERE next_page IS NULL)
"""


def member_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
) -> DataFrame:
    """Write one row per roster member, counting credited leads, wins and forecast follow-ups."""
    folder = resolve_output_folder(spark, output)
    write_scorecard(Crm(spark, data_dir), folder, year)
    return folder.read(SCORECARD_TABLE)


MEMBER_SCORECARD_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}, {sql.MEMBERS_CTE}, {sql.WON_DEALS_CTE},
credited AS (
    SELECT member_id
    FROM (SELECT *, unnest([new_value, old_value]) AS member_id, unnest([1, 2]) AS step
          FROM changes)
    JOIN members USING (member_id) WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, team
        ORDER BY created_date DESC NULLS FIRST, history_id DESC, step DESC) = 1),
wins AS (
    SELECT opportunity_id, owner_id AS member_id, count(forecast_id) AS later,
           count(*) FILTER (created_by_id = owner_id) AS own
    FROM won LEFT JOIN forecast f ON f.account_id = won.account_id AND f.created_date >= close_date
    GROUP BY ALL)
SELECT m.member_id, member_name, team,
       (SELECT count(*) FROM credited c WHERE c.member_id = m.member_id) AS lead_count,
       count(later) AS won_count, count(*) FILTER (own > 0) AS own_followup_count,
       count(*) FILTER (later > 0 AND own = 0) AS other_followup_count,
       count(*) FILTER (later = 0) AS no_followup_count
FROM members m LEFT JOIN wins USING (member_id) GROUP BY m.member_id, member_name, team
"""


def load_object_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Normalize saved pages into object tables, and return the accounts, users and leads found."""
    output_path = resolve_output_folder(spark, output).path
    load_objects(read_pages(spark, data_dir), output_path, strict)
    parent_dfs = {table: Crm(spark, output_path)[table] for table in NESTED_PARENTS}
    return union_with_batch_name(parent_dfs, "table_name").select(
        "table_name",
        coalesce("account_id", "user_id", "lead_id").alias("record_id"),
        coalesce("account_name", "user_name").alias("record_name"),
        coalesce("region", "user_region").alias("region"),
        "sdr_owner_id",
        "sales_owner_id",
        "owner_id",
    )


LOAD_OBJECT_TABLES_SQL = f"""
WITH {sql.LATEST_RECORDS_CTE},
sightings AS (
    SELECT table_name, r ->> id_path AS record_id, r -> parent_path AS parent, region_field,
           page_id, record_no
    FROM last_copies JOIN (VALUES
        ('Opportunity', 'crm_account', '$.Account', '$.AccountId', NULL),
        ('Opportunity', 'crm_user', '$.Owner', '$.OwnerId', 'UserRegion__c'),
        ('Forecast__c', 'crm_account', '$.Account__r', '$.Account__c', 'Region__c'),
        ('Forecast__c', 'crm_user', '$.CreatedBy', '$.CreatedById', NULL),
        ('LeadHistory', 'crm_lead', '$.Lead', '$.LeadId', NULL),
        ('LeadHistory', 'crm_user', '$.Lead.Owner', '$.Lead.OwnerId', NULL)
    ) places(object_name, table_name, parent_path, id_path, region_field) USING (object_name)),
last_seen AS (
    SELECT table_name, record_id, last(parent ORDER BY page_id, record_no) AS parent,
           last(parent ->> region_field ORDER BY page_id, record_no)
               FILTER (region_field IS NOT NULL) AS region
    FROM sightings WHERE record_id IS NOT NULL AND json_type(parent) = 'OBJECT' GROUP BY ALL)
SELECT table_name, record_id, parent ->> 'Name' AS record_name, region
FROM last_seen WHERE table_name <> 'crm_lead'
UNION ALL BY NAME
SELECT table_name, record_id, parent ->> 'SDROwner__c' AS sdr_owner_id,
       parent ->> 'SalesOwner__c' AS sales_owner_id, parent ->> 'OwnerId' AS owner_id
FROM last_seen WHERE table_name = 'crm_lead'
"""


def open_deal_bridge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 3, 1),
) -> DataFrame:
    """Write monthly open deal counts and amounts by movement: added, carried, won, lost, deleted."""
    folder = resolve_output_folder(spark, output)
    write_open_deal_bridge(Crm(spark, data_dir), folder, first_month, last_month)
    return folder.read(BRIDGE_TABLE)


OPEN_DEAL_BRIDGE_SQL = """
WITH versions AS (
    SELECT opportunity_id, stage_name, amount, currency_iso_code, modified_at, delivery_id,
           is_deleted
    FROM opportunity_feed WHERE opportunity_id IS NOT NULL AND modified_at IS NOT NULL
    UNION ALL BY NAME
    SELECT opportunity_id, stage_name, amount, currency_iso_code FROM opportunity),
instants AS (
    SELECT make_date(2025, month, 1) AS month_start, side,
           make_date(2025, month + side, 1) AS instant
    FROM range(1, 4) months(month), range(2) sides(side)),
states AS (
    SELECT *, CASE WHEN is_deleted THEN 'deleted' WHEN stage_name = 'Closed Won' THEN 'won'
                   WHEN stage_name = 'Closed Lost' THEN 'lost' ELSE 'open' END AS state
    FROM instants JOIN versions ON coalesce(modified_at < instant, true)
    QUALIFY row_number() OVER (PARTITION BY month_start, side, opportunity_id
                               ORDER BY modified_at DESC NULLS LAST, delivery_id DESC) = 1),
moves AS (
    SELECT *, max(state) FILTER (side = 0) OVER deal AS earlier,
              max(state) FILTER (side = 1) OVER deal AS later
    FROM states WINDOW deal AS (PARTITION BY month_start, opportunity_id))
SELECT month_start,
       CASE WHEN later <> 'open' THEN later WHEN earlier = 'open' THEN 'carried'
            ELSE 'added' END AS movement,
       currency_iso_code, count(*) FILTER (side = 0) AS opening_count,
       coalesce(sum(amount) FILTER (side = 0), 0) AS opening_amount,
       count(*) FILTER (side = 1) AS closing_count,
       coalesce(sum(amount) FILTER (side = 1), 0) AS closing_amount
FROM moves WHERE state = 'open' GROUP BY ALL
"""
