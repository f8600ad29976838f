"""DuckDB SQL fragments shared by the reference statements that accompany the queries."""

IN_FISCAL_YEAR = "BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'"
IS_MAIN_RECORD_TYPE = """record_type_id IN (
    SELECT record_type_id FROM record_type WHERE record_type_name = 'Main Opportunity')"""
IS_WON_IN_YEAR = f"{IS_MAIN_RECORD_TYPE} AND stage_name = 'Closed Won' AND close_date {IN_FISCAL_YEAR}"
IS_OWNER_CHANGE = (
    "field_name IN ('Owner', 'ownerAssignment') AND data_type = 'EntityId'"
)

WON_DEALS_CTE = f"won AS (SELECT * FROM opportunity WHERE {IS_WON_IN_YEAR})"
NOT_WON_DEALS_CTE = f"""not_won AS (
    SELECT * FROM opportunity
    WHERE {IS_MAIN_RECORD_TYPE} AND stage_name IS DISTINCT FROM 'Closed Won' AND close_date {IN_FISCAL_YEAR})"""

ALL_OWNER_CHANGES_CTE = (
    f"all_changes AS (SELECT DISTINCT * FROM lead_history WHERE {IS_OWNER_CHANGE})"
)
OWNER_CHANGES_CTE = f"{ALL_OWNER_CHANGES_CTE}, changes AS (SELECT * FROM all_changes WHERE lead_id IS NOT NULL)"
TIMESTAMPED_CHANGES_CTE = f"{OWNER_CHANGES_CTE}, timed AS (SELECT * FROM changes WHERE created_date IS NOT NULL)"
MEMBERS_CTE = """members AS (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS times_listed
    FROM sales_members WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY row_no DESC) = 1)"""

DECODED_PAGES_CTE = """saves AS MATERIALIZED (
    SELECT *, coalesce(json_type(doc, '$.records') = 'ARRAY', false) AS readable,
           CASE WHEN json_type(doc, '$.nextRecordsUrl') = 'VARCHAR'
                THEN string_split(doc ->> '$.nextRecordsUrl', '/')[-1] END AS next_page,
           CASE WHEN json_type(doc, '$.totalSize') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(doc ->> '$.totalSize' AS BIGINT) END AS total_size,
           CAST(json_array_length(doc, '$.records') AS INTEGER) AS record_count
    FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS doc
          FROM response_pages))"""
DEDUPED_PAGES_CTE = f"""{DECODED_PAGES_CTE}, counted AS (
    SELECT * FROM saves WHERE readable
    QUALIFY row_number() OVER (PARTITION BY run_id, page_name ORDER BY page_id DESC) = 1)"""
RECORD_VERSIONS_CTE = f"""{DECODED_PAGES_CTE}, copies AS (
    SELECT page_id, object_name, unnest(items) AS r,
           CAST(generate_subscripts(items, 1) AS INTEGER) AS record_no
    FROM (SELECT page_id, object_name, json_extract(doc, '$.records[*]') AS items
          FROM saves WHERE readable))"""
LATEST_RECORDS_CTE = f"""{RECORD_VERSIONS_CTE}, last_copies AS (
    SELECT * FROM copies WHERE (r ->> 'Id') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY object_name, r ->> 'Id' ORDER BY page_id DESC, record_no DESC) = 1)"""
KEY_FIELDS = """(VALUES
    ('Opportunity', 'AccountId', 'Amount'), ('Forecast__c', 'Account__c', 'Amount__c'),
    ('LeadHistory', 'LeadId', NULL)) key_fields(object_name, parent_field, amount_field)"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL parsing ``expr`` as a timestamp in the service's exact format, or else null."""
    return _strict_parse_sql(expr, "%Y-%m-%dT%H:%M:%S.000+0000")


def parse_date_sql(expr: str) -> str:
    """Return SQL parsing ``expr`` as a date in the service's exact format, or else null."""
    return f"CAST({_strict_parse_sql(expr, '%Y-%m-%d')} AS DATE)"


def _strict_parse_sql(expr: str, fmt: str) -> str:
    parsed = f"try_strptime({expr}, '{fmt}')"
    round_trip_check = f"strftime({parsed}, '{fmt}') = ({expr})"
    return f"CASE WHEN year({parsed}) > 0 AND {round_trip_check} THEN {parsed} END"


DEAL_FIELDS = f"""
    r ->> 'Id' AS opportunity_id, r ->> 'AccountId' AS account_id,
    r ->> '$.Account.Name' AS account_name, r ->> 'Name' AS opportunity_name,
    r ->> 'StageName' AS stage_name, {parse_timestamp_sql("r ->> 'CreatedDate'")} AS created_date,
    {parse_date_sql("r ->> 'CloseDate'")} AS close_date, CAST(r ->> 'Amount' AS DECIMAL(18, 2)) AS amount,
    r ->> 'OwnerId' AS owner_id, r ->> '$.Owner.Name' AS owner_name,
    r ->> '$.Owner.UserRegion__c' AS owner_region, r ->> 'CurrencyIsoCode' AS currency_iso_code,
    r ->> 'Type' AS opportunity_type,
    CAST(r ->> 'Ramp_up_time_years__c' AS DOUBLE) AS ramp_up_years,
    r ->> 'BusinessLine__c' AS business_line, r ->> '$.RecordType.Name' AS record_type_name"""
FORECAST_FIELDS = f"""
    r ->> 'Id' AS forecast_id, r ->> 'Account__c' AS account_id,
    r ->> '$.Account__r.Name' AS account_name,
    {parse_timestamp_sql("r ->> 'CreatedDate'")} AS created_date,
    {parse_date_sql("r ->> 'Date__c'")} AS forecast_date,
    CAST(r ->> 'Amount__c' AS DECIMAL(18, 2)) AS amount,
    r ->> 'CreatedById' AS created_by_id, r ->> '$.CreatedBy.Name' AS created_by_name,
    r ->> '$.Account__r.Region__c' AS account_region, r ->> 'CurrencyIsoCode' AS currency_iso_code,
    r ->> 'Business_line__c' AS business_line, r ->> 'Product_Family__c' AS product_family"""
HISTORY_FIELDS = f"""
    r ->> 'Id' AS history_id, r ->> 'LeadId' AS lead_id, r ->> 'Field' AS field_name,
    r ->> 'OldValue' AS old_value, r ->> 'NewValue' AS new_value, r ->> 'DataType' AS data_type,
    r ->> 'CreatedById' AS created_by_id, {parse_timestamp_sql("r ->> 'CreatedDate'")} AS created_date,
    r ->> '$.Lead.SDROwner__c' AS lead_sdr_owner_id,
    r ->> '$.Lead.SalesOwner__c' AS lead_sales_owner_id, r ->> '$.Lead.OwnerId' AS lead_owner_id,
    r ->> '$.Lead.Owner.Name' AS lead_owner_name"""

LATEST_DEAL_VERSIONS_CTE = """latest AS (
    SELECT * FROM opportunity_feed WHERE opportunity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id ORDER BY modified_at DESC NULLS LAST, delivery_id DESC) = 1)"""


def labelled(
    deals: str, forecasts: str = "forecast", join_key: str = "account_id"
) -> str:
    """Return a subquery that adds forecast counts and a label to deals via correlated counts."""
    return f"""(
    SELECT *, CASE WHEN later_count = 0 THEN 'No Forecast Created'
                   WHEN earlier_count = 0 THEN 'New Forecast Created After Won Oppo'
                   ELSE 'Could be from Recurring Forecast' END AS forecast_type
    FROM (SELECT d.*,
                 (SELECT count(*) FROM {forecasts} f
                  WHERE f.{join_key} = d.{join_key} AND f.created_date >= d.close_date) AS later_count,
                 (SELECT count(*) FROM {forecasts} f
                  WHERE f.{join_key} = d.{join_key} AND f.created_date < d.close_date) AS earlier_count
          FROM {deals} d))"""


def attribution_report(deals: str, forecasts: str) -> str:
    """Return the attribution report SQL. ``deals`` needs ``account_name`` and ``owner_name``."""

    def forecast_totals_sql(comparison_op: str) -> str:
        return f"""(
        SELECT d.opportunity_id, sum(coalesce(f.amount, 0)) AS total
        FROM {deals} d JOIN {forecasts} f
          ON f.account_id = d.account_id AND f.created_date {comparison_op} d.close_date
        WHERE f.currency_iso_code IS NOT NULL GROUP BY d.opportunity_id, f.currency_iso_code)"""

    return f"""
    SELECT opportunity_id AS oppo_id, account_id, account_name, opportunity_name AS oppo_name,
           stage_name, created_date AS oppo_created_date, close_date AS oppo_close_date,
           amount AS oppo_revenue, owner_id AS oppo_owner_id, owner_name AS oppo_owner,
           currency_iso_code, opportunity_type AS oppo_type, ramp_up_years, forecast_type,
           later.total AS attributable_forecasts, earlier.total AS not_attributable_forecasts
    FROM {labelled(deals, forecasts)}
    LEFT JOIN {forecast_totals_sql(">=")} later USING (opportunity_id)
    LEFT JOIN {forecast_totals_sql("<")} earlier USING (opportunity_id)"""


def latest_writes_sql(changes: str = "changes", stays: str = "old") -> str:
    """Return a subquery for the latest owner write per lead and team. Requires ``members``."""
    return f"""(
    SELECT w.*, coalesce(m.team, 'Unmapped') AS team, m.member_name,
           count(*) OVER (PARTITION BY lead_id, coalesce(m.team, 'Unmapped')) AS write_count
    FROM (SELECT lead_id, history_id, created_date, 'new' AS side, new_value AS owner_id
          FROM {changes}
          UNION ALL
          SELECT lead_id, history_id, created_date, 'old', old_value FROM {changes}) w
    LEFT JOIN members m ON m.member_id = w.owner_id
    QUALIFY row_number() OVER (
        PARTITION BY lead_id, coalesce(m.team, 'Unmapped')
        ORDER BY created_date DESC NULLS FIRST, history_id DESC, side = '{stays}' DESC) = 1)"""


def ownership_report(stays: str = "old") -> str:
    """Return the ownership report SQL. Requires the ``changes`` and ``members`` CTEs."""
    return f"""
    SELECT lead_id,
           max(owner_id) FILTER (team = 'SDR Owner') AS sdr_owner_id,
           max(owner_id) FILTER (team = 'Sales Owner') AS sales_owner_id,
           max(owner_id) FILTER (team = 'Admin') AS admin_id,
           max(owner_id) FILTER (team = 'Unmapped') AS unmapped_id,
           max(member_name) FILTER (team = 'SDR Owner') AS sdr_owner_name,
           max(member_name) FILTER (team = 'Sales Owner') AS sales_owner_name,
           max(member_name) FILTER (team = 'Admin') AS admin_name
    FROM {latest_writes_sql(stays=stays)} GROUP BY lead_id"""
