"""Queries on lead ownership changes over time."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans import lead_flow
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import (
    FISCAL_START_MONTH,
    REPORTING_YEAR,
    resolve_output_folder,
)
from crmloom.sources.stored import Crm

OWNERSHIP_PERIODS = "Ownership Periods"


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all owner changes in replay order, both globally and per lead."""
    return lead_flow.with_replay_order(Crm(spark, data_dir)["lead_history"])


SORT_MULTI_KEY_SQL = f"""
WITH {sql.ALL_OWNER_CHANGES_CTE}
SELECT history_id, lead_id, created_date, old_value, new_value,
       row_number() OVER (
           ORDER BY lead_id NULLS LAST, created_date NULLS LAST, history_id) AS overall_position,
       row_number() OVER (
           PARTITION BY lead_id ORDER BY created_date NULLS LAST, history_id) AS lead_position
FROM all_changes
"""


def ownership_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history table of lead ownership and read it back."""
    table = resolve_output_folder(spark, output).table(OWNERSHIP_PERIODS)
    table.replace(
        lead_flow.build_ownership_periods(Crm(spark, data_dir)["lead_history"])
    )
    return table.read()


OWNERSHIP_PERIODS_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE},
starts AS (
    SELECT * FROM timed WINDOW w AS (PARTITION BY lead_id ORDER BY created_date, history_id)
    QUALIFY row_number() OVER w = 1 OR lag(new_value) OVER w IS DISTINCT FROM new_value)
SELECT lead_id, row_number() OVER in_order AS period_no, new_value AS owner_id,
       created_date AS valid_from, lead(created_date) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY lead_id ORDER BY created_date, history_id)
"""


def history_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log gaps: changes whose old owner differs from the previous change's new owner."""
    return lead_flow.find_log_gaps(Crm(spark, data_dir)["lead_history"])


HISTORY_GAP_AUDIT_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}
SELECT history_id, lead_id, lag(history_id) OVER w AS previous_history_id,
       lag(new_value) OVER w AS expected_owner, old_value AS found_owner, created_date
FROM changes WINDOW w AS (PARTITION BY lead_id ORDER BY created_date NULLS LAST, history_id)
QUALIFY previous_history_id IS NOT NULL AND expected_owner IS DISTINCT FROM found_owner
"""


def lead_owner_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose current owner is not the last logged owner, a sign of missing changes."""
    crm = Crm(spark, data_dir)
    return lead_flow.find_owner_drift(crm["crm_lead"], crm["lead_history"])


LEAD_OWNER_DRIFT_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}
SELECT lead_id, owner_id, new_value AS logged_owner_id, history_id, created_date AS logged_at
FROM crm_lead JOIN changes USING (lead_id)
WINDOW last_first AS (PARTITION BY lead_id ORDER BY created_date DESC NULLS FIRST, history_id DESC)
QUALIFY row_number() OVER last_first = 1 AND owner_id IS DISTINCT FROM new_value
"""


def owner_load_by_month(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Count the leads assigned to each owner at each month end of the fiscal year."""
    crm = Crm(spark, data_dir)
    return lead_flow.compute_monthly_owner_load(
        crm["lead_history"], crm["sales_members"], year
    )


OWNER_LOAD_BY_MONTH_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE}, {sql.MEMBERS_CTE},
month_ends AS (
    SELECT last_day(DATE '2024-04-01' + INTERVAL (n) MONTH) AS month_end FROM range(12) t(n)),
holders AS (
    SELECT month_end, new_value AS owner_id
    FROM month_ends JOIN timed ON CAST(created_date AS DATE) <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, lead_id ORDER BY created_date DESC, history_id DESC) = 1)
SELECT month_end, owner_id, coalesce(team, 'Unmapped') AS team, count(*) AS lead_count
FROM holders LEFT JOIN members ON member_id = owner_id WHERE owner_id IS NOT NULL GROUP BY ALL
"""


def sdr_handoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SDR's count of handoffs to sales, with the median and p90 time to handoff."""
    crm = Crm(spark, data_dir)
    return lead_flow.summarize_handoff_times(crm["lead_history"], crm["sales_members"])


SDR_HANDOFF_TIMES_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE}, {sql.MEMBERS_CTE},
moves AS (
    SELECT lead_id, created_date, new_value, team,
           row_number() OVER (PARTITION BY lead_id ORDER BY created_date, history_id) AS n
    FROM timed JOIN members ON member_id = new_value),
starts AS (
    SELECT * FROM moves WHERE team = 'SDR Owner' QUALIFY n = min(n) OVER (PARTITION BY lead_id)),
waits AS (
    SELECT s.new_value AS sdr_id,
           min(epoch_us(h.created_date) - epoch_us(s.created_date)) // 1000000 AS wait
    FROM starts s
    LEFT JOIN moves h ON h.lead_id = s.lead_id AND h.n > s.n AND h.team = 'Sales Owner'
    GROUP BY s.lead_id, s.new_value)
SELECT sdr_id, count(*) AS lead_count, count(wait) AS handoff_count,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY sdr_id
"""


def unmapped_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners with no team in the roster, with counts of the affected changes and leads."""
    crm = Crm(spark, data_dir)
    return lead_flow.find_unmapped_owners(
        crm["lead_history"], crm["sales_members"], crm["crm_user"]
    )


UNMAPPED_OWNERS_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}, {sql.MEMBERS_CTE},
mentions AS (
    SELECT history_id, lead_id, created_date, old_value AS owner_id FROM changes
    UNION
    SELECT history_id, lead_id, created_date, new_value FROM changes)
SELECT owner_id, if(member_id IS NULL, 'not_listed', 'no_team') AS reason, user_name,
       count(*) AS change_count, count(DISTINCT lead_id) AS lead_count,
       max(created_date) AS last_seen
FROM mentions LEFT JOIN members ON member_id = owner_id LEFT JOIN crm_user ON user_id = owner_id
WHERE owner_id IS NOT NULL AND team IS NULL GROUP BY ALL
"""


def owner_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank owners by their centrality as recipients in the lead handoff graph."""
    return lead_flow.rank_owners(Crm(spark, data_dir)["lead_history"])


def approx_leads_per_owner(
    spark: SparkSession, data_dir: str, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Estimate the number of distinct leads each owner received, per fiscal year and overall."""
    return lead_flow.estimate_leads_received(
        Crm(spark, data_dir)["lead_history"], start_month
    )


def approx_busy_routes(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find heavy hitters: owner-to-owner routes with at least ``min_share`` of all handoffs."""
    return lead_flow.find_frequent_routes(
        Crm(spark, data_dir)["lead_history"], min_share
    )


APPROX_BUSY_ROUTES_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}
SELECT old_value, new_value, count(*) AS change_estimate,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_changes
FROM changes WHERE old_value IS NOT NULL AND new_value IS NOT NULL
GROUP BY old_value, new_value QUALIFY change_estimate >= 0.0005 * total_changes
"""


def lead_fields_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Return each lead's logged fields, such as status, company and owner, as of ``instant``."""
    return lead_flow.get_fields_as_of(Crm(spark, data_dir)["lead_history"], instant)


LEAD_FIELDS_AS_OF_SQL = """
WITH timed AS (
    SELECT * REPLACE (if(field_name = 'ownerAssignment', 'Owner', field_name) AS field_name),
           created_date < TIMESTAMP '2024-04-01' AS is_past,
           dense_rank() OVER (ORDER BY created_date, history_id) AS place
    FROM lead_history WHERE lead_id IS NOT NULL AND created_date IS NOT NULL)
SELECT lead_id, field_name, data_type, if(is_past, new_value, old_value) AS field_value,
       if(is_past, 'new', 'old') AS side, history_id, created_date
FROM timed
WHERE field_name IS NOT NULL AND data_type IS NOT NULL
  AND lead_id IN (SELECT lead_id FROM timed WHERE is_past)
QUALIFY row_number() OVER (
    PARTITION BY lead_id, field_name, data_type ORDER BY if(is_past, -place, place)) = 1
"""


def lead_outcomes_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lead status changes by new status and by the lead's owner at the time of the change."""
    crm = Crm(spark, data_dir)
    return lead_flow.count_outcomes_by_owner(crm["lead_history"], crm["sales_members"])


LEAD_OUTCOMES_BY_OWNER_SQL = f"""
WITH {sql.TIMESTAMPED_CHANGES_CTE}, {sql.MEMBERS_CTE},
credited AS (
    SELECT s.lead_id, s.new_value AS lead_status, coalesce(
        (SELECT [c.new_value] FROM timed c
         WHERE c.lead_id = s.lead_id AND c.created_date <= s.created_date
         ORDER BY c.created_date DESC, c.history_id DESC LIMIT 1),
        (SELECT [c.old_value] FROM timed c WHERE c.lead_id = s.lead_id
         ORDER BY c.created_date, c.history_id LIMIT 1))[1] AS owner_id
    FROM (SELECT DISTINCT * FROM lead_history) s
    WHERE field_name = 'Status' AND lead_id IS NOT NULL AND created_date IS NOT NULL)
SELECT owner_id, lead_status, coalesce(team, 'Unmapped') AS team, count(*) AS change_count,
       count(DISTINCT lead_id) AS lead_count
FROM credited LEFT JOIN members ON member_id = owner_id GROUP BY ALL
"""
