"""Queries for each lead's last owner per team. See ``crmloom.plans.ownership`` for log replay."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crmloom.jobs import refresh
from crmloom.plans import ownership, roster
from crmloom.plans.extracts import is_owner_change, get_lead_changes
from crmloom.plans.lead_flow import CHANGE_COLUMNS
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import resolve_output_folder
from crmloom.sources.stored import Crm

_WITH_CHANGES_AND_MEMBERS = f"WITH {sql.OWNER_CHANGES_CTE}, {sql.MEMBERS_CTE}"


def lead_ownership(
    spark: SparkSession,
    data_dir: str,
    same_team: ownership.SameTeam = "old",
    extra_teams: Sequence[str] = (),
) -> DataFrame:
    """Build the ownership report (last SDR, sales and admin owner per lead) from the change log."""
    crm = Crm(spark, data_dir)
    history_df = crm["lead_history"]
    members_df = crm["sales_members"]
    return ownership.ownership_report(history_df, members_df, same_team, extra_teams)


LEAD_OWNERSHIP_SQL = f"{_WITH_CHANGES_AND_MEMBERS} {sql.ownership_report()}"


def lead_ownership_new_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ownership report, keeping the new owner when a lead is reassigned within a team."""
    return lead_ownership(spark, data_dir, same_team="new")


LEAD_OWNERSHIP_NEW_WINS_SQL = (
    f"{_WITH_CHANGES_AND_MEMBERS} {sql.ownership_report(stays='new')}"
)


def unpivot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each owner change into new-owner and old-owner writes, for tracing report rows."""
    return ownership.build_owner_writes(
        get_lead_changes(Crm(spark, data_dir)["lead_history"]).distinct()
    )


UNPIVOT_CHANGES_SQL = f"""
WITH {sql.OWNER_CHANGES_CTE}
SELECT lead_id, history_id, created_date AS written_at, 'new' AS side, 0 AS step,
       new_value AS owner_id
FROM changes
UNION ALL
SELECT lead_id, history_id, created_date, 'old', 1, old_value FROM changes
"""


def agg_last_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's last owner in every team that has owned it, one row per lead and team."""
    crm = Crm(spark, data_dir)
    return ownership.get_last_owners_with_counts(
        crm["lead_history"], crm["sales_members"]
    )


AGG_LAST_BY_TEAM_SQL = f"""
{_WITH_CHANGES_AND_MEMBERS}
SELECT lead_id, team, owner_id, created_date AS written_at, side, write_count
FROM {sql.latest_writes_sql()}
"""


def pivot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per lead, with a last-owner column for every team found in the data."""
    crm = Crm(spark, data_dir)
    return ownership.pivot_last_owners_by_team(
        crm["lead_history"], crm["sales_members"]
    )


def join_roster_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the old and new owners' teams to each owner change."""
    crm = Crm(spark, data_dir)
    changes_df = (
        crm["lead_history"].filter(is_owner_change()).select(*CHANGE_COLUMNS).distinct()
    )
    return roster.with_teams(changes_df, crm["sales_members"])


JOIN_ROSTER_ROLES_SQL = f"""
WITH {sql.ALL_OWNER_CHANGES_CTE}, {sql.MEMBERS_CTE}
SELECT history_id, lead_id, created_date, old_value, new_value,
       (SELECT team FROM members WHERE member_id = old_value) AS old_team,
       (SELECT team FROM members WHERE member_id = new_value) AS new_team
FROM all_changes
"""


def join_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leads with roster names looked up for their three owner IDs."""
    crm = Crm(spark, data_dir)
    leads_df = crm["crm_lead"]
    for role in ("sdr_owner", "sales_owner", "owner"):
        fields = {f"{role}_name": "member_name"}
        leads_df = roster.with_member_fields(
            leads_df, f"{role}_id", crm["sales_members"], **fields
        )
    return leads_df


JOIN_NAME_LOOKUP_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT *, (SELECT member_name FROM members WHERE member_id = sdr_owner_id) AS sdr_owner_name,
       (SELECT member_name FROM members WHERE member_id = sales_owner_id) AS sales_owner_name,
       (SELECT member_name FROM members WHERE member_id = owner_id) AS owner_name
FROM crm_lead
"""


def ownership_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landed_since: date = date(2025, 1, 1),
) -> DataFrame:
    """Upsert changes ingested on or after ``landed_since`` into the last-owners table.

    Late-arriving rows are included. If the table does not exist, it is first initialized from
    the rows ingested before that date.
    """
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    history_df = crm["lead_history"]
    members_df = crm["sales_members"]
    is_new = col("landed_at") >= lit(landed_since).cast("timestamp_ntz")
    if not folder.table(refresh.LAST_OWNERS_TABLE).exists():
        refresh.write_last_owners(folder, history_df.filter(~is_new), members_df)
    refresh.merge_owner_changes(folder, history_df.filter(is_new), members_df)
    return folder.read(refresh.LAST_OWNERS_TABLE).drop("written_at", "step")


OWNERSHIP_REFRESH_SQL = f"""
{_WITH_CHANGES_AND_MEMBERS}, first_load AS (SELECT * FROM changes WHERE landed_at < TIMESTAMP '2025-01-01')
SELECT lead_id, team, whole.owner_id, whole.history_id,
       CASE WHEN stored.history_id IS NULL THEN 'inserted'
            WHEN stored.history_id = whole.history_id THEN 'kept' ELSE 'updated' END AS change_kind
FROM {sql.latest_writes_sql()} whole
LEFT JOIN {sql.latest_writes_sql("first_load")} stored USING (lead_id, team)
"""


def lead_owner_writeback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correct manually maintained owner fields in a stored copy of the leads; return the diff."""
    crm = Crm(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    if not folder.table(refresh.LEADS_TABLE).exists():
        refresh.write_leads(folder, crm["crm_lead"])
    return refresh.correct_lead_owners(
        folder, crm["lead_history"], crm["sales_members"]
    )


LEAD_OWNER_WRITEBACK_SQL = f"""
{_WITH_CHANGES_AND_MEMBERS}
SELECT lead_id, if(team = 'SDR Owner', 'sdr_owner_id', 'sales_owner_id') AS lead_field,
       if(team = 'SDR Owner', sdr_owner_id, sales_owner_id) AS stored_value,
       w.owner_id AS rebuilt_value
FROM {sql.latest_writes_sql()} w JOIN crm_lead USING (lead_id)
WHERE team IN ('SDR Owner', 'Sales Owner') AND stored_value IS DISTINCT FROM rebuilt_value
"""
