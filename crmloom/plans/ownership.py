"""Lead ownership: each lead's last owner in every team, rebuilt from the change log.

Each change produces two *writes*: the new owner under that owner's team, and the old owner under
theirs. Changes are replayed by timestamp (nulls last), then id, and the last write per team wins,
even if it is null. That write is the maximum by replay order, so the log is never sorted: partial
aggregation keeps one write per lead and team in each task, regardless of row order or data skew.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from crmloom.functions.columns import make_names_unique
from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.reshape import get_pivot_values
from crmloom.plans.extracts import get_lead_changes
from crmloom.plans.roster import ADMIN, SALES, SDR, UNMAPPED, with_member_fields

# Which owner to keep when a lead is reassigned within the same team.
SameTeam = Literal["old", "new"]

# Manually maintained lead owner fields that can be corrected from the change log.
MANUAL_OWNER_FIELDS = ("sdr_owner_id", "sales_owner_id")

_ID_COLUMNS = {
    SDR: "sdr_owner_id",
    SALES: "sales_owner_id",
    ADMIN: "admin_id",
    UNMAPPED: "unmapped_id",
}
_NAME_COLUMNS = {SDR: "sdr_owner_name", SALES: "sales_owner_name", ADMIN: "admin_name"}


def get_write_order() -> list[Column]:
    """Return the ordering columns that define the replay order of writes."""
    written_at = col("written_at")
    return [written_at.isNull(), written_at, col("history_id"), col("step")]


def build_owner_writes(changes_df: DataFrame, same_team: SameTeam = "old") -> DataFrame:
    """Explode each change into rows for its old and new ``owner_id``; ``step`` 1 is applied last."""
    if same_team not in ("old", "new"):
        raise ValueError(f"same_team must be 'old' or 'new', not {same_team!r}")
    write_structs = (
        struct(
            lit(side).alias("side"),
            lit(int(side == same_team)).alias("step"),
            col(f"{side}_value").alias("owner_id"),
        )
        for side in ("new", "old")
    )
    written_at = col("created_date").alias("written_at")
    return changes_df.select(
        "lead_id", "history_id", written_at, inline(array(*write_structs))
    )


def build_team_writes(
    changes_df: DataFrame, roster_df: DataFrame, same_team: SameTeam = "old"
) -> DataFrame:
    """Enrich the output of ``build_owner_writes`` with ``team`` and ``owner_name`` from the roster."""
    writes_df = build_owner_writes(changes_df, same_team)
    enriched_df = with_member_fields(
        writes_df, "owner_id", roster_df, team="team", owner_name="member_name"
    )
    return enriched_df.fillna({"team": UNMAPPED})


def ownership_report(
    log_df: DataFrame,
    roster_df: DataFrame,
    same_team: SameTeam = "old",
    extra_teams: Sequence[str] = (),
) -> DataFrame:
    """Return the last SDR, sales, admin and unmapped owner ids for each lead with an owner change.

    Owner names are included for the first three. The output schema does not depend on which teams
    appear in the data. Each of ``extra_teams`` adds an id column named after the team. ``log_df``
    may be a streaming DataFrame.
    """
    id_columns = _ID_COLUMNS | {
        team: team for team in extra_teams if team not in _ID_COLUMNS
    }
    writes_df = build_team_writes(get_lead_changes(log_df), roster_df, same_team)
    return writes_df.groupBy("lead_id").agg(
        *(
            _agg_last_owner(team)["owner_id"].alias(name)
            for team, name in id_columns.items()
        ),
        *(
            _agg_last_owner(team)["owner_name"].alias(name)
            for team, name in _NAME_COLUMNS.items()
        ),
    )


def pivot_last_owners_by_team(log_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return one row per lead, with a last-owner column for every team in the log.

    Columns are named after the teams. Spark column names are case-insensitive, so if both
    ``SDR Owner`` and ``sdr owner`` appear, the second becomes ``sdr owner_2``.
    """
    writes_df = build_team_writes(get_lead_changes(log_df), roster_df)
    teams = get_pivot_values(writes_df, "team")
    column_names = make_names_unique(["lead_id", *teams])[1:]
    owner_aggs = [
        _agg_last_owner(team)["owner_id"].alias(name)
        for team, name in zip(teams, column_names, strict=True)
    ]
    return (
        writes_df.groupBy("lead_id").agg(*owner_aggs)
        if owner_aggs
        else writes_df.select("lead_id")
    )


def get_last_writes(log_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return the latest write for each lead and team, including its replay order columns."""
    writes_df = build_team_writes(get_lead_changes(log_df), roster_df).select(
        "lead_id", "team", "owner_id", "history_id", "written_at", "step"
    )
    return get_latest_per_key(writes_df, ["lead_id", "team"], get_write_order())


def get_last_owners_with_counts(log_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return the last write's owner, timestamp and side, and the write count, per lead and team."""
    last_write = max_by(
        struct("owner_id", "written_at", "side"), struct(*get_write_order())
    )
    return (
        build_team_writes(
            get_lead_changes(log_df).drop("field_name").distinct(), roster_df
        )
        .groupBy("lead_id", "team")
        .agg(last_write.alias("last"), count("*").alias("write_count"))
        .select("lead_id", "team", "last.*", "write_count")
    )


def find_leads_to_correct(
    leads_df: DataFrame, log_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Return leads whose manual owner fields differ from the log, with a ``corrected`` struct.

    A field falls back to its stored value when the log has no owner for it.
    """
    rebuilt_df = ownership_report(log_df, roster_df).select(
        "lead_id", struct(*MANUAL_OWNER_FIELDS).alias("rebuilt")
    )
    corrected_cols = (
        coalesce(f"rebuilt.{field}", field).alias(field)
        for field in MANUAL_OWNER_FIELDS
    )
    return (
        leads_df.join(rebuilt_df, "lead_id")
        .select(*leads_df.columns, struct(*corrected_cols).alias("corrected"))
        .filter(col("corrected") != struct(*MANUAL_OWNER_FIELDS))
    )


def list_corrections(leads_to_correct_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``find_leads_to_correct`` to one row per lead and changed field."""
    field_structs = (
        struct(
            lit(field).alias("lead_field"),
            col(field).alias("stored_value"),
            col("corrected")[field].alias("rebuilt_value"),
        )
        for field in MANUAL_OWNER_FIELDS
    )
    return leads_to_correct_df.select("lead_id", inline(array(*field_structs))).filter(
        ~col("stored_value").eqNullSafe(col("rebuilt_value"))
    )


def _agg_last_owner(team: str) -> Column:
    """Aggregate a team's last owner id and name, avoiding the second shuffle ``pivot`` would need."""
    order_key = when(col("team") == team, struct(*get_write_order()))
    return max_by(struct("owner_id", "owner_name"), order_key)
