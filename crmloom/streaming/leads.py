"""Streaming jobs over the lead change log.

Each job pre-aggregates a micro-batch within its tasks before updating state, and writes only the
changed rows (see ``crmloom.streaming.batches``).
"""

from bisect import bisect_left
from datetime import timedelta
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from crmloom.functions.times import from_microseconds, to_microseconds
from crmloom.plans.extracts import OWNER_ASSIGNED_FIELD, get_timestamped_lead_changes
from crmloom.plans.ownership import ownership_report
from crmloom.plans.roster import UNMAPPED, with_teams
from crmloom.sources.tables import TableFolder
from crmloom.streaming.batches import BatchTable, start_changelog_stream
from crmloom.streaming.state import apply_with_state_by_key, preaggregate_by_key

LEAD_OWNERS = "Lead Owners"
TEAM_HANDOVERS = "Team Handovers"
BURSTS = "Reassignment Bursts"

_HANDOVER_KEY = ["change_day", "old_team", "new_team"]

_OWNER_ROWS = BatchTable(LEAD_OWNERS, ["lead_id"])
_HANDOVER_ROWS = BatchTable(TEAM_HANDOVERS, _HANDOVER_KEY)
_BURST_ROWS = BatchTable(BURSTS, ["lead_id", "first_change"])
BATCH_TABLES = (_OWNER_ROWS, _HANDOVER_ROWS, _BURST_ROWS)


def keep_lead_owners(
    log: DataFrame, roster: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the ownership report in ``Lead Owners``."""
    return start_changelog_stream(
        ownership_report(log, roster), "update", output, LEAD_OWNERS, every
    )


def lead_owners(output: TableFolder) -> DataFrame:
    """Return the current ownership report, as written by ``keep_lead_owners``."""
    return _OWNER_ROWS.current_rows(output)


def keep_team_handovers(
    log: DataFrame, roster: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain daily team-to-team handover counts in ``Team Handovers``, including late data."""
    changes_df = _deduplicate_lead_changes(
        log, "field_name", "old_value", "new_value", "created_date"
    )
    counts_df = (
        with_teams(changes_df, roster)
        .fillna(UNMAPPED, ["old_team", "new_team"])
        .withColumn("change_day", to_date("created_date"))
        .groupBy(*_HANDOVER_KEY)
        .agg(
            F.count("*").alias("change_count"),
            count_if(col("field_name") == OWNER_ASSIGNED_FIELD).alias("assigned_count"),
        )
    )
    return start_changelog_stream(counts_df, "update", output, TEAM_HANDOVERS, every)


def team_handovers(output: TableFolder) -> DataFrame:
    """Return the current handover counts, as written by ``keep_team_handovers``."""
    return _HANDOVER_ROWS.current_rows(output)


def keep_reassignment_bursts(
    log: DataFrame,
    output: TableFolder,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize owner changes at most ``gap`` apart into ``Reassignment Bursts``.

    A session window would shuffle all changes of a lead in a routing loop to one task. Instead, each
    micro-batch is pre-aggregated into tumbling windows of width ``gap``, which cannot contain a
    session boundary. A lead's state is its list of bursts, whose length is bounded by the time range
    divided by ``gap``. Bursts of every size are stored because a late row may merge them;
    ``reassignment_bursts`` filters them by size on read.
    """
    pause = gap // timedelta(microseconds=1)
    event_time = to_microseconds(col("created_date"))
    changes_df = _deduplicate_lead_changes(log, "lead_id", "created_date").select(
        "lead_id",
        (event_time - pmod(event_time, pause)).alias("slot"),
        event_time.alias("first_change"),
        event_time.alias("last_change"),
        lit(1).cast("long").alias("change_count"),
    )
    aggregations = {"first_change": "min", "last_change": "max", "change_count": "sum"}
    slots = preaggregate_by_key(changes_df, ["lead_id", "slot"], aggregations).drop(
        "slot"
    )
    burst_schema = "first_change long, last_change long, change_count long"
    update_fn = partial(_merge_bursts, pause)
    combine_fn = partial(_as_bursts, pause)
    updates_df = apply_with_state_by_key(
        slots, ["lead_id"], update_fn, combine_fn, burst_schema
    )
    timestamp_cols = {
        name: from_microseconds(col(name)) for name in ("first_change", "last_change")
    }
    return start_changelog_stream(
        updates_df.withColumns(timestamp_cols), "append", output, BURSTS, every
    )


def reassignment_bursts(output: TableFolder, min_changes: int = 3) -> DataFrame:
    """Return the bursts with at least ``min_changes`` changes, which suggest a routing loop."""
    count = col("change_count")
    meets_threshold = count >= max(min_changes, 1)
    # Filtering early is safe: a burst only grows until it is merged and tombstoned (count 0).
    return _BURST_ROWS.current_rows(
        output, among=meets_threshold | (count == 0)
    ).filter(meets_threshold)


def _deduplicate_lead_changes(log: DataFrame, *columns: str) -> DataFrame:
    return (
        get_timestamped_lead_changes(log)
        .select("history_id", *columns)
        .dropDuplicates(["history_id"])
    )


def _merge_bursts(
    pause: int, state: tuple | None, slots: list[tuple]
) -> tuple[tuple, list[tuple]]:
    """Merge slots into state, emitting new or extended bursts and tombstones for merged ones."""
    stored = state[0] if state else []
    # Stored bursts are sorted; those ending more than `pause` before the new slots are unaffected.
    split_index = bisect_left(stored, min(slots)[0] - pause, key=itemgetter(1))
    if split_index == len(stored):
        bursts = _as_bursts(pause, slots)
        return (stored + bursts,), bursts
    recent = list(map(tuple, stored[split_index:]))
    bursts = _as_bursts(pause, recent + slots)
    start_times = {first for first, _, _ in bursts}
    tombstones = [
        (first, last, 0) for first, last, _ in recent if first not in start_times
    ]
    return (stored[:split_index] + bursts,), [*(set(bursts) - set(recent)), *tombstones]


def _as_bursts(pause: int, runs: list[tuple]) -> list[tuple]:
    bursts = []
    for first, last, count in sorted(runs):
        if bursts and first - bursts[-1][1] <= pause:
            first, prev_last, prev_count = bursts.pop()
            last = max(last, prev_last)
            count = count + prev_count
        bursts.append((first, last, count))
    return bursts
