"""Analyze lead ownership changes over time.

Routing rules can reassign a single lead millions of times. To handle this skew, a lead's changes
are never sorted in a single task: order-dependent steps use ``crmloom.operators.sequences``, and
the rest pre-aggregate.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from crmloom.functions.columns import nulls_last_key, coalesce_zero
from crmloom.functions.fiscal import FiscalYear, fiscal_year_of, month_index
from crmloom.functions.times import seconds_between
from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.lookup import lookup_parent_fields
from crmloom.operators.pagerank import pagerank
from crmloom.operators.quantiles import compute_exact_quantiles
from crmloom.operators.sequences import Sequences
from crmloom.plans.extracts import (
    OWNER_ASSIGNED_FIELD,
    OWNER_CHANGED_FIELD,
    is_owner_change,
    get_lead_changes,
    get_timestamped_lead_changes,
)
from crmloom.plans.roster import SALES, SDR, UNMAPPED, with_member_fields
from crmloom.sources.scratch import materialize

STATUS_FIELD = "Status"
CHANGE_COLUMNS = ["history_id", "lead_id", "created_date", "old_value", "new_value"]
WAIT_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
# A HyperLogLog sketch with 2**13 buckets has a standard error of 1.2%.
_SKETCH_BITS = 13


def with_replay_order(log: DataFrame) -> DataFrame:
    """Add global and per-lead row numbers to owner changes, by lead, time and id (nulls last)."""
    return (
        _build_lead_sequences(log.filter(is_owner_change()).select(*CHANGE_COLUMNS))
        .with_position("overall_position", across_keys=True)
        .with_position("lead_position")
        .rows
    )


def build_ownership_periods(log: DataFrame) -> DataFrame:
    """Build each lead's ownership periods, merging consecutive changes to the same owner."""
    changes = get_timestamped_lead_changes(log).select(
        "lead_id", "created_date", "history_id", col("new_value").alias("owner_id")
    )
    return _build_lead_sequences(changes).periods(["owner_id"]).drop("row_count")


def find_log_gaps(log: DataFrame) -> DataFrame:
    """Find log gaps: changes whose old owner differs from the previous change's new owner."""
    sequences = _build_lead_sequences(get_lead_changes(log).select(*CHANGE_COLUMNS))
    previous = col("previous")
    return (
        sequences.with_previous("previous", "history_id", "new_value")
        .rows.filter(
            previous.isNotNull() & ~previous["new_value"].eqNullSafe(col("old_value"))
        )
        .select(
            "history_id",
            "lead_id",
            previous["history_id"].alias("previous_history_id"),
            previous["new_value"].alias("expected_owner"),
            col("old_value").alias("found_owner"),
            "created_date",
        )
    )


def find_owner_drift(leads: DataFrame, log: DataFrame) -> DataFrame:
    """Find leads whose current owner differs from the new owner in their latest logged change."""
    order_by = [nulls_last_key("created_date", "history_id")]
    latest_changes = get_latest_per_key(
        get_lead_changes(log).drop("field_name", "old_value"), ["lead_id"], order_by
    )
    return (
        leads.join(latest_changes, "lead_id")
        .filter(~col("owner_id").eqNullSafe(col("new_value")))
        .select(
            "lead_id",
            "owner_id",
            col("new_value").alias("logged_owner_id"),
            "history_id",
            col("created_date").alias("logged_at"),
        )
    )


def get_fields_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time value of each logged field for leads that existed before ``as_of``.

    Use the new value of the field's latest change before ``as_of``, falling back to the old value
    of its first change.
    """
    field_name = col("field_name")
    key_cols = ["lead_id", "field_name", "data_type"]
    is_before_cutoff = col("created_date") < lit(as_of.isoformat()).cast(
        "timestamp_ntz"
    )

    def build_value_struct(prefix: str) -> Column:
        value = col(f"{prefix}_value").alias("field_value")
        return struct("created_date", "history_id", value, lit(prefix).alias("side"))

    as_of_value = coalesce(
        F.max(when(is_before_cutoff, build_value_struct("new"))),
        F.min(when(~is_before_cutoff, build_value_struct("old"))),
    )
    field_values = (
        log.dropna(subset=["lead_id", "created_date"])
        .withColumn(
            "field_name",
            when(field_name == OWNER_ASSIGNED_FIELD, OWNER_CHANGED_FIELD).otherwise(
                field_name
            ),
        )
        .groupBy(*key_cols)
        .agg(as_of_value.alias("chosen"))
        .select(*key_cols, "chosen.*")
    )
    lead_existed = bool_or(col("side") == "new").over(Window.partitionBy("lead_id"))
    snapshot = (
        field_values.withColumn("existed", lead_existed)
        .filter("existed")
        .dropna(subset=key_cols)
    )
    return snapshot.select(
        *key_cols, "field_value", "side", "history_id", "created_date"
    )


def count_outcomes_by_owner(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Count status changes by the lead's owner at the time of the change and by new status."""
    valid_log = log.dropna(subset=["lead_id", "created_date"])
    is_status = (col("field_name") == STATUS_FIELD).alias("is_status")
    events = valid_log.filter(is_owner_change() | is_status).select(
        "lead_id", "created_date", is_status, "history_id", "new_value"
    )
    sequences = Sequences.of(
        events, ["lead_id"], ["created_date", "is_status", "history_id"]
    )
    owner_change = when(~col("is_status"), struct("new_value"))
    status_changes = sequences.with_latest("handover", owner_change).rows.filter(
        "is_status"
    )
    status = col("new_value").alias("lead_status")
    counts_by_lead = status_changes.groupBy("lead_id", "handover", status).count()

    first_owner = min_by("old_value", struct("created_date", "history_id")).alias(
        "first_owner"
    )
    first_owners = get_timestamped_lead_changes(log).groupBy("lead_id").agg(first_owner)
    effective_owner = when(isnull("handover"), col("first_owner")).otherwise(
        col("handover.new_value")
    )
    counts = (
        counts_by_lead.join(first_owners, "lead_id", "left")
        .groupBy(effective_owner.alias("owner_id"), "lead_status")
        .agg(
            F.sum("count").alias("change_count"),
            count_distinct("lead_id").alias("lead_count"),
        )
    )
    counts_with_team = with_member_fields(
        counts, "owner_id", roster, team="team"
    ).fillna({"team": UNMAPPED})
    return counts_with_team.select(
        "owner_id", "lead_status", "team", "change_count", "lead_count"
    )


def compute_monthly_owner_load(
    log: DataFrame, roster: DataFrame, year: FiscalYear
) -> DataFrame:
    """Count the leads assigned to each owner at each month end of the fiscal year.

    Only a lead's latest change per month is kept, with changes from earlier years bucketed into the
    first month, so each window partition has at most twelve rows.
    """
    year_start = lit(year.start)
    month_offset = greatest(
        month_index("created_date") - month_index(year_start), lit(0)
    )
    next_change_month = lead("month", default=12).over(
        Window.partitionBy("lead_id").orderBy("month")
    )
    monthly_counts = (
        get_timestamped_lead_changes(log)
        .filter(col("created_date") < lit(year.end).cast("timestamp_ntz"))
        .groupBy("lead_id", month_offset.alias("month"))
        .agg(
            max_by("new_value", struct("created_date", "history_id")).alias("owner_id")
        )
        .select("owner_id", sequence("month", next_change_month - 1).alias("months"))
        .filter(col("owner_id").isNotNull())
        .select("owner_id", explode("months").alias("month"))
        .groupBy("month", "owner_id")
        .agg(count("*").alias("lead_count"))
    )
    return with_member_fields(monthly_counts, "owner_id", roster, team="team").select(
        last_day(add_months(year_start, col("month"))).alias("month_end"),
        "owner_id",
        coalesce("team", lit(UNMAPPED)).alias("team"),
        "lead_count",
    )


def compute_handoff_waits(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each SDR-assigned lead's first ``sdr_id`` and the seconds until handoff to sales."""
    changes = with_member_fields(
        get_timestamped_lead_changes(log), "new_value", roster, team="team"
    )
    assignments = changes.filter(col("team").isin(SDR, SALES)).select(
        "lead_id",
        "created_date",
        "history_id",
        "new_value",
        (col("team") == SDR).alias("at_sdr"),
    )
    # The handoff is the first sales assignment that directly follows an SDR assignment, which is
    # also the first sales assignment after the lead initially reached an SDR.
    sdr_assignment = when(
        col("at_sdr"), struct("created_date", "history_id", "new_value")
    )
    handoff_time = when(~col("at_sdr") & col("previous.at_sdr"), col("created_date"))
    return (
        _build_lead_sequences(assignments)
        .with_previous("previous", "at_sdr")
        .rows.groupBy("lead_id")
        .agg(
            F.min(sdr_assignment).alias("start"),
            F.min(handoff_time).alias("handed_off_at"),
        )
        .filter(col("start").isNotNull())
        .select(
            "lead_id",
            col("start.new_value").alias("sdr_id"),
            seconds_between(col("start.created_date"), col("handed_off_at")).alias(
                "wait"
            ),
        )
    )


def summarize_handoff_times(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each SDR's lead count, handoff count, and exact median and p90 wait times."""
    wait_counts = materialize(
        compute_handoff_waits(log, roster).groupBy("sdr_id", "wait").count(), "waits"
    )
    sdr_counts = wait_counts.groupBy("sdr_id").agg(
        F.sum("count").alias("lead_count"),
        coalesce_zero(F.sum(when(col("wait").isNotNull(), col("count")))).alias(
            "handoff_count"
        ),
    )
    quantiles = compute_exact_quantiles(
        wait_counts, "sdr_id", "wait", "count", WAIT_QUANTILES
    )
    return sdr_counts.join(quantiles, "sdr_id", "left")


def find_unmapped_owners(
    log: DataFrame, roster: DataFrame, users: DataFrame
) -> DataFrame:
    """Find owners with no team in the roster, with the reason and their change and lead counts."""
    owner_id = explode(array_compact(array("old_value", "new_value"))).alias("owner_id")
    owner_refs = get_lead_changes(log).select(
        "history_id", "lead_id", "created_date", owner_id
    )
    reason = when(col("listed_id").isNull(), "not_listed").otherwise("no_team")
    unmapped_owners = (
        with_member_fields(
            owner_refs, "owner_id", roster, team="team", listed_id="member_id"
        )
        .filter(col("team").isNull())
        .select(*owner_refs.columns, reason.alias("reason"))
        .distinct()
        .groupBy("owner_id", "reason")
        .agg(
            count("*").alias("change_count"),
            count_distinct("lead_id").alias("lead_count"),
            F.max("created_date").alias("last_seen"),
        )
    )
    return lookup_parent_fields(
        unmapped_owners, "owner_id", users, "user_id", user_name="user_name"
    ).select(
        "owner_id", "reason", "user_name", "change_count", "lead_count", "last_seen"
    )


def build_handover_graph(log: DataFrame) -> DataFrame:
    """Build edges from old owner (``source``) to new owner (``target``); either may be null.

    ``weight`` is the distinct lead count, so a lead stuck in a routing loop cannot dominate.
    """
    edge_cols = col("old_value").alias("source"), col("new_value").alias("target")
    return (
        get_lead_changes(log)
        .groupBy(*edge_cols)
        .agg(count_distinct("lead_id").alias("weight"))
    )


def rank_owners(log: DataFrame) -> DataFrame:
    """Score owners by PageRank on the handover graph, excluding self-loops and null owners."""
    edges = build_handover_graph(log).filter(col("source") != col("target"))
    return pagerank(edges).withColumnRenamed("node", "owner_id")


def estimate_leads_received(log: DataFrame, start_month: int) -> DataFrame:
    """Estimate the distinct leads each owner received, per fiscal year and all-time (null year).

    The log is scanned once: the all-time estimate is the union of the yearly sketches.
    """
    yearly_sketches = (
        get_timestamped_lead_changes(log)
        .filter(col("new_value").isNotNull())
        .groupBy(
            col("new_value").alias("owner_id"),
            fiscal_year_of("created_date", start_month).alias("fiscal_year"),
        )
        .agg(hll_sketch_agg(xxhash64("lead_id"), _SKETCH_BITS).alias("sketch"))
    )
    grouping_sets = [["owner_id", "fiscal_year"], ["owner_id"]]
    return yearly_sketches.groupingSets(grouping_sets, "owner_id", "fiscal_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("lead_estimate")
    )


def find_frequent_routes(log: DataFrame, min_share: Fraction) -> DataFrame:
    """Find the (old owner, new owner) routes that make up at least ``min_share`` of all handovers.

    The counts are exact. Routes are pairs of staff, so each task's partial aggregate is already
    about as small as a frequent-items sketch, and the main cost, deduplication, is the same for
    both approaches.
    """
    routes = (
        get_lead_changes(log)
        .filter(col("old_value").isNotNull() & col("new_value").isNotNull())
        .groupBy("old_value", "new_value")
        .agg(count_distinct("history_id").alias("change_estimate"))
    )
    total_changes = routes.select(F.sum("change_estimate")).scalar()
    return routes.withColumn("total_changes", total_changes).filter(
        col("change_estimate") * min_share.denominator
        >= col("total_changes") * min_share.numerator
    )


def _build_lead_sequences(changes: DataFrame) -> Sequences:
    return Sequences.of(changes, ["lead_id"], ["created_date", "history_id"])
