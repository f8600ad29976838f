"""A scorecard with one row per roster member: credited leads, won deals and follow-up forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from crmloom.functions.columns import coalesce_zero
from crmloom.functions.fiscal import FiscalYear
from crmloom.operators.joins import salted_lookup, split_by_bloom_filter
from crmloom.plans.extracts import has_account, get_lead_changes, get_won_deals
from crmloom.plans.ownership import build_owner_writes, get_write_order
from crmloom.plans.roster import get_current_members, with_member_fields
from crmloom.sources.scratch import frees_scratch, materialize
from crmloom.sources.stored import Crm
from crmloom.sources.tables import TableFolder

SCORECARD_TABLE = "Member Scorecard"


@frees_scratch
def write_scorecard(crm: Crm, output: TableFolder, year: FiscalYear) -> None:
    """Overwrite ``Member Scorecard``. Lead counts are all-time; win counts cover only ``year``."""
    roster = crm["sales_members"]
    scorecard = get_current_members(roster).select("member_id", "member_name", "team")
    for counts in (
        count_credited_leads(crm["lead_history"], roster),
        win_followups(get_won_deals(crm, year), crm["forecast"]),
    ):
        zero_filled = {name: coalesce_zero(name) for name in counts.columns[1:]}
        scorecard = scorecard.join(counts, "member_id", "left").withColumns(zero_filled)
    output.write({SCORECARD_TABLE: scorecard})


def count_credited_leads(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the leads for which each member is the last owner within their team."""
    writes = with_member_fields(
        build_owner_writes(get_lead_changes(log)), "owner_id", roster, team="team"
    )
    return (
        writes.dropna(subset="team")
        .groupBy("lead_id", "team")
        .agg(max_by("owner_id", struct(*get_write_order())).alias("member_id"))
        .groupBy("member_id")
        .agg(count("*").alias("lead_count"))
    )


def win_followups(won_deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count each owner's wins by who forecast afterwards: the owner, only others, or nobody.

    This needs only the latest forecast date per account, and per account and author.
    """
    member_key = ["account_id", "member_id"]
    win_counts = won_deals.withColumnRenamed("owner_id", "member_id").groupBy(
        *member_key, "close_date"
    )
    win_counts = materialize(win_counts.count(), "wins")
    candidate_forecasts, _ = split_by_bloom_filter(
        forecasts.filter(has_account()), win_counts, "account_id"
    )
    by_author = candidate_forecasts.withColumnRenamed(
        "created_by_id", "member_id"
    ).groupBy(*member_key)
    author_latest = materialize(
        by_author.agg(F.max("created_date").alias("own_last")), "last-forecasts"
    )
    account_latest = author_latest.groupBy("account_id").agg(
        F.max("own_last").alias("any_last")
    )
    joined = salted_lookup(
        win_counts.join(author_latest, member_key, "left"),
        account_latest,
        ["account_id"],
        member_key,
    )
    has_own_followup, has_any_followup = (
        (col(name) >= col("close_date")).eqNullSafe(True)
        for name in ("own_last", "any_last")
    )

    def count_deals(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    return joined.groupBy("member_id").agg(
        F.sum("count").alias("won_count"),
        count_deals(has_own_followup).alias("own_followup_count"),
        count_deals(has_any_followup & ~has_own_followup).alias("other_followup_count"),
        count_deals(~has_any_followup).alias("no_followup_count"),
    )
