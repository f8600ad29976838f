"""Forecast attribution: match won deals to forecasts on the same account and total the amounts.

A forecast is *later* than a deal if it was created on or after the close date, and *earlier* if it
was created before; null accounts and timestamps never match. Unless stated otherwise, a forecast
counts in full for every deal on its account, so totals are not additive across deals.

Deals are joined to individual forecasts only when the output needs those pairs. All other results
use running totals per account and day (see ``crmloom.operators.timeline``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode_outer,
    get,
    grouping_id,
    lit,
    row_number,
    to_date,
    when,
)

from crmloom.functions.columns import MONEY_TOTAL_TYPE, coalesce_zero
from crmloom.operators.joins import salted_lookup
from crmloom.operators.range_join import range_join
from crmloom.operators.timeline import find_nearest_events, aggregate_around_anchors

# Values of the report's forecast_type column.
NO_FORECAST = "No Forecast Created"
NEW_FORECAST = "New Forecast Created After Won Oppo"
RECURRING_FORECAST = "Could be from Recurring Forecast"

ACCOUNT_JOIN_KEYS = ("account_id",)
ACCOUNT_CURRENCY_JOIN_KEYS = ("account_id", "currency_iso_code")

_TIMELINE_COLUMNS = {"anchor_day": "close_date", "event_time": "created_date"}


def forecast_type() -> Column:
    """Return the forecast type label derived from ``later_count`` and ``earlier_count``."""
    return (
        when(coalesce_zero("later_count") == 0, NO_FORECAST)
        .when(col("earlier_count") == 0, NEW_FORECAST)
        .otherwise(RECURRING_FORECAST)
    )


def with_forecast_totals(
    deals: DataFrame,
    forecasts: DataFrame,
    join_keys: Sequence[str] = ACCOUNT_JOIN_KEYS,
    within_days: int | None = None,
) -> DataFrame:
    """Add ``later_count``, ``later_amount``, ``earlier_count`` and ``earlier_amount``, 0 if none.

    The amounts are only meaningful if ``join_keys`` includes the currency.
    """
    totals = aggregate_around_anchors(
        deals,
        forecasts,
        join_keys,
        **_TIMELINE_COLUMNS,
        amount="amount",
        within_days=within_days,
    )
    return deals.join(totals, [*join_keys, "close_date"], "left").select(
        *deals.columns,
        coalesce_zero("later_count").alias("later_count"),
        coalesce_zero("later_amount").cast(MONEY_TOTAL_TYPE).alias("later_amount"),
        coalesce_zero("earlier_count").alias("earlier_count"),
        coalesce_zero("earlier_amount").cast(MONEY_TOTAL_TYPE).alias("earlier_amount"),
    )


def label_deals(
    deals: DataFrame, forecasts: DataFrame, join_keys: Sequence[str] = ACCOUNT_JOIN_KEYS
) -> DataFrame:
    """Add ``later_count``, ``earlier_count`` and the derived ``forecast_type``."""
    return with_forecast_totals(deals, forecasts, join_keys).select(
        *deals.columns,
        "later_count",
        "earlier_count",
        forecast_type().alias("forecast_type"),
    )


def aggregate_forecasts_by_currency(
    deals: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Count and sum later and earlier forecasts per deal and currency; empty sums are null."""
    totals = _compute_currency_totals(
        deals, forecasts.filter(col("currency_iso_code").isNotNull())
    )
    deal_keys = deals.select("opportunity_id", "account_id", "close_date")
    return deal_keys.join(totals, ["account_id", "close_date"]).drop(
        "account_id", "close_date"
    )


def with_paired_totals(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``forecast_type`` and the later and earlier totals, one row per combination of totals.

    Totals are per currency, but the currency is not in the output: a deal with later forecasts in
    two currencies and earlier ones in three produces six rows. Forecasts with a null currency
    affect the label but not the totals. ``aggregate_forecasts_by_currency`` returns the same sums
    with their currency.
    """

    def collect_totals(amount_col: str) -> Column:
        return collect_list(when(col("currency_iso_code").isNotNull(), col(amount_col)))

    totals_by_close_date = (
        _compute_currency_totals(deals, forecasts)
        .groupBy("account_id", "close_date")
        .agg(
            F.sum("later_count").alias("later_count"),
            F.sum("earlier_count").alias("earlier_count"),
            collect_totals("later_amount").alias("later_totals"),
            collect_totals("earlier_amount").alias("earlier_totals"),
        )
    )
    return deals.join(
        totals_by_close_date, ["account_id", "close_date"], "left"
    ).select(
        *deals.columns,
        forecast_type().alias("forecast_type"),
        explode_outer("later_totals").alias("attributable_forecasts"),
        explode_outer("earlier_totals").alias("not_attributable_forecasts"),
    )


def attribution_report(won_with_totals: DataFrame) -> DataFrame:
    """Select the report columns from won deals enriched with parent fields and paired totals."""
    return won_with_totals.select(
        col("opportunity_id").alias("oppo_id"),
        "account_id",
        "account_name",
        col("opportunity_name").alias("oppo_name"),
        "stage_name",
        col("created_date").alias("oppo_created_date"),
        col("close_date").alias("oppo_close_date"),
        col("amount").alias("oppo_revenue"),
        col("owner_id").alias("oppo_owner_id"),
        col("owner_name").alias("oppo_owner"),
        "currency_iso_code",
        col("opportunity_type").alias("oppo_type"),
        "ramp_up_years",
        "forecast_type",
        "attributable_forecasts",
        "not_attributable_forecasts",
    )


def join_later_forecasts(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each deal to its account's forecasts created on or after the close date."""
    return _join_deals_to_forecasts(deals, forecasts, from_day="close_date")


def join_earlier_forecasts(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each deal to its account's forecasts created before the close date."""
    return _join_deals_to_forecasts(deals, forecasts, before_day="close_date")


def find_nearest_forecasts(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each deal's next and previous forecast, with their days from the close date."""
    nearest_forecasts = find_nearest_events(
        deals, forecasts, ACCOUNT_JOIN_KEYS, **_TIMELINE_COLUMNS, event_id="forecast_id"
    )
    return deals.join(nearest_forecasts, ["account_id", "close_date"], "left").select(
        "opportunity_id",
        col("next.forecast_id").alias("next_forecast_id"),
        datediff(to_date("next.created_date"), "close_date").alias("days_to_next"),
        col("previous.forecast_id").alias("previous_forecast_id"),
        datediff("close_date", to_date("previous.created_date")).alias(
            "days_since_previous"
        ),
    )


def attribute_to_latest_deal(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Attribute each forecast to its account's latest deal closed by the forecast's creation date.

    Each forecast matches at most one deal, so unlike the report's totals these amounts are additive
    across deals.
    """
    dated_forecasts = forecasts.withColumn("entry_day", to_date("created_date"))
    nearest_deals = find_nearest_events(
        dated_forecasts,
        deals,
        ACCOUNT_JOIN_KEYS,
        anchor_day="entry_day",
        event_time="close_date",
        event_id="opportunity_id",
    )
    return salted_lookup(
        dated_forecasts, nearest_deals, ["account_id", "entry_day"], ["forecast_id"]
    ).select(
        "forecast_id",
        "account_id",
        "amount",
        "currency_iso_code",
        "latest.opportunity_id",
        "latest.close_date",
        datediff("entry_day", "latest.close_date").alias("days_after_close"),
    )


def compute_uplift_around_close(
    deals: DataFrame, forecasts: DataFrame, days: int
) -> DataFrame:
    """Compare forecasts in the deal's currency within ``days`` after and before its close date."""
    return with_forecast_totals(
        deals, forecasts, ACCOUNT_CURRENCY_JOIN_KEYS, days
    ).select(
        "opportunity_id",
        "currency_iso_code",
        col("later_count").alias("after_count"),
        col("later_amount").alias("after_amount"),
        col("earlier_count").alias("before_count"),
        col("earlier_amount").alias("before_amount"),
        (col("later_amount") - col("earlier_amount")).alias("uplift"),
    )


def compute_coverage_rollup(labelled_deals: DataFrame) -> DataFrame:
    """Compute the share of deals with a later forecast per owner, per region and overall."""
    level = get(lit(["owner", "region", "all"]), bit_count(grouping_id()))
    label = col("forecast_type")
    counts = {
        "deal_count": F.count("*"),
        "none_count": count_if(label == NO_FORECAST),
        "new_count": count_if(label == NEW_FORECAST),
        "recurring_count": count_if(label == RECURRING_FORECAST),
    }
    coverage = (col("new_count") + col("recurring_count")) / col("deal_count")
    return (
        labelled_deals.rollup("owner_region", "owner_id")
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
        .select(
            "level", "owner_region", "owner_id", *counts, coverage.alias("coverage")
        )
    )


def rank_deals_without_forecast(labelled_deals: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` largest deals without a later forecast per owner region and currency.

    Spark applies the row number limit within each task before the shuffle, so a large group is
    never fully sorted in a single task.
    """
    rank_window = Window.partitionBy("owner_region", "currency_iso_code").orderBy(
        desc("amount"), "opportunity_id"
    )
    return (
        labelled_deals.filter((col("later_count") == 0) & col("amount").isNotNull())
        .withColumn("deal_rank", row_number().over(rank_window))
        .filter(col("deal_rank") <= top_n)
    )


def _compute_currency_totals(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    totals = aggregate_around_anchors(
        deals,
        forecasts,
        ACCOUNT_JOIN_KEYS,
        **_TIMELINE_COLUMNS,
        amount="amount",
        split_by="currency_iso_code",
    )

    def null_if_empty(prefix: str) -> Column:
        return when(
            col(f"{prefix}_count") > 0, col(f"{prefix}_amount").cast(MONEY_TOTAL_TYPE)
        )

    return totals.withColumns(
        {
            "later_amount": null_if_empty("later"),
            "earlier_amount": null_if_empty("earlier"),
        }
    )


def _join_deals_to_forecasts(
    deals: DataFrame, forecasts: DataFrame, **bounds: str
) -> DataFrame:
    deal_keys = deals.select("opportunity_id", "account_id", "close_date")
    detail_cols = [
        "created_date",
        "forecast_date",
        "amount",
        "currency_iso_code",
        "product_family",
    ]
    forecast_details = forecasts.select("forecast_id", "account_id", *detail_cols)
    joined = range_join(
        deal_keys, forecast_details, "account_id", event_time="created_date", **bounds
    )
    return joined.select(
        "opportunity_id", "forecast_id", "account_id", "close_date", *detail_cols
    )
