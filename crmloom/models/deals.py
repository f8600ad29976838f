"""Deal models: win probability, follow-up forecast probability and forecast size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    ln,
    log1p,
    regr_intercept,
    regr_slope,
    signum,
    when,
)

from crmloom.functions.fiscal import FiscalYear
from crmloom.models.classifier import fit_and_score
from crmloom.plans.attribution import ACCOUNT_CURRENCY_JOIN_KEYS, with_forecast_totals
from crmloom.plans.extracts import LOST_STAGE, WON_STAGE
from crmloom.sources.scratch import materialize
from crmloom.sources.tables import TableFolder

WIN_MODEL = "Deal Win"
FOLLOWUP_MODEL = "Forecast Followup"

# Roughly centers the amount feature so that training converges in fewer iterations.
_TYPICAL_LOG_AMOUNT = 10


def predict_wins(
    deals_df: DataFrame, fiscal_year: FiscalYear, output: TableFolder
) -> DataFrame:
    """Predict the win probability of the fiscal year's deals, training on earlier won and lost deals.

    The stage is used only to derive the label, never as a feature.
    """
    features = _build_deal_features() | {"owner": col("owner_id")}
    stage = col("stage_name")
    examples_df = deals_df.select(
        "opportunity_id",
        "close_date",
        when(stage.isin(WON_STAGE, LOST_STAGE), stage == WON_STAGE).alias("is_won"),
        *(column.alias(name) for name, column in features.items()),
    )
    train_df = examples_df.filter(
        (col("close_date") < fiscal_year.start) & col("is_won").isNotNull()
    )
    scoring_df = examples_df.filter(fiscal_year.contains("close_date"))
    return fit_and_score(
        train_df, scoring_df, list(features), "is_won", output, WIN_MODEL
    ).select("opportunity_id", "is_won", col("probability").alias("win_probability"))


def predict_followups(
    won_df: DataFrame,
    forecasts_df: DataFrame,
    fiscal_year: FiscalYear,
    output: TableFolder,
    days: int = 90,
) -> DataFrame:
    """Predict which of the fiscal year's won deals get a forecast within ``days`` of closing.

    Features use only data known at the close date. The training cutoff is the last month start at
    least ``days`` before the fiscal year, so that no training label leaks data from that year.
    """
    history_df = with_forecast_totals(won_df, forecasts_df).select(
        *won_df.columns, col("earlier_count").alias("ever_count")
    )
    features = _build_deal_features() | {
        "has_history": col("ever_count") > 0,
        "history": log1p("ever_count"),
        "recent_history": log1p("earlier_count"),
    }
    examples_df = with_forecast_totals(
        history_df, forecasts_df, within_days=days
    ).select(
        "opportunity_id",
        "close_date",
        (col("later_count") > 0).alias("was_followed"),
        *(column.alias(name) for name, column in features.items()),
    )
    examples_df = materialize(examples_df, "followups")
    train_df = examples_df.filter(
        col("close_date") < (fiscal_year.start - timedelta(days)).replace(day=1)
    )
    scoring_df = examples_df.filter(fiscal_year.contains("close_date"))
    scored_df = fit_and_score(
        train_df, scoring_df, list(features), "was_followed", output, FOLLOWUP_MODEL
    )
    return scored_df.select(
        "opportunity_id",
        "was_followed",
        col("probability").alias("followup_probability"),
    )


def fit_forecast_to_revenue(
    won_df: DataFrame, forecasts_df: DataFrame, days: int = 90
) -> DataFrame:
    """Fit ``forecast total = factor * revenue ** exponent`` per business line and currency.

    The total is the amount forecast in the deal's currency within ``days`` of closing. Uses log-log
    least squares and returns only groups with at least three deals and two distinct revenues.
    """
    revenue = col("amount")
    forecast_total = col("later_amount")
    return (
        with_forecast_totals(
            won_df.filter(revenue > 0), forecasts_df, ACCOUNT_CURRENCY_JOIN_KEYS, days
        )
        .filter(forecast_total > 0)
        .groupBy("business_line", "currency_iso_code")
        .agg(
            count("*").alias("deal_count"),
            _zero_if_negligible(regr_slope(ln(forecast_total), ln(revenue))).alias(
                "exponent"
            ),
            _zero_if_negligible(regr_intercept(ln(forecast_total), ln(revenue))).alias(
                "log_factor"
            ),
            (F.min(revenue) < F.max(revenue)).alias("revenues_differ"),
        )
        .filter((col("deal_count") >= 3) & col("revenues_differ"))
        .drop("revenues_differ")
    )


def _build_deal_features() -> dict[str, Column]:
    # On a log scale an exchange rate is a constant offset, which the currency feature absorbs.
    log_amount = when(col("amount") > 0, ln("amount") - _TYPICAL_LOG_AMOUNT)
    years = col("ramp_up_years")
    ramp_up = when(F.abs(years) < float("inf"), signum(years) * log1p(F.abs(years)))
    return {
        "type": col("opportunity_type"),
        "line": col("business_line"),
        "log_amount": log_amount,
        "currency": when(
            log_amount.isNotNull(), coalesce("currency_iso_code", lit(""))
        ),
        "ramp_up": ramp_up,
        "has_ramp_up": ramp_up.isNotNull(),
    }


def _zero_if_negligible(coefficient: Column) -> Column:
    return when(F.abs(coefficient) <= 1e-9, 0.0).otherwise(coefficient)
