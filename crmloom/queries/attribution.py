"""Queries that attribute account forecasts to won deals. See ``crmloom.plans.attribution``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs.refresh import LABELS_BY_YEAR_TABLE, backfill_deal_labels
from crmloom.plans import attribution
from crmloom.plans.extracts import has_account, with_account_and_owner, get_won_deals
from crmloom.plans.objects import with_parent_fields
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import (
    FISCAL_START_MONTH,
    REPORTING_YEAR,
    resolve_output_folder,
)
from crmloom.queries.extracts import WON_OPPORTUNITIES_SQL
from crmloom.sources.stored import Crm


def won_forecast_attribution(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Build the attribution report: each won deal's label and pre- and post-close forecast totals."""
    crm = Crm(spark, data_dir)
    totals_df = attribution.with_paired_totals(
        get_won_deals(crm, year), crm["forecast"]
    )
    return attribution.attribution_report(with_account_and_owner(crm, totals_df))


WON_FORECAST_ATTRIBUTION_SQL = f"""
WITH won_extract AS ({WON_OPPORTUNITIES_SQL}) {sql.attribution_report("won_extract", "forecast")}
"""


def join_exists_flags(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Flag whether each won deal has any post-close and any pre-close forecasts."""
    return _label_won_deals(Crm(spark, data_dir), year).select(
        "opportunity_id",
        (col("later_count") > 0).alias("has_later"),
        (col("earlier_count") > 0).alias("has_earlier"),
    )


JOIN_EXISTS_FLAGS_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT opportunity_id, later_count > 0 AS has_later, earlier_count > 0 AS has_earlier
FROM {sql.labelled("won")}
"""


def classify_forecast(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Return only the report's ``forecast_type`` label, one row per won deal."""
    return _label_won_deals(Crm(spark, data_dir), year).select(
        "opportunity_id", "forecast_type"
    )


CLASSIFY_FORECAST_SQL = f"""
WITH {sql.WON_DEALS_CTE} SELECT opportunity_id, forecast_type FROM {sql.labelled("won")}
"""


def join_totals(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Return only the report's totals, pairing each won deal's post-close and pre-close totals."""
    crm = Crm(spark, data_dir)
    return attribution.with_paired_totals(
        get_won_deals(crm, year), crm["forecast"]
    ).select("opportunity_id", "attributable_forecasts", "not_attributable_forecasts")


JOIN_TOTALS_SQL = f"""
SELECT oppo_id AS opportunity_id, attributable_forecasts, not_attributable_forecasts
FROM ({WON_FORECAST_ATTRIBUTION_SQL})
"""


def agg_sum_by_currency(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Sum each won deal's post- and pre-close forecasts by currency, which the report omits."""
    crm = Crm(spark, data_dir)
    return attribution.aggregate_forecasts_by_currency(
        get_won_deals(crm, year), crm["forecast"]
    )


AGG_SUM_BY_CURRENCY_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT opportunity_id, f.currency_iso_code,
       count(*) FILTER (f.created_date >= close_date) AS later_count,
       sum(coalesce(f.amount, 0)) FILTER (f.created_date >= close_date) AS later_amount,
       count(*) FILTER (f.created_date < close_date) AS earlier_count,
       sum(coalesce(f.amount, 0)) FILTER (f.created_date < close_date) AS earlier_amount
FROM won JOIN forecast f USING (account_id)
WHERE f.currency_iso_code IS NOT NULL AND f.created_date IS NOT NULL GROUP BY ALL
"""


def join_on_or_after(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Join each won deal to its attributable forecasts, created on or after the close date."""
    crm = Crm(spark, data_dir)
    return attribution.join_later_forecasts(get_won_deals(crm, year), crm["forecast"])


_DEAL_FORECAST_JOIN = f"""
WITH {sql.WON_DEALS_CTE}
SELECT opportunity_id, forecast_id, account_id, close_date, f.created_date, forecast_date, f.amount,
       f.currency_iso_code, product_family
FROM won JOIN forecast f USING (account_id)"""

JOIN_ON_OR_AFTER_SQL = f"{_DEAL_FORECAST_JOIN} WHERE f.created_date >= close_date"


def join_before(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Join each won deal to its account's forecasts created before the close date."""
    crm = Crm(spark, data_dir)
    return attribution.join_earlier_forecasts(get_won_deals(crm, year), crm["forecast"])


JOIN_BEFORE_SQL = f"{_DEAL_FORECAST_JOIN} WHERE f.created_date < close_date"


def attribution_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_month: int = FISCAL_START_MONTH,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Backfill won-deal labels for all or selected fiscal years in a table partitioned by year."""
    folder = resolve_output_folder(spark, output)
    backfill_deal_labels(folder, Crm(spark, data_dir), start_month, years)
    return folder.read(LABELS_BY_YEAR_TABLE)


ATTRIBUTION_BACKFILL_SQL = f"""
WITH ever_won AS (
    SELECT * FROM opportunity
    WHERE {sql.IS_MAIN_RECORD_TYPE} AND stage_name = 'Closed Won' AND close_date IS NOT NULL)
SELECT opportunity_id, CAST(year(close_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       later_count, earlier_count, forecast_type
FROM {sql.labelled("ever_won")}
"""


def forecast_coverage_rollup(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Compute the share of won deals with a post-close forecast by owner, by region and overall."""
    return attribution.compute_coverage_rollup(
        _label_won_deals_with_owner(Crm(spark, data_dir), year)
    )


FORECAST_COVERAGE_ROLLUP_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT CASE grouping(user_region, owner_id)
           WHEN 0 THEN 'owner' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       user_region AS owner_region, owner_id, count(*) AS deal_count,
       count(*) FILTER (later_count = 0) AS none_count,
       count(*) FILTER (later_count > 0 AND earlier_count = 0) AS new_count,
       count(*) FILTER (later_count > 0 AND earlier_count > 0) AS recurring_count,
       count(*) FILTER (later_count > 0) / count(*) AS coverage
FROM {sql.labelled("won")} LEFT JOIN crm_user ON user_id = owner_id
GROUP BY ROLLUP (user_region, owner_id) HAVING count(*) > 0
"""


def top_unforecast_deals(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR, top: int = 10
) -> DataFrame:
    """Return the largest won deals with no post-close forecast, per owner region and currency."""
    labelled_df = _label_won_deals_with_owner(Crm(spark, data_dir), year)
    return attribution.rank_deals_without_forecast(labelled_df, top).select(
        "owner_region",
        "currency_iso_code",
        "deal_rank",
        "opportunity_id",
        "account_id",
        "owner_name",
        "close_date",
        "amount",
    )


TOP_UNFORECAST_DEALS_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT user_region AS owner_region, currency_iso_code,
       CAST(row_number() OVER (PARTITION BY user_region, currency_iso_code
                               ORDER BY amount DESC, opportunity_id) AS INTEGER) AS deal_rank,
       opportunity_id, account_id, user_name AS owner_name, close_date, amount
FROM {sql.labelled("won")} LEFT JOIN crm_user ON user_id = owner_id
WHERE later_count = 0 AND amount IS NOT NULL QUALIFY deal_rank <= 10
"""


def forecast_single_attribution(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Attribute each forecast to its account's latest prior won deal to avoid double counting."""
    crm = Crm(spark, data_dir)
    forecasts_df = crm["forecast"].filter(has_account())
    return attribution.attribute_to_latest_deal(get_won_deals(crm, year), forecasts_df)


FORECAST_SINGLE_ATTRIBUTION_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT forecast_id, f.account_id, f.amount, f.currency_iso_code, opportunity_id, close_date,
       CAST(CAST(f.created_date AS DATE) - close_date AS INTEGER) AS days_after_close
FROM forecast f LEFT JOIN won d ON d.account_id = f.account_id AND close_date <= f.created_date
WHERE f.account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY forecast_id ORDER BY close_date DESC, opportunity_id DESC) = 1
"""


def first_forecast_lag(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Find the nearest forecasts before and after each won deal's close, with the gap in days."""
    crm = Crm(spark, data_dir)
    return attribution.find_nearest_forecasts(get_won_deals(crm, year), crm["forecast"])


FIRST_FORECAST_LAG_SQL = f"""
WITH {sql.WON_DEALS_CTE},
pairs AS (
    SELECT opportunity_id, forecast_id, f.created_date AS made,
           CAST(CAST(f.created_date AS DATE) - close_date AS INTEGER) AS lag
    FROM won LEFT JOIN forecast f USING (account_id))
SELECT opportunity_id,
       first(forecast_id ORDER BY made, forecast_id) FILTER (lag >= 0) AS next_forecast_id,
       min(lag) FILTER (lag >= 0) AS days_to_next,
       last(forecast_id ORDER BY made, forecast_id) FILTER (lag < 0) AS previous_forecast_id,
       min(-lag) FILTER (lag < 0) AS days_since_previous
FROM pairs GROUP BY opportunity_id
"""


def windowed_attribution(
    spark: SparkSession,
    data_dir: str,
    year: FiscalYear = REPORTING_YEAR,
    days: int = 90,
) -> DataFrame:
    """Compare forecast amounts in the ``days``-day windows before and after each won deal's close."""
    crm = Crm(spark, data_dir)
    return attribution.compute_uplift_around_close(
        get_won_deals(crm, year), crm["forecast"], days
    )


WINDOWED_ATTRIBUTION_SQL = f"""
WITH {sql.WON_DEALS_CTE}
SELECT opportunity_id, d.currency_iso_code,
       count(*) FILTER (f.created_date >= close_date) AS after_count,
       coalesce(sum(f.amount) FILTER (f.created_date >= close_date), 0) AS after_amount,
       count(*) FILTER (f.created_date < close_date) AS before_count,
       coalesce(sum(f.amount) FILTER (f.created_date < close_date), 0) AS before_amount,
       after_amount - before_amount AS uplift
FROM won d LEFT JOIN forecast f
  ON f.account_id = d.account_id AND f.currency_iso_code = d.currency_iso_code
 AND f.created_date >= close_date - 90 AND f.created_date < close_date + 90
GROUP BY opportunity_id, d.currency_iso_code
"""


def _label_won_deals(crm: Crm, year: FiscalYear) -> DataFrame:
    return attribution.label_deals(get_won_deals(crm, year), crm["forecast"])


def _label_won_deals_with_owner(crm: Crm, year: FiscalYear) -> DataFrame:
    owner_fields = {
        "owner_name": "owner.user_name",
        "owner_region": "owner.user_region",
    }
    return with_parent_fields(
        crm, "opportunity", _label_won_deals(crm, year), **owner_fields
    )
