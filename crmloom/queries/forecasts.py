"""Summaries of forecast revenue."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans import forecasts
from crmloom.plans.extracts import has_account, get_not_won_deals
from crmloom.plans.objects import with_parent_fields
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import (
    FISCAL_START_MONTH,
    HOUSE_ACCOUNT_ID,
    REPORTING_YEAR,
)
from crmloom.sources.stored import Crm


def not_won_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    year: FiscalYear = REPORTING_YEAR,
    excluded_accounts: Collection[str] = (HOUSE_ACCOUNT_ID,),
) -> DataFrame:
    """Compare the year's not-won deals and forecasts by account, business line and currency."""
    crm = Crm(spark, data_dir)
    account_filter = has_account(excluded_accounts)
    forecasts_df = crm["forecast"].filter(
        account_filter & year.contains("forecast_date")
    )
    return forecasts.compare_with_deals(
        get_not_won_deals(crm, year).filter(account_filter), forecasts_df
    )


NOT_WON_VS_FORECAST_SQL = f"""
WITH {sql.NOT_WON_DEALS_CTE},
d AS (
    SELECT account_id, business_line, currency_iso_code, count(*) AS n,
           sum(coalesce(amount, 0)) AS total
    FROM not_won WHERE account_id <> '{HOUSE_ACCOUNT_ID}' GROUP BY ALL),
f AS (
    SELECT account_id, business_line, currency_iso_code, count(*) AS n,
           sum(coalesce(amount, 0)) AS total
    FROM forecast WHERE account_id <> '{HOUSE_ACCOUNT_ID}' AND forecast_date {sql.IN_FISCAL_YEAR}
    GROUP BY ALL)
SELECT coalesce(d.account_id, f.account_id) AS account_id,
       coalesce(d.business_line, f.business_line) AS business_line,
       coalesce(d.currency_iso_code, f.currency_iso_code) AS currency_iso_code,
       coalesce(d.n, 0) AS deal_count, d.total AS deal_amount,
       coalesce(f.n, 0) AS forecast_count, f.total AS forecast_amount
FROM d FULL JOIN f ON d.account_id = f.account_id
 AND d.business_line IS NOT DISTINCT FROM f.business_line
 AND d.currency_iso_code IS NOT DISTINCT FROM f.currency_iso_code
"""


def forecast_fiscal_quarters(
    spark: SparkSession, data_dir: str, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Sum forecasts by fiscal quarter, region, product family and currency, with prior-year totals."""
    crm = Crm(spark, data_dir)
    forecasts_df = crm["forecast"].filter(has_account())
    with_region_df = with_parent_fields(
        crm, "forecast", forecasts_df, region="account.region"
    )
    return forecasts.aggregate_by_fiscal_quarter(with_region_df, start_month)


FORECAST_FISCAL_QUARTERS_SQL = """
WITH years AS (
    SELECT CAST(year(forecast_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, region,
           product_family, currency_iso_code,
           coalesce(sum(amount) FILTER (quarter(forecast_date) = 2), 0) AS q1_amount,
           coalesce(sum(amount) FILTER (quarter(forecast_date) = 3), 0) AS q2_amount,
           coalesce(sum(amount) FILTER (quarter(forecast_date) = 4), 0) AS q3_amount,
           coalesce(sum(amount) FILTER (quarter(forecast_date) = 1), 0) AS q4_amount,
           coalesce(sum(amount), 0) AS year_amount
    FROM forecast LEFT JOIN crm_account USING (account_id)
    WHERE account_id IS NOT NULL AND forecast_date IS NOT NULL GROUP BY ALL)
SELECT y.*, p.year_amount AS prior_year_amount
FROM years y LEFT JOIN years p ON p.fiscal_year = y.fiscal_year - 1
 AND p.region IS NOT DISTINCT FROM y.region
 AND p.product_family IS NOT DISTINCT FROM y.product_family
 AND p.currency_iso_code IS NOT DISTINCT FROM y.currency_iso_code
"""


def recurring_forecast_runs(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find recurring business: consecutive months with forecasts per account and product family."""
    forecasts_df = Crm(spark, data_dir)["forecast"].filter(has_account())
    return forecasts.find_recurring_runs(forecasts_df, min_months)


RECURRING_FORECAST_RUNS_SQL = """
WITH dated AS (
    SELECT account_id, product_family, CAST(date_trunc('month', forecast_date) AS DATE) AS due
    FROM forecast WHERE account_id IS NOT NULL AND forecast_date IS NOT NULL)
SELECT account_id, product_family, min(due) AS first_month, max(due) AS last_month,
       CAST(count(DISTINCT due) AS INTEGER) AS month_count, count(*) AS forecast_count
FROM (SELECT *, datediff('month', DATE '2000-01-01', due)
                - dense_rank() OVER (PARTITION BY account_id, product_family ORDER BY due) AS run
      FROM dated)
GROUP BY account_id, product_family, run HAVING count(DISTINCT due) >= 3
"""


def approx_forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency and product family to help spot data entry errors."""
    return forecasts.estimate_amount_quantiles(
        Crm(spark, data_dir)["forecast"].filter(has_account())
    )


def duplicate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts duplicated under different IDs, which inflate the attribution report."""
    return forecasts.find_duplicate_entries(
        Crm(spark, data_dir)["forecast"].filter(has_account())
    )


DUPLICATE_FORECASTS_SQL = """
SELECT *, count(*) OVER same AS copy_count,
       coalesce(sum(amount) OVER same - amount, 0) AS excess_amount
FROM forecast WHERE account_id IS NOT NULL
WINDOW same AS (PARTITION BY account_id, created_date, forecast_date, amount, created_by_id,
                             currency_iso_code, business_line, product_family)
QUALIFY copy_count > 1 AND forecast_id = min(forecast_id) OVER same
"""


def outsized_forecasts(
    spark: SparkSession, data_dir: str, factor: int = 100
) -> DataFrame:
    """Find high outliers within each forecast series, such as amounts entered 1000x too large."""
    return forecasts.find_amount_outliers(
        Crm(spark, data_dir)["forecast"].filter(has_account()), factor
    )


OUTSIZED_FORECASTS_SQL = """
SELECT account_id, product_family, currency_iso_code, forecast_id, amount,
       count(*) OVER series - 1 AS others_count, sum(amount) OVER series - amount AS others_amount
FROM forecast WHERE account_id IS NOT NULL AND amount > 0
WINDOW series AS (PARTITION BY account_id, product_family, currency_iso_code)
QUALIFY row_number() OVER (series ORDER BY amount DESC, forecast_id DESC) = 1
    AND others_count >= 2 AND CAST(amount AS DECIMAL(38, 2)) * others_count >= 100 * others_amount
"""


def forecast_build_up(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Compute how much of each month's forecast revenue was known at each lead time, in months."""
    return forecasts.compute_build_up(Crm(spark, data_dir)["forecast"], months)


FORECAST_BUILD_UP_SQL = """
SELECT due_month, product_family, currency_iso_code, CAST(ahead AS INTEGER) AS months_ahead,
       count(*) FILTER (is_known) AS known_count,
       coalesce(sum(amount) FILTER (is_known), 0) AS known_amount,
       count(*) AS final_count, coalesce(sum(amount), 0) AS final_amount
FROM (SELECT *, CAST(date_trunc('month', forecast_date) AS DATE) AS due_month,
             created_date < due_month - to_months(ahead) AS is_known
      FROM forecast, range(13) months(ahead)
      WHERE account_id IS NOT NULL AND forecast_date IS NOT NULL)
GROUP BY ALL
"""
