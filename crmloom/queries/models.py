"""Model training and prediction queries. Models and metrics are saved in the output folder."""

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.models import deals
from crmloom.models.segments import segment_accounts
from crmloom.models.teams import predict_teams
from crmloom.plans.extracts import is_won, get_main_deals, get_won_deals
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import REPORTING_YEAR, resolve_output_folder
from crmloom.sources.stored import Crm


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
) -> DataFrame:
    """Train on past closed deals and predict the win probability of each deal in the fiscal year."""
    return deals.predict_wins(
        get_main_deals(Crm(spark, data_dir)), year, resolve_output_folder(spark, output)
    )


def forecast_followup_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: FiscalYear = REPORTING_YEAR,
) -> DataFrame:
    """Predict which won deals get a forecast within 90 days, so the rest can be followed up."""
    crm = Crm(spark, data_dir)
    won_df = get_main_deals(crm).filter(is_won())
    return deals.predict_followups(
        won_df, crm["forecast"], year, resolve_output_folder(spark, output)
    )


def owner_team_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each owner's team from their inbound and outbound lead handoffs."""
    crm = Crm(spark, data_dir)
    return predict_teams(
        crm["lead_history"], crm["sales_members"], resolve_output_folder(spark, output)
    )


def account_forecast_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster accounts into segments by the product family mix of their forecasts."""
    forecasts_df = Crm(spark, data_dir)["forecast"]
    return segment_accounts(
        forecasts_df, resolve_output_folder(spark, output), segments
    )


def forecast_revenue_fit(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Fit a log-log regression of post-close forecast amount on won deal revenue."""
    crm = Crm(spark, data_dir)
    return deals.fit_forecast_to_revenue(get_won_deals(crm, year), crm["forecast"])


FORECAST_REVENUE_FIT_SQL = f"""
WITH {sql.WON_DEALS_CTE},
points AS (
    SELECT opportunity_id, d.business_line, currency_iso_code, d.amount, sum(f.amount) AS total
    FROM won d JOIN forecast f USING (account_id, currency_iso_code)
    WHERE f.created_date >= close_date AND f.created_date < close_date + 90 AND d.amount > 0
    GROUP BY ALL HAVING total > 0)
SELECT business_line, currency_iso_code, count(*) AS deal_count,
       regr_slope(ln(total), ln(amount)) AS exponent,
       regr_intercept(ln(total), ln(amount)) AS log_factor
FROM points GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT amount) >= 2
"""
