"""Extracts of deals, forecasts and owner changes from the stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.operators.reshape import union_with_batch_name
from crmloom.plans import extracts
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import HOUSE_ACCOUNT_ID, REPORTING_YEAR
from crmloom.sources.stored import Crm

_DEAL_COLUMNS = """
    opportunity_id, account_id, account_name, opportunity_name, stage_name, created_date,
    close_date, amount, owner_id, user_name AS owner_name, user_region AS owner_region,
    currency_iso_code, opportunity_type, ramp_up_years"""
_DEAL_PARENT_JOINS = (
    "LEFT JOIN crm_account USING (account_id) LEFT JOIN crm_user ON user_id = owner_id"
)


def won_opportunities(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Return the fiscal year's won deals of the main record type, with account and owner fields."""
    return extracts.extract_won_deals(Crm(spark, data_dir), year)


WON_OPPORTUNITIES_SQL = (
    f"WITH {sql.WON_DEALS_CTE} SELECT {_DEAL_COLUMNS} FROM won {_DEAL_PARENT_JOINS}"
)


def not_won_opportunities(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Return the fiscal year's open and lost main deals, with account, owner and business line."""
    return extracts.extract_not_won_deals(Crm(spark, data_dir), year)


NOT_WON_OPPORTUNITIES_SQL = f"""
WITH {sql.NOT_WON_DEALS_CTE} SELECT {_DEAL_COLUMNS}, business_line FROM not_won {_DEAL_PARENT_JOINS}
"""


def union_by_name(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Union the fiscal year's won and not-won deals; ``business_line`` is null for won deals."""
    crm = Crm(spark, data_dir)
    common_columns = [
        "opportunity_id",
        "account_id",
        "stage_name",
        "close_date",
        "amount",
        "currency_iso_code",
    ]
    batches = {
        "won": extracts.get_won_deals(crm, year).select(*common_columns),
        "not_won": extracts.get_not_won_deals(crm, year).select(
            *common_columns, "business_line"
        ),
    }
    return union_with_batch_name(batches, "batch_name")


UNION_BY_NAME_SQL = f"""
SELECT if(stage_name = 'Closed Won', 'won', 'not_won') AS batch_name, opportunity_id, account_id,
       stage_name, close_date, amount, currency_iso_code,
       if(stage_name = 'Closed Won', NULL, business_line) AS business_line
FROM opportunity WHERE {sql.IS_MAIN_RECORD_TYPE} AND close_date {sql.IN_FISCAL_YEAR}
"""


def account_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecasts that have an account, with account and creator fields."""
    return extracts.extract_forecasts(Crm(spark, data_dir))


ACCOUNT_FORECASTS_SQL = """
SELECT forecast_id, account_id, account_name, created_date, forecast_date, amount, created_by_id,
       user_name AS created_by_name, region AS account_region, currency_iso_code, business_line,
       product_family
FROM forecast LEFT JOIN crm_account USING (account_id) LEFT JOIN crm_user ON user_id = created_by_id
WHERE account_id IS NOT NULL
"""


def account_forecasts_excluding(
    spark: SparkSession,
    data_dir: str,
    excluded_accounts: Collection[str] = (HOUSE_ACCOUNT_ID,),
) -> DataFrame:
    """Return the forecast extract without ``excluded_accounts`` (by default, the house account)."""
    return extracts.extract_forecasts(Crm(spark, data_dir), excluded_accounts)


ACCOUNT_FORECASTS_EXCLUDING_SQL = (
    f"{ACCOUNT_FORECASTS_SQL} AND account_id <> '{HOUSE_ACCOUNT_ID}'"
)


def owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated owner changes, enriched with lead and current lead owner fields."""
    return extracts.extract_owner_changes(Crm(spark, data_dir))


OWNER_CHANGES_SQL = f"""
WITH {sql.ALL_OWNER_CHANGES_CTE}
SELECT c.* EXCLUDE (landed_at), sdr_owner_id AS lead_sdr_owner_id,
       sales_owner_id AS lead_sales_owner_id, owner_id AS lead_owner_id,
       user_name AS lead_owner_name
FROM all_changes c
LEFT JOIN crm_lead l ON l.lead_id = c.lead_id
LEFT JOIN crm_user ON user_id = owner_id
"""
