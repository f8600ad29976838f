"""Queries for the account hierarchy and duplicate account detection."""

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans import accounts
from crmloom.plans.extracts import get_won_deals
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import REPORTING_YEAR
from crmloom.sources.stored import Crm

_HIERARCHY_CTE = """descent AS (
    SELECT account_id, account_id AS top_account_id, account_name AS top_account_name, 0 AS depth
    FROM crm_account a
    WHERE NOT EXISTS (FROM crm_account p WHERE p.account_id = a.parent_account_id)
    UNION ALL
    SELECT a.account_id, top_account_id, top_account_name, depth + 1
    FROM descent d JOIN crm_account a ON a.parent_account_id = d.account_id)"""


def account_top_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's top-level parent at any depth, flagging circular hierarchies."""
    return accounts.find_top_parents(Crm(spark, data_dir)["crm_account"])


ACCOUNT_TOP_PARENT_SQL = f"""
WITH RECURSIVE {_HIERARCHY_CTE}
SELECT account_id, top_account_id, top_account_name, depth, depth IS NULL AS is_circular
FROM crm_account LEFT JOIN descent USING (account_id)
"""


def account_family_attribution(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Label won deals using forecasts from any account in the same account hierarchy."""
    crm = Crm(spark, data_dir)
    labelled_df = accounts.label_deals_by_family(
        get_won_deals(crm, year), crm["forecast"], crm["crm_account"]
    )
    return labelled_df.select(
        "opportunity_id", "family_id", "later_count", "earlier_count", "forecast_type"
    )


ACCOUNT_FAMILY_ATTRIBUTION_SQL = f"""
WITH RECURSIVE {_HIERARCHY_CTE}, {sql.WON_DEALS_CTE},
family_deals AS (
    SELECT opportunity_id, close_date, coalesce(top_account_id, account_id) AS family_id
    FROM won LEFT JOIN descent USING (account_id)),
family_forecasts AS (
    SELECT created_date, coalesce(top_account_id, account_id) AS family_id
    FROM forecast LEFT JOIN descent USING (account_id))
SELECT * EXCLUDE (close_date) FROM {sql.labelled("family_deals", "family_forecasts", "family_id")}
"""


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts, which can split one customer's won deals and forecasts."""
    crm = Crm(spark, data_dir)
    return accounts.find_duplicate_accounts(
        crm["crm_account"], crm["opportunity"], crm["forecast"]
    )


DUPLICATE_ACCOUNTS_SQL = r"""
WITH named AS (
    SELECT *, trim(regexp_replace(nfc_normalize(lower(account_name)), '[ \t\r\n]+', ' ', 'g'),
                   ' ') AS name,
           (SELECT count(*) FROM opportunity o WHERE o.account_id = a.account_id) AS deal_count,
           (SELECT count(*) FROM forecast f WHERE f.account_id = a.account_id) AS forecast_count
    FROM crm_account a)
SELECT account_id, account_name, region, min(account_id) OVER same AS group_id,
       count(*) OVER same AS group_size, deal_count, forecast_count,
       CAST(sum(forecast_count) OVER same - forecast_count AS BIGINT) AS other_forecast_count
FROM named WINDOW same AS (PARTITION BY name, region, if(name <> '', NULL, account_id))
"""
