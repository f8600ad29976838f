"""Filters and parent field lookups for the deals, forecasts and log rows used in reports.

The filters apply to both stored tables and records read from API response pages. String
comparisons are exact: ``closed won`` does not match ``Closed Won``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans.objects import filter_by_parent, with_parent_fields
from crmloom.sources.service import FORECAST, LEAD_HISTORY, OPPORTUNITY
from crmloom.sources.stored import Crm

# CRM-defined values for record types, stages and change log rows.
MAIN_RECORD_TYPE = "Main Opportunity"
WON_STAGE = "Closed Won"
LOST_STAGE = "Closed Lost"
OWNER_ASSIGNED_FIELD = "ownerAssignment"
OWNER_CHANGED_FIELD = "Owner"
ID_DATA_TYPE = "EntityId"

DEAL_COLUMNS = [name for name in OPPORTUNITY.columns if name != "record_type_name"]
WON_DEAL_COLUMNS = [name for name in DEAL_COLUMNS if name != "business_line"]


def is_main_record_type() -> Column:
    """Match the main record type by name, which several record type ids may share."""
    return col("record_type_name") == MAIN_RECORD_TYPE


def is_won() -> Column:
    """Match won deals."""
    return col("stage_name") == WON_STAGE


def is_not_won() -> Column:
    """Match deals that are open, lost or have a null stage: the complement of ``is_won``."""
    return ~col("stage_name").eqNullSafe(WON_STAGE)


def has_account(excluded_accounts: Collection[str] = ()) -> Column:
    """Match rows with a non-null account id that is not in ``excluded_accounts``."""
    account_id = col("account_id")
    return account_id.isNotNull() & ~account_id.isin(list(excluded_accounts))


def is_owner_change() -> Column:
    """Match owner changes logged by id, excluding the corresponding rows that hold owner names."""
    return col("field_name").isin(OWNER_ASSIGNED_FIELD, OWNER_CHANGED_FIELD) & (
        col("data_type") == ID_DATA_TYPE
    )


def get_main_deals(crm: Crm, deals: DataFrame | None = None) -> DataFrame:
    """Filter ``deals`` (by default the stored table) to the main record type."""
    deals = crm["opportunity"] if deals is None else deals
    return filter_by_parent(
        crm, "opportunity", deals, "record_type", is_main_record_type()
    )


def get_won_deals(
    crm: Crm, year: FiscalYear, deals: DataFrame | None = None
) -> DataFrame:
    """Return the main deals won in the fiscal year."""
    return get_main_deals(crm, deals).filter(is_won() & year.contains("close_date"))


def get_not_won_deals(crm: Crm, year: FiscalYear) -> DataFrame:
    """Return the main deals that close in the fiscal year and are not won."""
    return get_main_deals(crm).filter(is_not_won() & year.contains("close_date"))


def extract_won_deals(crm: Crm, year: FiscalYear) -> DataFrame:
    """Return ``get_won_deals`` with the account name, owner name and owner region."""
    return with_account_and_owner(crm, get_won_deals(crm, year)).select(
        *WON_DEAL_COLUMNS
    )


def extract_not_won_deals(crm: Crm, year: FiscalYear) -> DataFrame:
    """Return ``get_not_won_deals`` with the won extract's columns plus the business line."""
    return with_account_and_owner(crm, get_not_won_deals(crm, year)).select(
        *DEAL_COLUMNS
    )


def extract_forecasts(crm: Crm, excluded_accounts: Collection[str] = ()) -> DataFrame:
    """Return forecasts that have an account, with account name, account region and creator name."""
    return with_parent_fields(
        crm,
        "forecast",
        crm["forecast"].filter(has_account(excluded_accounts)),
        account_name="account.account_name",
        account_region="account.region",
        created_by_name="created_by.user_name",
    ).select(*FORECAST.columns)


def extract_owner_changes(crm: Crm) -> DataFrame:
    """Return deduplicated owner changes with each lead's current owner fields."""
    return with_parent_fields(
        crm,
        "lead_history",
        deduplicate_log(crm["lead_history"].filter(is_owner_change())),
        lead_sdr_owner_id="lead.sdr_owner_id",
        lead_sales_owner_id="lead.sales_owner_id",
        lead_owner_id="lead.owner_id",
        lead_owner_name="lead.owner.user_name",
    ).select(*LEAD_HISTORY.columns)


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Drop the ingestion timestamp and remove rows that were loaded more than once."""
    return log.drop("landed_at").distinct()


def get_lead_changes(log: DataFrame) -> DataFrame:
    """Return the owner changes with a non-null lead id.

    Rows are not deduplicated. Duplicates do not affect many downstream results, so only callers
    that need to remove them incur the shuffle.
    """
    return log.filter(is_owner_change() & col("lead_id").isNotNull()).select(
        "history_id", "lead_id", "field_name", "old_value", "new_value", "created_date"
    )


def get_timestamped_lead_changes(log: DataFrame) -> DataFrame:
    """Return the ``get_lead_changes`` rows with a non-null ``created_date``."""
    return get_lead_changes(log).filter(col("created_date").isNotNull())


def with_account_and_owner(crm: Crm, deals: DataFrame) -> DataFrame:
    """Add each deal's account name, owner name and owner region."""
    return with_parent_fields(
        crm,
        "opportunity",
        deals,
        account_name="account.account_name",
        owner_name="owner.user_name",
        owner_region="owner.user_region",
    )
