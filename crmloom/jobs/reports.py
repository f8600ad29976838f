"""Jobs that build reports and extracts from saved response pages.

By default they process the readable data and report the rest. With ``strict`` they raise
``PageFaultError`` on any unreadable page, broken pagination chain or malformed timestamp before
writing any output.
"""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs.intake import Intake, report_faults
from crmloom.operators.latest import get_latest_per_key
from crmloom.plans import extracts
from crmloom.plans.attribution import attribution_report, with_paired_totals
from crmloom.plans.ownership import SameTeam, ownership_report
from crmloom.session import run_concurrently
from crmloom.sources.pages import VERSION_ORDER_COLUMNS
from crmloom.sources.scratch import materialize
from crmloom.sources.service import FORECAST, LEAD_HISTORY, OPPORTUNITY
from crmloom.sources.tables import TableFolder

# Table names and column headers that the reports' consumers expect.
DEALS_TABLE = "Opportunity Data"
FORECASTS_TABLE = "Forecast Data"
ATTRIBUTION_TABLE = "Final_raw"
OWNERSHIP_TABLE = "Final Output"
ATTRIBUTION_HEADERS = {
    "oppo_id": "Oppo Id",
    "account_id": "AccountId",
    "account_name": "Account.Name",
    "oppo_name": "Oppo Name",
    "stage_name": "StageName",
    "oppo_created_date": "Oppo Created Date",
    "oppo_close_date": "Oppo Close Date",
    "oppo_revenue": "Oppo Revenue",
    "oppo_owner_id": "Oppo Owner Id",
    "oppo_owner": "Oppo Owner",
    "currency_iso_code": "CurrencyIsoCode",
    "oppo_type": "Oppo Type",
    "ramp_up_years": "Ramp_up_time_years__c",
    "forecast_type": "Forecast Type",
    "attributable_forecasts": "Attributable Forecasts",
    "not_attributable_forecasts": "Not Attributable Forecasts",
}
OWNERSHIP_HEADERS = {
    "lead_id": "LeadId",
    "sdr_owner_id": "SDROwner__c",
    "sales_owner_id": "SalesOwner__c",
    "admin_id": "Admin",
    "unmapped_id": "Unmapped",
    "sdr_owner_name": "SDR Owner Name",
    "sales_owner_name": "Sales Owner Name",
    "admin_name": "Admin Name",
}


class Extracts(NamedTuple):
    """Typed deal and forecast extracts, and the faults found in their source pages."""

    deals: DataFrame
    forecasts: DataFrame
    faults: DataFrame


def write_attribution_report(
    pages: DataFrame, output: TableFolder, year: FiscalYear, strict: bool = False
) -> None:
    """Label the fiscal year's won deals based on their accounts' forecasts.

    Overwrites ``Opportunity Data``, ``Forecast Data`` and ``Final_raw``, plus the audit tables
    ``Attribution Quarantine`` and ``Attribution Faults``.
    """
    intake = Intake.of(pages, OPPORTUNITY, FORECAST)
    won_deals = (
        _get_main_deals(intake, year)
        .filter(extracts.is_won())
        .select(*extracts.WON_DEAL_COLUMNS)
    )
    forecasts = intake.records(FORECAST).filter(extracts.has_account())
    write_report = partial(write_attribution_tables, output, won_deals, forecasts)
    _write_with_audit_tables("Attribution", write_report, intake, output, strict)


def write_attribution_tables(
    output: TableFolder, won_extract: DataFrame, forecast_extract: DataFrame
) -> None:
    """Write both extracts, then read them back to build and write the report."""
    output.write(
        {
            DEALS_TABLE: won_extract.withColumnsRenamed(OPPORTUNITY.paths),
            FORECASTS_TABLE: forecast_extract.withColumnsRenamed(FORECAST.paths),
        }
    )
    deals_with_totals = with_paired_totals(
        output.read(DEALS_TABLE).toDF(*won_extract.columns),
        output.read(FORECASTS_TABLE).toDF(*forecast_extract.columns),
    )
    report = attribution_report(deals_with_totals).withColumnsRenamed(
        ATTRIBUTION_HEADERS
    )
    output.write({ATTRIBUTION_TABLE: report})


def write_ownership_report(
    pages: DataFrame,
    roster: DataFrame,
    output: TableFolder,
    same_team: SameTeam = "old",
    strict: bool = False,
) -> None:
    """Rebuild each lead's last SDR, sales and admin owner from change-log pages.

    Overwrites ``Final Output``, plus the audit tables ``Ownership Quarantine`` and
    ``Ownership Faults``.
    """
    intake = Intake.of(pages, LEAD_HISTORY)
    report = ownership_report(get_latest_owner_log(intake), roster, same_team)
    tables = {OWNERSHIP_TABLE: report.withColumnsRenamed(OWNERSHIP_HEADERS)}
    _write_with_audit_tables(
        "Ownership", partial(output.write, tables), intake, output, strict
    )


def get_latest_owner_log(intake: Intake) -> DataFrame:
    """Return the latest version of each log record, pruned to what the ownership report reads.

    A later version may no longer be an owner change, so other rows cannot be filtered out before
    deduplication. Their values, which can be long notes, are set to null instead.
    """
    versions = intake.copies(LEAD_HISTORY).filter(col("history_id").isNotNull())
    required_columns = (
        "lead_id",
        "field_name",
        "data_type",
        "old_value",
        "new_value",
        "created_date",
    )
    masked_columns = (
        when(extracts.is_owner_change(), col(name)).alias(name)
        for name in required_columns
    )
    return get_latest_per_key(
        versions.select("history_id", *VERSION_ORDER_COLUMNS, *masked_columns),
        ["history_id"],
        VERSION_ORDER_COLUMNS,
    )


def extract_deals_and_forecasts(
    pages: DataFrame,
    year: FiscalYear,
    excluded_accounts: Collection[str] = (),
    strict: bool = False,
) -> Extracts:
    """Extract the year's main deals that are not won, and all non-excluded accounts' forecasts."""
    intake = Intake.of(pages, OPPORTUNITY, FORECAST)
    faults = intake.faults()
    report_faults(faults, strict)
    return Extracts(
        _get_main_deals(intake, year)
        .filter(extracts.is_not_won())
        .select(*extracts.DEAL_COLUMNS),
        intake.records(FORECAST).filter(extracts.has_account(excluded_accounts)),
        faults,
    )


def _get_main_deals(intake: Intake, year: FiscalYear) -> DataFrame:
    return intake.records(OPPORTUNITY).filter(
        extracts.is_main_record_type() & year.contains("close_date")
    )


def _write_with_audit_tables(
    report_name: str,
    write_report: Callable[[], None],
    intake: Intake,
    output: TableFolder,
    strict: bool,
) -> None:
    faults = intake.faults()
    if strict:
        faults = materialize(faults, "faults")
        report_faults(faults, strict)
    audit_tables = {
        f"{report_name} Quarantine": intake.quarantine(),
        f"{report_name} Faults": faults,
    }
    run_concurrently(output.spark, [write_report, partial(output.write, audit_tables)])
    report_faults(output.read(f"{report_name} Faults"), strict)
