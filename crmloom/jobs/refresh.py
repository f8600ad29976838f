"""Jobs that incrementally refresh stored tables, computing only what has changed.

Each job has a ``write_`` step for the initial load. The incremental steps are idempotent and safe
to retry after an interruption: a merge is atomic, and applying it again writes nothing.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from crmloom.functions.fiscal import FiscalYear, fiscal_year_of
from crmloom.operators.latest import filter_newer_than_stored
from crmloom.operators.lookup import lookup_parent_fields
from crmloom.plans import extracts, ownership
from crmloom.plans.attribution import label_deals
from crmloom.plans.feed import (
    DELIVERY_ORDER,
    STORED_DEAL_COLUMNS,
    get_deliveries_without_id,
    get_latest_deliveries,
)
from crmloom.sources.scratch import frees_scratch, materialize
from crmloom.sources.stored import Crm
from crmloom.sources.tables import Table, TableFolder

DEALS_TABLE = "Deals"
QUARANTINED_DELIVERIES_TABLE = "Quarantined Deliveries"
DEAL_LABELS_TABLE = "Won Deal Labels"
LABELS_BY_YEAR_TABLE = "Won Deal Labels By Year"
LAST_OWNERS_TABLE = "Last Owners"
LEADS_TABLE = "Leads"

_DEAL_KEY = ["opportunity_id"]
_LEAD_KEY = ["lead_id"]
_OWNER_KEY = ["lead_id", "team"]

# Values of ``change_kind``, which records how a row differs from the initial load.
UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def write_deal_snapshot(output: TableFolder, deals: DataFrame) -> None:
    """Initialize the deal table from a snapshot that predates every delivery."""
    metadata_columns = {
        "modified_at": lit(None).cast("timestamp_ntz"),
        "delivery_id": lit(None).cast("bigint"),
        "is_deleted": lit(False),
        "change_kind": lit(UNCHANGED),
    }
    output.table(DEALS_TABLE).replace(deals.withColumns(metadata_columns))


def merge_deal_feed(output: TableFolder, feed: DataFrame) -> None:
    """Upsert deliveries into the deal table, and quarantine those without a deal id.

    Rows keep their delivery metadata and deleted deals remain as tombstones, so a late-arriving
    older version cannot overwrite a newer one. ``read_current_deals`` hides both.
    """
    quarantine = output.table(QUARANTINED_DELIVERIES_TABLE)
    missing_id_df = get_deliveries_without_id(feed)
    if quarantine.exists():
        _merge(quarantine, ["delivery_id"], missing_id_df, missing_id_df)
    else:
        quarantine.replace(missing_id_df)
    _upsert_if_newer(
        output.table(DEALS_TABLE),
        _DEAL_KEY,
        get_latest_deliveries(feed),
        DELIVERY_ORDER,
    )


def read_current_deals(output: TableFolder) -> DataFrame:
    """Return the non-deleted deals in the merged table, with their ``change_kind``."""
    return (
        output.read(DEALS_TABLE)
        .filter("NOT is_deleted")
        .select(*STORED_DEAL_COLUMNS, "change_kind")
    )


def write_deal_labels(output: TableFolder, crm: Crm, year: FiscalYear) -> None:
    """Write the forecast label of each deal won in the fiscal year."""
    labelled = label_deals(extracts.get_won_deals(crm, year), crm["forecast"])
    output.table(DEAL_LABELS_TABLE).replace(
        labelled.select("opportunity_id", "forecast_type")
    )


def refresh_deal_labels(
    output: TableFolder, crm: Crm, feed: DataFrame, year: FiscalYear
) -> DataFrame:
    """Relabel only the deals in ``feed``; return ``old_type`` and ``new_type`` where they differ.

    A null label means the deal is not a won deal of that year; such deals are deleted from the
    table. ``feed`` must include the latest delivery of every deal it contains.
    """
    latest_deliveries = get_latest_deliveries(feed)
    won_deals = extracts.get_won_deals(
        crm, year, latest_deliveries.filter("NOT is_deleted")
    )
    label_sources = {
        "old_type": output.read(DEAL_LABELS_TABLE),
        "new_type": label_deals(won_deals, crm["forecast"]),
    }
    comparison = latest_deliveries.select("opportunity_id")
    for name, source in label_sources.items():
        comparison = lookup_parent_fields(
            comparison,
            "opportunity_id",
            source,
            "opportunity_id",
            **{name: "forecast_type"}
        )
    new_type = col("new_type")
    changes = materialize(
        comparison.filter(~new_type.eqNullSafe(col("old_type"))), "labels"
    )
    relabelled = changes.dropna(subset="new_type").withColumn("forecast_type", new_type)
    _merge(output.table(DEAL_LABELS_TABLE), _DEAL_KEY, changes, relabelled)
    return changes


def backfill_deal_labels(
    output: TableFolder,
    crm: Crm,
    start_month: int,
    years: Collection[int] | None = None,
) -> None:
    """Label the won deals of all fiscal years in one pass, into a table partitioned by year.

    If ``years`` is given, only those years are read, labelled and overwritten.
    """
    won_deals = extracts.get_main_deals(crm).filter(
        extracts.is_won() & col("close_date").isNotNull()
    )
    if years is not None:
        fiscal_years = (
            FiscalYear(date(year, start_month, 1), start_month) for year in years
        )
        won_deals = won_deals.filter(
            reduce(
                or_, (year.contains("close_date") for year in fiscal_years), lit(False)
            )
        )
    labels = label_deals(won_deals, crm["forecast"]).select(
        "opportunity_id",
        fiscal_year_of("close_date", start_month).alias("fiscal_year"),
        "later_count",
        "earlier_count",
        "forecast_type",
    )
    output.table(LABELS_BY_YEAR_TABLE).replace_partitions(
        labels, "fiscal_year", only=years
    )


def write_last_owners(output: TableFolder, log: DataFrame, roster: DataFrame) -> None:
    """Write the last owner per lead and team, with that write's position in the replay order."""
    last_writes = ownership.get_last_writes(log, roster)
    output.table(LAST_OWNERS_TABLE).replace(
        last_writes.withColumn("change_kind", lit(UNCHANGED))
    )


def merge_owner_changes(
    output: TableFolder, new_log_rows: DataFrame, roster: DataFrame
) -> None:
    """Merge new log rows into the last-owners table without rereading earlier rows.

    A late-arriving row changes an owner only if it follows the stored write in replay order. Teams
    are resolved at write time, so rerun ``write_last_owners`` after the roster changes.
    """
    last_writes = ownership.get_last_writes(new_log_rows, roster)
    _upsert_if_newer(
        output.table(LAST_OWNERS_TABLE),
        _OWNER_KEY,
        last_writes,
        ownership.get_write_order(),
    )


def write_leads(output: TableFolder, leads: DataFrame) -> None:
    """Write the copy of the leads that ``correct_lead_owners`` updates."""
    output.table(LEADS_TABLE).replace(leads)


def correct_lead_owners(
    output: TableFolder, log: DataFrame, roster: DataFrame
) -> DataFrame:
    """Update the stored leads' SDR and sales owners to match the log; return the corrections."""
    to_correct = materialize(
        ownership.find_leads_to_correct(output.read(LEADS_TABLE), log, roster), "leads"
    )
    corrected_columns = {
        field: col("corrected")[field] for field in ownership.MANUAL_OWNER_FIELDS
    }
    _merge(
        output.table(LEADS_TABLE),
        _LEAD_KEY,
        to_correct,
        to_correct.withColumns(corrected_columns),
    )
    return ownership.list_corrections(to_correct)


@frees_scratch
def _upsert_if_newer(
    table: Table, key: list[str], incoming: DataFrame, order: Sequence[Column | str]
) -> None:
    in_initial_load = col("replaced.change_kind").isin(UNCHANGED, UPDATED)
    change_kind = when(in_initial_load, UPDATED).otherwise(INSERTED)
    changes = filter_newer_than_stored(incoming, table.read(), key, order).withColumn(
        "change_kind", change_kind
    )
    changes = materialize(changes.drop("replaced"), "changes")
    _merge(table, key, changes, changes)


def _merge(
    table: Table, key: list[str], to_delete: DataFrame, to_insert: DataFrame
) -> None:
    """Delete the rows whose keys appear in ``to_delete``, and replace them with ``to_insert``.

    As long as the keys are small enough to broadcast, the other rows are copied without a shuffle.
    """
    if not to_delete.isEmpty():
        existing = table.read()
        retained = existing.join(to_delete.select(*key), key, "left_anti")
        table.replace(to_insert.to(existing.schema).unionByName(retained))
