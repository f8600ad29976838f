"""Test that stored tables reach the same state however updates are batched, replayed or interrupted."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from crmloom import Crm, FiscalYear
from crmloom.jobs import refresh
from crmloom.plans.attribution import label_deals
from crmloom.plans.extracts import get_won_deals
from crmloom.plans.ownership import get_last_writes
from crmloom.queries import attribution, feed, ownership
from crmloom.queries.defaults import REPORTING_YEAR
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stop,
    to_multiset,
    run_duckdb_sql,
    fail_at_commit,
    write_tables,
)


def test_deal_feed_merge_is_order_independent_and_idempotent(spark, odd_dir, output):
    crm = Crm(spark, odd_dir)
    refresh.write_deal_snapshot(output, crm["opportunity"])
    for batch_id in (2, 0, 1, 0):
        batch_df = crm["opportunity_feed"].filter(col("delivery_id") % 3 == batch_id)
        refresh.merge_deal_feed(output, batch_df)
    assert to_multiset(refresh.read_current_deals(output)) == to_multiset(
        run_duckdb_sql(feed.OPPORTUNITY_UPSERT_SQL, odd_dir)
    )
    null_id_sql = "SELECT DISTINCT * FROM opportunity_feed WHERE opportunity_id IS NULL"
    assert to_multiset(
        output.read(refresh.QUARANTINED_DELIVERIES_TABLE)
    ) == to_multiset(run_duckdb_sql(null_id_sql, odd_dir))


def test_interrupted_upsert_loses_no_deals(spark, odd_dir, output):
    deals_df = Crm(spark, odd_dir)["opportunity"]
    refresh.write_deal_snapshot(output, deals_df)
    with fail_at_commit(refresh.DEALS_TABLE), pytest.raises(Stop):
        feed.opportunity_upsert(spark, odd_dir, output.path)
    assert to_multiset(
        refresh.read_current_deals(output).drop("change_kind")
    ) == to_multiset(deals_df)
    merged_df = feed.opportunity_upsert(spark, odd_dir, output.path)
    assert to_multiset(merged_df) == to_multiset(
        run_duckdb_sql(feed.OPPORTUNITY_UPSERT_SQL, odd_dir)
    )


def test_incremental_label_refresh_matches_full_rebuild(spark, odd_dir, output):
    assert not feed.attribution_refresh(spark, odd_dir, output.path).isEmpty()
    assert feed.attribution_refresh(spark, odd_dir, output.path).isEmpty()
    crm = Crm(spark, odd_dir)
    won_deals_df = get_won_deals(
        crm, REPORTING_YEAR, feed.opportunity_upsert(spark, odd_dir)
    )
    rebuilt_df = label_deals(won_deals_df, crm["forecast"]).select(
        "opportunity_id", "forecast_type"
    )
    assert to_multiset(output.read(refresh.DEAL_LABELS_TABLE)) == to_multiset(
        rebuilt_df
    )


def test_backfill_overwrites_only_requested_year(spark, odd_dir, output, tmp_path):
    before_df = attribution.attribution_backfill(
        spark, odd_dir, output.path, start_month=1
    )
    no_forecasts_dir = write_tables(
        tmp_path / "crm", **make_edge_case_tables(seed=1) | {"forecast": []}
    )
    after_df = attribution.attribution_backfill(
        spark, no_forecasts_dir, output.path, start_month=1, years=[2024]
    )
    in_2024 = col("fiscal_year") == 2024
    assert to_multiset(after_df.filter(~in_2024)) == to_multiset(
        before_df.filter(~in_2024)
    )
    won_deals_df = get_won_deals(Crm(spark, odd_dir), FiscalYear(date(2024, 1, 1)))
    assert to_multiset(
        after_df.filter(in_2024).select("opportunity_id", "later_count")
    ) == to_multiset(won_deals_df.select("opportunity_id", lit(0)))


def test_owner_change_merge_is_order_independent_and_idempotent(spark, odd_dir, output):
    crm = Crm(spark, odd_dir)
    history_df = crm["lead_history"]
    roster_df = crm["sales_members"]
    batches = [
        history_df.filter(pmod(F.hash("history_id"), 3) == batch_id)
        for batch_id in range(3)
    ]
    refresh.write_last_owners(output, batches[0], roster_df)
    with fail_at_commit(refresh.LAST_OWNERS_TABLE), pytest.raises(Stop):
        refresh.merge_owner_changes(output, batches[2], roster_df)
    for batch_id in (2, 1, 2):
        refresh.merge_owner_changes(output, batches[batch_id], roster_df)
    stored_df = output.read(refresh.LAST_OWNERS_TABLE).drop("change_kind")
    assert to_multiset(stored_df) == to_multiset(get_last_writes(history_df, roster_df))


def test_writeback_is_idempotent_and_updates_only_corrected_fields(
    spark, odd_dir, output
):
    leads = {
        row.lead_id: row.asDict() for row in Crm(spark, odd_dir)["crm_lead"].collect()
    }
    for row in ownership.lead_owner_writeback(spark, odd_dir, output.path).collect():
        leads[row.lead_id][row.lead_field] = row.rebuilt_value
    assert to_multiset(output.read(refresh.LEADS_TABLE)) == to_multiset(
        lead.values() for lead in leads.values()
    )
    assert ownership.lead_owner_writeback(spark, odd_dir, output.path).isEmpty()
