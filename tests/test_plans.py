"""Test that the physical plans scale to large, skewed tables."""

import re
from datetime import datetime

import pytest

from crmloom.jobs.intake import Intake
from crmloom.jobs.reports import get_latest_owner_log
from crmloom.operators import chains, timeline
from crmloom.operators.lookup import HotIds
from crmloom.plans import objects
from crmloom.plans.page_audits import find_chain_problems
from crmloom.queries import accounts, attribution, extracts, lead_flow, ownership, pages
from crmloom.sources.pages import read_pages
from crmloom.sources.scratch import materialize
from crmloom.sources.service import LEAD_HISTORY
from tests.support import (
    SHUFFLE_ONLY_CONF,
    get_final_plan,
    get_max_partition_fraction,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        attribution.won_forecast_attribution,
        attribution.forecast_single_attribution,
        attribution.join_on_or_after,
        attribution.windowed_attribution,
        extracts.owner_changes,
        lead_flow.owner_load_by_month,
        ownership.lead_ownership,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, sample, configure, query
):
    configure(NO_BROADCAST_CONF)
    plan = get_final_plan(query(spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(attribution.classify_forecast(spark, sample))
    assert "EqualTo(stage_name,Closed Won)" in plan
    assert "GreaterThanOrEqual(close_date,2024-04-01)" in plan
    assert "ReadSchema: struct<account_id:string,created_date:timestamp_ntz>" in plan


def test_lead_history_is_partially_aggregated_before_single_shuffle(spark, sample):
    plan = get_final_plan(ownership.lead_ownership(spark, sample))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(lead_id.*\n.*partial_max_by", plan))
        == 1
    )
    assert plan.count("hashpartitioning(lead_id") == 1 and "Window" not in plan


def test_top_deals_limit_is_applied_before_shuffle(spark, sample):
    plan = get_final_plan(attribution.top_unforecast_deals(spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_each_body_is_parsed_once(spark, sample):
    plan = get_final_plan(
        pages.decode_json(spark, sample).filter("status = 'ok' AND record_count > 0")
    )
    assert plan.count("from_json") == 1


def test_report_joins_each_parent_table_once(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(attribution.won_forecast_attribution(spark, sample))
    assert plan.count("/crm_account.parquet") == plan.count("/crm_user.parquet") == 1


def test_ownership_job_shuffles_only_required_data(spark, sample):
    owner_log_df = get_latest_owner_log(
        Intake.of(read_pages(spark, sample), LEAD_HISTORY)
    )
    assert not re.search(
        "created_by_id|lead_(sdr_|sales_)?owner", get_final_plan(owner_log_df)
    )
    assert owner_log_df.filter("field_name IS NULL AND new_value IS NOT NULL").isEmpty()


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write tables with a hot account: a third of forecasts (on one day) and accounts are under it."""

    def get_account_id(index):
        return f"A{index if index % 3 else 0}"

    indices, day = range(9_000), datetime(2024, 5, 1)
    deal = {"stage_name": "Closed Won", "record_type_id": "R", "close_date": day.date()}
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        record_type=[{"record_type_id": "R", "record_type_name": "Main Opportunity"}],
        opportunity=[deal | {"opportunity_id": "O", "account_id": "A0"}],
        forecast=[
            {
                "forecast_id": str(n),
                "account_id": get_account_id(n),
                "created_date": day,
            }
            for n in indices
        ],
        crm_account=[
            {
                "account_id": f"A{n}",
                "parent_account_id": f"A{n // 6 * 3}" if n and n % 3 == 0 else None,
            }
            for n in indices
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        extracts.account_forecasts,
        attribution.forecast_single_attribution,
        accounts.account_top_parent,
    ],
)
def test_hot_account_is_spread_across_partitions_without_broadcast(
    spark, skewed, configure, query
):
    configure(SHUFFLE_ONLY_CONF)
    assert get_max_partition_fraction(query(spark, skewed)) < 2 / 8


def test_hot_ancestor_is_spread_across_partitions_in_every_iteration(
    spark, configure, monkeypatch
):
    def materialize_spy(df, purpose):
        if df.count() > 1_000:
            partition_fractions.append(get_max_partition_fraction(df))
        return materialize(df, purpose)

    partition_fractions = []
    configure(SHUFFLE_ONLY_CONF)
    monkeypatch.setattr(chains, "materialize", materialize_spy)
    parent_expr = "CASE WHEN id < 3 THEN id - 1 WHEN id % 3 = 0 THEN 2 END AS parent"
    chains.find_roots(spark.range(9_000).selectExpr("id AS node", parent_expr))
    assert len(partition_fractions) == 3 and max(partition_fractions) < 2 / 8


def test_hot_cursor_is_spread_across_partitions(spark, configure):
    configure(SHUFFLE_ONLY_CONF)
    pages_df = spark.range(9_000).selectExpr(
        "1 AS run_id",
        "id AS page_id",
        "string(id) AS page_name",
        "'ok' AS status",
        "concat('lost', if(id % 3 = 0, 0, id)) AS next_page",
    )
    assert get_max_partition_fraction(find_chain_problems(pages_df)) < 2 / 8


@pytest.mark.parametrize(
    "query", [attribution.won_forecast_attribution, attribution.agg_sum_by_currency]
)
def test_deals_are_scanned_at_most_twice(spark, sample, monkeypatch, query):
    def materialize_spy(df, purpose):
        plans.append(get_final_plan(df))
        return materialize(df, purpose)

    plans = []
    monkeypatch.setattr(timeline, "materialize", materialize_spy)
    plans.append(get_final_plan(query(spark, sample)))
    assert len(re.findall(r"FileScan parquet \[[^]]*stage_name", "".join(plans))) == 2


def test_range_join_shuffles_each_side_once(spark, sample):
    plan = get_final_plan(attribution.join_on_or_after(spark, sample))
    assert plan.count("Exchange hashpartitioning") <= 3


def test_extract_samples_hot_ids_once(spark, skewed, monkeypatch):
    def of_each_spy(df, columns, spread_by):
        sampled_columns.append(columns)
        return original_of_each(df, columns, spread_by)

    sampled_columns = []
    original_of_each = HotIds.of_each
    monkeypatch.setattr(HotIds, "of_each", of_each_spy)
    objects._sample_hot_ids.cache_clear()
    extracts.won_opportunities(spark, skewed)
    assert sampled_columns == [["account_id"]]
