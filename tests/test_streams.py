"""Tests that streaming queries recover from failures without losing or duplicating rows."""

import json
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, lit

from crmloom import Crm, TableFolder, cli
from crmloom.plans.extracts import get_won_deals
from crmloom.queries import pages as page_queries
from crmloom.queries import streams
from crmloom.queries.defaults import REPORTING_YEAR
from crmloom.sources.service import LEAD_HISTORY
from crmloom.streaming import deals, leads, pages, runner, state
from crmloom.streaming.batches import BatchTable, add_batch, start_changelog_stream
from crmloom.streaming.sources import read_landing_stream, replay
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stop,
    to_multiset,
    make_page,
    run_duckdb_sql,
    fail_at_commit,
    write_rows,
)


class LandingZone:
    """A landing directory that receives one table's edge-case rows, half at a time."""

    def __init__(self, spark, folder, table_name):
        self.folder = folder / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, self.folder, table_name)

    def land(self, half):
        self.land_rows(half, make_edge_case_tables(seed=1)[self.table][half::2])

    def land_rows(self, file_stem, rows):
        write_rows(self.folder / f"{file_stem}.parquet", self.table, rows)


def get_scan_detail(df, metadata_key):
    """Return a metadata value from the only table scan in the physical plan of ``df``."""
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply(metadata_key)
    )


def run_with_commit_failures(landing, start_query, table_name):
    """Run two batches, failing the second before and after its table commit, then retrying it."""
    landing.land(0)
    start_query().awaitTermination()
    landing.land(1)
    for committed in (False, True):
        with fail_at_commit(table_name, committed), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    "keep, table, read, query",
    [
        (
            leads.keep_lead_owners,
            leads.LEAD_OWNERS,
            leads.lead_owners,
            "LEAD_OWNERSHIP",
        ),
        (
            leads.keep_team_handovers,
            leads.TEAM_HANDOVERS,
            leads.team_handovers,
            "TEAM_HANDOVERS",
        ),
    ],
    ids=["owners", "handovers"],
)
def test_lead_aggregates_resume(
    spark, odd_dir, output, tmp_path, keep, table, read, query
):
    landing = LandingZone(spark, tmp_path, "lead_history")
    roster_df = Crm(spark, odd_dir)["sales_members"]
    run_with_commit_failures(
        landing, lambda: keep(landing.stream, roster_df, output), table
    )
    assert to_multiset(read(output)) == to_multiset(
        run_duckdb_sql(getattr(streams, f"STREAM_{query}_SQL"), odd_dir)
    )


def test_stream_resumes_after_compaction(spark, odd_dir, output, tmp_path):
    landing = LandingZone(spark, tmp_path, "lead_history")
    rows = make_edge_case_tables(seed=1)["lead_history"]
    for batch_id in range(4):
        cli.main(["fold", "--output", str(output.path)])
        landing.land_rows(batch_id, rows[batch_id::4])
        leads.keep_reassignment_bursts(landing.stream, output).awaitTermination()
    assert {row.batch for row in output.read(leads.BURSTS).collect()} == {1, 2, 3}
    expected = run_duckdb_sql(streams.STREAM_REASSIGNMENT_BURSTS_SQL, odd_dir)
    assert to_multiset(leads.reassignment_bursts(output)) == to_multiset(expected)


def test_compaction_tolerates_commit_failure_and_batch_retry(spark, output):
    def write_batch(batch_id, num_keys):
        add_batch(
            output.table("T"),
            spark.range(num_keys).withColumn("value", lit(batch_id)),
            batch_id,
        )

    table = BatchTable("T", ["id"])
    for batch_id, num_keys in {8: 3, 9: 2, 10: 1}.items():
        write_batch(batch_id, num_keys)
    with fail_at_commit("T"), pytest.raises(Stop):
        table.fold(output)
    assert to_multiset(table.current_rows(output)) == to_multiset(
        [(0, 10), (1, 9), (2, 8)]
    )
    table.fold(output)
    assert output.read("T").count() == 4
    write_batch(10, 1)
    assert to_multiset(table.current_rows(output)) == to_multiset(
        [(0, 10), (1, 9), (2, 8)]
    )


def test_bursts_resume(spark, odd_dir, output, tmp_path):
    landing = LandingZone(spark, tmp_path, "lead_history")
    run_with_commit_failures(
        landing,
        lambda: leads.keep_reassignment_bursts(landing.stream, output),
        leads.BURSTS,
    )
    expected = run_duckdb_sql(streams.STREAM_REASSIGNMENT_BURSTS_SQL, odd_dir)
    assert to_multiset(leads.reassignment_bursts(output)) == to_multiset(expected)


def test_late_event_merges_two_bursts(spark, output, tmp_path):
    def event_time(minutes):
        return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)

    def run_batch(file_stem, minute_offsets):
        base_row = {"lead_id": "L1", "field_name": "Owner", "data_type": "EntityId"}
        rows = (
            base_row | {"history_id": str(m), "created_date": event_time(m)}
            for m in minute_offsets
        )
        landing.land_rows(file_stem, rows)
        leads.keep_reassignment_bursts(landing.stream, output).awaitTermination()
        return to_multiset(leads.reassignment_bursts(output))

    landing = LandingZone(spark, tmp_path, "lead_history")
    assert run_batch("early", [0, 10, 40, 100, 101, 131]) == to_multiset(
        [
            ("L1", event_time(0), event_time(40), 3),
            ("L1", event_time(100), event_time(131), 3),
        ]
    )
    assert run_batch("late", [70, 10]) == to_multiset(
        [("L1", event_time(0), event_time(131), 7)]
    )


def test_deal_labels_resume(spark, odd_dir, output, tmp_path, monkeypatch):
    monkeypatch.setattr(deals, "DEALS_PER_SHARD", 2)
    landing = LandingZone(spark, tmp_path, "forecast")
    won_df = get_won_deals(Crm(spark, odd_dir), REPORTING_YEAR)
    run_with_commit_failures(
        landing,
        lambda: deals.keep_deal_labels(won_df, landing.stream, output),
        deals.DEAL_LABELS,
    )
    labels_df = deals.deal_labels(output)
    assert to_multiset(labels_df) == to_multiset(
        run_duckdb_sql(streams.STREAM_FORECAST_ATTRIBUTION_SQL, odd_dir)
    )


def test_stage_totals_resume(spark, odd_dir, output, tmp_path):
    landing = LandingZone(spark, tmp_path, "opportunity_feed")
    run_with_commit_failures(
        landing,
        lambda: deals.keep_stage_totals(landing.stream, output),
        deals.STAGE_TOTALS,
    )
    expected = run_duckdb_sql(streams.STREAM_STAGE_TOTALS_SQL, odd_dir)
    assert to_multiset(output.read(deals.STAGE_TOTALS)) == to_multiset(expected)


@pytest.mark.parametrize(
    "query", ["REASSIGNMENT_BURSTS", "FORECAST_ATTRIBUTION", "STAGE_TOTALS"]
)
def test_keys_are_grouped_into_state_buckets(
    spark, odd_dir, output, tmp_path, monkeypatch, configure, query
):
    monkeypatch.setitem(vars(state), "STATE_BUCKETS", 2)
    monkeypatch.setitem(vars(state), "ROWS_AT_ONCE", 10)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    start_labels_query = partial(
        deals.keep_deal_labels, get_won_deals(Crm(spark, odd_dir), REPORTING_YEAR)
    )
    source_table, start_query, read_result = {
        "REASSIGNMENT_BURSTS": (
            "lead_history",
            leads.keep_reassignment_bursts,
            leads.reassignment_bursts,
        ),
        "FORECAST_ATTRIBUTION": ("forecast", start_labels_query, deals.deal_labels),
        "STAGE_TOTALS": (
            "opportunity_feed",
            deals.keep_stage_totals,
            lambda out: out.read(deals.STAGE_TOTALS),
        ),
    }[query]
    landing = LandingZone(spark, tmp_path, source_table)
    for half in (0, 1):
        landing.land(half)
        streaming_query = start_query(landing.stream, output)
        streaming_query.awaitTermination()
        rows_updated = {
            op.operatorName: op.numRowsUpdated
            for op in streaming_query.lastProgress.stateOperators
        }
        assert rows_updated["applyInPandasWithState"] == 2
    assert to_multiset(read_result(output)) == to_multiset(
        run_duckdb_sql(getattr(streams, f"STREAM_{query}_SQL"), odd_dir)
    )


def test_state_bucket_isolates_keys_and_preaggregates_hot_keys(
    spark, output, tmp_path, monkeypatch, configure
):
    def preaggregate(rows):
        return [(sum(amount for (amount,) in rows),)]

    def update_total(total, rows):
        [total] = preaggregate([total or (0,), *rows])
        return total, [(*total, len(rows))]

    monkeypatch.setattr(state, "STATE_BUCKETS", 1)
    monkeypatch.setattr(state, "ROWS_AT_ONCE", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    keys = [
        (name, shard)
        for name in (None, "", "é")
        for shard in (None, 0, 2**60, 2**60 + 1)
    ]
    input_df = spark.createDataFrame(
        [(*key, 1) for key in keys] * 200, "a string, b long, n long"
    )
    for _ in range(2):
        input_df.write.parquet(f"{tmp_path}/landing", "append")
        stream_df = spark.readStream.schema(input_df.schema).parquet(
            f"{tmp_path}/landing"
        )
        totals_df = state.apply_with_state_by_key(
            stream_df, ["a", "b"], update_total, preaggregate, "total long, held long"
        )
        start_changelog_stream(
            totals_df, "append", output, "Totals", None
        ).awaitTermination()
    current_df = BatchTable("Totals", ["a", "b"]).current_rows(output)
    assert to_multiset(current_df.drop("held")) == to_multiset(
        (*key, 400) for key in keys
    )
    assert max(row.held for row in current_df.collect()) <= 50


def test_page_ingest_resumes(spark, odd_dir, output, tmp_path):
    landing = LandingZone(spark, tmp_path, "response_pages")
    run_with_commit_failures(
        landing, lambda: pages.keep_object_tables(landing.stream, output), "LeadHistory"
    )
    history_df = pages.read_object_records(output, LEAD_HISTORY).drop(
        "page_id", "record_no"
    )
    assert to_multiset(history_df) == to_multiset(
        run_duckdb_sql(page_queries.SCAN_HISTORY_SQL, odd_dir)
    )
    malformed_pages_sql = f"""
        SELECT page_id, body
        FROM response_pages JOIN ({page_queries.DECODE_JSON_SQL}) USING (page_id)
        WHERE status <> 'ok' AND object_name <> 'Contact'"""
    quarantined_df = pages.read_quarantined_pages(output).select("page_id", "body")
    assert to_multiset(quarantined_df) == to_multiset(
        run_duckdb_sql(malformed_pages_sql, odd_dir)
    )


def test_win_followups_resume(spark, odd_dir, output, tmp_path):
    feed, forecasts = (
        LandingZone(spark, tmp_path, table)
        for table in ("opportunity_feed", "forecast")
    )

    def run_query():
        deals.start_win_followups_stream(
            feed.stream, forecasts.stream, output
        ).awaitTermination()

    for half in (0, 1):
        feed.land(half)
        forecasts.land(half)
        run_query()
    # Simulate a failure between the sink write and the checkpoint commit, so Spark retries the batch.
    commits_dir = Path(output.path, "_checkpoints", deals.WIN_FOLLOWUPS, "commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    run_query()
    expected = run_duckdb_sql(streams.STREAM_WIN_FOLLOWUPS_SQL, odd_dir)
    assert to_multiset(deals.win_followups(output)) == to_multiset(expected)


def test_replay_emits_all_rows_across_multiple_batches(spark, odd_dir, tmp_path):
    crm = Crm(spark, odd_dir)
    writer = (
        replay(crm, "forecast").writeStream.format("noop").trigger(availableNow=True)
    )
    streaming_query = writer.start(checkpointLocation=str(tmp_path))
    streaming_query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in streaming_query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == crm["forecast"].count()


def test_replay_reads_partitioned_table_in_place(spark, odd_dir, tmp_path):
    forecasts_df = Crm(spark, odd_dir)["forecast"]
    table_path = f"{tmp_path}/forecast.parquet"
    forecasts_df.write.partitionBy("currency_iso_code").parquet(table_path)
    stream_df = replay(Crm(spark, tmp_path), "forecast").withColumn(
        "file", input_file_name()
    )
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    rows = [row for batch in batches for row in batch]
    assert len(batches) >= 3 and all(table_path in row.file for row in rows)
    assert to_multiset(
        [row[name] for name in forecasts_df.columns] for row in rows
    ) == to_multiset(forecasts_df)


@pytest.mark.parametrize("stream", ["labels", "totals", "bursts", "pages"])
def test_high_cardinality_batch_does_not_read_existing_output(
    spark, odd_dir, output, tmp_path, stream
):
    won_df = get_won_deals(Crm(spark, odd_dir), REPORTING_YEAR)
    source_table, target_table, start_query = {
        "labels": (
            "forecast",
            deals.DEAL_LABELS,
            partial(deals.keep_deal_labels, won_df),
        ),
        "totals": ("opportunity_feed", deals.STAGE_TOTALS, deals.keep_stage_totals),
        "bursts": ("lead_history", leads.BURSTS, leads.keep_reassignment_bursts),
        "pages": ("response_pages", "Opportunity", pages.keep_object_tables),
    }[stream]
    landing = LandingZone(spark, tmp_path, source_table)
    landing.land(0)
    start_query(landing.stream, output).awaitTermination()
    # Corrupt the existing output files so that any attempt to read them fails.
    existing_files = set(Path(output.table(target_table).path).rglob("*.parquet"))
    for file in existing_files:
        file.write_bytes(b"not Parquet")

    def make_row(index):
        id_columns = ["history_id", "lead_id", "account_id", "opportunity_id"]
        values = {
            "field_name": "Owner",
            "data_type": "EntityId",
            "delivery_id": 10**6 + index,
        }
        time_fields = (
            {}
            if source_table == "opportunity_feed"
            else {"created_date": datetime(2025, 1, 1)}
        )
        page = make_page(10**6 + index, "first", [{"Id": str(index)}])
        return page | values | time_fields | dict.fromkeys(id_columns, f"A{index}")

    landing.land_rows("many", map(make_row, range(10_000)))
    resumed_query = start_query(landing.stream, output)
    resumed_query.awaitTermination()
    assert resumed_query.lastProgress.numInputRows == 10_000
    assert (
        existing_files
        and set(Path(output.table(target_table).path).rglob("*.parquet"))
        - existing_files
    )


def test_restart_without_checkpoint_does_not_overwrite_table(spark, output):
    for batch_id in (0, 0, 1, 1):
        add_batch(output.table("Counts"), spark.range(2), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        add_batch(output.table("Counts"), spark.range(2), 0)
    assert to_multiset(output.read("Counts")) == to_multiset(
        [(0, 0), (1, 0), (0, 1), (1, 1)]
    )


def test_followups_for_skewed_account_and_day_are_spread_across_tasks(
    spark, output, tmp_path
):
    feed, forecasts = (
        LandingZone(spark, tmp_path, table)
        for table in ("opportunity_feed", "forecast")
    )
    event_time = datetime(2025, 2, 3)
    account_ids = [f"A{n if n % 3 else 0}" for n in range(1_500)]
    base_win = {
        "stage_name": "Closed Won",
        "opportunity_id": "O",
        "modified_at": event_time,
    }
    feed.land_rows(
        0,
        (
            base_win | {"delivery_id": n, "account_id": a}
            for n, a in enumerate(set(account_ids))
        ),
    )
    base_forecast = {"created_date": event_time}
    forecasts.land_rows(
        0,
        (
            base_forecast | {"forecast_id": str(n), "account_id": a}
            for n, a in enumerate(account_ids)
        ),
    )
    deals.start_win_followups_stream(
        feed.stream, forecasts.stream, output
    ).awaitTermination()
    rows_per_task = dict(
        deals.win_followups(output).groupBy(input_file_name()).count().collect()
    )
    assert (
        sum(rows_per_task.values()) == 1_500
        and max(rows_per_task.values()) < 1_500 * 2 / 8
    )


def land_wins_and_forecasts(
    feed, forecasts, batch_id, event_time, win_account_ids, forecast_account_ids
):
    base_win = {
        "stage_name": "Closed Won",
        "opportunity_id": "O",
        "modified_at": event_time,
    }
    base_forecast = {"created_date": event_time}
    start_id = 10**6 * batch_id
    feed.land_rows(
        batch_id,
        (
            base_win | {"delivery_id": n, "account_id": a}
            for n, a in enumerate(win_account_ids, start_id)
        ),
    )
    indexed_accounts = enumerate(forecast_account_ids, start_id)
    forecasts.land_rows(
        batch_id,
        (
            base_forecast | {"forecast_id": str(n), "account_id": a}
            for n, a in indexed_accounts
        ),
    )


def test_wins_are_replicated_only_for_potentially_skewed_accounts(
    spark, output, tmp_path
):
    feed, forecasts = (
        LandingZone(spark, tmp_path, table)
        for table in ("opportunity_feed", "forecast")
    )

    def run_batch(*batch_args):
        land_wins_and_forecasts(feed, forecasts, *batch_args)
        streaming_query = deals.start_win_followups_stream(
            feed.stream, forecasts.stream, output
        )
        streaming_query.awaitTermination()
        return max(
            op.numRowsUpdated for op in streaming_query.lastProgress.stateOperators
        )

    low_volume_ids = [f"A{n}" for n in range(100)]
    april = datetime(2024, 4, 3)
    september = datetime(2024, 9, 3)
    assert (
        run_batch(0, september, [], [*low_volume_ids, None] * 50 + ["House"] * 5_000)
        == 10_000
    )
    assert run_batch(1, april, [*low_volume_ids, "House", None], []) == 2 * (100 + 32)
    # A resumed stream keeps its original salting, even if later rows skew other accounts.
    run_batch(2, april, [], ["A1"] * 30_000 + ["House", None])
    assert deals.win_followups(output).count() == 30_001
    run_batch(3, datetime(2025, 2, 3), ["A2"], ["A2"] * 800)
    latest_df = deals.win_followups(output).where("account_id = 'A2'")
    rows_per_task = dict(latest_df.groupBy(input_file_name()).count().collect())
    assert sum(rows_per_task.values()) == 800 and max(rows_per_task.values()) < 800 / 3


def test_followups_resume_from_checkpoint_with_all_accounts_salted(
    spark, output, tmp_path, monkeypatch
):
    feed, forecasts = (
        LandingZone(spark, tmp_path, table)
        for table in ("opportunity_feed", "forecast")
    )
    account_ids = [f"A{n}" for n in range(100)]
    event_time = datetime(2025, 2, 3)
    land_wins_and_forecasts(feed, forecasts, 0, event_time, [], account_ids * 50)
    with monkeypatch.context() as patch:
        patch.setattr(deals, "needs_salt", lambda *_: lit(True))
        deals.start_win_followups_stream(
            feed.stream, forecasts.stream, output
        ).awaitTermination()
    land_wins_and_forecasts(feed, forecasts, 1, event_time, account_ids, [])
    deals.start_win_followups_stream(
        feed.stream, forecasts.stream, output
    ).awaitTermination()
    assert deals.win_followups(output).count() == 5_000


def test_state_store_disk_preallocation_is_disabled(spark, odd_dir, tmp_path):
    conf_values = []
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    writer = replay(Crm(spark, odd_dir), "forecast", 1).writeStream.foreachBatch(
        lambda batch_df, _: conf_values.append(
            batch_df.sparkSession.conf.get(conf_key, None)
        )
    )
    runner.start(writer, TableFolder(spark, tmp_path), "Probe").awaitTermination()
    assert set(conf_values) == {"false"}


def test_min_changes_filter_is_pushed_down(spark, output):
    batches = [
        [
            ("short", 1, 1),
            ("grown", 1, 2),
            ("absorbed", 1, 5),
            ("long", 1, 3),
            (None, None, 4),
        ],
        [("short", 1, 2), ("grown", 1, 3), ("absorbed", 1, 0), (None, None, 6)],
    ]
    for batch_id, rows in enumerate(batches):
        batch_df = spark.createDataFrame(
            rows, "lead_id string, first_change long, change_count long"
        )
        add_batch(output.table(leads.BURSTS), batch_df, batch_id)
    bursts_df = leads.reassignment_bursts(output)
    long_bursts = [("grown", 1, 3), ("long", 1, 3)]
    assert to_multiset(bursts_df) == to_multiset([*long_bursts, (None, None, 6)])
    assert "GreaterThanOrEqual(change_count,3)" in get_scan_detail(
        bursts_df, "PushedFilters"
    )
    all_bursts_df = leads.reassignment_bursts(output, min_changes=0)
    assert to_multiset(all_bursts_df) == to_multiset(
        [*long_bursts, (None, None, 6), ("short", 1, 2)]
    )


def test_unaffected_bursts_are_not_merged_again(monkeypatch):
    merge_sizes = []
    original_as_bursts = leads._as_bursts
    monkeypatch.setattr(
        leads,
        "_as_bursts",
        lambda gap, intervals: merge_sizes.append(len(intervals))
        or original_as_bursts(gap, intervals),
    )
    stored_bursts = [[time, time, 1] for time in range(0, 100_000, 100)]
    (bursts,), emitted = leads._merge_bursts(
        30, (stored_bursts,), [(99_930, 99_930, 1)]
    )
    assert (
        emitted == [(99_900, 99_930, 2)] and len(bursts) == 1_000 and merge_sizes == [2]
    )


@pytest.mark.parametrize("seed", range(20))
def test_bursts_are_independent_of_arrival_order(seed):
    changes = [
        (time, time, 1) for time in random.Random(seed).choices(range(-300, 300), k=90)
    ]
    burst_state, bursts_by_start = None, {}
    for offset in range(0, 90, 3):
        burst_state, emitted = leads._merge_bursts(
            5, burst_state, changes[offset : offset + 3]
        )
        burst_state = json.loads(json.dumps(burst_state))
        bursts_by_start |= {burst[0]: burst for burst in emitted}
    assert sorted(
        burst for burst in bursts_by_start.values() if burst[2]
    ) == leads._as_bursts(5, changes)


def test_read_object_records_prunes_unrequested_columns(spark, output):
    schema = "page_id long, record_no int, history_id string, lead_id string, new_value string"
    batches = [
        [
            (9, 1, "H1", None, "new"),
            (1, 1, "H2", "L2", "old"),
            (1, 2, None, "L3", None),
        ],
        [
            (2, 1, "H1", "L1", "old"),
            (2, 2, "H2", "L4", "new"),
            (1, 2, None, "L3", None),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        add_batch(
            output.table(LEAD_HISTORY.name),
            spark.createDataFrame(rows, schema),
            batch_id,
        )
    records_df = pages.read_object_records(output, LEAD_HISTORY, ["lead_id", "amount"])
    assert "new_value" not in get_scan_detail(records_df, "ReadSchema")
    assert to_multiset(records_df) == to_multiset(
        [(9, 1, "H1", None), (2, 2, "H2", "L4"), (1, 2, None, "L3")]
    )
    assert to_multiset(records_df) == to_multiset(
        pages.read_object_records(output, LEAD_HISTORY).drop("new_value")
    )


def test_streams_leave_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_lead_ownership(spark, empty_dir)
    assert spark.conf.getAll == original_conf
