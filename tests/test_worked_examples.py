"""Tests for reports and analyses against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crmloom.plans.attribution import with_paired_totals
from crmloom.plans.ownership import pivot_last_owners_by_team, ownership_report
from crmloom.queries import accounts, feed, forecasts, lead_flow, reports
from tests.support import to_multiset, make_df, write_tables

NO_FORECAST_LABEL = "No Forecast Created"
NEW_FORECAST_LABEL = "New Forecast Created After Won Oppo"
RECURRING_FORECAST_LABEL = "Could be from Recurring Forecast"


def test_attribution(spark):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    deals_df = spark.createDataFrame(
        [
            ("midnight", "A1", march),
            ("currencies", "A2", march),
            ("only earlier", "A3", march),
            ("untimed", "A4", march),
            ("no account", None, march),
            ("shared", "A1", april),
            ("nulls", "A5", march),
        ],
        "opportunity_id string, account_id string, close_date date",
    )
    forecast_rows = [
        ("A1", datetime(2024, 3, 1), "USD", Decimal(100)),
        ("A1", datetime(2024, 5, 1, 9), "USD", Decimal(50)),
        ("A2", datetime(2024, 3, 2, 9), "USD", Decimal(10)),
        ("A2", datetime(2024, 3, 3, 9), "EUR", Decimal(20)),
        ("A2", datetime(2024, 2, 29, 23, 59, 59), "USD", Decimal(1)),
        ("A2", datetime(2024, 1, 10, 9), "EUR", Decimal(2)),
        ("A3", datetime(2023, 12, 1, 9), "USD", Decimal(70)),
        ("A5", datetime(2024, 4, 1, 9), "USD", None),
        ("A5", datetime(2024, 1, 1, 9), None, Decimal(9)),
        ("A4", None, "USD", Decimal(5)),
        (None, datetime(2024, 4, 1, 9), "USD", Decimal(999)),
    ]
    columns = ["account_id", "created_date", "currency_iso_code", "amount"]
    forecasts_df = make_df(
        spark,
        "forecast",
        (dict(zip(columns, row, strict=True)) for row in forecast_rows),
    )

    assert to_multiset(
        with_paired_totals(deals_df, forecasts_df).drop("account_id", "close_date")
    ) == to_multiset(
        [
            ("midnight", NEW_FORECAST_LABEL, 150, None),
            ("currencies", RECURRING_FORECAST_LABEL, 10, 1),
            ("currencies", RECURRING_FORECAST_LABEL, 10, 2),
            ("currencies", RECURRING_FORECAST_LABEL, 20, 1),
            ("currencies", RECURRING_FORECAST_LABEL, 20, 2),
            ("only earlier", NO_FORECAST_LABEL, None, 70),
            ("untimed", NO_FORECAST_LABEL, None, None),
            ("no account", NO_FORECAST_LABEL, None, None),
            ("shared", RECURRING_FORECAST_LABEL, 50, 100),
            ("nulls", RECURRING_FORECAST_LABEL, 0, None),
        ]
    )


@pytest.fixture
def roster(spark):
    members = [
        ("S1", "Ash", "SDR Owner"),
        ("S2", "Bo", "SDR Owner"),
        ("V1", "Cy", "Sales Owner"),
        ("V2", "Di", "Sales Owner"),
        ("M1", "Em", "Admin"),
        ("P1", "Flo", "Partners (ext.)"),
        ("P2", "Gil", "admin"),
        ("P3", "Hal", "Idle"),
    ]
    return spark.createDataFrame(
        [(row_no, *member) for row_no, member in enumerate(members)],
        "row_no bigint, member_id string, member_name string, team string",
    )


@pytest.fixture
def log(spark):
    changes = [
        ("chain", 1, "M1", "S1"),
        ("chain", 2, "S1", "V1"),
        ("same team", 1, "S1", "S2"),
        ("unlisted", 1, "X1", "V2"),
        ("late row", 3, "V1", "S2"),
        ("late row", 1, "S1", "V1"),
        ("tie", 1, "M1", "V1"),
        ("tie", 1, "M1", "V2"),
        ("null owner", 1, "X1", "S1"),
        ("null owner", 2, None, "V1"),
        ("null time", None, "M1", "S1"),
        ("null time", 1, "M1", "S2"),
        ("other teams", 1, "P1", "P2"),
    ]
    rows = (
        {
            "history_id": f"H{index:02d}",
            "lead_id": lead_id,
            "field_name": "Owner",
            "data_type": "EntityId",
            "created_date": day and datetime(2024, 1, day, 9),
            "old_value": old_owner,
            "new_value": new_owner,
        }
        for index, (lead_id, day, old_owner, new_owner) in enumerate(changes)
    )
    return make_df(spark, "lead_history", rows)


@pytest.mark.parametrize(
    "same_team, stays, name", [("old", "S1", "Ash"), ("new", "S2", "Bo")]
)
def test_ownership(log, roster, same_team, stays, name):
    assert to_multiset(ownership_report(log, roster, same_team)) == to_multiset(
        [
            ("chain", "S1", "V1", "M1", None, "Ash", "Cy", "Em"),
            ("same team", stays, None, None, None, name, None, None),
            ("unlisted", None, "V2", None, "X1", None, "Di", None),
            ("late row", "S2", "V1", None, None, "Bo", "Cy", None),
            ("tie", None, "V2", "M1", None, None, "Di", "Em"),
            ("null owner", "S1", "V1", None, None, "Ash", "Cy", None),
            ("null time", "S1", None, "M1", None, "Ash", None, "Em"),
            ("other teams", None, None, None, None, None, None, None),
        ]
    )


def test_extra_teams_add_columns(log, roster):
    report_df = ownership_report(log, roster, extra_teams=["Partners (ext.)", "Idle"])
    row = report_df.filter("lead_id = 'other teams'").first()
    assert (row["Partners (ext.)"], row["Idle"]) == ("P1", None)


def test_unknown_mode_is_rejected(log, roster):
    with pytest.raises(ValueError, match="same_team"):
        ownership_report(log, roster, same_team="latest")


def test_pivot_has_one_column_per_team_in_lead_history(log, roster):
    pivoted_df = pivot_last_owners_by_team(log, roster)
    teams = [
        "Admin",
        "Partners (ext.)",
        "SDR Owner",
        "Sales Owner",
        "Unmapped",
        "admin_2",
    ]
    assert pivoted_df.columns == ["lead_id", *teams]
    assert to_multiset(pivoted_df) == to_multiset(
        [
            ("chain", "M1", None, "S1", "V1", None, None),
            ("same team", None, None, "S1", None, None, None),
            ("unlisted", None, None, None, "V2", "X1", None),
            ("late row", None, None, "S2", "V1", None, None),
            ("tie", "M1", None, None, "V2", None, None),
            ("null owner", None, None, "S1", "V1", None, None),
            ("null time", "M1", None, "S1", None, None, None),
            ("other teams", None, "P1", None, None, None, "P2"),
        ]
    )


def make_rows(columns, *rows, **common_fields):
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


@pytest.fixture
def lead_log(tmp_path):
    columns = "history_id lead_id created_date old_value new_value"
    owner_changes = make_rows(
        columns,
        ("H1", "L1", datetime(2024, 3, 1), "Q", "U1"),
        ("H2", "L1", datetime(2024, 6, 1), "U1", None),
        ("H3", "L2", datetime(2025, 2, 10), "U3", "U1"),
        ("H4", "L2", datetime(2025, 2, 28, 23, 59), "U1", "U2"),
        field_name="Owner",
        data_type="EntityId",
    )
    status_changes = make_rows(
        columns,
        ("H0", "L1", datetime(2024, 6, 1), "Open", "Rejected"),
        ("H5", "L1", datetime(2024, 4, 1), "New", "Open"),
        ("H6", "L2", datetime(2025, 1, 1), "New", "Open"),
        field_name="Status",
        data_type="Text",
    )
    return write_tables(tmp_path, lead_history=owner_changes + status_changes * 2)


def test_owner_load(spark, lead_log):
    load_df = lead_flow.owner_load_by_month(spark, lead_log)
    assert to_multiset(
        (row[0].month, row.owner_id, row.lead_count) for row in load_df.collect()
    ) == to_multiset([(4, "U1", 1), (5, "U1", 1), (2, "U2", 1), (3, "U2", 1)])


def test_lead_fields_as_of_timestamp(spark, lead_log):
    fields_df = lead_flow.lead_fields_as_of(spark, lead_log).select(
        "lead_id", "field_value", "side"
    )
    assert to_multiset(fields_df) == to_multiset(
        [("L1", "U1", "new"), ("L1", "New", "old")]
    )


def test_outcomes_are_attributed_to_owner_at_event_time(spark, lead_log):
    outcomes_df = lead_flow.lead_outcomes_by_owner(spark, lead_log).drop(
        "team", "lead_count"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [(None, "Rejected", 1), ("U1", "Open", 1), ("U3", "Open", 1)]
    )


def test_recurring_forecast_runs_and_outliers(spark, tmp_path):
    forecast_rows = make_rows(
        "forecast_id forecast_date amount",
        ("F1", date(2023, 11, 30), Decimal(10)),
        ("F2", date(2023, 12, 1), Decimal(20)),
        ("F3", date(2023, 12, 31), Decimal(30)),
        ("F4", date(2024, 1, 1), Decimal(2_000)),
        ("F5", date(2024, 3, 1), Decimal(-5)),
        ("F6", date(2024, 4, 1), None),
        account_id="A1",
    )
    data_dir = write_tables(tmp_path, forecast=forecast_rows)
    runs_df = forecasts.recurring_forecast_runs(spark, data_dir)
    assert to_multiset(runs_df) == to_multiset(
        [("A1", None, date(2023, 11, 1), date(2024, 1, 1), 3, 4)]
    )
    assert to_multiset(forecasts.outsized_forecasts(spark, data_dir)) == to_multiset(
        [("A1", None, None, "F4", 2_000, 3, 60)]
    )
    assert forecasts.outsized_forecasts(spark, data_dir, factor=101).isEmpty()


@pytest.fixture
def deal_feed(tmp_path):
    feed_rows = make_rows(
        "delivery_id opportunity_id modified_at stage_name amount is_deleted",
        (4, "O1", datetime(2025, 1, 5), "Quote", Decimal(10), None),
        (1, "O1", datetime(2025, 2, 1), "Closed Won", Decimal(10), None),
        (2, "O2", datetime(2025, 1, 9), "Quote", Decimal("-0.5"), None),
        (3, "O2", datetime(2025, 3, 9), "Quote", Decimal(7), True),
    )
    snapshot_rows = [
        {"opportunity_id": "O1", "stage_name": "Quote", "amount": Decimal(8)}
    ]
    return write_tables(
        tmp_path, opportunity=snapshot_rows, opportunity_feed=feed_rows * 2
    )


def test_stage_transitions(spark, deal_feed):
    assert to_multiset(feed.stage_transitions(spark, deal_feed)) == to_multiset(
        [("Quote", "Closed Won", 1, 1)]
    )


def test_field_history(spark, deal_feed):
    changes_df = feed.opportunity_field_history(spark, deal_feed).drop(
        "opportunity_id", "modified_at"
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            (4, "amount", "8.00", "10.00"),
            (1, "stage_name", "Quote", "Closed Won"),
            (3, "amount", "-0.50", "7.00"),
            (3, "is_deleted", "false", "true"),
        ]
    )


def test_open_deal_bridge(spark, deal_feed):
    assert to_multiset(
        reports.open_deal_bridge(spark, deal_feed).drop("currency_iso_code")
    ) == to_multiset(
        [
            (date(2025, 1, 1), "carried", 1, 8, 1, 10),
            (date(2025, 1, 1), "added", 0, 0, 1, Decimal("-0.5")),
            (date(2025, 2, 1), "won", 1, 10, 0, 0),
            (date(2025, 2, 1), "carried", 1, Decimal("-0.5"), 1, Decimal("-0.5")),
            (date(2025, 3, 1), "deleted", 1, Decimal("-0.5"), 0, 0),
        ]
    )


def test_duplicate_accounts_are_grouped_by_normalized_name(spark, tmp_path):
    names = ["Café  Nord", "\tCAFE\u0301\nnord ", "Cafe Nord", " ", " ", None]
    account_rows = [
        {"account_id": f"A{n}", "account_name": name} for n, name in enumerate(names)
    ]
    data_dir = write_tables(
        tmp_path, crm_account=account_rows, forecast=[{"account_id": "A1"}]
    )
    groups_df = accounts.duplicate_accounts(spark, data_dir)
    assert to_multiset(
        groups_df.select("account_id", "group_id", "other_forecast_count")
    ) == to_multiset(
        [
            ("A0", "A0", 1),
            ("A1", "A0", 0),
            *((f"A{n}", f"A{n}", 0) for n in range(2, 6)),
        ]
    )
