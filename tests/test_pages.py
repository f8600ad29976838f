"""Test saved response pages and the jobs that read them. The malformed bodies are synthetic."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest

from crmloom import FiscalYear, TableFolder
from crmloom.jobs import reports
from crmloom.jobs.intake import PageFaultError
from crmloom.jobs.load import LOAD_QUARANTINE_TABLE
from crmloom.jobs.whole_runs import BROKEN_RUNS_TABLE
from crmloom.queries import attribution, ownership
from crmloom.queries import pages as page_queries
from crmloom.queries import reports as jobs
from crmloom.sources.pages import decode_pages, read_pages, infer_and_flatten_records
from tests.support import (
    Stop,
    to_multiset,
    make_df,
    make_page,
    run_duckdb_sql,
    fail_at_commit,
    write_tables,
)

YEAR = FiscalYear(date(2024, 6, 1), start_month=4)
DEAL = {
    "attributes": {"type": "Opportunity"},
    "Id": "O1",
    "AccountId": "A1",
    "Account": {"attributes": {"type": "Account"}, "Name": "Acme"},
    "RecordType": {"Name": "Main Opportunity"},
    "StageName": "Closed Won",
    "CloseDate": "2024-05-01",
}
FORECAST = {
    "Id": "F1",
    "Account__c": "A1",
    "CreatedDate": "2024-05-01T00:00:00.000+0000",
    "Amount__c": 10.5,
    "CurrencyIsoCode": "USD",
}
CHANGE = {
    "Id": "H1",
    "LeadId": "L1",
    "Field": "Owner",
    "DataType": "EntityId",
    "NewValue": "S1",
}
VALID_PAGES = [
    make_page(1, "first", [DEAL], "p1"),
    make_page(2, "p1", [DEAL | {"Id": "O2", "StageName": None, "Account": None}]),
    make_page(3, "first", [FORECAST], object_name="Forecast__c", run_id=2),
    make_page(
        4, "first", [CHANGE | {"Lead": None}], object_name="LeadHistory", run_id=3
    ),
]


def make_malformed_pages(object_name):
    """Return one malformed page per fault type, keyed by that type."""
    run_kwargs = {"object_name": object_name, "run_id": 9}
    return {
        "bad_json": make_page(91, "first", '{"records": [', **run_kwargs),
        "no_records": make_page(92, "first", '[{"errorCode": "BUSY"}]', **run_kwargs),
        "malformed_time": make_page(
            93, "first", [{"Id": "X", "CreatedDate": "yesterday"}], **run_kwargs
        ),
        "dangling_cursor": make_page(94, "first", [], "lost", **run_kwargs),
    }


@pytest.fixture
def roster(spark):
    member = {"row_no": 1, "member_id": "S1", "member_name": "Ash", "team": "SDR Owner"}
    return make_df(spark, "sales_members", [member])


def test_page_status_matches_standard_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_expected_status(body):
        try:
            value = json.loads(body, parse_constant=reject_constant)
        except ValueError:
            return "bad_json"
        has_records = isinstance(value, dict) and isinstance(value.get("records"), list)
        return "ok" if has_records else "no_records"

    valid_body = '{"records": [{"Id": "a\\"]}", "n": [1.5, null]}, {}], "done": true}'
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    bodies += [valid_body[:i] + valid_body[i + 1 :] for i in range(len(valid_body))]
    bodies += [
        valid_body + suffix
        for suffix in (" \n", "x", "]", "]}", ",", ",1", valid_body, "," + valid_body)
    ]
    bodies += [
        "null",
        "12",
        '"text"',
        '{"records": [], "x": NaN}',
        '{"records": [],}',
        "/**/{}",
    ]
    pages_df = make_df(
        spark,
        "response_pages",
        (make_page(n, "p", body) for n, body in enumerate(bodies)),
    )
    statuses = dict(decode_pages(pages_df).select("page_id", "status").collect())
    assert {body: statuses[n] for n, body in enumerate(bodies)} == {
        b: get_expected_status(b) for b in bodies
    }


def test_reads_pages_from_json_files(spark, tmp_path):
    files = {
        "Forecast__c/monday/first.json": make_page(0, "", [FORECAST], "p1")["body"],
        "Forecast__c/monday/p1.json": json.dumps({"records": [{"Id": "F2"}]}, indent=4),
        "LeadHistory/b/first.json": json.dumps({"records": [CHANGE]}),
        "LeadHistory/a/first.json": json.dumps(
            {"records": [CHANGE | {"NewValue": "later"}]}
        ),
    }
    for mtime, (name, body) in enumerate(files.items(), 1):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    forecasts_df = page_queries.scan_pages(spark, tmp_path, strict=True)
    assert to_multiset(forecasts_df.select("forecast_id", "amount")) == to_multiset(
        [("F1", Decimal("10.50")), ("F2", None)]
    )
    assert to_multiset(
        page_queries.scan_history(spark, tmp_path).select("new_value")
    ) == to_multiset([("later",)])
    assert page_queries.page_chain_check(spark, tmp_path).isEmpty()
    single_run_df = page_queries.scan_pages(spark, tmp_path / "Forecast__c" / "monday")
    assert to_multiset(single_run_df) == to_multiset(forecasts_df)


def test_empty_or_missing_folder_raises(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError, match="no saved pages"):
            page_queries.scan_pages(spark, folder)


@pytest.mark.parametrize(
    "query, object_name",
    [
        (page_queries.scan_pages, "Forecast__c"),
        (page_queries.scan_history, "LeadHistory"),
        (page_queries.decode_json, "Opportunity"),
    ],
)
def test_strict_scan_error_identifies_malformed_page(
    spark, tmp_path, query, object_name
):
    pages = [*VALID_PAGES, make_malformed_pages(object_name)["bad_json"]]
    with pytest.raises(PageFaultError, match="1 x bad_json, first at page_id 91"):
        query(spark, write_tables(tmp_path, response_pages=pages), strict=True)


def test_infers_schema_of_undeclared_fields(spark):
    records = [
        {
            "attributes": {"type": "X"},
            "N": 1,
            "Mixed": 1,
            "P": None,
            "Empty": {},
            "Never": None,
        },
        {
            "N": 2.25,
            "Mixed": "a",
            "P": {"attributes": {"url": "u"}, "Q": {"OBJECT<": True}},
        },
    ]
    pages = [
        make_page(1, "first", records, object_name="X"),
        make_page(2, "p1", [{"Tags": ["a", None]}], object_name="X"),
        make_page(3, "p2", '{"records": [{"CutOff": 1}', object_name="X"),
        make_page(4, "first", [{"Other": 1}], object_name="Y"),
    ]
    flattened_df = infer_and_flatten_records(
        make_df(spark, "response_pages", pages), "X"
    )
    assert flattened_df.columns == [
        "page_id",
        "record_no",
        "Mixed",
        "N",
        "Never",
        "P.Q.OBJECT<",
        "Tags",
    ]
    assert to_multiset(flattened_df) == to_multiset(
        [
            (1, 1, "1", 1, None, None, None),
            (1, 2, "a", Decimal("2.25"), None, True, None),
            (2, 1, None, None, None, None, ["a", None]),
        ]
    )


def test_colliding_inferred_column_names_are_suffixed(spark):
    record = {"a": {"B": 1, "b": 2}, "a.b": 3, "page_id": 4}
    pages_df = make_df(
        spark, "response_pages", [make_page(9, "first", [record], object_name="X")]
    )
    assert infer_and_flatten_records(pages_df, "X").first().asDict() == {
        "page_id": 9,
        "record_no": 1,
        "a.B": 1,
        "a.b_2": 2,
        "a.b_3": 3,
        "page_id_2": 4,
    }


def test_inferred_and_declared_schemas_return_same_values(spark, data_root):
    folder = data_root / "sf0.01"
    inferred_df = page_queries.scan_unknown_object(spark, folder, "Forecast__c")
    declared_df = page_queries.scan_pages(spark, folder)
    assert to_multiset(
        inferred_df.select("page_id", "Id", "`Account__r.Name`", "Amount__c")
    ) == to_multiset(
        declared_df.select("page_id", "forecast_id", "account_name", "amount")
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_attribution_report(spark, tmp_path, caplog, file_format):
    output = TableFolder(spark, tmp_path, file_format)
    output.write({"Notes": spark.range(2)})
    malformed_pages = make_malformed_pages("Opportunity")
    pages_df = make_df(
        spark, "response_pages", [*VALID_PAGES, *malformed_pages.values()]
    )
    for _ in range(2):
        reports.write_attribution_report(pages_df, output, YEAR)

    report_df = output.read("Final_raw").select(
        "Oppo Id", "`Account.Name`", "Attributable Forecasts"
    )
    assert to_multiset(report_df) == to_multiset([("O1", "Acme", Decimal("10.50"))])
    assert to_multiset(
        output.read("Opportunity Data").select("Id", "`Owner.Name`")
    ) == to_multiset([("O1", None)])
    assert to_multiset(
        output.read("Forecast Data").select("Id", "Account__c")
    ) == to_multiset([("F1", "A1")])
    assert to_multiset(
        output.read("Attribution Quarantine").select("body")
    ) == to_multiset(
        (malformed_pages[problem]["body"],) for problem in ("bad_json", "no_records")
    )
    assert to_multiset(
        output.read("Attribution Faults").select("problem")
    ) == to_multiset(zip(malformed_pages))
    assert all(f"1 x {problem}" in caplog.text for problem in malformed_pages)
    assert output.read("Notes").count() == 2


def test_ownership_report(spark, output, roster):
    pages_df = make_df(spark, "response_pages", VALID_PAGES)
    reports.write_ownership_report(pages_df, roster, output, strict=True)
    assert [row.asDict() for row in output.read("Final Output").collect()] == [
        {
            "LeadId": "L1",
            "SDROwner__c": "S1",
            "SalesOwner__c": None,
            "Admin": None,
            "Unmapped": None,
            "SDR Owner Name": "Ash",
            "Sales Owner Name": None,
            "Admin Name": None,
        }
    ]


@pytest.mark.parametrize("problem", make_malformed_pages("Opportunity"))
def test_strict_report_writes_nothing_on_malformed_page(spark, output, problem):
    pages_df = make_df(
        spark,
        "response_pages",
        [*VALID_PAGES, make_malformed_pages("Forecast__c")[problem]],
    )
    with pytest.raises(PageFaultError, match=problem):
        reports.write_attribution_report(pages_df, output, YEAR, strict=True)
    assert not output.location.exists()


def test_strict_jobs_validate_only_objects_they_read(spark, output, roster):
    pages_df = make_df(
        spark,
        "response_pages",
        [*VALID_PAGES, *make_malformed_pages("LeadHistory").values()],
    )
    with pytest.raises(PageFaultError):
        reports.write_ownership_report(pages_df, roster, output, strict=True)
    extracts = reports.extract_deals_and_forecasts(pages_df, YEAR, ["A1"], strict=True)
    assert to_multiset(
        extracts.deals.select("opportunity_id", "account_name")
    ) == to_multiset([("O2", None)])
    assert extracts.forecasts.isEmpty() and len(extracts.forecasts.columns) == 12


@pytest.fixture
def failed_downloads(tmp_path):
    """Write, for each object, a first page whose cursor points to a zero-byte file."""
    for object_name, record in (
        ("Opportunity", DEAL),
        ("Forecast__c", FORECAST),
        ("LeadHistory", CHANGE),
    ):
        run_dir = tmp_path / "saved pages" / object_name / "run 1"
        run_dir.mkdir(parents=True)
        (run_dir / "first.json").write_text(make_page(0, "", [record], "p1")["body"])
        (run_dir / "p1.json").touch()
    return tmp_path / "saved pages"


@pytest.mark.parametrize(
    "query",
    [page_queries.scan_pages, page_queries.scan_history, page_queries.decode_json],
)
def test_strict_scan_raises_on_empty_file(spark, failed_downloads, query):
    with pytest.raises(PageFaultError, match="x bad_json.*page_name p1"):
        query(spark, failed_downloads, strict=True)


@pytest.mark.parametrize("report, empty_files", [("Attribution", 2), ("Ownership", 1)])
def test_reports_quarantine_empty_files(
    spark, failed_downloads, output, roster, report, empty_files
):
    def write_report(strict):
        pages_df = read_pages(spark, failed_downloads)
        if report == "Attribution":
            reports.write_attribution_report(pages_df, output, YEAR, strict)
        else:
            reports.write_ownership_report(pages_df, roster, output, strict=strict)

    with pytest.raises(PageFaultError, match="bad_json"):
        write_report(strict=True)
    write_report(strict=False)
    quarantined_df = output.read(f"{report} Quarantine").select(
        "page_name", "status", "body"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("p1", "bad_json", "")] * empty_files
    )
    assert to_multiset(
        output.read(f"{report} Faults").select("problem")
    ) == to_multiset([("bad_json",)] * empty_files)


@pytest.mark.parametrize(
    "job, table, expected",
    [
        (jobs.won_forecast_report, "Forecast Data", jobs.WON_FORECAST_REPORT_SQL),
        (jobs.lead_owner_report, "Final Output", jobs.LEAD_OWNER_REPORT_SQL),
        (jobs.load_object_tables, "crm_user.parquet", jobs.LOAD_OBJECT_TABLES_SQL),
        (jobs.open_deal_bridge, "Open Deal Bridge", jobs.OPEN_DEAL_BRIDGE_SQL),
    ],
    ids=["attribution", "ownership", "load", "bridge"],
)
def test_interrupted_job_can_be_rerun(spark, odd_dir, output, job, table, expected):
    output.write({"Notes": spark.range(2)})
    with fail_at_commit(table), pytest.raises(Stop):
        job(spark, odd_dir, output.path)
    assert table not in output.names()
    assert to_multiset(job(spark, odd_dir, output.path)) == to_multiset(
        run_duckdb_sql(expected, odd_dir)
    )
    assert output.read("Notes").count() == 2


def test_reports_run_on_tables_loaded_from_pages(spark, odd_dir, output):
    with pytest.raises(PageFaultError):
        jobs.load_object_tables(spark, odd_dir, output.path, strict=True)
    assert not output.location.exists()
    jobs.load_object_tables(spark, odd_dir, output.path)
    os.symlink(
        f"{odd_dir}/sales_members.parquet", f"{output.path}/sales_members.parquet"
    )
    # A stored parent record has its latest name, which may differ from the one nested in each deal.
    name_columns = ["account_name", "oppo_owner"]
    report_df = attribution.won_forecast_attribution(spark, output.path)
    assert to_multiset(report_df.drop(*name_columns)) == to_multiset(
        run_duckdb_sql(jobs.WON_FORECAST_REPORT_SQL, odd_dir).drop(name_columns)
    )
    assert not report_df.dropna(subset=name_columns).isEmpty()
    owners_df = ownership.lead_ownership(spark, output.path)
    assert to_multiset(owners_df) == to_multiset(
        run_duckdb_sql(jobs.LEAD_OWNER_REPORT_SQL, odd_dir)
    )
    assert not output.read(LOAD_QUARANTINE_TABLE).isEmpty()


def test_extracts_only_complete_runs_and_reports_broken_runs(spark, tmp_path, output):
    runs = {
        1: [
            ("first", [{"Id": "a"}], "b"),
            ("b", [{}, {"Id": "a"}], None),
            ("stray", [{}], None),
        ],
        2: [("first", [{"Id": "x"}], "lost")],
        3: [("first", [{"Id": "x"}], "b"), ("b", "<html>", None)],
        4: [("first", [], "b"), ("b", [{"Id": "x"}], "first")],
        5: [("b", [{"Id": "x"}], None)],
        6: [("first", "", None)],
    }
    pages = [
        make_page(10 * run_id + index, *page_args, run_id=run_id)
        for run_id, run_pages in runs.items()
        for index, page_args in enumerate(run_pages)
    ]
    folder = write_tables(tmp_path / "pages", response_pages=pages)
    records_df = jobs.complete_run_extract(spark, folder, output.path)
    assert to_multiset(
        records_df.select("run_id", "record_no", "page_id", "record_id")
    ) == to_multiset([(1, 1, 10, "a"), (1, 2, 11, None), (1, 3, 11, "a")])
    assert to_multiset(output.read(BROKEN_RUNS_TABLE)) == to_multiset(
        [
            (2, "lost", "dangling_cursor"),
            (3, "b", "bad_page"),
            (4, "first", "circular_cursor"),
            (5, "first", "no_first_page"),
            (6, "first", "bad_page"),
        ]
    )


def test_strict_mode_requires_complete_page_chain_regardless_of_file_names(
    spark, tmp_path, output
):
    folder = tmp_path / "saved päges"
    run_dir = folder / "Forecast__c" / "1"
    run_dir.mkdir(parents=True)
    (run_dir / "first.json").write_text(
        make_page(1, "first", [{"Id": "a"}], "_p1")["body"]
    )
    with pytest.raises(PageFaultError, match="dangling_cursor.*page_name _p1"):
        page_queries.scan_pages(spark, folder, strict=True)
    with pytest.raises(PageFaultError, match="dangling_cursor"):
        jobs.complete_run_extract(spark, folder, output.path, strict=True)
    assert output.names() == []

    (run_dir / "_p1.json").write_text(make_page(2, "_p1", [{"Id": "b"}])["body"])
    records_df = jobs.complete_run_extract(spark, folder, output.path, strict=True)
    assert to_multiset(records_df.select("record_no", "record_id")) == to_multiset(
        [(1, "a"), (2, "b")]
    )
