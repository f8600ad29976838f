"""End-to-end tests for the command-line interface."""

from datetime import date

from crmloom.cli import main
from crmloom.queries import get_all_queries, reports, streams
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, run_duckdb_sql, write_rows

AS_OF_ARGS = "--as-of", "2025-03-31"


def run(output, *args):
    return main([*map(str, args), "--output", output.path])


def test_both_reports_write_to_same_output_dir(odd_dir, output, capsys):
    roster_path = f"{odd_dir}/sales_members.parquet"
    assert (
        run(
            output,
            "attribution-report",
            "--pages",
            odd_dir,
            "--format",
            "csv",
            *AS_OF_ARGS,
        )
        == 0
    )
    assert (
        run(output, "ownership-report", "--pages", odd_dir, "--roster", roster_path)
        == 0
    )
    assert to_multiset(output.read("Final_raw")) == to_multiset(
        run_duckdb_sql(reports.WON_FORECAST_REPORT_SQL, odd_dir)
    )
    assert to_multiset(output.read("Final Output")) == to_multiset(
        run_duckdb_sql(reports.LEAD_OWNER_REPORT_SQL, odd_dir)
    )
    assert f"Final_raw\t{output.table('Final_raw').path}" in capsys.readouterr().out


def test_only_option_writes_single_extract(odd_dir, output):
    options = "--only", "forecasts", "--exclude-account", "A1"
    assert run(output, "extracts", "--pages", odd_dir, *options, *AS_OF_ARGS) == 0
    assert output.names() == ["Account Forecasts"]
    account_ids = {row.account_id for row in output.read("Account Forecasts").collect()}
    assert "a1" in account_ids and not account_ids & {"A1", None}


def test_strict_mode_exits_with_error_on_invalid_pages(odd_dir, output, capsys):
    assert run(output, "extracts", "--pages", odd_dir, "--strict", *AS_OF_ARGS) == 1
    assert "Faults in the saved pages" in capsys.readouterr().err
    assert output.names() == []


def test_attribution_report_requires_as_of_date(odd_dir, output, capsys):
    assert run(output, "attribution-report", "--pages", odd_dir) == 1
    assert "--as-of" in capsys.readouterr().err and output.names() == []


def test_sql_binds_fiscal_year_parameters(odd_dir, output):
    text = "SELECT :fy_start AS first_day, :fy_end AS day_after"
    assert run(output, "sql", text, "--data", odd_dir, "--as-of", "2024-02-29") == 0
    assert to_multiset(output.read("Answer")) == to_multiset(
        [(date(2023, 4, 1), date(2024, 4, 1))]
    )


def test_sql_binds_named_parameter(odd_dir, output):
    text = "SELECT count(*) AS deals FROM opportunity WHERE close_date >= :since"
    assert (
        run(output, "sql", text, "--data", odd_dir, "--param", "since=2025-01-01") == 0
    )
    expected = run_duckdb_sql(text.replace(":since", "'2025-01-01'"), odd_dir)
    assert to_multiset(output.read("Answer")) == to_multiset(expected)


def test_named_query_accepts_custom_fiscal_year(odd_dir, output):
    year_args = "--as-of", "2023-12-31", "--fiscal-start-month", 1
    assert run(output, "query", "won_opportunities", "--data", odd_dir, *year_args) == 0
    assert {
        row.close_date.year for row in output.read("won_opportunities").collect()
    } == {2023}


def test_stream_processes_available_data_and_exits(odd_dir, output, tmp_path):
    feed_rows = make_edge_case_tables(seed=1)["opportunity_feed"]
    write_rows(
        tmp_path / "opportunity_feed" / "0.parquet", "opportunity_feed", feed_rows
    )
    assert (
        run(output, "stream", "stage-totals", "--data", odd_dir, "--landing", tmp_path)
        == 0
    )
    expected = run_duckdb_sql(streams.STREAM_STAGE_TOTALS_SQL, odd_dir)
    assert to_multiset(output.read("Stage Totals")) == to_multiset(expected)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys() and all(
        descriptions.values()
    )
