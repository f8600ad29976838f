"""Tests for table lookup, table storage, roster loading and scratch table cleanup."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, upper

from crmloom import Crm, TableFolder
from crmloom.plans.roster import get_current_members
from crmloom.queries.tables import sink_json, sink_replace_table
from crmloom.sources.files import Location
from crmloom.sources.roster import read_roster
from crmloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    frees_scratch,
    materialize,
    release_materialized,
    get_checkpoint_root,
)
from crmloom.sources.stored import SchemaMismatchError
from crmloom.sources.tables import FORMATS, UnknownTableError
from tests.support import Stop, to_multiset, fail_at_commit


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values_and_types(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\r",
        "a\r\nb\n",
        "#x",
        "\0",
        "\\N",
    ]
    texts += ["é\U0001f600", "null", "<null>", "<crmloom:null>"]
    typed_values = (
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        date(2024, 2, 29),
        Decimal("-0.10"),
        0.1,
    )
    rows = [(text, *typed_values, text) for text in texts] + [(None,) * 6]
    input_df = spark.createDataFrame(
        rows,
        "`Account.Name` string, t timestamp_ntz, d date, m decimal(18,2), f double, `A B` string",
    )
    TableFolder(spark, tmp_path / "new" / "folder", file_format).write(
        {"My Table": input_df}
    )
    result_df = TableFolder(spark, tmp_path / "new" / "folder").read("My Table")
    assert result_df.dtypes == input_df.dtypes
    assert to_multiset(result_df) == to_multiset(rows)


def test_single_column_csv_preserves_nulls(spark, tmp_path):
    rows = [(None,), ("",), ("a",), (None,)]
    folder = TableFolder(spark, tmp_path, "csv")
    folder.write({"Narrow": spark.createDataFrame(rows, "value string")})
    assert to_multiset(folder.read("Narrow")) == to_multiset(rows)


def test_overwrite_does_not_modify_other_tables(spark, output):
    output.write({"One": spark.range(3), "Two": spark.range(2)})
    original_mtimes = get_file_mtimes(output.table("Two").path)
    output.write({"One": output.read("One").filter("id > 1")})
    assert to_multiset(output.read("One")) == to_multiset([(2,)])
    assert output.read("Two").count() == 2
    assert get_file_mtimes(output.table("Two").path) == original_mtimes


@pytest.mark.parametrize("file_format", FORMATS)
def test_external_reader_sees_only_current_rows(spark, tmp_path, file_format):
    folder = TableFolder(spark, tmp_path, file_format)

    def read_directly():
        return to_multiset(
            spark.read.load(f"{tmp_path}/One", file_format, "id long", header=True)
        )

    for num_rows in (5, 3):
        folder.write({"One": spark.range(num_rows)})
    assert read_directly() == to_multiset(spark.range(3))
    with fail_at_commit("One"), pytest.raises(Stop):
        folder.write({"One": spark.range(9)})
    folder.write({"One": spark.range(2)})
    assert read_directly() == to_multiset(spark.range(2))


def test_sinks_are_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        sink_replace_table(spark, odd_dir, tmp_path)
        sink_json(spark, odd_dir, tmp_path)
    deals_df = Crm(spark, odd_dir)["opportunity"]
    won_df = deals_df.filter("stage_name = 'Closed Won'")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/Opportunity Data")
    ) == to_multiset(won_df)
    line_counts = [
        file.read_text().count("\n")
        for file in (tmp_path / "Deal Export").rglob("*.json")
    ]
    assert (
        sum(line_counts)
        == spark.read.json(f"{tmp_path}/Deal Export").count()
        == deals_df.count()
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    output.write({"One": spark.range(3)})
    fail_on_last_row = assert_true(col("id") < 98, "stopped").isNull()
    with pytest.raises(PySparkException, match="stopped"):
        output.write({"One": spark.range(99).filter(fail_on_last_row)})
    assert output.read("One").count() == 3
    output.write({"One": spark.range(5)})
    assert output.read("One").count() == 5
    (superseded_path,) = output.table("One").superseded()
    assert spark.read.parquet(superseded_path).count() == 3


@pytest.mark.parametrize("committed", [False, True])
def test_failure_between_commit_renames_loses_no_rows(spark, output, committed):
    def increment_ids():
        output.write({"One": output.read("One").selectExpr("id + 1 AS id")})

    output.write({"One": spark.range(1)})
    with fail_at_commit("One", committed), pytest.raises(Stop):
        increment_ids()
    assert output.names() == ["One"] and to_multiset(output.read("One")) == to_multiset(
        [(int(committed),)]
    )
    increment_ids()
    assert to_multiset(spark.read.parquet(output.table("One").path)) == to_multiset(
        [(committed + 1,)]
    )


def test_unknown_table_error_lists_available_tables(spark, output):
    output.write({"Sales Members": spark.range(1)})
    with pytest.raises(
        UnknownTableError, match="No table 'Sales'.*tables are: Sales Members"
    ):
        output.read("Sales")


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_hidden", "a*"])
def test_unsafe_table_names_are_rejected(output, name):
    with pytest.raises(ValueError, match="Invalid table name"):
        output.table(name)


def test_partition_overwrite_clears_partition_with_no_new_rows(spark, output):
    table = output.table("Years")
    initial_df = spark.createDataFrame(
        [(2, "a"), (22, "b"), (3, "c")], "year int, value string"
    )
    table.replace_partitions(initial_df, "year")
    updated_df = initial_df.filter("year <> 2").withColumn("value", upper("value"))
    table.replace_partitions(updated_df, "year", only=[2, 3])
    assert to_multiset(table.read()) == to_multiset([(22, "b"), (3, "C")])


def test_errors_identify_missing_column_or_table(spark, tmp_path):
    spark.sql("SELECT 'U1' AS user_id").write.parquet(
        str(tmp_path / "crm_user.parquet")
    )
    crm = Crm(spark, tmp_path)
    with pytest.raises(SchemaMismatchError, match="crm_user.*user_name, user_region"):
        crm["crm_user"]
    with pytest.raises(UnknownTableError, match="forecast is missing"):
        crm["forecast"]
    with pytest.raises(UnknownTableError, match="No CRM table 'contact'"):
        crm["contact"]


def test_read_roster_parses_spreadsheet_export(spark, tmp_path):
    csv_path = tmp_path / "roster.csv"
    lines = [
        "_,Id,Name,Team",
        "x,U1,Zed,Admin",
        'x,U1,"Ash, ""A""",SDR Owner',
        ",,,",
        ",U2,Bo,",
    ]
    csv_path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    members_df = get_current_members(read_roster(spark, csv_path)).select(
        "member_id", "member_name", "team"
    )
    assert to_multiset(members_df) == to_multiset(
        [("U1", 'Ash, "A"', "SDR Owner"), ("U2", "Bo", None)]
    )


def test_materialize_writes_under_checkpoint_root(spark):
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file:")
    files = materialize(spark.range(5), "test").inputFiles()
    assert files and all(checkpoint_root in path for path in files)


def is_stored(table):
    return all(
        Location(table.sparkSession, path).exists() for path in table.inputFiles()
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df, "test")
    release_materialized(input_df, materialized_df, materialized_df)
    assert is_stored(input_df) and not is_stored(materialized_df)


def test_frees_scratch_releases_intermediates_and_keeps_result(spark):
    materialized_dfs = []

    @frees_scratch
    def add_two(df):
        for _ in range(2):
            df = materialize(df.selectExpr("id + 1 AS id"), "test")
            materialized_dfs.append(df)
        return df

    input_df = materialize(spark.range(1), "test")
    assert to_multiset(
        frees_scratch(lambda: add_two(add_two(input_df)))()
    ) == to_multiset([(4,)])
    assert list(map(is_stored, [input_df, *materialized_dfs])) == [
        True,
        False,
        False,
        False,
        True,
    ]

    with pytest.raises(PySparkException):
        frees_scratch(lambda: add_two(input_df).select("missing"))()
    assert not any(map(is_stored, materialized_dfs[4:]))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
