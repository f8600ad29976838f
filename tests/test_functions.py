"""Tests for column expressions. The malformed dates and timestamps are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crmloom import FiscalYear
from crmloom.functions import times
from crmloom.functions.columns import make_names_unique
from crmloom.functions.fiscal import fiscal_quarter_of, fiscal_year_of
from crmloom.functions.nested import flatten, strip_metadata
from tests.odd_tables import BAD_DATES, BAD_TIMESTAMPS
from tests.support import to_multiset


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "as_of, start_month, start",
    [
        (date(2025, 3, 31), 4, date(2024, 4, 1)),
        (date(2025, 4, 1), 4, date(2025, 4, 1)),
        (date(2024, 2, 29), 1, date(2024, 1, 1)),
        (date(2024, 11, 30), 12, date(2023, 12, 1)),
    ],
)
def test_fiscal_year(spark, as_of, start_month, start):
    year = FiscalYear(as_of, start_month)
    assert (year.start, year.end) == (start, start.replace(year=start.year + 1))
    fiscal_years = evaluate(
        spark, lambda col: fiscal_year_of(col, start_month), [as_of], "date"
    )
    assert fiscal_years == [start.year]


def test_fiscal_quarters(spark):
    dates = [
        date(2024, 2, 1),
        date(2024, 4, 30),
        date(2024, 5, 31),
        date(2025, 1, 31),
        None,
    ]
    quarters = evaluate(spark, lambda col: fiscal_quarter_of(col, 2), dates, "date")
    assert quarters == [1, 1, 2, 4, None]


def test_fiscal_year_rejects_invalid_start_month():
    with pytest.raises(ValueError, match="1 to 12"):
        FiscalYear(date(2025, 1, 1), 13)


def test_timestamps_preserve_wall_clock_time_in_dst_gap(spark):
    text = "2024-03-10T02:30:00.000+0000"
    value = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, times.parse_timestamp, [text]) == [value]
    with_fraction = [value.replace(microsecond=999_999), None]
    assert evaluate(spark, times.format_timestamp, with_fraction, "timestamp_ntz") == [
        text,
        None,
    ]


@pytest.mark.parametrize(
    "parse, misfits",
    [
        (times.parse_timestamp, [*BAD_TIMESTAMPS, "2024-01-01T23:59:60.000+0000"]),
        (times.parse_date, [*BAD_DATES, "0000-01-01"]),
    ],
)
def test_malformed_values_parse_to_null_unless_strict(spark, parse, misfits):
    assert evaluate(spark, parse, misfits) == [None] * len(misfits)
    assert evaluate(spark, lambda col: parse(col, strict=True), ["", None]) == [
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="Malformed time '2024-"):
        evaluate(spark, lambda col: parse(col, strict=True), misfits[:1])


def test_strip_metadata_removes_attributes_recursively(spark):
    struct_expr = "named_struct('attributes', 1, 'a.b', 2)"
    df = spark.sql(
        f"""SELECT 1 AS attributes, named_struct('Attributes', 3, 'inner', {struct_expr}) AS parent,
                   array({struct_expr}, NULL) AS items, map('key', {struct_expr}) AS by_key,
                   named_struct('attributes', 4) AS only_metadata"""
    )
    stripped_df = strip_metadata(df)
    assert stripped_df.first().asDict(recursive=True) == {
        "parent": {"Attributes": 3, "inner": {"a.b": 2}},
        "items": [{"a.b": 2}, None],
        "by_key": {"key": {"a.b": 2}},
    }
    assert strip_metadata(stripped_df).collect() == stripped_df.collect()


def test_flatten_names_leaf_fields_by_path(spark):
    df = spark.createDataFrame(
        [(((1,), [(2,)]),), (None,)],
        "a struct<b: struct<c: int>, list: array<struct<d: int>>>",
    )
    flat_df = flatten(df)
    assert flat_df.columns == flatten(flat_df).columns == ["a.b.c", "a.list"]
    assert (
        to_multiset(flat_df)
        == to_multiset(flatten(flat_df))
        == to_multiset([(1, [{"d": 2}]), (None, None)])
    )


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match=r"same name: a\.b"):
        flatten(spark.sql("SELECT 1 AS `a.b`, named_struct('b', 2) AS a"))


def test_make_names_unique_suffixes_case_insensitive_duplicates():
    assert make_names_unique(["a", "A_2", "A", "b", "a"]) == [
        "a",
        "A_2",
        "A_3",
        "b",
        "a_4",
    ]
