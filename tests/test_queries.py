"""Test every named query against its reference SQL on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from crmloom.queries import get_all_queries, get_reference_sql
from tests.support import to_multiset, run_duckdb_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
# The result schemas that downstream consumers depend on.
RESULT_TYPES = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


def run(name, spark, folder):
    result_df = QUERIES[name](spark, folder)
    if name in RESULT_TYPES:
        assert result_df.dtypes == spark.createDataFrame([], RESULT_TYPES[name]).dtypes
    return result_df


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(
    request, spark, data_root, odd_dir, empty_dir, name, tables
):
    folder = {"sample": str(data_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        tables
    ]
    if tables == "odd":
        request.getfixturevalue("as_if_large")
    result = run(name, spark, folder).toArrow()
    expected = run_duckdb_sql(get_reference_sql(QUERIES[name]), folder)
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
    assert result.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert run(name, spark, empty_dir).collect() == []
