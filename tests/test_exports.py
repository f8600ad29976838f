"""Tests for ad hoc queries and JSON exports."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from crmloom import Crm
from crmloom.jobs.exports import export_query_result
from crmloom.plans.adhoc import run_query
from crmloom.plans.objects import UnknownPathError, scan_object
from crmloom.plans.query_names import QueryError
from crmloom.queries import extracts
from crmloom.queries.defaults import REPORTING_YEAR
from crmloom.queries.tables import sink_json
from tests.support import to_multiset, run_duckdb_sql


@pytest.fixture
def crm(spark, odd_dir):
    return Crm(spark, odd_dir)


def test_deal_json_export_matches_source(spark, odd_dir):
    source_sql = """
        SELECT opportunity_id AS Id, opportunity_name AS Name,
               strftime(created_date, '%Y-%m-%dT%H:%M:%S.000+0000') AS CreatedDate,
               strftime(close_date, '%Y-%m-%d') AS CloseDate, amount AS Amount,
               CASE WHEN a.account_id IS NOT NULL THEN {'Name': account_name} END AS Account,
               CASE WHEN user_id IS NOT NULL
                    THEN {'Name': user_name, 'UserRegion__c': user_region} END AS Owner
        FROM opportunity LEFT JOIN crm_account a USING (account_id)
        LEFT JOIN crm_user ON user_id = owner_id"""
    expected = {
        record["Id"]: record
        for record in run_duckdb_sql(source_sql, odd_dir).to_pylist()
    }
    exported_df = sink_json(spark, odd_dir)
    records = [
        json.loads(row.json_line, parse_float=Decimal) for row in exported_df.collect()
    ]
    assert {record["Id"]: record for record in records} == expected
    flat_sql = f"SELECT * EXCLUDE (Account, Owner), Account.Name AS account, Owner.* FROM ({source_sql})"
    assert to_multiset(exported_df.drop("json_line")) == to_multiset(
        run_duckdb_sql(flat_sql, odd_dir)
    )


def test_query_with_service_names_matches_owner_changes_extract(crm, odd_dir):
    text = """
        SELECT Id, LeadId, Field, OldValue, NewValue, DataType, CreatedById, CreatedDate,
               Lead.SDROwner__c, Lead.SalesOwner__c, Lead.OwnerId, Lead.Owner.Name
        FROM LeadHistory WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = :kind;"""
    result_df = run_query(crm, text, {"kind": "EntityId"}, service_names=True)
    assert to_multiset(result_df.distinct()) == to_multiset(
        run_duckdb_sql(extracts.OWNER_CHANGES_SQL, odd_dir)
    )


def test_json_export_preserves_nulls_and_parent_paths(crm, tmp_path):
    text = """
        WITH chosen AS (SELECT * FROM Account WHERE Id IN ('A2', 'A3'))
        SELECT Id, Parent.Id, Parent.Parent, '{}' AS braces FROM chosen ORDER BY 1 DESC -- note"""
    table = export_query_result(crm, text, None, tmp_path, service_names=True)
    files = sorted(Path(table.path).glob("part-*.json"))
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {"Id": "A3", "Parent.Id": None, "Parent.Parent": None, "braces": "{}"},
        {"Id": "A2", "Parent.Id": "A3", "Parent.Parent": None, "braces": "{}"},
    ]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("SELECT * FROM contact", "`contact` cannot be found"),
        ("SELECT lead.boss.user_name FROM lead_history", "boss"),
        ("SELECT customer.name FROM opportunity", "customer"),
        ("DROP TABLE opportunity", "Syntax error"),
    ],
)
def test_invalid_queries_raise_descriptive_errors(crm, text, complaint):
    with pytest.raises(QueryError, match=complaint) as exc_info:
        run_query(crm, text)
    assert "opportunity: account, owner, record_type" in str(exc_info.value)
    assert crm.spark.catalog.listTables() == []


def test_scan_object_names_columns_by_path(crm):
    fields = ["forecast_id", "account.parent.region"]
    assert scan_object(crm, "forecast", fields).columns == fields
    with pytest.raises(
        UnknownPathError, match="no parent 'owner'.*account, created_by"
    ):
        scan_object(crm, "forecast", ["owner.user_name"])
    with pytest.raises(UnknownPathError, match="colour"):
        scan_object(crm, "forecast", ["amount"], "account.colour = 'red'")


@pytest.mark.parametrize(
    "condition",
    [
        "opportunity_name <> 'key account owner'",
        r"""opportunity_name NOT IN ("account", 'it\'s the owner', r'\', 'record_type')""",
        "true /* account /* nested */ owner */ -- the account's owner",
        "account.region <> 'x'",
    ],
)
def test_where_clause_does_not_add_columns(crm, condition):
    result_df = run_query(crm, f"SELECT * FROM opportunity WHERE {condition}")
    assert result_df.columns == crm["opportunity"].columns


@pytest.mark.parametrize(
    "text, headings",
    [
        (
            "SELECT Id, Account.Name, Name, Owner.Name FROM Opportunity",
            "Id Account/Name Name Owner/Name",
        ),
        (
            "SELECT o.`account` . parent.name, count(*) n FROM Opportunity o GROUP BY 1",
            "Account/Parent/Name n",
        ),
        (
            "SELECT Account.Name AS Name, Owner.Name boss, Owner FROM Opportunity",
            "Name boss Owner",
        ),
        (
            "SELECT DISTINCT * FROM (SELECT Lead.Owner.Name FROM LeadHistory)",
            "Lead/Owner/Name",
        ),
    ],
)
def test_unaliased_parent_fields_are_named_by_path(crm, text, headings):
    assert (
        run_query(crm, text, service_names=True, separator="/").columns
        == headings.split()
    )


def test_run_query_and_scan_object_match_won_extract(crm, odd_dir):
    expected = run_duckdb_sql(extracts.WON_OPPORTUNITIES_SQL, odd_dir)
    paths = {
        "account_name": "account.account_name",
        "owner_name": "owner.user_name",
        "owner_region": "owner.user_region",
    }
    fields = [paths.get(name, name) for name in expected.column_names]
    is_won = "record_type.record_type_name = 'Main Opportunity' AND stage_name = 'Closed Won'"
    text = f"""SELECT {", ".join(fields)} FROM opportunity
               WHERE {is_won} AND close_date >= :fy_start AND close_date < :fy_end"""
    assert to_multiset(run_query(crm, text, year=REPORTING_YEAR)) == to_multiset(
        expected
    )
    in_year = "close_date BETWEEN '2024-04-01' AND '2025-03-31'"
    assert to_multiset(
        scan_object(crm, "opportunity", fields, f"{is_won} AND {in_year}")
    ) == to_multiset(expected)
