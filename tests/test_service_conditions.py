"""Test the CRM service's filter conditions against DuckDB SQL with explicit null handling."""

from datetime import date

import pytest

from crmloom import Crm, FiscalYear
from crmloom.plans.adhoc import run_query
from crmloom.plans.query_names import QueryError
from crmloom.plans.service_terms import get_period_bounds
from tests.support import to_multiset, get_final_plan, run_duckdb_sql

YEAR = FiscalYear(date(2024, 8, 15), start_month=4)
DEAL_ACCOUNT_JOIN = "opportunity LEFT JOIN crm_account USING (account_id)"
IS_NOT_WON = "stage_name IS DISTINCT FROM 'Closed Won'"
HAS_NO_FORECAST = (
    "NOT EXISTS (FROM forecast f WHERE f.account_id = opportunity.account_id)"
)
FORECAST_ACCOUNTS_SUBQUERY = "(SELECT Account__c FROM Forecast__c)"

FILTER_CASES = {
    "(StageName) != ('Closed Won')": IS_NOT_WON,
    "StageName /* = */ <> -- null\n :stage": IS_NOT_WON,
    "'Closed Won' != StageName": IS_NOT_WON,
    "NOT StageName = 'Closed Won'": IS_NOT_WON,
    "NOT NOT (StageName) NOT IN ('Closed Won')": IS_NOT_WON,
    "Amount != -5": "amount IS DISTINCT FROM -5",
    "NOT (Amount > 0 AND Account.Name != null)": (
        "amount IS NULL OR amount <= 0 OR account_name IS NULL"
    ),
    "StageName NOT LIKE 'Closed%'": "stage_name IS NULL OR stage_name NOT LIKE 'Closed%'",
    "Amount NOT BETWEEN 0 AND 500": "amount IS NULL OR amount < 0 OR amount > 500",
    "null != Account.Name": "account_name IS NOT NULL",
    "lower(Account.Name) = (null)": "account_name IS NULL",
    "StageName IN ('Closed Won', null)": "stage_name IS NULL OR stage_name = 'Closed Won'",
    "StageName NOT IN (null, 'Closed Won')": "stage_name != 'Closed Won'",
    f"AccountId NOT IN {FORECAST_ACCOUNTS_SUBQUERY}": HAS_NO_FORECAST,
    f"NOT (AccountId IN {FORECAST_ACCOUNTS_SUBQUERY})": HAS_NO_FORECAST,
    f"NOT AccountId NOT IN {FORECAST_ACCOUNTS_SUBQUERY}": f"NOT {HAS_NO_FORECAST}",
    "(CloseDate) = LAST_FISCAL_QUARTER": "close_date BETWEEN '2024-04-01' AND '2024-06-30'",
    "THIS_FISCAL_YEAR > CloseDate": "close_date < '2024-04-01'",
    "NOT CloseDate >= THIS_FISCAL_YEAR": "close_date IS NULL OR close_date < '2024-04-01'",
    "CloseDate > TODAY": "close_date > '2024-08-15'",
    "CloseDate = THIS_YEAR": "year(close_date) = 2024",
    "CloseDate != NEXT_90_DAYS": "(close_date BETWEEN '2024-08-16' AND '2024-11-13') IS NOT TRUE",
    "CloseDate >= 2024-05-01 AND Amount > 5-7": "close_date >= '2024-05-01' AND amount > -2",
    "CloseDate != 2024-04-01": "close_date IS DISTINCT FROM DATE '2024-04-01'",
    "CloseDate IN (2024-04-01, null)": "close_date IS NULL OR close_date = '2024-04-01'",
    "fiscal_year(CloseDate) = 2024": "close_date BETWEEN '2024-04-01' AND '2025-03-31'",
    "CALENDAR_YEAR(DAY_ONLY((CloseDate))) != 2024": "year(close_date) IS DISTINCT FROM 2024",
}

AGGREGATE_CASES = {
    "SELECT COUNT() FROM Opportunity WHERE Account.Name != null": (
        f"SELECT count(account_name) FROM {DEAL_ACCOUNT_JOIN}"
    ),
    """SELECT FISCAL_QUARTER(CloseDate), FISCAL_MONTH(CloseDate), COUNT_DISTINCT(Account.Name)
    FROM Opportunity GROUP BY FISCAL_QUARTER(CloseDate), FISCAL_MONTH(CloseDate)
    HAVING COUNT() > 1""": (
        f"""SELECT (month(close_date) + 8) % 12 // 3 + 1, (month(close_date) + 8) % 12 + 1,
        count(DISTINCT account_name) FROM {DEAL_ACCOUNT_JOIN} GROUP BY 1, 2 HAVING count(*) > 1"""
    ),
    "SELECT DAY_ONLY(CreatedDate), HOUR_IN_DAY(CreatedDate), DAY_IN_WEEK(Date__c), 'TODAY' "
    "FROM Forecast__c": (
        "SELECT created_date::DATE, hour(created_date), dayofweek(forecast_date) + 1, 'TODAY' "
        "FROM forecast"
    ),
}


def query_deals_where(spark, folder, condition):
    query = f"SELECT Id FROM Opportunity WHERE {condition}"
    return run_query(Crm(spark, folder), query, {"stage": "Closed Won"}, True, YEAR)


@pytest.mark.parametrize("condition", FILTER_CASES)
def test_filter_matches_service_semantics(spark, odd_dir, condition):
    expected = run_duckdb_sql(
        f"SELECT opportunity_id FROM {DEAL_ACCOUNT_JOIN} WHERE {FILTER_CASES[condition]}",
        odd_dir,
    )
    assert expected.num_rows and to_multiset(
        query_deals_where(spark, odd_dir, condition)
    ) == to_multiset(expected)


@pytest.mark.parametrize("text", AGGREGATE_CASES)
def test_service_functions_work_in_every_clause(spark, odd_dir, text):
    result_df = run_query(Crm(spark, odd_dir), text, service_names=True, year=YEAR)
    expected = run_duckdb_sql(AGGREGATE_CASES[text], odd_dir)
    assert expected.num_rows and to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "condition, complaint",
    [
        ("CloseDate = TODAY", "TODAY needs an as-of date"),
        ("FISCAL_MONTH(CloseDate) = 1", "FISCAL_MONTH needs an as-of date"),
        ("CloseDate = 2024-02-30", "2024-02-30"),
    ],
)
def test_invalid_date_or_missing_as_of_date_raises(
    spark, odd_dir, condition, complaint
):
    with pytest.raises(QueryError, match=complaint):
        run_query(
            Crm(spark, odd_dir),
            f"SELECT Id FROM Opportunity WHERE {condition}",
            {},
            True,
        )


def test_not_in_subquery_does_not_require_broadcast(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(
        query_deals_where(
            spark, odd_dir, f"AccountId NOT IN {FORECAST_ACCOUNTS_SUBQUERY}"
        )
    )
    assert "Join" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "months, ahead, first, end",
    [
        (3, 0, date(2023, 12, 1), date(2024, 3, 1)),
        (3, -1, date(2023, 9, 1), date(2023, 12, 1)),
        (12, 1, date(2024, 3, 1), date(2025, 3, 1)),
    ],
)
def test_periods_follow_fiscal_calendar(months, ahead, first, end):
    assert FiscalYear(date(2024, 2, 29), start_month=3).period(months, ahead) == (
        first,
        end,
    )


@pytest.mark.parametrize(
    "period, first, last",
    [
        ("YESTERDAY", "2024-02-29", "2024-02-29"),
        ("LAST_90_DAYS", "2023-12-02", "2024-03-01"),
        ("THIS_WEEK", "2024-02-26", "2024-03-03"),
        ("NEXT_WEEK", "2024-03-04", "2024-03-10"),
        ("LAST_MONTH", "2024-02-01", "2024-02-29"),
        ("THIS_QUARTER", "2024-01-01", "2024-03-31"),
        ("THIS_FISCAL_QUARTER", "2024-02-01", "2024-04-30"),
        ("LAST_YEAR", "2023-01-01", "2023-12-31"),
    ],
)
def test_named_periods_are_relative_to_as_of_date(period, first, last):
    bounds = get_period_bounds(period, FiscalYear(date(2024, 3, 1), start_month=2))
    assert tuple(map(str, bounds)) == (first, last)
