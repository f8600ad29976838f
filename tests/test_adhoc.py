"""Ad hoc query name resolution: relationship paths never shadow an object's own fields."""

import json
from datetime import date

import pytest

from crmloom import Crm, FiscalYear
from crmloom.jobs.reply_pages import PAGES_TABLE, write_reply_pages
from crmloom.plans.adhoc import run_query
from crmloom.plans.query_names import QueryError
from crmloom.queries import extracts, pages
from crmloom.queries.defaults import HOUSE_ACCOUNT_ID, REPORTING_YEAR
from crmloom.sources.schemas import SCHEMAS
from crmloom.sources.service import FORECAST, OPPORTUNITY
from tests.support import (
    Stop,
    to_multiset,
    get_final_plan,
    run_duckdb_sql,
    fail_at_commit,
)

DEAL_COLUMNS = " ".join(SCHEMAS["opportunity"].names)
DEAL_PARENTS_JOIN = """opportunity o LEFT JOIN crm_account a ON a.account_id = o.account_id
            LEFT JOIN crm_user u ON u.user_id = o.owner_id"""
ACCOUNT_HIERARCHY_JOIN = """crm_account a LEFT JOIN crm_account p ON p.account_id = a.parent_account_id
            LEFT JOIN crm_account g ON g.account_id = p.parent_account_id"""
FORECASTS_QUERY = f"SELECT {', '.join(FORECAST.paths.values())} FROM Forecast__c WHERE Account__c != null"

# Each case is (query text, expected column names, DuckDB SQL for the expected rows).
CASES = {
    "alias like a path's end": (
        "SELECT parent.account_name, parent.parent.account_name AS account_name FROM crm_account",
        "parent.account_name account_name",
        f"SELECT p.account_name, g.account_name FROM {ACCOUNT_HIERARCHY_JOIN}",
    ),
    "own field of a subquery": (
        "SELECT account_id FROM (SELECT account.account_id, account_id FROM opportunity)",
        "account_id",
        "SELECT account_id FROM opportunity",
    ),
    "path of a subquery": (
        "SELECT t.account.account_id FROM (SELECT DISTINCT account.account_id FROM opportunity) t",
        "account.account_id",
        f"SELECT DISTINCT a.account_id FROM {DEAL_PARENTS_JOIN}",
    ),
    "whole parent in a condition": (
        "SELECT * FROM opportunity WHERE owner IS NOT NULL",
        DEAL_COLUMNS,
        f"SELECT o.* FROM {DEAL_PARENTS_JOIN} WHERE user_id IS NOT NULL",
    ),
    "stars in a union": (
        """SELECT * FROM opportunity WHERE owner.user_name IS NULL
           UNION ALL SELECT * EXCEPT (business_line), account.region FROM opportunity""",
        DEAL_COLUMNS,
        f"""SELECT o.* FROM {DEAL_PARENTS_JOIN} WHERE user_name IS NULL
            UNION ALL SELECT o.* EXCLUDE (business_line), region FROM {DEAL_PARENTS_JOIN}""",
    ),
    "object read with and without paths": (
        "SELECT * FROM opportunity WHERE account.region IS NULL UNION ALL TABLE opportunity",
        DEAL_COLUMNS,
        f"SELECT o.* FROM {DEAL_PARENTS_JOIN} WHERE region IS NULL UNION ALL FROM opportunity",
    ),
    "column aliases beside a use with paths": (
        """SELECT id FROM crm_account AS a(id, name, region, above) WHERE id IN (
               SELECT crm_account.parent.account_id FROM crm_account TABLESAMPLE (100 PERCENT))""",
        "id",
        f"SELECT DISTINCT p.account_id FROM {ACCOUNT_HIERARCHY_JOIN} WHERE p.account_id IS NOT NULL",
    ),
    "self-join with other paths on each side": (
        """SELECT l.account.region, r.owner.user_name
           FROM opportunity l JOIN opportunity AS r USING (opportunity_id)""",
        "account.region owner.user_name",
        f"SELECT region, user_name FROM {DEAL_PARENTS_JOIN}",
    ),
    "position after a star": (
        """SELECT opportunity_id, owner.user_name
           FROM (SELECT *, (reverse(opportunity_id)) FROM opportunity ORDER BY 14 LIMIT 5)""",
        "opportunity_id owner.user_name",
        f"SELECT opportunity_id, user_name FROM {DEAL_PARENTS_JOIN} ORDER BY reverse(opportunity_id) LIMIT 5",
    ),
    "ordered union": (
        """SELECT account.region FROM opportunity UNION SELECT created_by.user_region FROM forecast
           ORDER BY account.region DESC LIMIT 2""",
        "account.region",
        f"""SELECT region FROM {DEAL_PARENTS_JOIN} UNION SELECT user_region FROM forecast
            JOIN crm_user ON user_id = created_by_id ORDER BY 1 DESC LIMIT 2""",
    ),
    "all fields of a parent": (
        "SELECT '😀' AS mark, o.owner.* FROM opportunity o",
        "mark owner.user_id owner.user_name owner.user_region",
        f"SELECT '😀', u.* FROM {DEAL_PARENTS_JOIN}",
    ),
    "table alias like a parent": (
        """SELECT account.account_id FROM opportunity o WHERE EXISTS (SELECT 1 FROM crm_account
           account WHERE account.parent_account_id = o.account.account_id)""",
        "account.account_id",
        f"""SELECT a.account_id FROM {DEAL_PARENTS_JOIN}
            WHERE a.account_id IN (SELECT parent_account_id FROM crm_account)""",
    ),
    "column alias like a parent": (
        """SELECT owner.user_name AS owner, count(*) AS n FROM opportunity GROUP BY owner
           HAVING count(account.region) > 0 AND owner > ''""",
        "owner n",
        f"""SELECT user_name, count(*) FROM {DEAL_PARENTS_JOIN} GROUP BY 1
            HAVING count(region) > 0 AND user_name > ''""",
    ),
    "lambda and window": (
        """SELECT transform(array(named_struct('region', '-')), owner -> owner.region ||
                  account.region)[0] AS x, count(*) OVER w AS n
           FROM opportunity WINDOW w AS (PARTITION BY owner.user_region)""",
        "x n",
        f"SELECT '-' || region, count(*) OVER (PARTITION BY user_region) FROM {DEAL_PARENTS_JOIN}",
    ),
    "parent under an alias": (
        """SELECT p.account_id FROM (SELECT parent AS p, account_id FROM crm_account)
           ORDER BY account_id LIMIT 3""",
        "p.account_id",
        f"SELECT p.account_id FROM {ACCOUNT_HIERARCHY_JOIN} ORDER BY a.account_id LIMIT 3",
    ),
    "pipe syntax": (
        "FROM opportunity |> WHERE account.region > '' |> EXTEND owner.user_name AS boss",
        f"{DEAL_COLUMNS} boss",
        f"SELECT o.*, user_name FROM {DEAL_PARENTS_JOIN} WHERE region > ''",
    ),
    "join of two objects": (
        """SELECT o.*, a.parent.region FROM opportunity o JOIN crm_account a
           ON a.account_id = o.account.account_id""",
        f"{DEAL_COLUMNS} parent.region",
        f"SELECT o.*, p.region FROM {ACCOUNT_HIERARCHY_JOIN} JOIN opportunity o ON o.account_id = a.account_id",
    ),
}


@pytest.fixture
def crm(spark, odd_dir):
    return Crm(spark, odd_dir)


@pytest.mark.parametrize("text, headings, sql", CASES.values(), ids=CASES)
def test_query_returns_expected_columns_and_rows(crm, odd_dir, text, headings, sql):
    result_df = run_query(crm, text)
    expected = run_duckdb_sql(sql, odd_dir)
    assert result_df.columns == headings.split()
    assert expected.num_rows and to_multiset(result_df) == to_multiset(expected)


def test_selecting_parent_field_preserves_sort_order(spark, data_root):
    data_dir = data_root / "sf0.001"
    text = "SELECT Id, Account.Name FROM Opportunity ORDER BY Name DESC, Id LIMIT 5"
    sql = f"SELECT opportunity_id, account_name FROM {DEAL_PARENTS_JOIN} ORDER BY opportunity_name DESC, 1"
    rows = run_query(Crm(spark, data_dir), text, service_names=True).collect()
    assert rows == [
        tuple(row.values()) for row in run_duckdb_sql(sql, data_dir).to_pylist()[:5]
    ]


def test_joins_only_referenced_parents(crm):
    text = "SELECT account.region AS owner, 'record_type' FROM opportunity -- account.parent"
    assert get_final_plan(run_query(crm, text)).count("FileScan") == 2


def test_joins_parent_only_in_union_branch_that_references_it(crm):
    text = """SELECT amount FROM opportunity WHERE amount > 0
              UNION ALL SELECT amount FROM opportunity WHERE account.region IS NULL"""
    assert get_final_plan(run_query(crm, text)).count("Join") == 1


@pytest.mark.parametrize(
    "text, complaint",
    [
        (
            "SELECT account.region FROM opportunity JOIN forecast USING (amount)",
            "is ambiguous",
        ),
        (
            "SELECT o.account, f.account FROM opportunity o NATURAL JOIN forecast f",
            "USING",
        ),
        ("SELECT account.region.x FROM opportunity", "account.region has no field 'x'"),
        (
            "SELECT account.region FROM opportunity ORDER BY region",
            "`region` cannot be resolved",
        ),
        ("SELECT 1) SELECT (2", "Syntax error"),
    ],
)
def test_rejects_ambiguous_or_invalid_queries(crm, text, complaint):
    with pytest.raises(QueryError, match=complaint):
        run_query(crm, text)


def test_own_field_keeps_name_on_collision_with_parent_path(crm):
    text = "SELECT Account.Id, AccountId FROM Opportunity"
    result_df = run_query(crm, text, service_names=True, separator="")
    assert result_df.columns == ["AccountId_2", "AccountId"]


@pytest.mark.parametrize(
    "stage, period, year, sql",
    [
        ("=", "THIS_FISCAL_YEAR", 2024, extracts.WON_OPPORTUNITIES_SQL),
        ("!=", "last_fiscal_year", 2025, extracts.NOT_WON_OPPORTUNITIES_SQL),
    ],
    ids=["won", "not won"],
)
def test_service_syntax_filters_match_deal_extracts(
    crm, odd_dir, stage, period, year, sql
):
    expected = run_duckdb_sql(sql, odd_dir)
    text = f"""SELECT {", ".join(map(OPPORTUNITY.paths.get, expected.column_names))}
               FROM Opportunity WHERE RecordType.Name = 'Main Opportunity'
               and StageName{stage}'Closed Won' and (CloseDate={period})"""
    result_df = run_query(
        crm, text, service_names=True, year=FiscalYear(date(year, 4, 1), 4)
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_fiscal_year_filter_is_pushed_down(crm, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    text = "SELECT Id FROM Opportunity WHERE CloseDate = THIS_FISCAL_YEAR"
    plan = get_final_plan(run_query(crm, text, service_names=True, year=REPORTING_YEAR))
    assert "GreaterThanOrEqual(close_date,2024-04-01)" in plan


def test_service_syntax_null_comparison_and_missing_as_of_date(crm, odd_dir):
    text = f"{FORECASTS_QUERY} and Account__c != '{HOUSE_ACCOUNT_ID}'"
    expected = run_duckdb_sql(extracts.ACCOUNT_FORECASTS_EXCLUDING_SQL, odd_dir)
    assert to_multiset(run_query(crm, text, service_names=True)) == to_multiset(
        expected
    )
    with pytest.raises(QueryError, match="needs an as-of date"):
        run_query(
            crm, f"{FORECASTS_QUERY} AND Date__c < NEXT_FISCAL_YEAR", service_names=True
        )


def test_nested_parent_is_null_only_when_unmatched(crm, odd_dir):
    text = "SELECT parent.parent.region, account_id, parent.region FROM crm_account"
    expected_sql = f"""
        SELECT CASE WHEN p.account_id IS NOT NULL THEN {{
                   'parent': CASE WHEN g.account_id IS NOT NULL THEN {{'region': g.region}} END,
                   'region': p.region}} END, a.account_id
        FROM {ACCOUNT_HIERARCHY_JOIN}"""
    for variant in (text, f"WITH t AS ({text}) SELECT * FROM t"):
        assert to_multiset(run_query(crm, variant, nested=True)) == to_multiset(
            run_duckdb_sql(expected_sql, odd_dir)
        )


def test_reply_pages_are_linked_in_order_and_round_trip(
    spark, crm, odd_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = f"{FORECASTS_QUERY} ORDER BY Id DESC"
    reply = write_reply_pages(
        crm, text, tmp_path, 70, FORECAST.name, service_names=True
    )
    bodies = {
        row.page_name: json.loads(row.body) for row in reply.pages.read().collect()
    }
    visited = [bodies.pop("first")]
    while not visited[-1]["done"]:
        assert len(visited[-1]["records"]) == 70
        visited.append(bodies.pop(visited[-1]["nextRecordsUrl"].rpartition("/")[2]))

    expected = run_duckdb_sql(extracts.ACCOUNT_FORECASTS_SQL, odd_dir)
    ids = [record["Id"] for body in visited for record in body["records"]]
    assert ids == sorted(expected["forecast_id"].to_pylist(), reverse=True)
    assert len(visited) > 1 and not bodies and "nextRecordsUrl" not in visited[-1]
    assert {body["totalSize"] for body in visited} == {len(ids)}
    scanned_df = pages.scan_pages(spark, tmp_path, strict=True).drop(
        "page_id", "record_no"
    )
    truncated_sql = f"""SELECT * REPLACE (date_trunc('second', created_date) AS created_date)
                     FROM ({extracts.ACCOUNT_FORECASTS_SQL})"""
    assert to_multiset(scanned_df) == to_multiset(
        run_duckdb_sql(truncated_sql, odd_dir)
    )


def test_empty_result_atomically_overwrites_with_single_page(crm, tmp_path):
    text = "SELECT user_id FROM crm_user"
    pages_table = write_reply_pages(crm, text, tmp_path, page_size=1).pages
    with fail_at_commit(PAGES_TABLE), pytest.raises(Stop):
        write_reply_pages(crm, text, tmp_path, page_size=2)
    assert pages_table.read().count() == crm["crm_user"].count()
    write_reply_pages(crm, f"{text} WHERE false", tmp_path)
    (page,) = pages_table.read().collect()
    assert page.page_name == "first"
    assert json.loads(page.body) == {"totalSize": 0, "done": True, "records": []}
