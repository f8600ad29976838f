"""Queries that read and audit saved API response pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from crmloom.functions.nested import METADATA_FIELD
from crmloom.jobs.intake import Intake, report_faults, unreadable_pages_to_faults
from crmloom.operators.json_leaves import count_leaves
from crmloom.plans import page_audits
from crmloom.queries import shared_sql as sql
from crmloom.sources.pages import (
    decode_pages,
    get_nested_records,
    read_pages,
    infer_and_flatten_records,
)
from crmloom.sources.service import FORECAST, LEAD_HISTORY, OPPORTUNITY


def scan_pages(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return all forecast records from readable pages, flattened, typed and tagged by page ID."""
    intake = Intake.of(read_pages(spark, data_dir, FORECAST.name), FORECAST)
    intake.check(strict)
    return intake.copies(FORECAST)


SCAN_PAGES_SQL = f"""
WITH {sql.RECORD_VERSIONS_CTE}
SELECT page_id, record_no, {sql.FORECAST_FIELDS} FROM copies WHERE object_name = 'Forecast__c'
"""


def scan_history(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the latest version of each change log record, with its lead and lead owner fields."""
    intake = Intake.of(read_pages(spark, data_dir, LEAD_HISTORY.name), LEAD_HISTORY)
    intake.check(strict)
    return intake.records(LEAD_HISTORY)


SCAN_HISTORY_SQL = f"""
WITH {sql.LATEST_RECORDS_CTE}
SELECT {sql.HISTORY_FIELDS} FROM last_copies WHERE object_name = 'LeadHistory'
"""


def scan_unknown_object(
    spark: SparkSession, data_dir: str, object_name: str = OPPORTUNITY.name
) -> DataFrame:
    """Infer an object's schema from its pages and flatten its records into dotted columns."""
    return infer_and_flatten_records(
        read_pages(spark, data_dir, object_name), object_name
    )


def decode_json(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Classify each page as valid, an error response or malformed JSON, and parse its envelope."""
    decoded_df = decode_pages(read_pages(spark, data_dir))
    if strict:
        report_faults(unreadable_pages_to_faults(decoded_df), strict)
    return decoded_df.select(
        "page_id", "status", "total_size", "done", "next_page", "record_count"
    )


DECODE_JSON_SQL = f"""
WITH {sql.DECODED_PAGES_CTE}
SELECT page_id, 'ok' AS status, total_size,
       CASE WHEN json_type(doc, '$.done') = 'BOOLEAN' THEN (doc ->> 'done') = 'true' END AS done,
       next_page, record_count
FROM saves WHERE readable
UNION ALL
SELECT page_id, if(doc IS NULL, 'bad_json', 'no_records'), NULL, NULL, NULL, NULL
FROM saves WHERE NOT readable
"""


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with no readable version, dangling cursors and missing first pages."""
    return page_audits.find_chain_problems(decode_pages(read_pages(spark, data_dir)))


PAGE_CHAIN_CHECK_SQL = f"""
WITH {sql.DEDUPED_PAGES_CTE}
SELECT run_id, page_name, 'dangling_cursor' AS problem, next_page AS missing_page
FROM counted c
WHERE next_page IS NOT NULL
  AND NOT EXISTS (FROM saves s WHERE s.run_id = c.run_id AND s.page_name = c.next_page)
UNION ALL
SELECT run_id, page_name, 'bad_page', NULL FROM saves GROUP BY 1, 2 HAVING NOT bool_or(readable)
UNION ALL
SELECT run_id, 'first', 'no_first_page', NULL
FROM saves GROUP BY 1 HAVING NOT bool_or(page_name = 'first')
"""


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's received record count matches the total declared by the service."""
    return page_audits.check_completeness(decode_pages(read_pages(spark, data_dir)))


EXTRACT_COMPLETENESS_SQL = f"""
WITH {sql.DEDUPED_PAGES_CTE},
ids AS (SELECT run_id, unnest(json_extract(doc, '$.records[*]')) ->> 'Id' AS id FROM counted)
SELECT *, coalesce(declared_records = received_records, false) AS is_complete
FROM (
    SELECT s.run_id, count(*) AS save_count, count(c.page_id) AS page_count,
           max(c.total_size) AS declared_records,
           CAST(coalesce(sum(c.record_count), 0) AS BIGINT) AS received_records,
           (SELECT count(DISTINCT id) FROM ids WHERE ids.run_id = s.run_id) AS distinct_ids
    FROM saves s LEFT JOIN counted c ON c.page_id = s.page_id GROUP BY s.run_id)
"""


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each run's cursors to compute page numbers and offsets and find unreachable pages."""
    return page_audits.compute_page_order(decode_pages(read_pages(spark, data_dir)))


PAGE_CHAIN_ORDER_SQL = f"""
WITH RECURSIVE {sql.DEDUPED_PAGES_CTE},
links AS MATERIALIZED (SELECT run_id, page_name, next_page, record_count FROM counted),
walk AS (
    SELECT *, [page_name] AS visited, CAST(0 AS BIGINT) AS records_before
    FROM links WHERE page_name = 'first'
    UNION ALL
    SELECT l.*, list_append(visited, l.page_name), records_before + w.record_count
    FROM walk w JOIN links l ON l.run_id = w.run_id AND l.page_name = w.next_page
    WHERE NOT list_contains(visited, l.page_name))
SELECT run_id, page_name, len(visited) AS page_no, records_before
FROM links LEFT JOIN walk USING (run_id, page_name)
"""


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each dotted field path in the saved records to detect schema drift."""
    records_df = get_nested_records(
        decode_pages(read_pages(spark, data_dir), VariantType())
    )
    return count_leaves(records_df, "object_name", "record", skip_key=METADATA_FIELD)


RECORD_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {sql.RECORD_VERSIONS_CTE},
nodes AS (
    SELECT object_name, CAST(NULL AS VARCHAR) AS field_path, r AS node FROM copies
    UNION ALL
    SELECT object_name, coalesce(field_path || '.', '') || entry.key, entry.value
    FROM (SELECT object_name, field_path,
                 unnest(map_entries(CAST(node AS MAP(VARCHAR, JSON)))) AS entry
          FROM nodes WHERE json_type(node) = 'OBJECT')
    WHERE entry.key <> 'attributes')
SELECT object_name, field_path, count(*) AS present_count,
       count(*) FILTER (coalesce(json_type(node), 'NULL') = 'NULL') AS null_count
FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT' GROUP BY ALL
"""
