"""Completeness checks for saved runs. All take the output of ``crmloom.sources.pages.decode_pages``.

If a page was saved more than once, the latest readable version is used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.functions.replies import OK
from crmloom.operators.chains import traverse_chains
from crmloom.operators.joins import salted_lookup
from crmloom.operators.reshape import union_with_batch_name
from crmloom.sources.pages import FIRST_PAGE
from crmloom.sources.scratch import materialize

BAD_PAGE = "bad_page"
DANGLING_CURSOR = "dangling_cursor"
NO_FIRST_PAGE = "no_first_page"
CIRCULAR_CURSOR = "circular_cursor"


class RunTraversalResult(NamedTuple):
    """The result of traversing the pagination cursors of all runs."""

    # The ``page_id`` and ``records_before`` offset of each page in a complete run's cursor chain.
    whole_pages: DataFrame
    # For each incomplete ``run_id``, the ``page_name`` where traversal fails and its ``problem``.
    breaks: DataFrame


def find_chain_problems(decoded_df: DataFrame) -> DataFrame:
    """Find pages with no readable version, dangling cursors, and runs without a first page."""
    pages_df = materialize(
        _deduplicate_pages(decoded_df, "next_page"), "page-summaries"
    )
    page_name = col("page_name")
    target_key = "missing_page"
    saved_df = pages_df.select(
        "run_id", page_name.alias(target_key), lit(True).alias("is_saved")
    )
    cursors_df = pages_df.dropna(subset="next_page").withColumnRenamed(
        "next_page", target_key
    )
    joined_df = salted_lookup(
        cursors_df, saved_df, ["run_id", target_key], ["page_name"]
    )
    runs_df = pages_df.groupBy("run_id").agg(
        bool_or(page_name == FIRST_PAGE).alias("has_first")
    )
    problem_dfs = {
        BAD_PAGE: pages_df.filter("NOT is_readable"),
        DANGLING_CURSOR: joined_df.filter("is_saved IS NULL"),
        NO_FIRST_PAGE: runs_df.filter("NOT has_first").withColumn(
            "page_name", lit(FIRST_PAGE)
        ),
    }
    return union_with_batch_name(problem_dfs, "problem").select(
        "run_id", "page_name", "problem", "missing_page"
    )


def check_completeness(decoded_df: DataFrame) -> DataFrame:
    """Reconcile each run's received record count with the total declared by the service."""
    with_ids_df = decoded_df.withColumn("ids", col("records.Id"))

    def value_on_first_row(col_name: str) -> Column:
        return when(coalesce_zero("position") == 0, col(col_name))

    return (
        _deduplicate_pages(with_ids_df, "total_size", "record_count", "ids")
        .select("*", posexplode_outer("ids").alias("position", "id"))
        .groupBy("run_id")
        .agg(
            F.sum(value_on_first_row("save_count")).alias("save_count"),
            count_if(value_on_first_row("is_readable")).alias("page_count"),
            F.max("total_size").alias("declared_records"),
            coalesce_zero(F.sum(value_on_first_row("record_count"))).alias(
                "received_records"
            ),
            count_distinct("id").alias("distinct_ids"),
        )
        .withColumn(
            "is_complete", col("declared_records").eqNullSafe(col("received_records"))
        )
    )


def compute_page_order(decoded_df: DataFrame) -> DataFrame:
    """Return each readable page's position and record offset in its run; null if unreachable."""
    return _traverse_pages(_deduplicate_pages(decoded_df, "next_page", "record_count"))


def traverse_runs(decoded_df: DataFrame) -> RunTraversalResult:
    """Split runs by whether their cursor chain leads from the first page to a final page."""
    page_key = ["run_id", "page_name"]
    pages_df = materialize(
        _deduplicate_pages(decoded_df, "page_id", "next_page", "record_count"), "pages"
    )
    numbered_df = materialize(
        pages_df.join(_traverse_pages(pages_df), page_key, "left"), "walked-pages"
    )
    last_page = max_by(struct("next_page"), "page_no")
    expected_page = when(last_page.isNull(), FIRST_PAGE).otherwise(
        last_page["next_page"]
    )
    chain_ends_df = numbered_df.groupBy("run_id").agg(expected_page.alias("page_name"))
    problem = (
        when(col("is_readable"), CIRCULAR_CURSOR)
        .when(~col("is_readable"), BAD_PAGE)
        .when(col("page_name") == FIRST_PAGE, NO_FIRST_PAGE)
        .otherwise(DANGLING_CURSOR)
    )
    broken_runs_df = chain_ends_df.dropna(subset="page_name").join(
        pages_df, page_key, "left"
    )
    run_status_df = chain_ends_df.select(
        "run_id", isnull("page_name").alias("is_whole")
    )
    reachable_df = salted_lookup(
        numbered_df.dropna(subset="page_no"), run_status_df, ["run_id"], ["page_name"]
    )
    return RunTraversalResult(
        reachable_df.filter("is_whole").select("page_id", "records_before"),
        broken_runs_df.select(*page_key, problem.alias("problem")),
    )


def _traverse_pages(pages_df: DataFrame) -> DataFrame:
    links_df = pages_df.filter("is_readable").select(
        "run_id", "page_name", "next_page", "record_count"
    )
    traversed_df = traverse_chains(
        links_df.toDF("chain", "node", "next", "weight"), FIRST_PAGE
    )
    return traversed_df.toDF("run_id", "page_name", "page_no", "records_before")


def _deduplicate_pages(decoded_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per page with ``value_cols`` from its latest readable version, else nulls."""
    latest_version = max_by(
        struct(*value_cols), when(col("status") == OK, col("page_id"))
    )
    return (
        decoded_df.groupBy("run_id", "page_name")
        .agg(latest_version.alias("save"), count("page_id").alias("save_count"))
        .withColumn("is_readable", isnotnull("save"))
        .select("run_id", "page_name", "save_count", "is_readable", "save.*")
    )
