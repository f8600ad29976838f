"""Shared ingestion step for jobs that read saved response pages: parse once, then validate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, struct

from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.reshape import stack
from crmloom.plans.page_audits import BAD_PAGE, find_chain_problems, traverse_runs
from crmloom.sources.pages import (
    VERSION_ORDER_COLUMNS,
    decode_pages,
    get_latest_records,
    find_malformed_times,
    explode_records,
    get_typed_records,
    get_unreadable_pages,
    with_parsed_times,
)
from crmloom.sources.scratch import materialize
from crmloom.sources.service import ServiceObject, build_record_schema

MALFORMED_TIME = "malformed_time"

logger = logging.getLogger(__name__)


class PageFaultError(ValueError):
    """Raised when a job in strict mode finds faults in its input pages."""


@dataclass(frozen=True)
class Intake:
    """Response pages, parsed once and materialized to shared storage. Create with ``Intake.of``."""

    saves: DataFrame
    nested: DataFrame
    objects: Sequence[ServiceObject]

    @classmethod
    def of(cls, pages: DataFrame, *objects: ServiceObject) -> "Intake":
        """Parse only the pages that belong to ``objects``, using their declared schemas."""
        is_requested = col("object_name").isin([obj.name for obj in objects])
        return cls.of_all(pages.filter(is_requested), *objects)

    @classmethod
    def of_all(cls, pages: DataFrame, *objects: ServiceObject) -> "Intake":
        """Parse the fields declared by ``objects`` from all pages, regardless of their object.

        The result is materialized with one row per record, so later steps benefit from column pruning.
        """
        exploded_df = explode_records(decode_pages(pages, build_record_schema(objects)))
        exploded_df = materialize(with_parsed_times(exploded_df, objects), "pages")
        saved_pages = exploded_df.filter("record_no IS NULL OR record_no = 1").drop(
            "record_no", "record", "times"
        )
        return cls(saved_pages, exploded_df.filter("record_no IS NOT NULL"), objects)

    def copies(self, service_object: ServiceObject) -> DataFrame:
        """Return every saved version of the object's records, with its source page and position."""
        return get_typed_records(self.nested, service_object)

    def records(self, service_object: ServiceObject) -> DataFrame:
        """Return the latest saved version for each record id."""
        return get_latest_records(self.nested, service_object).drop(
            *VERSION_ORDER_COLUMNS
        )

    def last_nested(self) -> DataFrame:
        """Return the latest version of each nested ``record`` struct, excluding null ids."""
        keyed_records = self.nested.select(
            "object_name", "record.Id", *VERSION_ORDER_COLUMNS, "record"
        )
        keyed_records = keyed_records.dropna(subset="Id")
        return materialize(
            get_latest_per_key(
                keyed_records, ["object_name", "Id"], VERSION_ORDER_COLUMNS
            ),
            "records",
        )

    def quarantine(self) -> DataFrame:
        """Return the unreadable pages with their raw bodies."""
        return get_unreadable_pages(self.saves)

    def check(self, strict: bool) -> None:
        """Log unreadable pages. If ``strict``, raise on unreadable pages or pagination breaks."""
        report_faults(unreadable_pages_to_faults(self.saves), strict)
        if strict:
            report_faults(
                pagination_breaks_to_faults(traverse_runs(self.saves).breaks), strict
            )

    def faults(self) -> DataFrame:
        """Return one row per unreadable page, pagination break and malformed date or timestamp."""
        pagination_breaks = find_chain_problems(self.saves).filter(
            col("problem") != BAD_PAGE
        )
        malformed_times = stack(
            find_malformed_times(self.nested, obj) for obj in self.objects
        ).select(
            "page_id",
            "run_id",
            "page_name",
            lit(MALFORMED_TIME).alias("problem"),
            format_string("record %d, %s: '%s'", "record_no", "field", "text").alias(
                "detail"
            ),
        )
        return stack(
            [
                unreadable_pages_to_faults(self.saves),
                pagination_breaks.withColumnRenamed("missing_page", "detail"),
                malformed_times,
            ]
        )


def unreadable_pages_to_faults(decoded_pages: DataFrame) -> DataFrame:
    """Convert unreadable pages to fault rows, using the page status as the ``problem``."""
    return get_unreadable_pages(decoded_pages).select(
        "page_id",
        "run_id",
        "page_name",
        col("status").alias("problem"),
        lit(None).cast("string").alias("detail"),
    )


def pagination_breaks_to_faults(breaks: DataFrame) -> DataFrame:
    """Convert the pagination breaks found by ``traverse_runs`` to fault rows."""
    return breaks.withColumns(
        dict.fromkeys(["page_id", "detail"], lit(None).cast("string"))
    )


def report_faults(faults: DataFrame, strict: bool) -> None:
    """Log each problem's count and first occurrence, or raise ``PageFaultError`` if ``strict``."""
    first_occurrence = F.min(struct("page_id", "run_id", "page_name", "detail"))
    problems = faults.groupBy("problem").agg(F.count("*"), first_occurrence).collect()
    if not problems:
        return
    message = "Faults in the saved pages: " + "; ".join(
        f"{count} x {problem}, first at "
        + ", ".join(
            f"{name} {location[name]}"
            for name in location.asDict()
            if location[name] is not None
        )
        for problem, count, location in sorted(problems)
    )
    if strict:
        raise PageFaultError(message)
    logger.warning(message)
