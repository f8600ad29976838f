"""All-or-nothing extracts that include a paginated query run only if it is complete."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from crmloom.jobs.intake import Intake, pagination_breaks_to_faults, report_faults
from crmloom.plans.page_audits import traverse_runs
from crmloom.sources.pages import get_typed_records
from crmloom.sources.scratch import frees_scratch
from crmloom.sources.service import SERVICE_OBJECTS
from crmloom.sources.tables import TableFolder

BROKEN_RUNS_TABLE = "Broken Runs"
OTHER_RECORDS_TABLE = "Other Records"

_LINEAGE_COLUMNS = ["run_id", "record_no", "page_id", "object_name"]


@frees_scratch
def write_whole_runs(
    pages: DataFrame, output: TableFolder, strict: bool = False
) -> None:
    """Overwrite one flat, typed table per known object with the records of the complete runs.

    A run is complete if its cursors lead from the first page to a page without a cursor.
    ``record_no`` numbers its records from 1 in that order, including duplicates and null ids.
    ``Other Records`` holds the id and creation time of records of unknown objects. ``Broken Runs``
    lists the page to refetch for each incomplete run, and the reason. With ``strict``, an
    incomplete run fails the job before any output is written.
    """
    intake = Intake.of_all(pages, *SERVICE_OBJECTS)
    runs = traverse_runs(intake.saves)
    report_faults(pagination_breaks_to_faults(runs.breaks), strict)
    records = intake.nested.join(runs.whole_pages, "page_id").withColumn(
        "record_no", col("records_before") + col("record_no")
    )
    tables = {
        obj.name: get_typed_records(records, obj, _LINEAGE_COLUMNS)
        for obj in SERVICE_OBJECTS
    }
    other_records = records.filter(
        ~coalesce("object_name", lit("")).isin(*tables)
    ).selectExpr(
        *_LINEAGE_COLUMNS, "record.Id AS record_id", "times.CreatedDate AS created_date"
    )
    output.write(
        tables | {OTHER_RECORDS_TABLE: other_records, BROKEN_RUNS_TABLE: runs.breaks}
    )
