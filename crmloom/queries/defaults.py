"""Default parameters for the named queries."""

from datetime import date

from pyspark.sql import SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.sources.scratch import create_scratch_folder
from crmloom.sources.tables import TableFolder

FISCAL_START_MONTH = 4
REPORTING_YEAR = FiscalYear(as_of=date(2025, 3, 31), start_month=FISCAL_START_MONTH)
# The account that internal forecasts are recorded against.
HOUSE_ACCOUNT_ID = "A7c4K000080kOJNRA2"


def resolve_output_folder(
    spark: SparkSession, output: str | None = None, file_format: str = "parquet"
) -> TableFolder:
    """Return the table folder at ``output``, or a new scratch folder if no path is given."""
    return TableFolder(
        spark, output or create_scratch_folder(spark, "output"), file_format
    )
