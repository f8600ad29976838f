"""Read the roster from any supported storage format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from crmloom.sources.schemas import SCHEMAS
from crmloom.sources.stored import SchemaMismatchError, read_validated_parquet
from crmloom.sources.tables import TableFolder

# The roster sheet's name and column headers.
ROSTER_TABLE = "Sales Members"
_CSV_COLUMN_MAPPING = {"Id": "member_id", "Name": "member_name", "Team": "team"}


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the roster from a ``.parquet`` table, the sheet saved as one ``.csv`` file, or a folder
    of named tables that holds ``Sales Members``."""
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return read_validated_parquet(spark, path, "sales_members")
    if path.endswith(".csv"):
        return _read_roster_csv(spark, path)
    return TableFolder(spark, path).stored(ROSTER_TABLE).read(SCHEMAS["sales_members"])


def _read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    missing = [header for header in _CSV_COLUMN_MAPPING if header not in df.columns]
    if missing:
        raise SchemaMismatchError(
            f"The roster at {path} lacks columns: {', '.join(missing)}"
        )
    # A multiline CSV is not splittable, so the generated IDs follow the file's row order.
    row_no = (monotonically_increasing_id() + 1).alias("row_no")
    return df.select(row_no, *_CSV_COLUMN_MAPPING).withColumnsRenamed(
        _CSV_COLUMN_MAPPING
    )
