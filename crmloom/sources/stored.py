"""Read the stored CRM tables."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from crmloom.sources.files import Location
from crmloom.sources.schemas import SCHEMAS
from crmloom.sources.tables import UnknownTableError


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing columns from its declared schema."""


class Crm:
    """A folder with one Parquet file or dataset per table, read by name: ``crm["forecast"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_validated_parquet(
                self.spark, self.path(table), table
            )
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def path(self, table: str) -> str:
        """Return the path of the table's Parquet file or dataset."""
        return f"{self.folder}/{table}.parquet"


def read_validated_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the schema declared for ``table``, raising if any column is missing."""
    if table not in SCHEMAS:
        raise UnknownTableError(
            f"No CRM table '{table}'; the tables are: {', '.join(SCHEMAS)}"
        )
    location = Location(spark, path)
    if not location.exists():
        raise UnknownTableError(f"Table {table} is missing: there is nothing at {path}")
    df = spark.read.schema(SCHEMAS[table]).parquet(location.path)
    # Without this check, Spark would read a declared column missing from the files as all nulls.
    actual_columns = _read_parquet_column_names(df)
    missing = [name for name in SCHEMAS[table].names if name not in actual_columns]
    if missing:
        raise SchemaMismatchError(
            f"Table {table} at {path} lacks columns: {', '.join(missing)}"
        )
    return df


def _read_parquet_column_names(df: DataFrame) -> list[str]:
    """Return the column names from one file's footer and partition path.

    This avoids Spark's schema inference, which would trigger a job.
    """
    files = df._jdf.inputFiles()
    if not len(files):
        return df.columns
    first_file = Location(df.sparkSession, unquote(files[0]))
    return [*first_file.parquet_columns(), *re.findall("/([^/=]+)=", first_file.path)]
