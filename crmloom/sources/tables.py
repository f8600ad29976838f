"""Named output tables, organized in a folder like sheets in a workbook.

A table is a plain folder of Parquet, CSV or JSON files that contains only its current rows. New
data is written to a staging folder and committed by a rename once complete. A table can therefore
be rebuilt from its own rows, and a failed job never leaves it partially written. During the swap
the old data is held in ``_outgoing``, and remains the current version if the job fails before the
commit. Afterwards it moves to ``_replaced`` until a retention job deletes it. Each table supports
only one writer at a time.
"""

import json
import re
from collections.abc import Collection, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crmloom.session import run_concurrently
from crmloom.sources.files import Location

_INCOMING = "_incoming"
_OUTGOING = "_outgoing"
_REPLACED = "_replaced"
# Metadata file with a table's format, options and schema. Readers skip underscore-prefixed names.
_LAYOUT = "_layout"
_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")

# Options that let text formats round-trip every value losslessly.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)


class UnknownTableError(LookupError):
    """Raised when the requested table does not exist."""


class Table:
    """A table in a folder that can be overwritten in full or by partition."""

    def __init__(
        self, folder: Location, name: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format '{file_format}'; choose from {', '.join(FORMATS)}"
            )
        self.location = folder / name
        self.path = self.location.path
        self.file_format = file_format
        self._folder, self._name = folder, name
        self._outgoing = folder / f"{_OUTGOING}/{name}"

    def exists(self) -> bool:
        """Return whether any write to the table has been committed."""
        return (self._current() / _LAYOUT).exists()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows using ``schema``, which defaults to the stored schema."""
        if not self.exists():
            raise UnknownTableError(f"No table has been written to {self.location}")
        layout = self._layout()
        schema = schema or StructType.fromJson(layout["schema"])
        df = self.location.spark.read.load(
            self._current().path, layout["format"], schema, **layout["options"]
        )
        return df.to(schema.toNullable())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._swap(self._write(df, self._new_layout(df)))

    def replace_partitions(
        self, df: DataFrame, column: str, only: Collection[int] | None = None
    ) -> None:
        """Overwrite the table with ``df``, partitioned by an integer column.

        If ``only`` is given, just those partitions are overwritten. Any of them with no rows in
        ``df`` is removed.
        """
        if only is not None:
            df = df.filter(col(column).isin(*only))
        if only is None or not self.exists():
            self._swap(self._write(df, self._new_layout(df), column))
            return
        staging_dir = self._write(df, self._layout(), column)
        self._settle()
        for value in set(only):
            source = staging_dir / f"{column}={value}"
            target = self.location / f"{column}={value}"
            if target.exists():
                target.move_to(self._aside(_REPLACED))
            if source.exists():
                source.move_to(target)

    def partitions(self, column: str) -> list[int]:
        """Return the partition values of ``column`` in ascending order."""
        matches = (
            re.fullmatch(rf"{column}=(-?\d+)", name) for name in self._current().names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def superseded(self) -> list[str]:
        """Return the paths of the folders that hold this table's replaced data."""
        archive_dir = self._folder / f"{_REPLACED}/{self._name}"
        return [f"{archive_dir}/{name}" for name in archive_dir.names()]

    def _write(self, df: DataFrame, layout: dict, *partition_by: str) -> Location:
        staging_dir = self._aside(_INCOMING)
        options = dict(layout["options"])
        if len(df.columns) - len(partition_by) > 1:
            # Write null as an empty cell, unless that would produce a blank line, which readers skip.
            options.pop("nullValue", None)
        df.write.partitionBy(*partition_by).save(
            staging_dir.path, layout["format"], **options
        )
        (staging_dir / _LAYOUT).publish(json.dumps(layout).encode())
        return staging_dir

    def _swap(self, staging_dir: Location) -> None:
        self._settle()
        if self.location.exists():
            self.location.move_to(self._outgoing)
        staging_dir.move_to(self.location)
        self._settle()

    def _settle(self) -> None:
        """Archive the outgoing data if the swap was committed; otherwise roll back to it."""
        if self._outgoing.exists():
            is_committed = self.location.exists()
            self._outgoing.move_to(
                self._aside(_REPLACED) if is_committed else self.location
            )

    def _current(self) -> Location:
        return self.location if self.location.exists() else self._outgoing

    def _aside(self, subdir: str) -> Location:
        return self._folder / f"{subdir}/{self._name}/{uuid4().hex}"

    def _new_layout(self, df: DataFrame) -> dict:
        options = dict(_FORMAT_OPTIONS[self.file_format])
        if self.file_format == "csv":
            # Spark needs a null sentinel to distinguish an unquoted empty cell (null) from "".
            options["nullValue"] = f"<null {uuid4().hex}>"
        return {
            "format": self.file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
        }

    def _layout(self) -> dict:
        return json.loads((self._current() / _LAYOUT).read_text())


class TableFolder:
    """A folder of named tables, created on first write."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.path = self.location.path
        self.file_format = file_format

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists."""
        return Table(self.location, _validate_table_name(name), self.file_format)

    def names(self) -> list[str]:
        """Return the names of the existing tables."""
        entries = sorted({*self.location.names(), *(self.location / _OUTGOING).names()})
        candidates = filter(_TABLE_NAME_PATTERN.fullmatch, entries)
        return [name for name in candidates if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.stored(name).read()

    def stored(self, name: str) -> Table:
        """Return an existing table, or raise an error that lists the available tables."""
        table = self.table(name)
        if table.exists():
            return table
        available = ", ".join(self.names()) or "none"
        raise UnknownTableError(
            f"No table '{name}' in {self.location}; its tables are: {available}"
        )

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in concurrent Spark jobs, leaving other tables unchanged."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        run_concurrently(self.spark, writes)


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Invalid table name '{name}': start with a letter or digit and go on with "
            "letters, digits, blanks, dots, hyphens or underscores"
        )
    return name
