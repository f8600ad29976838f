"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from crmloom.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")
_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_materialized_in_call: ContextVar[list[DataFrame]] = ContextVar("written_in_call")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access. It is deleted on application exit."""
    return _create_temp_folder(spark, purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    allows downstream column pruning and gives the planner an accurate size for join selection.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, purpose)
    df.write.parquet(f"{folder}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _folder_by_df[table] = folder
    _materialized_in_call.get([]).append(table)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards.

    Any other DataFrame, such as a job's input, is ignored.
    """
    for table in tables:
        if table in _folder_by_df:
            _folder_by_df.pop(table).remove()


def frees_scratch(
    function: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Decorate ``function`` to release the tables it materializes on exit, except one it returns.

    The result must not depend on the released tables: it should be a materialized table itself or
    a standalone value such as a model.
    """

    @wraps(function)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        materialized, result = [], None
        token = _materialized_in_call.set(materialized)
        try:
            return (result := function(*args, **kwargs))
        finally:
            _materialized_in_call.reset(token)
            _materialized_in_call.get([]).extend(
                table for table in materialized if table is result
            )
            release_materialized(
                *(table for table in materialized if table is not result)
            )

    return wrapper


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_root(spark), f"crmloom-{purpose}")
