"""Make this library importable on Spark's Python workers."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from crmloom.sources.files import Location
from crmloom.sources.scratch import create_scratch_folder


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Location(spark, create_scratch_folder(spark, "library"))
    target = folder / f"{Path(folder.path).name}.zip"
    target.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())
