"""Parse the JSON bodies of saved response pages into flat, typed records.

A *run* is one paginated query. It starts at the page named ``first``, and each page references the
next. A page may be saved several times; later versions have a greater ``page_id``. The functions
here take rows of ``page_id, run_id, object_name, page_name, fetched_at, body``.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    inline,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant_agg,
    size,
    split,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StructType, VariantType

from crmloom.functions.columns import coalesce_zero
from crmloom.functions.nested import flatten, strip_metadata
from crmloom.functions.replies import (
    OK,
    parse_response,
    extract_response_fields,
    response_status,
)
from crmloom.functions.times import (
    from_microseconds,
    is_malformed,
    parse_date,
    parse_timestamp,
)
from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.reshape import stack
from crmloom.sources.files import Location
from crmloom.sources.schemas import DATE, TEXT, TIMESTAMP, make_struct
from crmloom.sources.service import Field, ServiceObject
from crmloom.sources.stored import Crm

FIRST_PAGE = "first"
PAGE_COLUMNS = ["page_id", "run_id", "object_name", "page_name"]
# Sort order for deduplication: the last version of each record is kept.
VERSION_ORDER_COLUMNS = ["page_id", "record_no"]
ID_ONLY_SCHEMA = make_struct(Id=TEXT)

_TIME_PARSERS = {TIMESTAMP: parse_timestamp, DATE: parse_date}


def read_pages(
    spark: SparkSession, folder: str, object_name: str | None = None
) -> DataFrame:
    """Read the folder's ``response_pages`` table, falling back to ``read_page_files``."""
    crm = Crm(spark, folder)
    if "response_pages" in crm:
        return crm["response_pages"]
    if Location(spark, folder).exists():
        pages = read_page_files(spark, folder, object_name)
        if not pages.isEmpty():
            return pages
    raise FileNotFoundError(f"There are no saved pages in {folder}")


def read_page_files(
    spark: SparkSession, folder: str, object_name: str | None = None
) -> DataFrame:
    """Read pages saved one per file, as ``<folder>/<object name>/<run>/<page name>.json``.

    The run folder is optional for an object with a single run, and files directly in ``folder``
    belong to ``object_name``. IDs are strings here: ``run_id`` is the file's folder, and
    ``page_id`` is its modification time and path, so newer files sort as later versions. A
    zero-byte file is read as a page with an empty body and sorts as the earliest version.
    """
    path, saved_at = col("path"), col("saved_at")
    segments = split(path, "/+")
    depth = len(re.split("/+", Location(spark, folder).uri()))
    object_col = when(size(segments) > depth + 1, segments[depth]).otherwise(
        object_name
    )
    return _read_json_files(spark, str(folder)).select(
        format_string("%018d %s", coalesce_zero(saved_at), path).alias("page_id"),
        regexp_replace(path, "/[^/]*$", "").alias("run_id"),
        object_col.alias("object_name"),
        regexp_replace(path, r"^.*/|\.json$", "").alias("page_name"),
        from_microseconds(saved_at).alias("fetched_at"),
        "body",
    )


def decode_pages(pages: DataFrame, record_type: DataType = ID_ONLY_SCHEMA) -> DataFrame:
    """Parse each body once and return one row per page version.

    Adds ``status`` and, for readable pages, ``total_size``, ``done``, ``next_page``,
    ``record_count`` and ``records``. Only unreadable pages keep their ``body``.
    """
    # The generator blocks predicate pushdown, which would repeat the parse for each later filter.
    response = explode(array(parse_response(col("body"), record_type)))
    parsed = _repartition_for_parsing(pages).select(
        *PAGE_COLUMNS, "body", response.alias("reply")
    )
    validated = parsed.select(
        "*", response_status(col("body"), col("reply")).alias("status")
    )
    is_readable = col("status") == OK
    fields = extract_response_fields(col("reply"))
    return validated.select(
        *PAGE_COLUMNS,
        "status",
        *(when(is_readable, value).alias(name) for name, value in fields.items()),
        when(~is_readable, col("body")).alias("body"),
    )


def get_unreadable_pages(decoded_pages: DataFrame) -> DataFrame:
    """Return the unreadable page versions with their status and raw body."""
    return decoded_pages.filter(col("status") != OK).select(
        *PAGE_COLUMNS, "status", "body"
    )


def explode_records(decoded_pages: DataFrame) -> DataFrame:
    """Explode each page version into one row per ``record``, with a 1-based ``record_no``.

    A page without records keeps one row, in which both columns are null.
    """
    exploded = decoded_pages.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    return exploded.drop("records").withColumn("record_no", col("record_no") + 1)


def get_nested_records(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per ``record`` across all readable page versions."""
    return explode_records(decoded_pages).filter(col("record_no").isNotNull())


def with_parsed_times(
    records: DataFrame, objects: Sequence[ServiceObject]
) -> DataFrame:
    """Add a ``times`` struct of parsed dates and timestamps, required by the functions below."""
    fields = {
        field.path: field for obj in objects for field in obj.fields if field.is_time
    }
    times = (
        _TIME_PARSERS[field.data_type](col(f"record.{path}")).alias(path)
        for path, field in fields.items()
    )
    return records.withColumn("times", struct(*times))


def get_typed_records(
    records: DataFrame,
    service_object: ServiceObject,
    lineage_columns: Sequence[str] = VERSION_ORDER_COLUMNS,
) -> DataFrame:
    """Flatten and type all versions of the object's records. Malformed times become null."""
    times = {
        field.column: _get_parsed_time(field)
        for field in service_object.fields
        if field.is_time
    }
    return (
        _flatten_records(records, service_object, lineage_columns)
        .withColumns(times)
        .drop("times")
    )


def get_latest_records(records: DataFrame, service_object: ServiceObject) -> DataFrame:
    """Return the latest version of each record, dropping records with a null ID."""
    versions = get_typed_records(records, service_object).dropna(
        subset=service_object.id_column
    )
    return get_latest_per_key(
        versions, [service_object.id_column], VERSION_ORDER_COLUMNS
    )


def find_malformed_times(
    records: DataFrame, service_object: ServiceObject
) -> DataFrame:
    """Return the page, ``record_no``, ``field`` and ``text`` of each unparseable time value."""
    checks = (
        struct(
            lit(field.path).alias("field"),
            col(field.column).alias("text"),
            is_malformed(col(field.column), _get_parsed_time(field)).alias("malformed"),
        )
        for field in service_object.fields
        if field.is_time
    )
    return (
        _flatten_records(records, service_object, [*PAGE_COLUMNS, "record_no"])
        .select(*PAGE_COLUMNS, "record_no", inline(array(*checks)))
        .filter("malformed")
        .drop("malformed")
    )


def infer_and_flatten_records(pages: DataFrame, object_name: str) -> DataFrame:
    """Flatten all records of an object with no declared schema into one dotted column per field.

    A first pass infers a merged schema from all records, so even a field that occurs only once is
    included. Arrays are kept intact, metadata and empty objects are dropped, and mixed-type fields
    become strings.
    """
    pages = pages.filter(col("object_name") == object_name)
    records = get_nested_records(decode_pages(pages, _infer_schema(pages)))
    return flatten(
        strip_metadata(records.select(*VERSION_ORDER_COLUMNS, "record.*")),
        number_clashes=True,
    )


def _read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's ``path``, ``saved_at`` and ``body``.

    Spark lists empty files but returns no rows for them, so they are added separately.
    """
    read_options = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}
    files = spark.read.text(folder, wholetext=True, **read_options)

    def normalize_path(column: str) -> Column:
        return regexp_replace(column, r"^(\w+):///", "$1:/").alias("path")

    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty_df = spark.read.load(folder, "binaryFile", **read_options).filter(
        "length > 0"
    )
    empty_df = paths_df.select(normalize_path("path")).join(
        non_empty_df.select(normalize_path("_metadata.file_path")), "path", "left_anti"
    )
    saved_at = unix_micros("_metadata.file_modification_time").alias("saved_at")
    contents_df = files.select(
        normalize_path("_metadata.file_path"), saved_at, col("value").alias("body")
    )
    dfs = [contents_df, empty_df.withColumn("body", lit(""))]
    if hidden_files := _list_hidden_files(Location(spark, folder)):
        dfs.append(
            _read_files_on_executors(spark, hidden_files).withColumn(
                "path", normalize_path("path")
            )
        )
    return stack(dfs)


def _list_hidden_files(folder: Location) -> dict[str, int]:
    """List the page files that Spark's readers ignore because of a leading underscore."""
    mtime_by_uri = {}
    for depth in range(3):
        mtime_by_uri |= folder.files_like("[^_.]*/" * depth + "_*.json")
    return {
        uri: mtime
        for uri, mtime in mtime_by_uri.items()
        if "=" not in uri.rpartition("/")[2]
    }


def _read_files_on_executors(
    spark: SparkSession, mtime_by_uri: dict[str, int]
) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            uri = quote(file["path"].replace("s3a://", "s3://", 1), safe=":/%@")
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(path) as stream:
                body = stream.read().decode(errors="replace")
            yield pa.RecordBatch.from_pylist([file | {"body": body}])

    files = {
        "path": list(mtime_by_uri),
        "saved_at": [1_000 * ms for ms in mtime_by_uri.values()],
    }
    files_df = spark.createDataFrame(pa.table(files))
    return files_df.mapInArrow(read_files, "path string, saved_at long, body string")


def _infer_schema(pages: DataFrame) -> StructType:
    records = get_nested_records(decode_pages(pages, VariantType()))
    variant_schema = records.agg(schema_of_variant_agg("record")).first()[0]
    ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _with_concrete_types(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _with_concrete_types(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            fields = {
                field.name: _with_concrete_types(field.dataType) for field in data_type
            }
            return make_struct(**fields)
        case ArrayType():
            return ArrayType(_with_concrete_types(data_type.elementType))
        case NullType() | VariantType():
            return TEXT
    return data_type


def _flatten_records(
    records: DataFrame, service_object: ServiceObject, lineage_columns: Sequence[str]
) -> DataFrame:
    fields = (
        f"record.{field.path} AS {field.column}" for field in service_object.fields
    )
    object_records = records.filter(col("object_name") == service_object.name)
    return object_records.selectExpr(*lineage_columns, *fields, "times")


def _get_parsed_time(field: Field) -> Column:
    return col("times")[field.path]


def _repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition to use all cores.

    JSON compresses well, so a few input splits can require a lot of parsing.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() >= parallelism:
        return pages
    return pages.repartition(parallelism, "page_id")
