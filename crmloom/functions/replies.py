"""Parsing of JSON responses from the query service.

Spark's JSON parsers stop after the first value and ignore trailing content. To accept only complete
bodies, each body is parsed as the first element of an array whose second element is an end marker.
A truncated body never reaches the marker, and trailing text either invalidates the array or adds
elements to it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

OK = "ok"
NO_RECORDS = "no_records"
BAD_JSON = "bad_json"

_END_MARKER = "crmloom_end_of_body"
_CORRUPT_RECORD_COLUMN = "unfit_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_response(body: Column, record_type: DataType) -> Column:
    """Parse a body for ``extract_response_fields``, ignoring record fields not in ``record_type``."""
    response_schema = (
        StructType()
        .add("totalSize", VariantType())
        .add("done", VariantType())
        .add("nextRecordsUrl", VariantType())
        .add("records", ArrayType(record_type))
        .add(_END_MARKER, "boolean")
    )
    return from_json(
        concat(lit('{"values":'), _append_end_marker(body), lit("}")),
        StructType()
        .add("values", ArrayType(response_schema))
        .add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )


def response_status(body: Column, parsed: Column) -> Column:
    """Return ``OK`` for a complete object with a records array, else ``NO_RECORDS`` or ``BAD_JSON``.

    Only the few bodies that do not match the schema are parsed again, to distinguish malformed JSON
    from a type mismatch. A mismatched value is read as null and does not invalidate the page.
    """
    values = parsed["values"]
    matches_schema = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (array_size(values) == 2)
        & get(values, 1)[_END_MARKER]
    )
    records_status = when(get(values, 0)["records"].isNotNull(), OK).otherwise(
        NO_RECORDS
    )
    body_to_reparse = when(matches_schema, None).otherwise(body)
    return when(
        matches_schema | _is_complete_json(body_to_reparse), records_status
    ).otherwise(BAD_JSON)


def extract_response_fields(parsed: Column) -> dict[str, Column]:
    """Extract a valid response's records and pagination fields. Type mismatches become null."""
    response = get(parsed["values"], 0)
    cursor = _cast_if_json_type(response["nextRecordsUrl"], "STRING", "string")
    return {
        "total_size": _cast_if_json_type(
            response["totalSize"], "BIGINT|DECIMAL|DOUBLE", "bigint"
        ),
        "done": _cast_if_json_type(response["done"], "BOOLEAN", "boolean"),
        "next_page": substring_index(cursor, "/", -1),
        "record_count": array_size(response["records"]),
        "records": response["records"],
    }


def _append_end_marker(body: Column) -> Column:
    return concat(lit("["), body, lit(f',{{"{_END_MARKER}":true}}]'))


def _is_complete_json(body: Column) -> Column:
    values = try_parse_json(_append_end_marker(body))
    has_end_marker = try_variant_get(values, f"$[1].{_END_MARKER}", "boolean")
    return has_end_marker & try_variant_get(values, "$[2]", "variant").isNull()


def _cast_if_json_type(value: Column, type_pattern: str, target_type: str) -> Column:
    return when(
        schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(target_type),
    )
