"""Parsing and formatting of the query service's dates and timestamps.

All timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

# The service formats dates as yyyy-MM-dd, and timestamps as yyyy-MM-ddTHH:mm:ss plus this suffix.
_TIMESTAMP_SUFFIX = ".000+0000"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}" + re.escape(_TIMESTAMP_SUFFIX)
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Type text such as ``2024-03-01T10:00:00.000+0000``.

    Null and empty text give null. Any other misfit gives null too, or fails the query if
    ``strict``.
    """
    timestamp = substring_index(text, ".", 1).try_cast("timestamp_ntz")
    return _parse_if_matches(text, _TIMESTAMP_PATTERN, timestamp, strict)


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a date string such as ``2024-03-01``, handling bad input like ``parse_timestamp``."""
    return _parse_if_matches(text, _DATE_PATTERN, text.try_cast("date"), strict)


def format_timestamp(value: Column) -> Column:
    """Format a timestamp in the service's format, truncating fractional seconds.

    Avoids ``date_format``, which uses the session time zone and would shift times in DST gaps.
    """
    whole_seconds = substring_index(value.cast("string"), ".", 1)
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit(_TIMESTAMP_SUFFIX))


def format_date(value: Column) -> Column:
    """Format a date in the service's format."""
    return value.cast("string")


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a non-empty string failed to parse."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def parse_status(text: Column, parsed: Column) -> Column:
    """Return the parse status: ``ok``, ``malformed``, or ``missing`` for null and empty strings."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(is_malformed(text, parsed), "malformed")
        .otherwise("missing")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` columns.

    Avoids ``timestamp_diff``, which uses the session time zone and is incorrect in DST gaps.
    """
    return (end - start).cast("bigint")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(20, 6)") * 1_000_000).cast(
        "bigint"
    )


def from_microseconds(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` column."""
    return expr(_EPOCH) + microseconds * expr("INTERVAL 1 MICROSECOND")


def _parse_if_matches(
    text: Column, pattern: str, value: Column, strict: bool
) -> Column:
    # Casts reject invalid calendar dates but accept whitespace and missing zero padding.
    # The regex does the opposite, so both checks are needed.
    parsed = when(text.rlike(rf"\A{pattern}\z"), value)
    if not strict:
        return parsed
    parse_error = raise_error(format_string("Malformed time '%s'", text))
    return when(is_malformed(text, parsed), parse_error).otherwise(parsed)
