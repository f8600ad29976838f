"""Translate the query service's date literals, periods and functions to Spark SQL.

Periods are relative to a given as-of date, never the system clock, so results are reproducible.
"""

import re
from datetime import date, timedelta

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans.query_names import QueryError

# The service's date literals are unquoted.
UNQUOTED_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")

_PERIOD_OFFSETS = {"LAST": -1, "THIS": 0, "NEXT": 1}
_MONTHS_PER_UNIT = {
    "MONTH": 1,
    "QUARTER": 3,
    "YEAR": 12,
    "FISCAL_QUARTER": 3,
    "FISCAL_YEAR": 12,
}
# Day-based periods: the offsets of the first and last day from the as-of date.
_DAY_OFFSET_RANGES = {
    "YESTERDAY": (-1, -1),
    "TODAY": (0, 0),
    "TOMORROW": (1, 1),
    "LAST_90_DAYS": (-90, 0),
    "NEXT_90_DAYS": (1, 90),
}
PERIODS = {
    *_DAY_OFFSET_RANGES,
    *(
        f"{prefix}_{unit}"
        for prefix in _PERIOD_OFFSETS
        for unit in ("WEEK", *_MONTHS_PER_UNIT)
    ),
}

# The service's date and time functions, mapped to their Spark equivalents.
_CALENDAR_PARTS = {
    "CALENDAR_YEAR": "year",
    "CALENDAR_QUARTER": "quarter",
    "CALENDAR_MONTH": "month",
    "DAY_IN_YEAR": "dayofyear",
    "DAY_IN_MONTH": "dayofmonth",
    "DAY_IN_WEEK": "dayofweek",
    "DAY_ONLY": "date",
    "HOUR_IN_DAY": "hour",
}
_FISCAL_PARTS = {
    "FISCAL_YEAR": "year",
    "FISCAL_QUARTER": "quarter",
    "FISCAL_MONTH": "month",
}


def get_period_bounds(period: str, year: FiscalYear | None) -> tuple[date, date]:
    """Return the inclusive start and end dates of one of the ``PERIODS``. Weeks start on Monday."""
    as_of = _require_fiscal_year(year, period).as_of
    if period in _DAY_OFFSET_RANGES:
        start, end = _DAY_OFFSET_RANGES[period]
        return as_of + timedelta(start), as_of + timedelta(end)
    prefix, unit = period.split("_", 1)
    if unit == "WEEK":
        week_start = as_of + timedelta(7 * _PERIOD_OFFSETS[prefix] - as_of.weekday())
        return week_start, week_start + timedelta(6)
    calendar = year if unit.startswith("FISCAL") else FiscalYear(as_of)
    start, end_exclusive = calendar.period(
        _MONTHS_PER_UNIT[unit], _PERIOD_OFFSETS[prefix]
    )
    return start, end_exclusive - timedelta(1)


def translate_function_call(
    function_name: str, year: FiscalYear | None
) -> tuple[str, str] | None:
    """Return the SQL prefix and suffix for a service function's argument; ``None`` for other functions.

    A fiscal year is named after the calendar year in which it starts.
    """
    if function_name == "COUNT_DISTINCT":
        return "count(DISTINCT", ")"
    if function_name in _CALENDAR_PARTS:
        return f"{_CALENDAR_PARTS[function_name]}(", ")"
    if function_name in _FISCAL_PARTS:
        month_offset = 1 - _require_fiscal_year(year, function_name).start_month
        return (
            f"{_FISCAL_PARTS[function_name]}(add_months(date(",
            f"), {month_offset}))",
        )
    return None


def _require_fiscal_year(year: FiscalYear | None, term: str) -> FiscalYear:
    if year is None:
        raise QueryError(f"{term} needs an as-of date")
    return year
