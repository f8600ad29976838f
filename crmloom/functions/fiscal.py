"""Fiscal calendar helpers. A fiscal year is named after the calendar year in which it starts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, quarter, to_date, year


@dataclass(frozen=True)
class FiscalYear:
    """The fiscal year that starts on the first day of ``start_month`` and contains ``as_of``.

    The as-of date is passed explicitly, not read from the system clock, so reports are reproducible.
    """

    as_of: date
    start_month: int = 1

    def __post_init__(self) -> None:
        _validate_start_month(self.start_month)

    @property
    def start(self) -> date:
        """The first day of the fiscal year."""
        started_previous_year = self.as_of.month < self.start_month
        return date(self.as_of.year - started_previous_year, self.start_month, 1)

    @property
    def end(self) -> date:
        """The exclusive end date, which is the first day of the next fiscal year."""
        return self.start.replace(year=self.start.year + 1)

    def period(self, months: int, offset: int = 0) -> tuple[date, date]:
        """Return the start and exclusive end of a fiscal period that is ``months`` months long,
        ``offset`` periods after the one containing the as-of date."""
        months_elapsed = (self.as_of.month - self.start_month) % months
        start_index = (
            self.as_of.year * 12
            + self.as_of.month
            - 1
            - months_elapsed
            + offset * months
        )
        return tuple(
            date(month // 12, month % 12 + 1, 1)
            for month in (start_index, start_index + months)
        )

    def contains(self, date_col: str) -> Column:
        """Check whether a date column falls in the year. Literal bounds allow predicate pushdown."""
        return (col(date_col) >= self.start) & (col(date_col) < self.end)


def fiscal_year_of(date_col: Column | str, start_month: int) -> Column:
    """Return the fiscal year of a date or ``timestamp_ntz`` column."""
    return year(_shift_by_fiscal_offset(date_col, start_month))


def fiscal_quarter_of(date_col: Column | str, start_month: int) -> Column:
    """Return the fiscal quarter, from 1 to 4."""
    return quarter(_shift_by_fiscal_offset(date_col, start_month))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, where consecutive calendar months differ by one."""
    return year(date_col) * 12 + F.month(date_col)


def _shift_by_fiscal_offset(date_col: Column | str, start_month: int) -> Column:
    _validate_start_month(start_month)
    return add_months(to_date(date_col), 1 - start_month)


def _validate_start_month(start_month: int) -> None:
    if not 1 <= start_month <= 12:
        raise ValueError(f"The fiscal start month must be 1 to 12, not {start_month}")
