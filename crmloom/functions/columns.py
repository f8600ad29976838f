"""Column helpers shared across the library."""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(38, 2)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append ``_2``, ``_3`` and so on to duplicate names, compared case-insensitively."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names[unique_name.casefold()] = unique_name
    return list(used_names.values())


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal. Nulls are ignored, and an all-null group sums to 0."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that orders by the named columns ascending, with nulls last."""
    key_fields = []
    for position, name in enumerate(names):
        key_fields.append(isnull(name).alias(f"missing_{position}"))
        key_fields.append(col(name).alias(f"value_{position}"))
    return struct(*key_fields)
