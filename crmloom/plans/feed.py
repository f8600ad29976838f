"""Process the deal change feed: full-row versions that may be late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    isnotnull,
    lit,
)

from crmloom.functions.fiscal import fiscal_year_of
from crmloom.functions.times import parse_date, parse_status, parse_timestamp
from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.reshape import stack
from crmloom.operators.sequences import Sequences
from crmloom.sources.schemas import SCHEMAS

STORED_DEAL_COLUMNS = SCHEMAS["opportunity"].names
# Sort order that determines a deal's latest delivery. Null timestamps sort first (oldest).
DELIVERY_ORDER = ["modified_at", "delivery_id"]


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return each deal's latest delivery: typed columns, ``DELIVERY_ORDER`` and ``is_deleted``."""
    versions = _get_valid_deliveries(feed).select(
        *STORED_DEAL_COLUMNS, *DELIVERY_ORDER, "is_deleted"
    )
    return _parse_date_columns(
        get_latest_per_key(versions, ["opportunity_id"], DELIVERY_ORDER)
    )


def get_deliveries_without_id(feed: DataFrame) -> DataFrame:
    """Return the distinct raw deliveries with a null ``opportunity_id``."""
    return feed.filter(col("opportunity_id").isNull()).distinct()


def build_stage_periods(feed: DataFrame) -> DataFrame:
    """Build the validity periods of each deal's stage and deletion status."""
    state_cols = ["stage_name", "is_deleted"]
    periods = _build_deal_sequences(_get_valid_deliveries(feed), *state_cols).periods(
        state_cols
    )
    return periods.withColumnRenamed("row_count", "version_count")


def count_stage_transitions(feed: DataFrame) -> DataFrame:
    """Count transitions and distinct deals per pair of stages, ignoring deleted versions."""
    from_stage = col("previous.stage_name")
    to_stage = col("stage_name")
    return (
        _build_deal_sequences(
            _get_valid_deliveries(feed).filter("NOT is_deleted"), "stage_name"
        )
        .with_previous("previous", "stage_name")
        .rows.filter(col("previous").isNotNull() & ~from_stage.eqNullSafe(to_stage))
        .groupBy(from_stage.alias("from_stage"), to_stage.alias("to_stage"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("opportunity_id").alias("deal_count"),
        )
    )


def detect_field_changes(
    deals: DataFrame, feed: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per delivery and tracked field that differs from the deal's previous version.

    Values are cast to strings. The stored deal is the first version, followed by deliveries with a
    null timestamp and then the rest.
    """
    versions = stack(
        [
            deals.withColumn("is_deleted", lit(False)),
            _parse_date_columns(_get_valid_deliveries(feed)),
        ]
    )
    sort_group = isnotnull("delivery_id").cast("int") + isnotnull("modified_at").cast(
        "int"
    )
    string_values = array(*(col(field).cast("string") for field in fields))
    versions = versions.select(
        "opportunity_id",
        sort_group.alias("era"),
        *DELIVERY_ORDER,
        string_values.alias("new")
    )
    sequences = Sequences.of(versions, ["opportunity_id"], ["era", *DELIVERY_ORDER])
    value_pairs = inline(arrays_zip(lit(list(fields)), "previous.new", "new"))
    return (
        sequences.with_previous("previous", "new")
        .rows.filter(col("previous").isNotNull())
        .select("*", value_pairs.alias("field_name", "old_value", "new_value"))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "delivery_id",
            "field_name",
            "opportunity_id",
            "modified_at",
            "old_value",
            "new_value",
        )
    )


def find_close_date_changes(
    deals: DataFrame, feed: DataFrame, start_month: int
) -> DataFrame:
    """Find stored deals whose close date changed in the feed, and by how many days and fiscal years."""
    latest_versions = get_latest_deliveries(feed).filter("NOT is_deleted")
    old_date = col("old_close_date")
    new_date = col("new_close_date")
    year_diff = fiscal_year_of(new_date, start_month) - fiscal_year_of(
        old_date, start_month
    )
    return (
        deals.selectExpr("opportunity_id", "close_date AS old_close_date")
        .join(
            latest_versions.selectExpr(
                "opportunity_id", "close_date AS new_close_date", "stage_name"
            ),
            "opportunity_id",
        )
        .filter(old_date != new_date)
        .withColumns(
            {
                "days_moved": datediff(new_date, old_date),
                "fiscal_years_moved": year_diff,
            }
        )
    )


def parse_delivery_dates(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the created and close dates, flagging each as ``ok``, ``missing`` or ``malformed``."""
    raw_created = col("created_date")
    raw_close = col("close_date")
    created_at = parse_timestamp(raw_created, strict)
    close_day = parse_date(raw_close, strict)
    return (
        feed.select("delivery_id", raw_created, raw_close)
        .distinct()
        .select(
            "delivery_id",
            created_at.alias("created_at"),
            parse_status(raw_created, created_at).alias("created_status"),
            close_day.alias("close_day"),
            parse_status(raw_close, close_day).alias("close_status"),
        )
    )


def _get_valid_deliveries(feed: DataFrame) -> DataFrame:
    return feed.filter(col("opportunity_id").isNotNull()).fillna({"is_deleted": False})


def _parse_date_columns(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumns(
        {
            "created_date": parse_timestamp(col("created_date")),
            "close_date": parse_date(col("close_date")),
        }
    )


def _build_deal_sequences(deliveries: DataFrame, *value_cols: str) -> Sequences:
    timestamped_deliveries = deliveries.filter(col("modified_at").isNotNull())
    versions = timestamped_deliveries.select(
        "opportunity_id", *DELIVERY_ORDER, *value_cols
    )
    return Sequences.of(versions, ["opportunity_id"], DELIVERY_ORDER)
