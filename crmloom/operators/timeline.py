"""What happened before and after a date, without pairing every date with every event.

*Anchors* are rows with a key and a date, such as deals with their account and close. *Events* have
the same key and a time. An event is *later* if it falls on the anchor's day or after it, and
*earlier* otherwise; null keys, dates and times match nothing.

The cut is always a midnight, so both sides are first reduced to one row per key and day, inside
each task. A running aggregate along those days then answers for all anchors of a key at once.
However hot a key is, its window holds no more rows than the calendar has days. Events of keys
without an anchor are filtered out where they are read; for that the anchors are computed at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    desc,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.operators.joins import split_by_bloom_filter
from crmloom.operators.reshape import stack
from crmloom.sources.scratch import materialize


def aggregate_around_anchors(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    anchor_day: str,
    event_time: str,
    amount: str,
    split_by: str | None = None,
    within_days: int | None = None,
) -> DataFrame:
    """Count and sum the events on each side of every distinct key and ``anchor_day``.

    Gives ``later_count``, ``later_amount``, ``earlier_count`` and ``earlier_amount``, all 0 for an
    empty side. With ``split_by`` there is one row for each value, null included, that this column
    has in the key's events. ``within_days`` limits both sides to that many days.
    """
    split = [split_by] if split_by else []
    days = _aggregate_daily(
        _select_with_day(anchors, keys, anchor_day),
        _select_with_day(events, keys, event_time, *split, amount),
        [*keys, *split],
        count_if(~col("_is_anchor")).alias("count"),
        F.sum(amount).alias("amount"),
    )
    if split_by:
        days = _replicate_anchors_per_value(days, keys, split_by)

    by_day = Window.partitionBy(*keys, *split).orderBy("_day")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    def total(measure: str, first_day: int, last_day: int) -> Column:
        return coalesce_zero(
            F.sum(measure).over(by_day.rangeBetween(first_day, last_day))
        )

    def earlier(measure: str) -> Column:
        return total(measure, start if within_days is None else -within_days, -1)

    def later(measure: str) -> Column:
        if within_days is None:
            # A frame that is open at its far end would be summed afresh for every row.
            return total(measure, start, end) - earlier(measure)
        return total(measure, 0, within_days - 1)

    sides = [
        later("count").alias("later_count"),
        later("amount").alias("later_amount"),
        earlier("count").alias("earlier_count"),
        earlier("amount").alias("earlier_amount"),
    ]
    return _select_anchor_rows(days, [*keys, *split], anchor_day, sides)


def find_nearest_events(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    anchor_day: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """An as-of match both ways, for every distinct key and ``anchor_day``.

    ``next`` is the first later event and ``previous`` the last earlier one; ``latest`` is the last
    one up to the end of the anchor's day. Each is a struct of time and id, which is also their
    order.
    """
    event = when(~col("_is_anchor"), struct(event_time, event_id))
    days = _aggregate_daily(
        _select_with_day(anchors, keys, anchor_day),
        _select_with_day(events, keys, event_time, event_time, event_id),
        keys,
        F.min(event).alias("first"),
        F.max(event).alias("last"),
    )
    forwards = Window.partitionBy(*keys).orderBy("_day")
    backwards = Window.partitionBy(*keys).orderBy(desc("_day"))
    nearest = [
        F.min("first").over(backwards).alias("next"),
        F.max("last")
        .over(forwards.rangeBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        F.max("last").over(forwards).alias("latest"),
    ]
    return _select_anchor_rows(days, keys, anchor_day, nearest)


def _select_with_day(
    rows: DataFrame, keys: Sequence[str], time: str, *values: str
) -> DataFrame:
    for name in (*keys, time):
        rows = rows.filter(col(name).isNotNull())
    return rows.select(*keys, unix_date(to_date(time)).alias("_day"), *values)


def _aggregate_daily(
    anchors: DataFrame, events: DataFrame, groups: Sequence[str], *measures: Column
) -> DataFrame:
    anchors = materialize(anchors, "anchors")
    events, _ = split_by_bloom_filter(events, anchors, groups[0])
    both = stack(
        rows.withColumn("_is_anchor", lit(is_anchor))
        for rows, is_anchor in ((anchors, True), (events, False))
    )
    return both.groupBy(*groups, "_day", "_is_anchor").agg(*measures)


def _replicate_anchors_per_value(
    days: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    own = struct(col(column).alias("_value"))
    in_events = collect_set(when(~col("_is_anchor"), own)).over(
        Window.partitionBy(*keys)
    )
    return (
        days.withColumn(
            "_values", when(col("_is_anchor"), in_events).otherwise(array(own))
        )
        .select("*", inline("_values"))
        .withColumn(column, col("_value"))
    )


def _select_anchor_rows(
    days: DataFrame, groups: Sequence[str], anchor_day: str, results: Sequence[Column]
) -> DataFrame:
    day = date_from_unix_date("_day").alias(anchor_day)
    return (
        days.select(*groups, day, *results, "_is_anchor")
        .filter("_is_anchor")
        .drop("_is_anchor")
    )
