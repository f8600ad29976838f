"""A skew-aware join on a key and a date range, for when the individual matching rows are needed.

Spark partitions a join by input size, which is a poor predictor of output size, so hot keys are
split here on both sides. Each month in which a key has many events is bucketed into several
*cells*, and a range is replicated only to the cells of the months it overlaps. A key with many
ranges has them hashed into *shards*, and its events are replicated to each shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    to_date,
    trunc,
    when,
    xxhash64,
)

from crmloom.operators.joins import (
    salted_join,
    split_by_bloom_filter,
    get_shuffle_partition_count,
    aggregate_with_salts,
)
from crmloom.sources.scratch import materialize

ROWS_PER_BUCKET = 256


def range_join(
    ranges: DataFrame,
    events: DataFrame,
    key: str,
    *,
    event_time: str,
    from_day: str | None = None,
    before_day: str | None = None,
    rows_per_piece: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Inner-join each range to its key's events in ``[from_day, before_day)``.

    The bounds are date columns of ``ranges``; omit one for an open-ended range. Nulls never match.
    """

    def overlaps(first_day: Column, last_day: Column) -> Column:
        meets_lower_bound = last_day >= col(from_day) if from_day else lit(True)
        meets_upper_bound = first_day < col(before_day) if before_day else lit(True)
        return meets_lower_bound & meets_upper_bound

    day = to_date(event_time)
    month = col("_month")
    ranges = materialize(ranges.filter(isnotnull(key)), "ranges")
    candidate_events, _ = split_by_bloom_filter(
        events.filter(isnotnull(event_time)), ranges, key
    )
    candidate_events = candidate_events.withColumn("_month", trunc(day, "month"))
    shard_counts = _compute_bucket_counts(
        ranges, [key], rows_per_piece, "_shards"
    ).filter("_shards > 1")
    # The lookup tables hold only groups that need splitting, so they are small and usually broadcast.
    split_months = (
        _compute_bucket_counts(
            candidate_events, [key, "_month"], rows_per_piece, "_cells"
        )
        .join(shard_counts.select(key, "_shards"), key, "left")
        .fillna({"_shards": 1})
        .filter("_cells > 1 OR _shards > 1")
    )
    split_months = materialize(split_months, "range-join")

    event_bucket = when(col("_cells") > 1, _assign_bucket(events, "_cells"))
    bucketed_events = (
        salted_join(
            candidate_events,
            split_months,
            [key, "_month"],
            candidate_events.columns,
            "left",
        )
        .fillna({"_shards": 1})
        .withColumn("_shard", _explode_buckets("_shards"))
        .select(*events.columns, _cell(month, event_bucket).alias("_cell"), "_shard")
    )
    sharded_ranges = (
        salted_join(ranges, shard_counts, [key], ranges.columns, "left")
        .fillna({"_shards": 1})
        .select(*ranges.columns, _assign_bucket(ranges, "_shards").alias("_shard"))
    )
    hot_months = split_months.filter("_cells > 1").withColumn(
        "_shard", _explode_buckets("_shards")
    )
    hot_month_ranges = (
        sharded_ranges.join(hot_months, [key, "_shard"])
        .filter(overlaps(month, F.last_day(month)))
        .withColumn("_piece", _explode_buckets("_cells"))
        .select(*sharded_ranges.columns, _cell(month, col("_piece")).alias("_cell"))
    )
    bucketed_ranges = sharded_ranges.withColumn("_cell", lit("")).unionByName(
        hot_month_ranges
    )

    # An explicit partition count stops adaptive query execution from coalescing the buckets again.
    num_partitions = get_shuffle_partition_count(events)
    join_keys = [key, "_cell", "_shard"]
    joined_df = bucketed_events.repartition(num_partitions, *join_keys).join(
        bucketed_ranges.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.filter(overlaps(day, day)).drop("_cell", "_shard")


def _compute_bucket_counts(
    df: DataFrame, group_cols: list[str], rows_per_piece: int, output_col: str
) -> DataFrame:
    """Compute the number of buckets each group needs."""
    aggregations = {output_col: ceil(count("*") / rows_per_piece)}
    return aggregate_with_salts(df, group_cols, aggregations, df.columns)


def _assign_bucket(df: DataFrame, count_col: str) -> Column:
    return pmod(xxhash64(*df.columns), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _cell(month: Column, bucket: Column) -> Column:
    """Build a cell id. All unsplit months of a key share the empty string as their id."""
    return when(bucket.isNotNull(), concat_ws("/", month, bucket)).otherwise("")
