"""Forecast revenue aggregations. Amounts stay in their own currency and are never converted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from crmloom.functions.columns import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    sum_money,
    coalesce_zero,
)
from crmloom.functions.fiscal import fiscal_quarter_of, fiscal_year_of, month_index
from crmloom.operators.reshape import union_with_batch_name

AMOUNT_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_SKETCH_SIZE = 8_192
_SKETCH_SHARDS = 512


def aggregate_by_fiscal_quarter(forecasts: DataFrame, start_month: int) -> DataFrame:
    """Sum forecast revenue per fiscal year and quarter, by ``region``, product family and currency.

    ``prior_year_amount`` is the group's total for the previous fiscal year, or null if it had none.
    """
    group_cols = ["region", "product_family", "currency_iso_code"]
    quarter = fiscal_quarter_of("forecast_date", start_month)
    prior_year_window = (
        Window.partitionBy(*group_cols).orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return (
        forecasts.filter(col("forecast_date").isNotNull())
        .groupBy(
            fiscal_year_of("forecast_date", start_month).alias("fiscal_year"),
            *group_cols,
        )
        .agg(
            *(
                sum_money(when(quarter == number, col("amount"))).alias(
                    f"q{number}_amount"
                )
                for number in (1, 2, 3, 4)
            ),
            sum_money("amount").alias("year_amount"),
        )
        .withColumn("prior_year_amount", F.max("year_amount").over(prior_year_window))
    )


def compare_with_deals(deals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count and sum deals and forecasts side by side per account, business line and currency.

    The inputs are unioned and aggregated once, which matches null keys and avoids an outer join.
    The sum is null for an input with no rows in the group.
    """
    group_cols = ["account_id", "business_line", "currency_iso_code"]
    sources = {
        "deal": deals.select(*group_cols, "amount"),
        "forecast": forecasts.select(*group_cols, "amount"),
    }
    agg_exprs = []
    for source in sources:
        is_from_source = col("side") == source
        amount = F.sum(when(is_from_source, coalesce_zero("amount"))).cast(
            MONEY_TOTAL_TYPE
        )
        agg_exprs += [
            count_if(is_from_source).alias(f"{source}_count"),
            amount.alias(f"{source}_amount"),
        ]
    return union_with_batch_name(sources, "side").groupBy(*group_cols).agg(*agg_exprs)


def find_recurring_runs(forecasts: DataFrame, min_months: int) -> DataFrame:
    """Find runs of consecutive months with forecast revenue per account and product family.

    Forecasts are pre-aggregated, so the window processes only one row per month.
    """
    group_cols = ["account_id", "product_family"]
    monthly_counts = (
        forecasts.filter(col("forecast_date").isNotNull())
        .groupBy(*group_cols, trunc("forecast_date", "month").alias("month"))
        .count()
    )
    # Gaps and islands: month index minus row number is constant within a run.
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("month")
    )
    return (
        monthly_counts.withColumn("run", run_id)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("count").alias("forecast_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def find_duplicate_entries(forecasts: DataFrame) -> DataFrame:
    """Find forecasts that differ only by id, and the ``excess_amount`` they add to totals."""
    dedup_cols = [name for name in forecasts.columns if name != "forecast_id"]
    excess_amount = coalesce_zero("amount") * (col("copy_count") - 1)
    return (
        forecasts.groupBy(*dedup_cols)
        .agg(F.min("forecast_id").alias("forecast_id"), count("*").alias("copy_count"))
        .filter(col("copy_count") > 1)
        .select(
            *forecasts.columns,
            "copy_count",
            excess_amount.cast(MONEY_TOTAL_TYPE).alias("excess_amount"),
        )
    )


def find_amount_outliers(forecasts: DataFrame, factor: int) -> DataFrame:
    """Find likely typos: group maximums at least ``factor`` times the mean of the other amounts.

    Positive amounts are grouped by account, product family and currency. Groups with fewer than
    three are skipped.
    """
    group_cols = ["account_id", "product_family", "currency_iso_code"]
    others_count = col("others_count")
    others_amount = col("others_amount")
    return (
        forecasts.filter(col("amount") > 0)
        .groupBy(*group_cols)
        .agg(
            max_by("forecast_id", struct("amount", "forecast_id")).alias("forecast_id"),
            F.max("amount").alias("amount"),
            (count("*") - 1).alias("others_count"),
            (F.sum("amount") - F.max("amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("others_amount"),
        )
        .filter(
            (others_count >= 2)
            & (col("amount") * others_count >= others_amount * factor)
        )
    )


def estimate_amount_quantiles(forecasts: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles per currency and product family.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    ``percentile_approx`` would convert to floating point and lose precision on the largest amounts.
    """
    group_cols = ["currency_iso_code", "product_family"]
    cents = (col("amount") * 100).cast("bigint")
    merged_sketch = kll_merge_agg_bigint("sketch", _SKETCH_SIZE)

    def estimate_quantile(quantile: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint(merged_sketch, lit(quantile))
        return (quantile_cents.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)

    # Merge in two stages so that no single task receives every partial sketch of a hot key.
    shard = spark_partition_id() % _SKETCH_SHARDS
    return (
        forecasts.filter(col("amount").isNotNull())
        .select(*group_cols, "amount", shard.alias("shard"))
        .groupBy(*group_cols, "shard")
        .agg(
            count("*").alias("count"),
            F.min("amount").alias("min"),
            F.max("amount").alias("max"),
            kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("forecast_count"),
            F.min("min").alias("min_amount"),
            *(
                estimate_quantile(quantile).alias(name)
                for name, quantile in AMOUNT_QUANTILES.items()
            ),
            F.max("max").alias("max_amount"),
        )
    )


def compute_build_up(forecasts: DataFrame, max_months_ahead: int) -> DataFrame:
    """Compute how much of each month's total existed 0 to ``max_months_ahead`` months before it.

    Forecasts are pre-aggregated by lead time in months, so only the aggregated rows are exploded.
    """
    group_cols = ["due_month", "product_family", "currency_iso_code"]
    due_month_index = month_index("forecast_date")
    created_month_index = month_index("created_date")
    lead_time = least(
        greatest(due_month_index - created_month_index - 1, lit(-1)),
        lit(max_months_ahead),
    )
    is_known = col("notice") >= col("months_ahead")
    return (
        forecasts.dropna(subset=["account_id", "forecast_date"])
        .withColumns(
            {"due_month": trunc("forecast_date", "month"), "notice": lead_time}
        )
        .groupBy(*group_cols, "notice")
        .agg(count("*").alias("count"), F.sum("amount").alias("amount"))
        .withColumn("months_ahead", explode(sequence(lit(0), lit(max_months_ahead))))
        .groupBy(*group_cols, "months_ahead")
        .agg(
            F.sum(when(is_known, col("count")).otherwise(0)).alias("known_count"),
            sum_money(when(is_known, col("amount"))).alias("known_amount"),
            F.sum("count").alias("final_count"),
            sum_money("amount").alias("final_amount"),
        )
    )
