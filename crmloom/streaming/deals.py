"""Streaming jobs over forecasts and the deal feed.

Per-deal state lives in Spark's state store, where a micro-batch accesses only the buckets for its
own keys. None of these streams reads its own output table.
"""

from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    nvl,
    pmod,
    sequence,
    struct,
    to_date,
    to_json,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from crmloom.functions.columns import MONEY_TYPE, sum_money
from crmloom.functions.times import to_microseconds
from crmloom.operators.joins import with_group_totals
from crmloom.plans.attribution import forecast_type
from crmloom.plans.extracts import has_account, is_won
from crmloom.plans.feed import DELIVERY_ORDER
from crmloom.sources.schemas import TEXT, TIMESTAMP, make_struct
from crmloom.sources.tables import TableFolder
from crmloom.streaming.batches import BatchTable, start_changelog_stream
from crmloom.streaming.runner import start
from crmloom.streaming.skew import needs_salt
from crmloom.streaming.state import apply_with_state_by_key, preaggregate_by_key

DEAL_LABELS = "Live Deal Labels"
FOLLOWED_DEALS = "Followed Deals"
SHARDED_ACCOUNTS = "Sharded Accounts"
STAGE_TOTALS = "Stage Totals"
WIN_FOLLOWUPS = "Win Followups"
# Approximate number of deals per state key when an account's deals are sharded.
DEALS_PER_SHARD = 1_000

_LABEL_ROWS = BatchTable(DEAL_LABELS, ["opportunity_id"])
BATCH_TABLES = (_LABEL_ROWS,)

_STAGE_GROUP = ["stage_name", "currency_iso_code"]
_STAGE_SHARE = make_struct(stage_name=TEXT, currency_iso_code=TEXT, amount=MONEY_TYPE)
_BEFORE_ALL_TIMES = -(1 << 63)
_DAYS_PER_SPAN = 30
_FOLLOWUP = make_struct(
    delivery_id=LongType(),
    forecast_id=TEXT,
    opportunity_id=TEXT,
    account_id=TEXT,
    modified_at=TIMESTAMP,
    created_date=TIMESTAMP,
    amount=MONEY_TYPE,
    currency_iso_code=TEXT,
)


def keep_deal_labels(
    won: DataFrame, forecasts: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain each won deal's forecast counts and label in ``Live Deal Labels``.

    The set of deals is fixed on the first run and loaded into state by the first micro-batch. Each
    incoming forecast is routed to all shards of its account. Read the result with ``deal_labels``.
    """
    if not output.table(SHARDED_ACCOUNTS).exists():
        _write_sharded_deals(won, output)
    deals_table = output.table(FOLLOWED_DEALS)
    deals_df = output.spark.readStream.schema(deals_table.read().schema).parquet(
        deals_table.path
    )
    entries_df = forecasts.dropna(subset=["account_id", "created_date"]).select(
        "account_id",
        unix_date(to_date("created_date")).alias("day"),
        expr("1L AS entries"),
    )
    daily_df = (
        preaggregate_by_key(entries_df, ["account_id", "day"], {"entries": "sum"})
        .join(output.read(SHARDED_ACCOUNTS), "account_id", "left")
        .fillna({"shard": 0})
    )
    counts_df = apply_with_state_by_key(
        deals_df.drop("shards")
        .unionByName(daily_df, allowMissingColumns=True)
        .fillna({"entries": 0}),
        ["account_id", "shard"],
        _update_forecast_counts,
        _aggregate_daily_forecasts,
        "opportunity_id string, later_count long, earlier_count long",
    )
    labels_df = counts_df.drop("account_id", "shard").withColumn(
        "forecast_type", forecast_type()
    )
    return start_changelog_stream(labels_df, "append", output, DEAL_LABELS, every)


def deal_labels(output: TableFolder) -> DataFrame:
    """Return each won deal's current counts and label, as written by ``keep_deal_labels``."""
    return _LABEL_ROWS.current_rows(output)


def keep_stage_totals(
    feed: DataFrame, output: TableFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and amount of non-deleted deals per stage and currency in ``Stage Totals``.

    A deal's state is its latest delivery, so a newer delivery can retract the deal from its previous
    stage and an older one is ignored. The table is small and is overwritten after each micro-batch.
    """
    contribution = to_json(struct(*_STAGE_SHARE.names))
    versions = feed.dropna(subset="opportunity_id").select(
        "opportunity_id",
        nvl(to_microseconds(col("modified_at")), lit(_BEFORE_ALL_TIMES)).alias(
            "modified_at"
        ),
        "delivery_id",
        when(col("is_deleted"), "").otherwise(contribution).alias("share"),
    )
    aggregations = dict.fromkeys([*DELIVERY_ORDER, "share"], "last")
    deltas_df = apply_with_state_by_key(
        preaggregate_by_key(versions, ["opportunity_id"], aggregations, DELIVERY_ORDER),
        ["opportunity_id"],
        _update_deal_state,
        lambda deliveries: [max(deliveries)],
        "share string, sign int",
    )
    totals_df = (
        deltas_df.select(inline(array(from_json("share", _STAGE_SHARE))), "sign")
        .groupBy(*_STAGE_GROUP)
        .agg(
            F.sum("sign").alias("deal_count"),
            sum_money(col("amount") * col("sign")).alias("total_amount"),
        )
    )

    def write_batch(rows: DataFrame, _: int) -> None:
        output.table(STAGE_TOTALS).replace(rows.filter(col("deal_count") > 0))

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, output, STAGE_TOTALS, every)


def start_win_followups_stream(
    feed: DataFrame,
    forecasts: DataFrame,
    output: TableFolder,
    days: int = 30,
    every: str | None = None,
    num_salts: int = 32,
) -> StreamingQuery:
    """Join each reported win to the forecasts created on its account within ``days`` after it.

    Either side may arrive first. The join key is the account, a time bucket and a salt: each
    forecast hashes to one of ``num_salts`` values, and each win is replicated to all of them. This
    spreads even a single account's forecasts for one day across that many tasks. ``num_salts`` must
    not change when the stream is resumed. For time buckets up to the latest one in the initial
    forecast backlog, only hot accounts are salted. Spark's file sink appends each pair exactly
    once; read the result with ``win_followups``.
    """
    created_date = col("created_date")
    bucketed_df = forecasts.withColumn("span", _time_bucket(created_date))
    is_salted = needs_salt(bucketed_df, "account_id", "span", output, WIN_FOLLOWUPS)
    salt_count = when(is_salted, num_salts).otherwise(1)
    window_end = col("modified_at") + make_dt_interval(lit(days))
    is_not_deleted = ~col("is_deleted").eqNullSafe(True)
    is_win_event = is_won() & is_not_deleted & col("opportunity_id").isNotNull()
    wins_df = (
        feed.filter(is_win_event & has_account())
        .select("delivery_id", "opportunity_id", "account_id", "modified_at")
        .dropDuplicates(["delivery_id"])
        .withColumn(
            "span",
            explode(
                sequence(_time_bucket(col("modified_at")), _time_bucket(window_end))
            ),
        )
        .withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    )
    salted_df = bucketed_df.withColumn("salt", pmod(F.hash("forecast_id"), salt_count))
    followups_df = (
        wins_df.join(salted_df, ["account_id", "span", "salt"])
        .filter((created_date >= col("modified_at")) & (created_date < window_end))
        .select(*_FOLLOWUP.names)
    )
    writer = followups_df.writeStream.format("parquet").option(
        "path", _get_followups_path(output)
    )
    return start(writer, output, WIN_FOLLOWUPS, every)


def win_followups(output: TableFolder) -> DataFrame:
    """Return the win-forecast pairs written by ``start_win_followups_stream``."""
    return output.spark.read.schema(_FOLLOWUP).parquet(_get_followups_path(output))


def _get_followups_path(output: TableFolder) -> str:
    return f"{output.location}/{WIN_FOLLOWUPS}"


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(to_date(timestamp)) / _DAYS_PER_SPAN)


def _write_sharded_deals(won: DataFrame, output: TableFolder) -> None:
    """Write the deals with their assigned shard, and a shard lookup for multi-shard accounts."""
    deals_df = won.select(
        when(isnotnull("close_date"), col("account_id")).alias("account_id"),
        "opportunity_id",
        nvl(unix_date("close_date"), lit(0)).alias("day"),
    )
    aggregations = {"shards": ceil(count("*") / DEALS_PER_SHARD)}
    sharded_df = with_group_totals(
        deals_df, ["account_id"], aggregations, ["opportunity_id"]
    )
    shard = pmod(xxhash64("opportunity_id"), col("shards"))
    output.write({FOLLOWED_DEALS: sharded_df.withColumn("shard", shard)})
    multi_shard_df = (
        output.read(FOLLOWED_DEALS).filter("shards > 1").select("account_id", "shard")
    )
    output.write({SHARDED_ACCOUNTS: multi_shard_df.distinct()})


def _update_forecast_counts(
    state: tuple | None, rows: list[tuple]
) -> tuple[tuple | None, list[tuple]]:
    """Update each deal's counts from deal rows (ID, close day) and forecast rows (day, count)."""
    deals = list(state[0]) if state else []
    daily_counts = Counter()
    for deal_id, day, forecast_count in rows:
        if forecast_count:
            daily_counts[day] += forecast_count
        else:
            deals.append((deal_id, day, 0, 0))
    days = sorted(daily_counts)
    prefix_sums = [0, *accumulate(map(daily_counts.get, days))]
    updated_deals = []
    for deal_id, close_day, later, earlier in deals:
        new_earlier = prefix_sums[bisect_left(days, close_day)]
        updated_deals.append(
            (
                deal_id,
                close_day,
                later + prefix_sums[-1] - new_earlier,
                earlier + new_earlier,
            )
        )
    results = [
        (deal_id, later, earlier) for deal_id, _, later, earlier in updated_deals
    ]
    return (updated_deals,) if updated_deals else None, results


def _aggregate_daily_forecasts(rows: list[tuple]) -> list[tuple]:
    """Aggregate forecast rows to one row per day, passing deal rows through unchanged."""
    deals, daily_counts = [], Counter()
    for deal_id, day, forecast_count in rows:
        if forecast_count:
            daily_counts[day] += forecast_count
        else:
            deals.append((deal_id, day, 0))
    return deals + [
        (None, day, forecast_count) for day, forecast_count in daily_counts.items()
    ]


def _update_deal_state(
    state: tuple | None, versions: list[tuple]
) -> tuple[tuple | None, list[tuple]]:
    """Retract a deal's old contribution and emit its new one. Deleted deals contribute nothing."""
    latest = max(versions)
    if state is not None and latest <= state:
        return None, []
    deltas = [(state and state[-1], -1), (latest[-1], 1)]
    return latest, [
        (contribution, sign) for contribution, sign in deltas if contribution
    ]
