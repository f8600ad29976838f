"""Monthly bridge report that reconciles open deals at the start and end of each month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from crmloom.functions.columns import sum_money
from crmloom.functions.fiscal import month_index
from crmloom.operators.latest import get_latest_per_key
from crmloom.operators.reshape import stack
from crmloom.plans.extracts import LOST_STAGE, WON_STAGE
from crmloom.plans.feed import DELIVERY_ORDER
from crmloom.sources.stored import Crm
from crmloom.sources.tables import TableFolder

BRIDGE_TABLE = "Open Deal Bridge"
BRIDGE_DEALS_TABLE = "Open Deal Bridge Deals"
_BRIDGE_KEY = ["month_start", "movement", "currency_iso_code"]
_STATE_COLUMNS = ["stage_name", "amount", "currency_iso_code"]


def write_open_deal_bridge(
    crm: Crm, output: TableFolder, first_month: date, last_month: date
) -> None:
    """Replace ``Open Deal Bridge``, and the table of the deals behind each of its rows.

    Any day stands for its month. Per currency, each month's closing totals open the next.
    """
    if first_month.replace(day=1) > last_month:
        raise ValueError(f"The first month, {first_month:%Y-%m}, lies after the last")
    monthly_states = _build_monthly_states(
        crm["opportunity"], crm["opportunity_feed"], first_month, last_month
    )
    output.write({BRIDGE_DEALS_TABLE: _unpivot_open_states(monthly_states)})
    agg_exprs = []
    for side in ("opening", "closing"):
        is_side = col("side") == side
        agg_exprs.append(count_if(is_side).alias(f"{side}_count"))
        agg_exprs.append(
            sum_money(when(is_side, col("amount"))).alias(f"{side}_amount")
        )
    output.write(
        {
            BRIDGE_TABLE: output.read(BRIDGE_DEALS_TABLE)
            .groupBy(*_BRIDGE_KEY)
            .agg(*agg_exprs)
        }
    )


def _build_monthly_states(
    deals: DataFrame, feed: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each deal's ``opening`` and ``closing`` state for every month since it first appeared.

    A state is null if the deal did not exist at that point. Deals are first deduplicated to their
    latest version per month, so window partitions do not grow with the size of the feed.
    """
    start_date = lit(first_month.replace(day=1))
    num_months = month_index(lit(last_month)) - month_index(start_date) + 1
    month_offset = greatest(
        month_index("modified_at") - month_index(start_date), lit(-1)
    )
    valid_changes = feed.dropna(subset=["opportunity_id", "modified_at"])
    versions = stack(
        [
            deals.select("opportunity_id", *_STATE_COLUMNS),
            valid_changes.select(
                "opportunity_id", *_STATE_COLUMNS, *DELIVERY_ORDER, "is_deleted"
            ),
        ]
    ).withColumn("month", month_offset)
    latest_per_month = get_latest_per_key(
        versions.filter(month_offset < num_months),
        ["opportunity_id", "month"],
        DELIVERY_ORDER,
    )

    deal_window = Window.partitionBy("opportunity_id").orderBy("month")
    state = when(~col("is_deleted").eqNullSafe(True), struct(*_STATE_COLUMNS))
    valid_to_month = coalesce(lead("month").over(deal_window), num_months) - 1
    opening_state = when(col("age") == 0, col("before")).otherwise(state)
    return (
        latest_per_month.withColumns(
            {"before": lag(state).over(deal_window), "until": valid_to_month}
        )
        .select("*", posexplode(sequence("month", "until")).alias("age", "shown"))
        .filter(col("shown") >= 0)
        .select(
            "opportunity_id",
            add_months(start_date, "shown").alias("month_start"),
            opening_state.alias("opening"),
            state.alias("closing"),
        )
    )


def _unpivot_open_states(states: DataFrame) -> DataFrame:
    """Unpivot to one row per deal, month and ``side`` (opening or closing) where the deal is open."""

    def is_open(side: str) -> Column:
        return col(side).isNotNull() & ~col(side)["stage_name"].isin(
            WON_STAGE, LOST_STAGE
        ).eqNullSafe(True)

    movement = (
        when(is_open("opening") & is_open("closing"), "carried")
        .when(is_open("closing"), "added")
        .when(col("closing").isNull(), "deleted")
        .when(col("closing.stage_name") == WON_STAGE, "won")
        .otherwise("lost")
    )
    side_states = (
        when(is_open(side), col(side).withField("side", lit(side)))
        for side in ("opening", "closing")
    )
    open_states = inline(array_compact(array(*side_states)))
    return states.select(
        "month_start", movement.alias("movement"), "opportunity_id", open_states
    )
