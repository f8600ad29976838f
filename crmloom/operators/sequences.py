"""Ordered per-key window operations for heavily skewed keys.

A window partitioned by key would sort a hot key in a single task. Instead, rows are
range-partitioned into *slices* of roughly equal size, using sampled boundaries, with one task per
slice. For the few keys that span a boundary, one summary row per slice carries over the state that
neighboring slices need. The rows themselves are shuffled once.

The boundaries are literals in the query plan, so a retried task slices its rows the same way. They
affect only how the work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from crmloom.functions.columns import nulls_last_key, coalesce_zero
from crmloom.operators.slices import compute_slice_boundaries, with_slice_id

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Deduplicated rows, ordered within each key. Create an instance with ``Sequences.of``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # The input rows with their slice id, before the shuffle and without any derived columns.
    source: DataFrame
    spans_a_cut: Column
    slice_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Deduplicate the rows and order them ascending, nulls last.

        ``order_by`` must uniquely identify each distinct row of a key. Eagerly counts and samples
        ``df``.
        """
        sort_key = nulls_last_key(*keys, *order_by)
        key_hash = xxhash64(lit(0), *keys)
        boundaries = compute_slice_boundaries(df, sort_key, key_hash)
        unique_boundaries = list(
            dict.fromkeys(boundary.place for boundary in boundaries)
        )
        if len(unique_boundaries) < len(boundaries):
            # Duplicates of one row would overflow a slice, so deduplicate before slicing.
            df = df.distinct()
        source_df = with_slice_id(df, _SLICE_COLUMN, sort_key, unique_boundaries)
        slice_count = len(unique_boundaries) + 1
        spans_boundary = key_hash.isin(
            list({boundary.key_hash for boundary in boundaries})
        )
        sliced_df = _deduplicate_by_slice(source_df, slice_count)
        return cls(sliced_df, keys, order_by, source_df, spans_boundary, slice_count)

    @property
    def rows(self) -> DataFrame:
        """The rows, with all columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_previous(self, output_col: str, *value_cols: str) -> "Sequences":
        """Add a struct of the previous row's ``value_cols``, or null for the first row of a key."""
        value = struct(*value_cols)

        def compute_carry(slices: GroupedData, window: WindowSpec) -> DataFrame:
            last_value = max_by(value, nulls_last_key(*self.order))
            return slices.agg(lag(last_value).over(window).alias("_carry"))

        df = _with_carry_over(
            self.sliced, self.source.filter(self.spans_a_cut), self.keys, compute_carry
        )
        previous = coalesce(lag(value).over(self._in_slice(self.keys)), "_carry")
        return replace(self, sliced=df.withColumn(output_col, previous).drop("_carry"))

    def with_latest(self, output_col: str, value: Column) -> "Sequences":
        """Forward-fill ``value``: add the key's last non-null value up to and including each row."""

        def compute_carry(slices: GroupedData, window: WindowSpec) -> DataFrame:
            last_value = max_by(
                value, when(value.isNotNull(), nulls_last_key(*self.order))
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return slices.agg(
                last(last_value, ignorenulls=True)
                .over(preceding_window)
                .alias("_carry")
            )

        df = _with_carry_over(
            self.sliced, self.source.filter(self.spans_a_cut), self.keys, compute_carry
        )
        latest = coalesce(
            last(value, ignorenulls=True).over(self._in_slice(self.keys)), "_carry"
        )
        return replace(self, sliced=df.withColumn(output_col, latest).drop("_carry"))

    def with_position(self, output_col: str, across_keys: bool = False) -> "Sequences":
        """Add a 1-based row number within each key, or a global one if ``across_keys`` is set."""

        def compute_carry(slices: GroupedData, window: WindowSpec) -> DataFrame:
            return slices.agg(_sum_preceding(count("*"), window).alias("_carry"))

        keys = [] if across_keys else self.keys
        needs_carry = lit(self.slice_count > 1) if across_keys else self.spans_a_cut
        spanning_df = _deduplicate_by_slice(
            self.source.filter(needs_carry), self.slice_count
        )
        df = _with_carry_over(self.sliced, spanning_df, keys, compute_carry)
        row_number = F.row_number().over(self._in_slice(keys)) + coalesce_zero("_carry")
        return replace(
            self, sliced=df.withColumn(output_col, row_number).drop("_carry")
        )

    def periods(self, state_cols: Sequence[str]) -> DataFrame:
        """Collapse consecutive rows with null-safe equal ``state_cols`` into validity periods.

        The first ``order`` column is the timestamp and must not be null. Returns the keys, a
        1-based ``period_no``, the state columns, ``valid_from``, ``valid_to`` (the next period's
        start, or null for the last period) and ``row_count``.
        """
        slice_periods_df = self._periods_within_slices(struct(*state_cols))
        df = _with_carry_over(
            slice_periods_df,
            slice_periods_df.filter(self.spans_a_cut),
            self.keys,
            self._join_periods,
        )
        is_continuation = (col("number") == 1) & col("continues").eqNullSafe(True)
        continued_row_count = when(isnull("valid_to"), col("ending.row_count"))
        return df.filter(~is_continuation).select(
            *self.keys,
            (col("number") + coalesce_zero("offset")).alias("period_no"),
            "state.*",
            "valid_from",
            coalesce("valid_to", "ending.valid_to").alias("valid_to"),
            (col("row_count") + coalesce_zero(continued_row_count)).alias("row_count"),
        )

    def _periods_within_slices(self, state: Column) -> DataFrame:
        window = self._in_slice(self.keys)
        time_col = self.order[0]
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining_rows = (
            count("*").over(unbounded_window) - F.row_number().over(window) + 1
        )
        remaining_at_next_start = lead("_rows_left", default=0).over(window)
        is_start = ~state.eqNullSafe(lag(state).over(window))
        return (
            self.sliced.withColumns(
                {"_rows_left": remaining_rows, "_is_start": is_start}
            )
            .filter("_is_start")
            .select(
                _SLICE_COLUMN,
                *self.keys,
                F.row_number().over(window).alias("number"),
                state.alias("state"),
                col(time_col).alias("valid_from"),
                lead(time_col).over(window).alias("valid_to"),
                (col("_rows_left") - remaining_at_next_start).alias("row_count"),
            )
        )

    def _join_periods(self, slices: GroupedData, window: WindowSpec) -> DataFrame:
        """Summarize each slice so that periods can be merged across slice boundaries.

        ``continues`` is whether its first period extends the previous slice's last period,
        ``offset`` shifts its period numbers, and ``ending`` holds the row count and end time that
        later slices contribute to its last period.
        """
        first_period = min_by(
            struct("state", "valid_from", "valid_to", "row_count"), "number"
        )
        continues = col("continues")
        prior_period_count = _sum_preceding(
            col("count") - continues.cast("int"), window
        )
        # Group the slices that start while the same period is still open.
        open_period_window = Window.partitionBy(*self.keys, "begun_before")
        end_time = when(continues, col("first.valid_to")).otherwise(
            col("first.valid_from")
        )
        continued_row_count = when(continues, col("first.row_count"))
        continuation = struct(
            F.sum(continued_row_count).over(open_period_window).alias("row_count"),
            F.min(end_time).over(open_period_window).alias("valid_to"),
        )
        previous_state = lag(max_by("state", "number")).over(window)
        return (
            slices.agg(
                count("*").alias("count"),
                first_period.alias("first"),
                first_period["state"].eqNullSafe(previous_state).alias("continues"),
            )
            .withColumn("begun_before", prior_period_count)
            .withColumn("rest", continuation)
            .select(
                _SLICE_COLUMN,
                *self.keys,
                continues,
                (col("begun_before") - continues.cast("int")).alias("offset"),
                lead("rest").over(window).alias("ending"),
            )
        )

    def _in_slice(self, keys: Sequence[str]) -> WindowSpec:
        order_cols = (name for name in (*self.keys, *self.order) if name not in keys)
        return Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(
            *map(asc_nulls_last, order_cols)
        )


def _deduplicate_by_slice(df: DataFrame, slice_count: int) -> DataFrame:
    """Repartition by slice and deduplicate. Duplicates share a slice, so one shuffle is enough."""
    return df.repartitionById(slice_count, _SLICE_COLUMN).distinct()


def _with_carry_over(
    df: DataFrame,
    spanning_df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[GroupedData, WindowSpec], DataFrame],
) -> DataFrame:
    """Left-join the per-slice output of ``summarize`` for keys that span a slice boundary."""
    window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    summaries_df = summarize(spanning_df.groupBy(_SLICE_COLUMN, *keys), window)
    join_key = struct(_SLICE_COLUMN, *keys)
    # Small enough to broadcast: each boundary produces at most two summary rows.
    carry_df = broadcast(
        summaries_df.withColumn("_piece", join_key).drop(_SLICE_COLUMN, *keys)
    )
    return df.join(carry_df, join_key == col("_piece"), "left").drop("_piece")


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
