"""Arbitrary per-key state in Spark's state store, for logic that aggregations cannot express."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType

from crmloom.workers import ship_library

# Changing this breaks existing checkpoints, as it determines which bucket holds a key's state.
STATE_BUCKETS = 4_096
ROWS_AT_ONCE = 100_000
_BUCKET = "_bucket"

# Maps a key's (state or None, new rows) to (new state or None if unchanged, output rows).
StateUpdateFn = Callable[
    [tuple | None, list[tuple]], tuple[tuple | None, Sequence[tuple]]
]
# Combines a subset of a key's new rows into fewer rows with the same effect on the state update.
CombineFn = Callable[[list[tuple]], list[tuple]]
_PandasBatches = Iterator[pd.DataFrame]


def preaggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate a stream to one row per key and Arrow batch to reduce shuffle for hot keys.

    ``totals`` maps each column to an Arrow aggregate. ``order`` determines which value is ``last``.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            ordered = (
                batch.sort_by([(name, "ascending") for name in order])
                if order
                else batch
            )
            aggregated = ordered.group_by(keys, use_threads=False).aggregate(
                list(totals.items())
            )
            yield from aggregated.rename_columns([*keys, *totals]).to_batches()

    projected_df = df.select(*keys, *totals)
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())


def apply_with_state_by_key(
    df: DataFrame,
    keys: Sequence[str],
    step: StateUpdateFn,
    shorten: CombineFn,
    result_schema: str,
) -> DataFrame:
    """Apply ``step`` to each key in a micro-batch and emit its output rows prefixed with ``keys``.

    ``step`` receives the values of all non-key columns; integer values must not be null. State is
    serialized as JSON, so nested tuples are deserialized as lists.

    Spark's per-group overhead for calling Python far exceeds the cost of ``step``, so keys are
    hashed into buckets, each of which is one group and one state store entry. A micro-batch reads
    and writes only the buckets for its keys. The ``shorten`` combiner limits memory use for hot keys.
    """
    ship_library(df.sparkSession)
    # Cast keys to strings, because pandas converts integer columns that contain nulls to floats.
    keyed_df = df.withColumns({name: col(name).cast("string") for name in keys})
    schema = DataType.fromDDL(
        f"{keyed_df.select(*keys).schema.toNullable().toDDL()}, {result_schema}"
    )
    value_cols = [name for name in df.columns if name not in keys]
    output_cols = pd.Index(schema.names)
    group_rows = partial(_group_rows_by_key, len(keys), shorten, ROWS_AT_ONCE)

    def update_bucket(
        _: tuple, parts: _PandasBatches, bucket_state: GroupState
    ) -> _PandasBatches:
        stored = json.loads(bucket_state.get[0]) if bucket_state.exists else []
        states = {tuple(key): state for key, state in stored}
        changed = False
        results = []
        for key, new_rows in group_rows(parts).items():
            new_state, output_rows = step(
                tuple(states[key]) if key in states else None, new_rows
            )
            if new_state is not None:
                states[key], changed = new_state, True
            results += [key + row for row in output_rows]
        if changed:
            state_json = json.dumps(
                [*states.items()], separators=(",", ":"), check_circular=False
            )
            bucket_state.update((state_json,))
        if results:
            yield pd.DataFrame(results, columns=output_cols, dtype=object)

    bucket_id = pmod(xxhash64(*keys), STATE_BUCKETS).alias(_BUCKET)
    buckets = keyed_df.select(*keys, *value_cols, bucket_id).groupBy(_BUCKET)
    result_df = buckets.applyInPandasWithState(
        update_bucket, schema, "states string", "append", GroupStateTimeout.NoTimeout
    )
    return result_df.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in keys}
    )


def _group_rows_by_key(
    key_count: int, shorten: CombineFn, at_once: int, parts: _PandasBatches
) -> dict[tuple, list[tuple]]:
    """Group a bucket's rows by key, applying ``shorten`` whenever ``at_once`` new rows accumulate.

    Each DataFrame in ``parts`` has the key columns, then the value columns, then the bucket column.
    """
    rows_by_key, pending_count = defaultdict(list), 0
    for pdf in parts:
        # Extracting columns one at a time from a small pandas DataFrame is several times slower.
        *columns, _ = pdf.to_numpy(dtype=object).T.tolist()
        keys = zip(*columns[:key_count], strict=True)
        values = zip(*columns[key_count:], strict=True)
        for key, row in zip(keys, values, strict=True):
            rows_by_key[key].append(row)
        pending_count += len(pdf)
        if pending_count >= at_once:
            rows_by_key.update(
                {key: shorten(rows) for key, rows in rows_by_key.items()}
            )
            pending_count = 0
    return rows_by_key
