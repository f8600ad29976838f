"""Hot key detection for salting stream-stream joins.

Spark does not split skewed keys in a stream-stream join, and salting every key replicates the whole
other side. The backlog on the first run shows which keys need salting. It does not predict later
periods, in which any key may become hot.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crmloom.functions.columns import quoted
from crmloom.operators.joins import get_shuffle_partition_count
from crmloom.operators.lookup import SAMPLED_SHARE
from crmloom.sources.scratch import create_scratch_folder
from crmloom.sources.tables import TableFolder
from crmloom.streaming.runner import get_checkpoint_location, start

# Tracking this many items per requested key limits sketch error to a fraction of a hot key's count.
_TRACKED_PER_KEY = 16


def needs_salt(
    df: DataFrame, key: str, period: str, output: TableFolder, name: str
) -> Column:
    """Return a predicate: the string ``key`` is hot in the backlog, or ``period`` is after it.

    The join state depends on the result, so it is persisted in the checkpoint of the stream
    ``name``. A stream that was started without a saved result continues to salt every key.
    """
    checkpoint = get_checkpoint_location(output, name)
    hot_keys_file = checkpoint / "hot_keys"
    if not hot_keys_file.exists():
        if (checkpoint / "offsets").exists():
            return lit(True)
        hot_keys_file.publish(json.dumps(_detect_hot_keys(df, key, period)).encode())
    hot_keys, last_period = json.loads(hot_keys_file.read_text())
    if last_period is None:
        return lit(True)
    return col(key).isin(hot_keys) | (col(period) > last_period)


def _detect_hot_keys(
    df: DataFrame, key: str, period: str
) -> tuple[list[str], int | None]:
    """Return the keys exceeding half a task's share of a batch, and the latest period sampled.

    At most two keys per shuffle partition are returned, regardless of the backlog size.
    """
    max_keys = 2 * get_shuffle_partition_count(df)
    hot_counts = Counter()
    last_periods = []

    def profile_batch(batch_df: DataFrame, _: int) -> None:
        sample_df = batch_df.select(key, period).sample(SAMPLED_SHARE, seed=0).dropna()
        top_k = expr(
            f"approx_top_k({quoted(key)}, {max_keys}, {max_keys * _TRACKED_PER_KEY})"
        )
        sample_size, last_period, counts = sample_df.agg(
            F.count("*"), F.max(period), top_k
        ).first()
        if sample_size:
            hot_counts.update(
                {
                    value: count
                    for value, count in counts
                    if count * max_keys > sample_size
                }
            )
            last_periods.append(last_period)

    scratch = TableFolder(
        df.sparkSession, create_scratch_folder(df.sparkSession, "backlog")
    )
    start(
        df.writeStream.foreachBatch(profile_batch), scratch, "Backlog"
    ).awaitTermination()
    return [value for value, _ in hot_counts.most_common(max_keys)], max(
        last_periods, default=None
    )
