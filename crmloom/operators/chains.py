"""Cycle-safe traversal of row-to-row pointers, to any depth.

Long paths are resolved by pointer jumping: each iteration self-joins the pointers, doubling the
distance they span, so the number of iterations is logarithmic in the longest path. Each iteration
is materialized to shared storage, and completed rows are not processed again. The joins are salted
because skew grows as more rows come to point at the same node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from crmloom.operators.joins import salted_lookup
from crmloom.operators.reshape import stack
from crmloom.sources.scratch import materialize


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for rows with a unique ``node`` and its ``parent``.

    A node whose parent is null or unknown is a root. Nodes in or below a cycle get nulls.
    """
    is_root = col("known").isNull()
    parents_df = nodes_df.select(col("node").alias("parent"), lit(True).alias("known"))
    paths_df = salted_lookup(nodes_df, parents_df, ["parent"], ["node"]).select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("reached"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        is_root.alias("at_root"),
    )
    paths_df = materialize(paths_df, "roots")
    resolved_dfs, span = [], 1
    # All depths less than span are resolved. If no node has depth span - 1, there are no deeper
    # nodes, and any unresolved path leads into a cycle.
    while not paths_df.filter(col("at_root") & (col("hops") == span - 1)).isEmpty():
        resolved_dfs.append(paths_df.filter("at_root"))
        unresolved_df = paths_df.filter("NOT at_root")
        paths_df = materialize(
            _extend_paths(unresolved_df, stack([*resolved_dfs, unresolved_df])), "roots"
        )
        span *= 2
    return stack([*resolved_dfs, paths_df]).select(
        "node",
        when(col("at_root"), col("reached")).alias("root"),
        when(col("at_root"), col("hops").cast("int")).alias("depth"),
    )


def traverse_chains(links_df: DataFrame, start: str) -> DataFrame:
    """Traverse each chain from the ``start`` node until the next node is missing or already visited.

    ``links_df`` has ``chain``, ``node`` (unique within its chain), ``next`` and an integer
    ``weight``. Returns each row's ``chain``, ``node``, 1-based ``position`` and cumulative
    ``weight_before``; the last two are null for unreachable nodes.
    """
    start_place = when(col("node") == start, _place(lit(1), lit(0)))
    nodes_df = links_df.withColumns(
        {"weight": col("weight").cast("bigint"), "place": start_place}
    )
    nodes_df = materialize(nodes_df.withColumn("is_done", lit(False)), "chains")
    completed_dfs = []
    span = 1
    while not nodes_df.filter(col("place.position") == span).isEmpty():
        completed_dfs.append(nodes_df.filter("is_done"))
        nodes_df = materialize(
            _pointer_doubling_step(nodes_df.filter("NOT is_done"), span), "chains"
        )
        span = 2 * span
    return stack([*completed_dfs, nodes_df]).select("chain", "node", "place.*")


def _extend_paths(paths_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    jump = struct("reached", "hops", "at_root")
    jumps_df = pointers_df.select(col("node").alias("reached"), jump.alias("onward"))
    return salted_lookup(paths_df, jumps_df, ["reached"], ["node"]).select(
        "node",
        "onward.reached",
        (col("hops") + col("onward.hops")).alias("hops"),
        "onward.at_root",
    )


def _pointer_doubling_step(nodes_df: DataFrame, span: int) -> DataFrame:
    """Run one iteration of pointer doubling.

    On entry, the first ``span`` nodes have a ``place`` and ``next`` points ``span`` hops ahead. A
    node with no successor that far ahead cannot assign a position to another node, so it is
    complete once it has its own.
    """
    position = col("place.position")
    weight = col("weight")
    reached_df = (
        nodes_df.filter(position.isNotNull())
        .groupBy("chain", col("next").alias("node"))
        .agg(
            F.min(_place(position + span, col("place.weight_before") + weight)).alias(
                "new"
            )
        )
    )
    successors_df = nodes_df.select("chain", "node", struct("next", "weight")).toDF(
        "chain", "next", "ahead"
    )
    place = coalesce("place", "new")
    return (
        salted_lookup(nodes_df, successors_df, ["chain", "next"], ["node"])
        .join(reached_df, ["chain", "node"], "left")
        .select(
            "chain",
            "node",
            "ahead.next",
            (weight + col("ahead.weight")).alias("weight"),
            place.alias("place"),
            (place.isNotNull() & col("ahead.next").isNull()).alias("is_done"),
        )
    )


def _place(position: Column, weight_before: Column) -> Column:
    return struct(
        position.cast("bigint").alias("position"),
        weight_before.cast("bigint").alias("weight_before"),
    )
