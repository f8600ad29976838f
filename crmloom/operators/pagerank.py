"""Weighted PageRank (Brin and Page, 1998) by power iteration.

Teleportation is modeled with one virtual node, the *hub*: every node sends it the part of its score
that does not follow an edge, and the hub redistributes it uniformly. PageRank is then the
stationary distribution normalized over the real nodes. Each iteration is just one join and one
aggregation, so several can run in a single job.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from crmloom.operators.reshape import stack
from crmloom.sources.scratch import materialize, release_materialized

_ITERATIONS_PER_PASS = 8
# A self-loop on the hub prevents scores from oscillating between it and the real nodes.
_HUB_RETENTION_RATE = 0.25


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from ``source``, ``target`` and positive ``weight`` columns.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes, so the
    scores sum to 1. Iteration stops once a pass changes them by less than ``tolerance`` (L1 norm).
    """
    edges = materialize(edges.select("source", "target", "weight"), "pagerank")
    endpoints = stack(
        [
            edges.selectExpr("source AS node", "weight"),
            edges.selectExpr("target AS node"),
        ]
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")), "pagerank"
    )
    transitions = materialize(_moves(edges, nodes, damping), "pagerank")
    to_release = [edges, nodes]

    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "share AS score"
    )
    # Each iteration scales the error by at most this factor, which bounds the number of passes.
    convergence_rate = max(damping, 1 - _HUB_RETENTION_RATE)
    for _ in range(
        math.ceil(math.log(tolerance / 2, convergence_rate) / _ITERATIONS_PER_PASS)
    ):
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_ITERATIONS_PER_PASS):
            scores = (
                transitions.join(scores, col("source").eqNullSafe(col("node")))
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("share") * col("score")).alias("score"))
            )
        score_pairs = (
            stack([scores, previous_scores]).groupBy("node").sum("score", "before")
        )
        score_pairs = materialize(
            score_pairs.toDF("node", "score", "before"), "pagerank"
        )
        release_materialized(*to_release)
        scores = score_pairs.drop("before")
        to_release = [score_pairs]
        if (
            score_pairs.selectExpr("sum(abs(score - before))").first()[0] or 0
        ) < tolerance:
            break
    node_scores = scores.filter("node IS NOT NULL")
    return node_scores.withColumn(
        "score", col("score") / node_scores.select(F.sum("score")).scalar()
    )


def _moves(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition matrix as ``source``, ``target``, ``share`` rows. The hub id is null."""

    def select_transitions(df: DataFrame, *cols: Column | str) -> DataFrame:
        return df.select(*cols).toDF("source", "target", "share")

    hub, out_weight = lit(None), col("outgoing")
    out_edges = edges.join(nodes, col("source") == col("node"))
    return stack(
        [
            select_transitions(
                out_edges, "source", "target", damping * col("weight") / out_weight
            ),
            select_transitions(
                nodes,
                "node",
                hub,
                when(out_weight.isNull(), 1.0).otherwise(1 - damping),
            ),
            select_transitions(
                nodes,
                hub,
                "node",
                lit((1 - _HUB_RETENTION_RATE) / max(nodes.count(), 1)),
            ),
            select_transitions(
                nodes.sparkSession.range(1, numPartitions=1),
                hub,
                hub,
                lit(_HUB_RETENTION_RATE),
            ),
        ]
    )
