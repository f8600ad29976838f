"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from crmloom.llm.cluster import stage
from crmloom.operators.joins import with_group_totals
from crmloom.sources.scratch import release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``node``, ``other``) to its component's smallest, the ``root``.

    Roots and isolated nodes are omitted. The number of iterations is logarithmic in component size,
    and the edges of a high-degree node are spread across all tasks to avoid skew.
    """
    edges = stage(_orient_edges(edges), "links")
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
            col("other") > col("node")
        )
        edges = _replace_edges(
            edges, larger_neighbours.select("other", least("node", "smallest"))
        )

        source_node = when(col("other") == col("smallest"), col("node")).otherwise(
            col("other")
        )
        small_star_edges = _with_min_neighbour(edges).select(source_node, "smallest")
        edges = _replace_edges(edges, small_star_edges)
    return edges.withColumnRenamed("other", "root")


def _replace_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    staged_edges = stage(_orient_edges(new_edges), "links")
    release_materialized(old_edges)
    return staged_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "other")
    oriented = (
        edges.toDF(*endpoint_cols)
        .select(greatest(*endpoint_cols), least(*endpoint_cols))
        .toDF(*endpoint_cols)
    )
    return oriented.filter(col("node") != col("other")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], {"smallest": F.min("other")}, ["other"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
