"""Near-duplicate detection with ProbMinHash, LSH banding, verification and connected components.

Two texts are linked if they share an LSH bucket and their exact similarity meets the threshold.
Bucket sizes are not capped and candidate pairs are never materialized. Texts are compared within
bounded-size groups (*tiles*), which emit only the edges needed to connect similar texts. Three
steps limit the number of tiles:

1. Texts with identical shingles are collapsed into one node.
2. Each node is compared with the most central node (the *pivot*) of each of its buckets. This
   resolves two-node buckets, and merges a large group of near duplicates into one preliminary
   cluster (a *family*) in linear time.
3. A bucket remains unresolved if its non-pivot nodes belong to different families. Nodes that share
   too little shingle weight with other families to meet the threshold are pruned, which eliminates
   buckets caused by boilerplate. The unresolved buckets are pooled by their pivot's family and
   split into blocks, and each pair of blocks is compared unless both belong to that family.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crmloom.llm.cluster import Batches, map_batches, stage
from crmloom.llm.components import connected_components
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, deduplicate_docs, select_texts
from crmloom.llm.probminhash import (
    Shingles,
    compute_band_keys,
    similarity,
    compute_similarity_bounds,
)
from crmloom.llm.words import to_list_array, iter_small_blocks, append_columns
from crmloom.operators.joins import (
    null_safe_join,
    split_by_bloom_filter,
    with_group_totals,
)
from crmloom.sources.scratch import frees_scratch, release_materialized

# Approximate block size; blocks of long texts hold fewer. A tile contains at most two blocks.
TEXTS_PER_BLOCK = 128
_LONG_TEXT_BYTES = 8192
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, banding misses three in a million pairs at the threshold, and fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5


@frees_scratch
def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents transitively and mark the smallest id in each as kept.

    Returns ``doc_id``, ``text_hash``, ``class_id`` (the kept id), ``class_size`` and ``kept`` for
    every row. Texts are tokenized on ASCII whitespace, and only A to Z are lowercased.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Null ids sort last. Duplicate rows each count towards the cluster size.
    Very long texts are hashed in overlapping chunks; their shingles use about 40 bytes per word.
    """
    texts = select_texts(docs, id_col, text_col)
    sketches = stage(_compute_sketches(texts, likeness), "sketches")
    nodes = stage(
        with_group_totals(sketches, ["digest"], {"node": F.min("row")}, ["row"]),
        "nodes",
    )
    release_materialized(sketches)
    candidates = stage(
        _find_candidates(nodes.filter("row = node"), texts), "candidates"
    )

    memberships = candidates.select(
        "node", "rank", "load", explode("buckets").alias("bucket")
    )
    memberships = stage(
        with_group_totals(memberships, ["bucket"], {"pivot": F.max("rank")}, ["node"]),
        "seats",
    )
    pivot_edges = stage(
        _verify_candidates(_build_pivot_tiles(memberships), candidates, likeness),
        "star-links",
    )
    unresolved = _find_unresolved_members(
        memberships, pivot_edges, candidates, likeness
    )
    block_edges = _verify_candidates(
        _build_block_tiles(unresolved), candidates, likeness
    )

    edges = pivot_edges.union(block_edges).select("node", "leader.node")
    roots = connected_components(edges.union(nodes.select("row", "node")))
    return stage(
        _assign_clusters(nodes.select(*DOC_KEY, col("row").alias("node")), roots),
        "classes",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per near-duplicate cluster, keeping all columns."""
    duplicates = find_near_duplicates(docs, id_col, text_col, likeness).filter(
        "class_size > 1"
    )
    return deduplicate_docs(docs, duplicates, id_col, text_col)


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each row's weighted-shingle ``digest``, LSH ``buckets`` and unique ``row`` id."""

    def sketch_batches(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            shingles = Shingles.of(block["text"].to_pylist(), likeness.shingle_words)
            shingle_bytes = (
                b"".join(shingles.of_text(text_idx)) for text_idx in range(len(block))
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, shingle_bytes), pa.binary())
            band_keys = compute_band_keys(shingles, likeness.bands, likeness.band_rows)
            buckets = to_list_array(
                band_keys.ravel(), np.arange(len(block) + 1) * likeness.bands
            )
            yield append_columns(block.select(DOC_KEY), digest=digests, buckets=buckets)

    schema = f"{DOC_KEY_SCHEMA}, digest binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their shared ``buckets``, ``text``, ``load`` (the
    fraction of a block they occupy) and ``rank`` (highest for the node with most neighbours).
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = with_group_totals(
        memberships, ["bucket"], {"n": count("*")}, ["node"], col("n") > 1
    )
    rank = struct(F.sum("n").alias("neighbours"), "node")
    ranked = collisions.groupBy("node").agg(
        collect_list("bucket").alias("buckets"), rank.alias("rank")
    )
    ranked_docs = stage(ranked.join(nodes.select("node", *DOC_KEY), "node"), "ranks")

    candidate_texts, _ = split_by_bloom_filter(texts, ranked_docs, "doc_id")
    load = greatest(octet_length("text") / _LONG_TEXT_BYTES, lit(1)) / TEXTS_PER_BLOCK
    join_key = struct(*DOC_KEY).alias("identity")
    unique_texts = candidate_texts.select(join_key, "text").dropDuplicates(["identity"])
    return unique_texts.join(
        ranked_docs.select(join_key, "node", "buckets", "rank"), "identity"
    ).select("node", "buckets", "rank", "text", load.alias("load"))


def _build_pivot_tiles(memberships: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot with every block of the nodes it must be compared with."""
    pivot_pairs = memberships.select("node", "load", col("pivot.node").alias("pivot"))
    pivot_pairs = pivot_pairs.filter("node != pivot").distinct()
    with_block_counts = with_group_totals(
        pivot_pairs, ["pivot"], {"blocks": _count_blocks(lit(True))}, ["node"]
    )
    tile = struct("pivot", pmod(xxhash64("node"), "blocks").alias("block")).alias(
        "tile"
    )
    members = with_block_counts.select(
        tile, explode(array("node", "pivot")).alias("node")
    )
    return members.distinct().withColumn("family", col("node"))


def _find_unresolved_members(
    memberships: DataFrame,
    pivot_edges: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the nodes that could still link two families, once per pivot family (``main``)."""
    families = pivot_edges.groupBy("node").agg(F.max("leader")["node"].alias("family"))
    memberships = memberships.join(families, "node", "left").withColumn(
        "family", coalesce("family", "node")
    )
    is_pivot = col("node") == col("pivot.node")
    aggregates = {
        "main": F.max(when(is_pivot, col("family"))),
        "is_open": _has_multiple_values(when(~is_pivot, col("family"))),
    }
    memberships = with_group_totals(
        memberships, ["bucket"], aggregates, ["node"], col("is_open")
    )
    pooled = (
        memberships.filter(~is_pivot)
        .select("main", "node", "load", "family")
        .distinct()
    )
    memberships = stage(pooled, "open-seats")

    members = memberships.select("node", "family").distinct()
    texts = members.join(candidates.select("node", "text"), "node")
    return stage(
        memberships.join(_filter_by_overlap_bound(texts, likeness), "node"),
        "open-seats",
    )


def _filter_by_overlap_bound(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep nodes whose weight shared with other families, an upper bound on their similarity to
    any of them, meets the threshold."""

    def explode_shingles(batches: Batches) -> Batches:
        for block in iter_small_blocks(batches):
            shingles = Shingles.of(block["text"].to_pylist(), likeness.shingle_words)
            shingle_nodes = block.select(["node", "family"]).take(shingles.text_no)
            yield append_columns(
                shingle_nodes,
                shingle=shingles.hashes.view(np.int64),
                share=shingles.shares(),
            )

    schema = "node long, family long, shingle long, share double"
    shingles = stage(map_batches(texts, explode_shingles, schema), "shingles")
    aggregates = {"is_shared": _has_multiple_values(col("family"))}
    shared_shingles = with_group_totals(
        shingles, ["shingle"], aggregates, ["node"], col("is_shared")
    )
    upper_bounds = shared_shingles.groupBy("node").agg(F.sum("share").alias("reach"))
    return upper_bounds.filter(col("reach") >= likeness.threshold - _ROUNDING).select(
        "node"
    )


def _build_block_tiles(memberships: DataFrame) -> DataFrame:
    """Build tiles that pair each block outside the ``main`` family with all others in its pool."""
    is_main = col("family") == col("main")
    aggregates = {
        "outer": _count_blocks(~is_main),
        "inner": _count_blocks(is_main),
        "is_open": _has_multiple_values(col("family")),
    }
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    node_hash = xxhash64("node")
    block = when(is_main, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    num_partners = when(is_main, outer_blocks).otherwise(outer_blocks + inner_blocks)
    block_pair = sort_array(array("block", "partner")).alias("blocks")
    return (
        with_group_totals(memberships, ["main"], aggregates, ["node"], col("is_open"))
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .filter((col("block") != col("partner")) | (outer_blocks + inner_blocks == 1))
        .select(struct("main", block_pair).alias("tile"), "node", "family")
    )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Link each node to the top-ranked node (``leader``) it is connected to within its tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            tile["rank"].combine_chunks().field("neighbours").to_numpy().argsort()
        )
        shingles = Shingles.of(tile["text"].to_pylist(), likeness.shingle_words)
        groups = _merge_similar_groups(
            shingles, tile["family"].to_numpy(), likeness.threshold - _ROUNDING
        )
        leader_by_group = {group: row_idx for row_idx, group in enumerate(groups)}
        leaders = np.array([leader_by_group[group] for group in groups])
        edges = pa.table({"node": tile["node"], "leader": tile["rank"].take(leaders)})
        return edges.filter(leaders != np.arange(len(tile)))

    members = tiles.join(candidates.select("node", "rank", "text"), "node")
    schema = "node long, leader struct<neighbours: long, node: long>"
    return members.groupBy("tile").applyInArrow(find_tile_edges, schema)


def _merge_similar_groups(
    shingles: Shingles, groups: np.ndarray, threshold: float
) -> list[int]:
    """Merge the groups of any two texts that meet ``threshold``; return each text's final group."""
    groups = groups.copy()
    is_candidate = np.triu(compute_similarity_bounds(shingles) >= threshold, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (groups != groups[i])):
            if groups[i] != groups[j] and similarity(shingles, i, j) >= threshold:
                groups[groups == groups[j]] = groups[i]
    return groups.tolist()


def _assign_clusters(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = null_safe_join(rows, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *DOC_KEY)
    aggregates = {"first": F.min(sort_key), "class_size": count("*")}
    return with_group_totals(with_roots, ["root"], aggregates, ["node"]).select(
        *DOC_KEY,
        col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == col("first")).alias("kept"),
    )


def _count_blocks(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("load")).otherwise(0)))


def _has_multiple_values(column: Column) -> Column:
    return F.min(column) != F.max(column)
