"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each benchmark item is assigned a window size based on its length. Windows of every size in use
slide over a document, with a stride small enough that any item-length passage contains one, and
are looked up in a multi-index of the item windows. The passage around each hit within the Hamming
radius is then verified against the full item by shingle overlap.

If the benchmark's measured size is within the limits, it is broadcast and the search runs map-side.
Larger benchmarks use a shuffle join, with identical results. In both cases the corpus is
fingerprinted once, or twice if the benchmark mixes items under eleven words with longer ones.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crmloom.llm import simhash
from crmloom.llm.cluster import stage
from crmloom.llm.corpus import DOC_KEY, select_texts, drop_rejected_docs
from crmloom.llm.simhash import LONG_WINDOWS, SHORT_WINDOWS, Windows
from crmloom.operators.joins import (
    null_safe_join,
    salted_lookup,
    split_by_bloom_filter,
    with_group_totals,
)

# The benchmark is not broadcast if it exceeds either limit.
BROADCAST_KEYS = 1_500_000
BROADCAST_TEXT_BYTES = 4 << 20
# A shingle found in more items than this is treated as template text, such as a question stem.
TEMPLATE_ITEMS = 8


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, and the best passage's ``similarity`` and
    zero-based ``first_word``. Words are lowercased runs of letters and digits. Similarity is the
    fraction of the item's shingles, counted with multiplicity, that also occur in a passage of the
    item's length. Verbatim copies are always detected. An edited copy that reaches ``threshold`` is
    detected if one of its windows is within Hamming distance ``radius`` of the item's.

    An item shorter than one shingle must match in full. Items and documents with no words never
    match. Duplicate documents or items produce a single row.
    """
    texts = select_texts(docs, id_col, text_col)
    length = F.size("item_words")
    items = benchmark.select(
        "item_id", _tokenize_words(col("text")).alias("item_words")
    ).distinct()
    items = stage(
        items.withColumn("item_key", monotonically_increasing_id()), "benchmark"
    )
    items = stage(
        _with_template_shingles(items, shingle_words, threshold), "benchmark-templates"
    )
    is_long = LONG_WINDOWS.size_for(length).isNotNull()

    matches = [
        texts.limit(0).selectExpr(
            *DOC_KEY, "0L item_id", "0 first_word", "0D similarity"
        )
    ]
    for windows, item_filter in (
        (LONG_WINDOWS, is_long),
        (SHORT_WINDOWS, ~is_long & (length > 0)),
    ):
        sized_items = items.filter(item_filter).withColumn(
            "size", windows.size_for(length)
        )
        item_text = array_join("item_words", " ")
        sizes, text_bytes = sized_items.agg(
            collect_set("size"), F.sum(octet_length(item_text))
        ).first()
        if sizes:
            active_windows = replace(windows, sizes=sorted(sizes))
            index = _build_index(sized_items, active_windows, radius)
            can_broadcast = (
                index.count() <= BROADCAST_KEYS and text_bytes <= BROADCAST_TEXT_BYTES
            )
            search = _search_by_broadcast if can_broadcast else _search_by_shuffle
            candidates = search(
                texts,
                active_windows,
                index,
                _with_item_shingles(sized_items, shingle_words),
                radius,
            )
            matches.append(_verified(candidates, shingle_words, threshold))

    best_match = F.max(struct("similarity", (-col("first_word")).alias("earliness")))
    return (
        reduce(DataFrame.union, matches)
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            best_match["similarity"].alias("similarity"),
            (-best_match["earliness"]).alias("first_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a ``contaminated`` flag for each row of ``docs`` based on ``passages``, along with the
    sorted matching ``item_ids`` and the maximum ``similarity`` (0 for a clean document).
    """
    matches_by_doc = passages.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    doc_keys = select_texts(docs, id_col, text_col).select(*DOC_KEY)
    return null_safe_join(doc_keys, matches_by_doc, DOC_KEY, "left").select(
        *DOC_KEY,
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``passages``, preserving all columns."""
    return drop_rejected_docs(docs, stage(passages, "contaminated"), id_col, text_col)


def _tokenize_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_probes(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return one probe row per window and block. Generated code passes the arrays by reference."""
    size_indices = range(len(windows.sizes))
    keys = [key for i in size_indices for key in simhash.probe_keys(i, f"prints[{i}]")]
    starts = sequence(
        lit(0), greatest(F.size("words") - 1, lit(0)), lit(windows.stride)
    )
    return (
        texts.select(*DOC_KEY, _tokenize_words(col("text")).alias("words"))
        .withColumn("hashes", simhash.word_hashes("words"))
        .withColumn("start", explode(starts))
        .withColumn(
            "prints", simhash.window_fingerprints("hashes", "start", windows.sizes)
        )
        .withColumn("key", expr(f"explode(array({', '.join(keys)}))"))
    )


def _with_template_shingles(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Add each item's ``template`` shingle offsets, or null if they alone reach ``threshold``."""
    shingle_count = F.size("item_words") - shingle_words + 1
    shingle = xxhash64(F.slice("item_words", col("start") + 1, shingle_words)).alias(
        "shingle"
    )
    occurrences = (
        items.filter(shingle_count > 0)
        .withColumn("start", explode(sequence(lit(0), shingle_count - 1)))
        .groupBy("item_key", shingle)
        .agg(collect_list("start").alias("starts"))
    )
    is_common = col("holders") > TEMPLATE_ITEMS
    templates = (
        with_group_totals(
            occurrences, ["shingle"], {"holders": count("*")}, ["item_key"], is_common
        )
        .groupBy("item_key")
        .agg(flatten(collect_list("starts")).alias("template"))
    )
    template = when(F.size("template") < threshold * shingle_count, col("template"))
    return items.join(templates, "item_key", "left").withColumn("template", template)


def _with_index_offsets(items: DataFrame, stride: int) -> DataFrame:
    """Add the ``offsets`` of the windows to index, covering every residue modulo the stride.

    Items up to two windows long use every offset, and longer items are tiled. Items with a template
    use only the windows that overlap it least, as the others would hit every document containing
    the template.
    """
    size = col("size")
    last_offset = F.size("item_words") - col("size")
    all_offsets = sequence(lit(0), last_offset)
    tiled = F.filter(
        all_offsets,
        lambda i: (last_offset <= size) | (least(i % size, last_offset - i) < stride),
    )

    def count_template_overlap(offset: Column) -> Column:
        return F.size(
            F.filter("template", lambda start: start.between(offset, offset + size - 1))
        )

    # Wrap these in a generator so they are evaluated once per item rather than once per offset.
    overlaps = explode(array(transform(all_offsets, count_template_overlap)))
    max_overlap = explode(array(array_min("shares") + stride - 1))
    distinctive = F.filter(all_offsets, lambda i: get("shares", i) <= col("most"))
    offsets = when(isnull("template"), tiled).otherwise(distinctive)
    with_overlaps = items.withColumn("shares", overlaps).withColumn("most", max_overlap)
    return with_overlaps.withColumn("offsets", offsets)


def _build_index(items: DataFrame, windows: Windows, radius: int) -> DataFrame:
    """Return one row per indexed window and ``key`` that a nearby fingerprint may probe."""
    size_index = array_position(lit(windows.sizes), col("size")) - 1
    fingerprints = (
        _with_index_offsets(items, windows.stride)
        .withColumn("hashes", simhash.word_hashes("item_words"))
        .withColumn("offset", explode("offsets"))
        .withColumn(
            "prints", simhash.window_fingerprints("hashes", "offset", windows.sizes)
        )
        .select("item_key", size_index.cast("int").alias("size_no"), "offset", "prints")
    )
    return (
        stage(fingerprints, "item-windows")
        .withColumn("item_print", expr("prints[size_no]"))
        .withColumn("key", explode(simhash.index_keys("size_no", "item_print", radius)))
        .drop("prints")
    )


def _search_by_broadcast(
    texts: DataFrame, windows: Windows, index: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    hits = _join_within_radius(_build_probes(texts, windows), broadcast(index), radius)
    return hits.join(broadcast(items), "item_key").withColumn(
        "passage", _slice_passage()
    )


def _search_by_shuffle(
    texts: DataFrame, windows: Windows, index: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Shuffle-join fingerprints with the index, then re-read only the documents with a hit."""
    hits = _join_within_radius(
        _build_probes(texts, windows), index.hint("merge"), radius
    )
    hits = stage(
        hits.select(*DOC_KEY, "item_key", "first_word").distinct(), "benchmark-hits"
    )
    hit_docs, _ = split_by_bloom_filter(texts, hits, "doc_id")
    hits_with_length = salted_lookup(
        hits, items.select("item_key", "length"), ["item_key"], DOC_KEY
    )
    passages = null_safe_join(
        hit_docs.withColumn("words", _tokenize_words(col("text"))),
        hits_with_length,
        DOC_KEY,
    )
    passages = passages.select(*hits.columns, _slice_passage().alias("passage"))
    return salted_lookup(
        stage(passages, "benchmark-passages"), items, ["item_key"], DOC_KEY
    )


def _join_within_radius(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    return (
        probes.join(index, "key")
        .filter(expr("bit_count(prints[size_no] ^ item_print)") <= radius)
        .withColumn("first_word", greatest(col("start") - col("offset"), lit(0)))
        .select(*DOC_KEY, "words", "item_key", "first_word")
    )


def _slice_passage() -> Column:
    return F.slice("words", col("first_word") + 1, col("length"))


def _with_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    length = F.size("item_words")
    return items.select(
        "item_key",
        "item_id",
        length.alias("length"),
        _sorted_shingles(col("item_words"), length, shingle_words).alias(
            "item_shingles"
        ),
    ).withColumn("item_shingles", _number_occurrences("item_shingles"))


def _verified(candidates: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    shingles = _sorted_shingles(col("passage"), F.size("passage"), shingle_words)
    overlap = F.size(array_intersect("item_shingles", _number_occurrences("shingles")))
    # A plain filter would be pushed down into the join and recompute the array for every shingle.
    passing_scores = F.filter(
        array(overlap / F.size("item_shingles")), lambda score: score >= threshold
    )
    return (
        candidates.withColumn("shingles", shingles)
        .select(
            *DOC_KEY,
            "item_id",
            "first_word",
            explode_outer(passing_scores).alias("similarity"),
        )
        .dropna(subset="similarity")
    )


def _sorted_shingles(words: Column, length: Column, shingle_words: int) -> Column:
    starts = sequence(lit(1), greatest(length - shingle_words + 1, lit(1)))
    return sort_array(
        transform(
            starts, lambda start: array_join(F.slice(words, start, shingle_words), " ")
        )
    )


def _number_occurrences(shingles_col: str) -> Column:
    """Append an occurrence number to each sorted shingle to allow multiset intersection."""
    return transform(
        shingles_col,
        lambda shingle, i: concat_ws(
            "#", shingle, i - array_position(shingles_col, shingle)
        ),
    )
