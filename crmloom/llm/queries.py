"""Named corpus queries: each ``query(spark, data_dir)`` runs one operator on a directory of tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Where a result, or a subset
of its columns, can be expressed in SQL, ``<QUERY>_SQL`` holds the equivalent DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
)

from crmloom.llm.capture_index import build_capture_histories
from crmloom.llm.cluster import stage
from crmloom.llm.collocations import mine_collocations
from crmloom.llm.corpus import DOC_KEY, select_texts
from crmloom.llm.decontamination import find_benchmark_passages, flag_contaminated
from crmloom.llm.exact_dedup import find_exact_duplicates, text_sha256
from crmloom.llm.language_model import train_and_score
from crmloom.llm.mixing import plan_mix
from crmloom.llm.near_dedup import find_near_duplicates
from crmloom.llm.passage_dedup import remove_repeated_passages
from crmloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from crmloom.llm.spelling import group_spelling_variants, extract_letter_runs
from crmloom.llm.token_counts import count_tokens
from crmloom.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    mark_toxic_words,
    score_toxicity,
)
from crmloom.llm.url_filter import classify_urls
from crmloom.llm.warc import read_archives, write_archives
from crmloom.operators.joins import null_safe_join
from crmloom.operators.sequences import Sequences
from crmloom.sources.scratch import create_scratch_folder

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
MIN_VARIANT_LENGTH = 7

_LOWERED_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold that is held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labelled documents in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(3))
    return fit_toxicity(
        mark_toxic_words(read_table(spark, data_dir, "documents"), labels)
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    sources = stage(docs.select("source").distinct(), "source-names")
    ranked = Sequences.of(sources, [], ["source"]).with_position("rank").rows
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the ID to keep, and the text's digest."""
    docs = read_table(spark, data_dir, "documents")
    digest = text_sha256("text").alias("text_sha256")
    digests = select_texts(docs, "doc_id", "text").select(*DOC_KEY, digest).distinct()
    return null_safe_join(find_exact_duplicates(docs), digests, DOC_KEY).drop(
        "text_hash"
    )


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen long passages from each document and report their positions."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES`` and the rule that determined it."""
    fields = ("host", "path", "verdict")
    structs = (
        struct(*(lit(v).alias(n) for n, v in zip(fields, rule))) for rule in URL_RULES
    )
    rules = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on 80% of the corpus."""
    model, scores = train_and_score(
        read_table(spark, data_dir, "documents"), ~is_held_out(5)
    )
    return scores.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.value.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with cyclic weights."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    passages = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, passages).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files and read the records back with their capture index positions."""
    output_dir = output or create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return build_capture_histories(
        read_archives(spark, output_dir, payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
        "captures",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, _resolve_tokenizer_uri(tokenizer_dir, TOKENIZER_FILE))
    return counts.drop("text_hash").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word to a much more frequent spelling at edit distance 1, if there is one."""
    words = extract_letter_runs(
        read_table(spark, data_dir, "documents"), min_length=MIN_VARIANT_LENGTH
    )
    return group_spelling_variants(words, min_length=MIN_VARIANT_LENGTH)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERED_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(1, 5) sizes(size)
    WHERE start + size - 1 <= len(words) GROUP BY 1, 2 HAVING f >= 30),
around AS (
    SELECT lang, words[start:start + size - 1] AS words, max(f) AS longer
    FROM counts, range(1, 4) starts(start), range(2, 4) sizes(size)
    WHERE size < len(words) AND start + size - 1 <= len(words) GROUP BY 1, 2),
cuts AS MATERIALIZED (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, k, words[:k] AS head,
           words[k + 1:] AS rest
    FROM counts LEFT JOIN around USING (lang, words), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * f),
weakest AS (
    SELECT lang, phrase, a, l, r, 2000000 * a // (l + r) AS score
    FROM cuts JOIN counts heads(lang, head, l) USING (lang, head)
    JOIN counts rests(lang, rest, r) USING (lang, rest)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    model = load_piece_model(
        spark, _resolve_tokenizer_uri(tokenizer_dir, PIECE_MODEL_FILE)
    )
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _resolve_tokenizer_uri(tokenizer_dir: str | None, filename: str) -> str:
    return f"file://{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], filename).resolve()}"
