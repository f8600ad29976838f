"""Allow or block pages using hierarchical host and path rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
    when,
)

from crmloom.llm.cluster import stage
from crmloom.llm.corpus import ascii_lower, column
from crmloom.llm.prefix_join import with_prefix_stack

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, and may be of any size. A rule
    matches its host and all subdomains when its path is a prefix of the page's path. The rule with
    the longest combined host and path takes precedence, with ties broken by host length. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host starts after the first ``://`` and ends at ``/``, ``?`` or ``#``; only ASCII letters
    are lowercased. A null URL, or one without ``://``, has an empty host and path. Duplicate pages
    are preserved. A rule with an empty host matches all hosts, a null path is treated as empty, and
    a rule with a null host or verdict is ignored. If two rules differ only in their verdict,
    ``block`` takes precedence.
    """
    url = coalesce(column(url_col), lit(""))
    parsed_urls = pages.select(
        column(id_col).alias("page_id"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = stage(_normalize_rules(rules), "url-rules")

    # Two prefix joins: match each page to rule hosts, then match its path to those hosts' rules.
    rule_hosts = rules.select(
        col("host_key").alias("prefix"), col("host_key").alias("value")
    )
    host_matches = with_prefix_stack(
        parsed_urls.withColumn("key", _reversed_host_key(col("host"))),
        rule_hosts.distinct(),
        "page_id",
    ).select(
        "page_id", "host", "path", posexplode_outer("stack").alias("level", "host_key")
    )
    path_key = concat_ws("?", coalesce("host_key", lit("#")), "path")
    path_matches = with_prefix_stack(
        stage(host_matches, "ruled-hosts").withColumn("key", path_key).drop("host_key"),
        rules.select(path_key.alias("prefix"), "value"),
        "page_id",
    )

    best_matches = path_matches.groupBy("page_id", "host", "path").agg(
        F.max(try_element_at("stack", lit(-1))).alias("winner"),
        count_if(coalesce("level", lit(0)) == 0).cast("int").alias("rows"),
    )
    return best_matches.withColumn("row", explode(array_repeat(lit(0), "rows"))).select(
        "page_id",
        "host",
        "path",
        col("winner.rule").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _reversed_host_key(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``: a prefix of the keys of all its subdomains."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host_key`` and ``path``, adding a ``value`` that sorts by precedence."""
    host = col("host")
    rule_name = concat("host", "path")
    value = struct(
        length(rule_name).alias("length"),
        length(host).alias("host_length"),
        rule_name.alias("rule"),
        "verdict",
    )
    return (
        rules.select("host", "path", "verdict")
        .dropna(subset=["host", "verdict"])
        .groupBy(
            ascii_lower("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            when(host == "", host)
            .otherwise(_reversed_host_key(host))
            .alias("host_key"),
            "path",
            value.alias("value"),
        )
    )
