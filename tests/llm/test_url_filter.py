"""Test URL classification against brute-force rule matching on synthetic URLs."""

import random
import re

import pytest

from crmloom.llm.prefix_join import with_prefix_stack
from crmloom.llm.url_filter import classify_urls
from crmloom.operators import slices
from tests.llm.support import ascii_lower, documents
from tests.support import to_multiset, get_max_partition_fraction

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "review")),
    )


@pytest.mark.parametrize("rule_count", [0, 60])
def test_applies_longest_matching_rule(spark, monkeypatch, rule_count):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 70)
    rng = random.Random(0)

    def make_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def make_path():
        return "".join(rng.choices(["/", "/x", "/x😀"], k=rng.randrange(4)))

    rules = [
        (make_host(3), make_path(), rng.choice(["allow", "block"]))
        for _ in range(rule_count)
    ]
    rules += [("", "/x/x/", "block")] * bool(rules)
    urls = [
        f"https://{make_host(4).upper()}{make_path()}{rng.choice(['', '?/x', '#/'])}"
        for _ in range(150)
    ]
    urls += [f"http://{make_host(4)}{make_path()}" for _ in range(150)]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://a:80/x",
        "x?y=z://a/x",
        "http://a./",
        "http://a/" + "x" * 99_999,
    ]
    pages = [*enumerate(urls), (None, urls[0]), (1, urls[1]), (1, urls[2])]
    classified_df = classify_urls(
        documents(spark, pages, "page_id long, url string"),
        spark.createDataFrame(
            [*rules, (None, "/", "block"), ("a", "/x", None)], RULES_SCHEMA
        ),
        default="review",
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in pages
    )


def test_hot_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1_000)
    probes_df = spark.range(9_000).selectExpr("id", "'com.example.' AS key")
    prefixes_df = spark.createDataFrame(
        [("com.", 1), ("com.example.", 2), ("com.f", 3)], ["prefix", "value"]
    )
    result_df = with_prefix_stack(probes_df, prefixes_df, "id")
    assert to_multiset(result_df.select("stack")) == to_multiset([([1, 2],)] * 9_000)
    assert get_max_partition_fraction(result_df) < 0.25
