"""Test URL classification against brute-force rule matching. All hosts are synthetic."""

import hashlib
import random
import re
from itertools import count

import duckdb
import pytest

from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_df, with_conflicting_columns
from wearily.llm import queries, queries_sql
from wearily.llm.url_filter import HASH_PREFIX_BYTES, RULE_SCHEMA, classify_urls

RULES = [
    *((rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES),
    ("a.example.net", "/e", "block"),
    ("b.org", "", "block"),
    ("b.org", "/en", "allow"),
    ("b.org", "/en", "block"),
    ("a.b.org", "/", "allow"),
]


def pages(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_applies_longest_matching_rule(spark, max_broadcast_bytes):
    rng = random.Random(0)
    hosts = [
        "net",
        "EXAMPLE.net",
        "badexample.net",
        "example.com",
        "b.org",
        "É.org",
        "net:80",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/en/x",
        "/EN/",
        "/de/a/b",
        "/fr/",
        "?/en/",
        "#/fr/",
        "/e\n",
    ]
    urls = [
        f"http://{rng.choice(['', 'a.', 'w.a.', '.'])}{rng.choice(hosts)}{rng.choice(paths)}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "example.net/en/",
        "x?u=ftp://a.net/",
        f"h://{'a.' * 9000}net{'/x' * 9000}",
    ]
    duplicated_df = with_conflicting_columns(
        pages(spark, urls).union(pages(spark, urls)), "host", "row", "winner"
    )
    invalid_rules = [(None, "/", "block"), ("com", "/", None), ("com", "/", "maybe")]
    invalid_rules.append(("co", "m/", "block"))
    rules_df = make_df(spark, RULES * 2 + invalid_rules, RULE_SCHEMA)
    classified_df = classify_urls(
        duplicated_df, rules_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict", "row"
    ) == [
        (n, *reference_verdict(url), "clash")
        for n, url in enumerate(urls)
        for _ in range(2)
    ]


def test_hash_prefix_collision_does_not_match(spark):
    index_by_prefix = {}
    for n in count():
        prefix = hashlib.sha256(f"h{n}/".encode()).digest()[:HASH_PREFIX_BYTES]
        if (colliding_index := index_by_prefix.setdefault(prefix, n)) != n:
            break
    rules_df = make_df(spark, [(f"h{n}", "/", "block")], RULE_SCHEMA)
    classified_df = classify_urls(
        pages(spark, [f"http://h{n}/", f"http://h{colliding_index}/"]), rules_df
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_dicts(
            classify_urls(pages(spark, []), make_df(spark, RULES, RULE_SCHEMA))
        )
        == []
    )
    classified_df = classify_urls(
        pages(spark, ["http://a.net/"]), make_df(spark, [], RULE_SCHEMA), "block"
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, "block")]


def test_sample_results_match_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    assert_same_rows(
        queries.url_verdicts(spark, data_dir), conn.sql(queries_sql.URL_VERDICTS)
    )
