"""Test the range join against brute-force rule matching. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from perkmill.llm import queries, sql
from perkmill.llm.url_rules import RULES_SCHEMA, apply_url_rules
from tests.llm.corpus import (
    sort_rows,
    read_shared_table,
    query_sorted_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, executed_plan, make_df, collect_sorted


def judged(spark, pages, rules=queries.CRAWL_RULES, **options):
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string", pages)
    )
    return apply_url_rules(
        pages, with_conflicting_columns(make_df(spark, RULES_SCHEMA, rules)), **options
    )


def test_host_and_path_matching_handles_edge_cases(spark):
    long_path = "/en/" + "x" * 500_000
    expected = {
        "HTTP://WWW.Example.NET/en/a?b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/#x": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net.example.com/de": ("net.example.com", "/de", None, "allow"),
        "a://É.org/fr/b://c.net/\nd": (
            "É.org",
            "/fr/b://c.net/\nd",
            "org/fr/",
            "allow",
        ),
        "x://internet/": ("internet", "/", None, "allow"),
        f"x://net{long_path}": ("net", long_path, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    assert collect_sorted(judged(spark, pages)) == sort_rows(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_canonicalization_prevents_host_variants_from_bypassing_rules(spark):
    blocked = ("example.net", "/", "net/", "block")
    expected = {
        "http://example.net:8080/": blocked,
        "http://example.org:x@y@Example.NET.:/": blocked,
        "http://example.net.?/en/": blocked,
        "http://example.net@example.org/a@b:1": (
            "example.org",
            "/a@b:1",
            None,
            "allow",
        ),
        "http://[::1]:80": ("[::1]", "/", None, "allow"),
        "example.net:80": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = list(enumerate(expected))
    result = collect_sorted(judged(spark, pages, canonical=True))
    assert result == [(page_id, *expected[url]) for page_id, url in pages]
    assert set(collect_sorted(judged(spark, pages), "verdict")) == {("allow",)}


def test_nested_tied_and_invalid_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        depth = rng.randint(1, 4)
        labels = rng.choices(
            ["a", "ab", "a-b", "b", "é", ""], [9, 3, 2, 5, 2, 1], k=depth
        )
        return ".".join(labels), "".join(
            rng.choices(["/a", "/b", "/", "/ab"], k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(1_500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in [*rules, ("b.b", "", "allow")]
            if rule_host
            and f".{host}".endswith(f".{rule_host}")
            and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    rules += [
        ("B.b", None, "allow"),
        (None, "/", "allow"),
        ("a", "/a", None),
        ("a", "/b", "maybe"),
    ]
    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert collect_sorted(judged(spark, pages, rules, default="block")) == expected


def test_empty_tables(spark):
    assert collect_sorted(judged(spark, [])) == []
    assert collect_sorted(judged(spark, [(1, "x://net/")], [])) == [
        (1, "net", "/", None, "allow")
    ]


def test_skewed_url_is_spread_across_partitions_without_join(spark):
    result = judged(
        spark, [(page_id, "http://example.net/de/") for page_id in range(8_000)]
    )
    partition_counts = collect_sorted(
        result.groupBy(F.spark_partition_id(), "rule").count()
    )
    assert {rule for _, rule, _ in partition_counts} == {"net/"}
    assert max(count for *_, count in partition_counts) < 2_000
    assert "Join" not in executed_plan(result)


def test_query_matches_reference_sql(spark):
    result = collect_sorted(queries.apply_crawl_rules(spark, data_folder("sf0.01")))
    assert result == query_sorted_rows(
        sql.URL_VERDICTS_SQL, pages=read_shared_table("pages")
    )
