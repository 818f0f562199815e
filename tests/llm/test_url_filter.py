"""Test the URL filter against a pure-Python reference implementation. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from stocktide.llm.bloom_cascade import build_cascade, key_digest
from stocktide.llm.url_filter import apply_url_rules
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import get_executed_plan, with_conflicting_columns


def run_url_filter(spark, pages, rules, domains=(), **kwargs):
    return apply_url_rules(
        with_conflicting_columns(
            create_literal_df(spark, pages, "page_id long, url string")
        ),
        create_literal_df(spark, rules, "host string, path string, verdict string"),
        create_literal_df(spark, zip(domains), "domain string"),
        **kwargs,
    )


def reference_url_verdict(url: str, rules: list[tuple], domains: list[str]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()

    def matches_host(domain: str) -> bool:
        return f".{host}".endswith(f".{domain}")

    matching_rules = [
        (len(h + p), verdict, h + p)
        for h, p, verdict in rules
        if matches_host(h) and path.startswith(p)
    ]
    domain = max(filter(matches_host, domains), key=len, default=None)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if domain else "allow", None)
    )
    return host, path, rule, verdict, domain


def test_bloom_cascade_is_exact_over_its_key_universe(spark):
    universe_df = spark.range(6000).select(
        key_digest(col("id")).alias("digest"), expr("id % 3 = 0 AS is_listed")
    )
    cascade = build_cascade(universe_df, min_hashes=3)
    keys = universe_df.toArrow()
    assert len(cascade.filters) > 4
    assert (
        cascade.holds(keys["digest"].combine_chunks()).tolist()
        == keys["is_listed"].to_pylist()
    )
    assert sum(bloom.words.nbytes for bloom in cascade.filters) < 2000


def test_edge_case_rules_and_urls_give_expected_verdicts(spark):
    rules = [
        ("test", "/", "block"),
        ("test", "/", "block"),
        ("Good.test", "/en/", "allow"),
        ("tie.invalid", None, "allow"),
        ("tie.invalid", "", None),
        (None, "/", "block"),
    ]
    long_path = "/en/" + "x" * 1_000_000
    expected = {
        "http://A.GOOD.test/en/x?q#f": (
            "a.good.test",
            "/en/x",
            "good.test/en/",
            "allow",
            None,
        ),
        "http://notgood.test/en/": ("notgood.test", "/en/", "test/", "block", None),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", "block", None),
        "http://good.test?u=http://b/": ("good.test", "", None, "allow", None),
        "http://good.test:80/": ("good.test:80", "/", None, "allow", None),
        "://É.spam.invalid#/": ("É.spam.invalid", "", None, "block", "spam.invalid"),
        "x://tie.invalid": ("tie.invalid", "", "tie.invalid", "block", None),
        f"x://good.test{long_path}": (
            "good.test",
            long_path,
            "good.test/en/",
            "allow",
            None,
        ),
        **dict.fromkeys(
            [None, "", "good.test/", "x://"], ("", "", None, "allow", None)
        ),
    }
    pages = [*enumerate(expected), *[(None, "http://notgood.test/en/")] * 2]
    result_df = run_url_filter(spark, pages, rules, ["SPAM.invalid", None, ""])
    assert_same_rows(
        collect_rows(result_df), [(page_id, *expected[url]) for page_id, url in pages]
    )
    assert not re.search("Join|Exchange", get_executed_plan(result_df))


@pytest.mark.parametrize("max_keys", [1000, 25], ids=["one cascade", "several"])
def test_random_rules_and_blocklists_match_brute_force(wide_spark, max_keys):
    rng = random.Random(7)

    def random_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )

    def random_path() -> str:
        return "/" + "".join(rng.choices("x/😀", k=rng.randrange(4)))

    rules = [
        (random_host(2), random_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    domains = [random_host(2) for _ in range(20)]
    pages = [
        (
            page_id,
            f"http://{rng.choice(['a.b', random_host(1), random_host(1)])}{random_path()}",
        )
        for page_id in range(1500)
    ]
    expected = [
        (page_id, *reference_url_verdict(url, rules, domains)) for page_id, url in pages
    ]
    assert_same_rows(
        collect_rows(
            run_url_filter(wide_spark, pages, rules, domains, max_keys=max_keys)
        ),
        expected,
    )


def test_empty_pages_or_rules(spark):
    assert collect_rows(run_url_filter(spark, [], [("test", "/", "block")])) == []
    assert collect_rows(run_url_filter(spark, [(1, "x://a/b")], [])) == [
        (1, "a", "/b", None, "allow", None)
    ]
