"""Allow or block pages by URL, using filter lists of any size, without joining the pages to the lists.

Every list entry that could match a URL can be derived from the URL itself. These candidate keys, across
the whole corpus, form the universe of a Bloom filter cascade, which each task then probes locally.
Only distinct keys are shuffled, so even a host with a third of all pages causes no skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from stocktide.llm.bloom_cascade import build_cascade, key_digest
from stocktide.llm.corpus import checkpoint_and_release_shuffles
from stocktide.session import release_materialized

ALLOW, BLOCK = "allow", "block"
# A cascade uses under 8 bytes per listed key, which caps the broadcast at 64 MB.
MAX_KEYS_PER_CASCADE = 8_000_000

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the ASCII-lowercased host, path and query (with ``?``). All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    max_keys: int = MAX_KEYS_PER_CASCADE,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``blocked_domain``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches a ``url`` on its host or any subdomain if the
    page's path starts with the rule's. The longest match wins; ties prefer ``block``, then the last in code point
    order. An unmatched page is blocked if it belongs to a ``domain`` in ``blocked_domains``, and allowed otherwise.

    A null or malformed URL has an empty host and path, and is allowed. A null rule path is treated as empty, any
    verdict other than ``allow`` blocks, and entries without a host are skipped. Duplicate pages are each evaluated,
    duplicate entries count once, other columns are ignored, and empty ``pages`` yields empty output.

    If the corpus matches more than ``max_keys`` entries, they are sharded across cascades probed sequentially.
    """
    host, path, _ = split_url(col("url").cast("string"))
    entries = _build_filter_entries(rules, blocked_domains)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed_pages = parsed_urls.withColumn(
        "keys", _candidate_entries(entries)
    ).withColumn("fitting", F.slice("keys", 1, 0))
    digests = transform("keys", key_digest)

    corpus_digests = keyed_pages.select(
        explode(digests).alias("digest"), lit(False).alias("is_listed")
    )
    by_digest = corpus_digests.union(
        entries.select(key_digest(col("entry")), lit(True))
    ).groupBy("digest")
    membership = by_digest.agg(
        F.max("is_listed").alias("is_listed"), F.min("is_listed").alias("is_unmet")
    )
    universe = checkpoint_and_release_shuffles(
        membership.filter("NOT is_unmet").drop("is_unmet")
    )

    num_shards = math.ceil(universe.filter("is_listed").count() / max_keys)
    for shard in range(num_shards):
        keyed_pages = _with_matching_entries(
            checkpoint_and_release_shuffles(keyed_pages) if shard else keyed_pages,
            universe,
            shard,
            num_shards,
        )
    release_materialized(universe)

    rule = _longest_match(is_rule=True)
    domain = _longest_match(is_rule=False)
    verdict = coalesce(rule["verdict"], domain["verdict"], lit(ALLOW))
    with_verdicts = keyed_pages.withColumns(
        {"rule": rule["text"], "verdict": verdict, "blocked_domain": domain["text"]}
    )
    return with_verdicts.drop("keys", "fitting")


def _entry_struct(
    is_rule: Column, verdict: Column, host: Column, path: Column
) -> Column:
    return struct(
        is_rule.alias("is_rule"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _build_filter_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    verdict = when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    rule_entry = _entry_struct(
        lit(True), verdict, _ascii_lower(col("host")), coalesce("path", lit(""))
    )
    domain_entry = _entry_struct(
        lit(False), lit(BLOCK), _ascii_lower(col("domain")), lit("")
    )
    return (
        rules.select(rule_entry.alias("entry"))
        .union(blocked_domains.select(domain_entry))
        .filter("entry.host <> ''")
    )


def _candidate_entries(entries: DataFrame) -> Column:
    """Build lookup keys by truncating a URL to each distinct entry shape (host label count and path length)."""
    label_count = size(split("entry.host", r"\."))
    path_length = length("entry.path")
    shape = struct(
        "entry.is_rule",
        "entry.verdict",
        label_count.alias("labels"),
        path_length.alias("characters"),
    )
    distinct_shapes = entries.agg(collect_set(shape).alias("shapes"))
    shapes = from_json(
        lit(distinct_shapes.select(to_json("shapes")).first()[0]),
        distinct_shapes.schema["shapes"].dataType,
    )

    def truncate_url(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        return _entry_struct(
            shape["is_rule"], shape["verdict"], host, left("path", shape["characters"])
        )

    return transform(shapes, truncate_url)


def _with_matching_entries(
    keyed_pages: DataFrame, universe: DataFrame, shard: int, num_shards: int
) -> DataFrame:
    """Append each page's ``keys`` that are listed in this shard to its matching entries (``fitting``)."""

    def in_shard(digest: Column) -> Column:
        return pmod(digest["high"], lit(num_shards)) == shard

    cascade = build_cascade(universe.filter(in_shard(col("digest"))))
    flagged = keyed_pages.withColumn(
        "flags", cascade.flags(keyed_pages.sparkSession, transform("keys", key_digest))
    )
    matched_keys = F.filter(
        "keys", lambda key, index: col("flags")[index] & in_shard(key_digest(key))
    )
    return flagged.withColumn("fitting", concat("fitting", matched_keys)).drop("flags")


def _longest_match(is_rule: bool) -> Column:
    def build_sort_key(entry: Column) -> Column:
        text = concat(entry["host"], entry["path"])
        return struct(
            length(text).alias("length"),
            entry["verdict"].alias("verdict"),
            text.alias("text"),
        )

    return array_max(
        transform(
            F.filter("fitting", lambda entry: entry["is_rule"] == is_rule),
            build_sort_key,
        )
    )
