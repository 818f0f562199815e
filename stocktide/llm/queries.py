"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from stocktide.llm.capture_index import index_captures
from stocktide.llm.corpus import read_corpus
from stocktide.llm.decontamination import find_leaks
from stocktide.llm.jaccard_join import near_duplicate_components
from stocktide.llm.language_id import identify_languages, train_language_model
from stocktide.llm.mixing import MixtureLevel, MixtureConfig, select_mixture
from stocktide.llm.secret_scan import STRONG_DETECTORS, scan_secrets
from stocktide.llm.shingle_sets import SimilarityConfig
from stocktide.llm.substring_dedup import remove_repeated_windows
from stocktide.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from stocktide.llm.warc import read_archives, write_archives
from stocktide.session import new_folder
from stocktide.sources.tables import create_literal_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Tracking, adult, gambling, pharmacy and link spam sites, which move between top-level domains.
SPAM_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}" for site in SPAM_SITES for tld in ("com", "net", "org")
)

# The corpus records only each document's source, so map sources to domains here.
DOMAIN_OF_SOURCE = """
    CASE WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'books'
         WHEN source IN ('src5', 'src6') THEN 'reference'
         WHEN source IN ('src7', 'src8', 'src9') THEN 'news'
         ELSE 'web' END"""
TRAINING_MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain",
            {"web": 0.45, "books": 0.25, "reference": 0.18, "news": 0.12},
            expression=DOMAIN_OF_SOURCE,
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, default=0.02
        ),
        MixtureLevel("source"),
    ),
    max_epochs=3,
    seed=42,
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong-detector findings, plus the spans of all findings."""
    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda finding: finding["is_linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_windows(read_corpus(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of the documents held out."""
    docs = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents by epoch using the training mixture weights and a token budget equal to the corpus size."""
    samples = select_mixture(read_corpus(spark, data_dir), TRAINING_MIXTURE)
    level_cols = [
        col("path")[depth].alias(level.name)
        for depth, level in enumerate(TRAINING_MIXTURE.levels)
    ]
    return samples.select(
        "doc_id", *level_cols, "n_tokens", "epoch", "tokens_taken", "draw_order"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the rule or blocklisted domain that determined it."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    blocked_domains = create_literal_df(spark, zip(BLOCKED_DOMAINS), "domain string")
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), rules, blocked_domains
    )


def warc_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, read them back and return their capture index."""
    archive_dir = target or new_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    index = index_captures(read_archives(spark, archive_dir))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(
        *record_cols,
        "url_key",
        "captured_at",
        "position",
        "capture_no",
        "archive",
        "offset",
        "length",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 85% on four-word shingles."""
    clusters = near_duplicate_components(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4, min_percent=85)
    )
    return clusters.drop("text_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    doc_leaks = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )
