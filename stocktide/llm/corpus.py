"""Corpus table schemas, readers and the join keys that link per-document results to their source rows."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from stocktide.operators.dedup import keep_first
from stocktide.operators.skew import repartition_small_scan
from stocktide.session import materialize
from stocktide.sources.tables import table_file_name

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}

# Key documents by id and text hash to distinguish rows with duplicate or null ids.
KEY = ["doc_key", "variant"]
KEY_SCHEMA = "doc_key bigint, variant int"

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a ``SCHEMAS`` table from ``data_dir``, repartitioning it if it has too few files to use all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{table_file_name(name)}")
    return repartition_small_scan(df, df.columns[0])


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _doc_key_columns() -> list[Column]:
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64(_text_or_empty()))
    return [doc_key.alias("doc_key"), F.hash(_text_or_empty()).alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``KEY``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *_doc_key_columns(), col("doc_id").cast("long"), _text_or_empty().alias("text")
    )


def select_keyed_rows(docs: DataFrame, *derived_cols: Column) -> DataFrame:
    """Select ``KEY`` and ``derived_cols``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_doc_key_columns(), struct("*").alias("row"), *derived_cols)


def deduplicate_keyed_rows(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate the output of :func:`select_keyed_rows` on ``KEY`` and ``extra_keys``.

    Ties are broken by a hash of the whole row, so the result does not depend on partitioning.
    """
    return keep_first(rows, [*KEY, *extra_keys], [xxhash64(col("row").cast("string"))])


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files.

    This limits executor disk usage to an operator's largest step rather than the sum of all its steps.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)
