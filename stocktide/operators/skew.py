"""Skew mitigation for joins and scans where a single key or file holds most of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stocktide.session import shuffle_partitions

MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 4
# Replicating a dimension row is not worthwhile for fewer fact rows than this.
MIN_FACTS_PER_SALT = 32
# Below this size, a single task is faster than a shuffle.
MIN_REPARTITION_BYTES = 1 << 20
# Typical Parquet row group size. Parquet scans are split by row group.
ROW_GROUP_BYTES = 128 << 20

_SALT = "_salt"


def salt(df: DataFrame, row_id: str) -> Column:
    """Return a deterministic salt that distributes a key's rows across the session's shuffle partitions."""
    return pmod(
        xxhash64(row_id), lit(SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession))
    ).cast("int")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join fact rows, identified by ``row_id``, to a dimension with few rows per key. Join key types must match.

    The dimension is broadcast if the total size of its sources is within the session's broadcast threshold.
    Otherwise, the fact table's hot keys are salted. If the result of :func:`find_hot_keys` is already
    available, pass it as ``hot`` to avoid recounting the keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    spark = facts.sparkSession
    keys = _normalize_join_keys(on)
    if facts.select(keys).dtypes != dimension.select(keys).dtypes:
        raise TypeError(f"the two sides of a lookup differ in the type of {keys}")
    if (
        _source_bytes(dimension)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return facts.join(broadcast(dimension), keys, how)

    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(dimension, keys, how)
    key_hash = xxhash64(*keys)
    salt_counts = create_map(
        *(lit(number).cast("long") for entry in hot.items() for number in entry)
    )
    num_salts = when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)
    salted_facts = facts.withColumn(_SALT, pmod(xxhash64(row_id), num_salts))
    replicated_dimension = dimension.withColumn(
        _SALT, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, _SALT], how).drop(_SALT)


def find_hot_keys(
    facts: DataFrame,
    on: str | Sequence[str],
    weight: str | None = None,
    shares_per_task: int = 1,
) -> dict[int, int]:
    """Return a mapping of key hash to salt count for keys that exceed the average row count per task.

    For pre-aggregated input, ``weight`` names the column holding the number of facts each row represents.
    ``shares_per_task`` multiplies the effective task count, which lowers the hot key threshold.
    """
    num_tasks = shares_per_task * shuffle_partitions(facts.sparkSession)
    weighted_keys = facts.select(
        xxhash64(*_normalize_join_keys(on)).alias("key"),
        (col(weight) if weight else lit(1)).alias("facts"),
    )
    # The rollup's grand total sorts first, and fewer than ``num_tasks`` keys can exceed the per-task average.
    counts = (
        weighted_keys.rollup("key")
        .agg(F.sum("facts").alias("facts"))
        .orderBy(desc("facts"), "key")
    )
    top_counts = dict(counts.take(1 + min(num_tasks, MAX_HOT_KEYS)))
    rows_per_task = top_counts.pop(None, 0) / num_tasks
    rows_per_salt = max(rows_per_task / SALTS_PER_PARTITION, MIN_FACTS_PER_SALT)
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_counts.items()
        if count > max(rows_per_task, rows_per_salt)
    }


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def repartition_small_scan(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a scan that is too small to use all cores. Call this before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        MIN_REPARTITION_BYTES <= _source_bytes(df) < cores * ROW_GROUP_BYTES
        and len(df.inputFiles()) < cores
    )
    return df.repartition(cores, row_id) if needs_repartition else df


def _source_bytes(df: DataFrame) -> int:
    """Estimate the total size of ``df``'s sources. A source of unknown size, such as a database, counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )
