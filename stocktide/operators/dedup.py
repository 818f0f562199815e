"""Deduplication by key, using an explicit sort order so results do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from stocktide.operators.skew import SALTS_PER_PARTITION, find_hot_keys, salt

_HEAT, _FIRST_HEAT = "_heat", "_first_heat"


def keep_first(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare as equal.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def flag_first(
    df: DataFrame,
    flag_column: str,
    keys: Sequence[str | Column],
    row_id: str,
    eligible: Column,
    validate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Flag the eligible row with the lowest ``row_id`` per key in ``flag_column``, keeping all rows.

    Keys are counted to detect skew, then the rows are shuffled once. Hot keys are salted so no task receives
    all their duplicates, and a broadcast join identifies the salt bucket holding the first eligible row.

    The row-wise ``validate`` transform may add columns used by ``eligible`` and must preserve unknown columns.
    It runs after the shuffle and sort, so neither has to carry the added columns.
    """
    key_columns = [f"_key_{index}" for index in range(len(keys))]
    keyed = df.select("*", *keys).toDF(*df.columns, *key_columns)
    hot_keys = find_hot_keys(keyed, key_columns, shares_per_task=SALTS_PER_PARTITION)
    is_hot = xxhash64(*key_columns).isin(list(hot_keys))
    salted = keyed.withColumn(_HEAT, when(is_hot, salt(df, row_id)))
    partition_keys = [*key_columns, _HEAT] if hot_keys else key_columns
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(row_id)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    validated = validate(
        salted.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, row_id
        )
    )
    flagged = validated.withColumn(
        flag_column, eligible & (count_if(eligible).over(window) == 1)
    )
    if hot_keys:
        # Safe to broadcast: one row per hot key, and hot keys are capped. Struct equality makes the join null-safe.
        first_rows = keep_first(
            validate(salted.filter(is_hot)).filter(eligible), key_columns, [row_id]
        )
        first_buckets = broadcast(
            first_rows.select(struct(*partition_keys).alias(_FIRST_HEAT))
        )
        joined = flagged.join(
            first_buckets, struct(*partition_keys) == col(_FIRST_HEAT), "left"
        )
        flagged = joined.withColumn(
            flag_column, col(flag_column) & (isnull(_HEAT) | isnotnull(_FIRST_HEAT))
        )
    return flagged.drop(*key_columns, _HEAT, _FIRST_HEAT)
