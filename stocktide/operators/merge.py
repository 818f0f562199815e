"""Upserts and change detection between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline_outer, lit, struct, when


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, struct(*columns).alias(name))

    return pack_as_struct(old, "old").join(pack_as_struct(new, "new"), key, "full")


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    columns: Sequence[str],
    insert_only_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert whole rows by key, without deleting any. Both inputs must have unique, non-null keys.

    The ``insert_only_columns`` are set on insert and never updated. ``outcome`` is ``inserted``,
    ``updated``, ``unchanged``, or ``kept`` for an existing row with no incoming match.
    """
    old, new = col("old"), col("new")
    old_values, new_values = (
        struct(*(side[name].alias(name) for name in columns)) for side in (old, new)
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old_values.eqNullSafe(new_values), "unchanged")
        .otherwise("updated")
    )
    latest = coalesce(new, old)
    original = coalesce(old, new)
    return _join_old_and_new(
        existing, incoming, key, [*columns, *insert_only_columns]
    ).select(
        key,
        *(latest[name].alias(name) for name in columns),
        *(original[name].alias(name) for name in insert_only_columns),
        outcome.alias("outcome"),
    )


def compute_change_set(
    existing: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``added`` or ``removed`` key and one per ``changed`` value.

    Rows for changed values include the old and new value as strings.
    """
    old, new = col("old"), col("new")
    value_pairs = array(
        *(
            struct(
                lit(name).alias("column_name"),
                old[name].cast("string").alias("old_value"),
                new[name].cast("string").alias("new_value"),
            )
            for name in columns
        )
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _join_old_and_new(existing, incoming, key, columns)
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            change_type.alias("change_type"),
            inline_outer(when(change_type == "changed", value_pairs)),
        )
        .filter("change_type <> 'changed' OR NOT old_value <=> new_value")
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )
