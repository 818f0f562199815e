"""Upsert a newer sheet into a stored table, or preview changes, without a full reload.

Each merge is a single commit. In addition to the table and its rejects, it publishes ``<table>_merge``, which
exposes the same files with an ``outcome`` column. Merges are idempotent: a rerun changes no stored values.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, min_by, struct

from stocktide.operators.dedup import keep_first
from stocktide.operators.merge import compute_change_set, upsert_rows
from stocktide.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.skew import repartition_small_scan
from stocktide.operators.validation import (
    check_rows,
    is_accepted,
    require_values,
    get_valid_rows,
)
from stocktide.plans.loading.audit import audited
from stocktide.plans.loading.refresh import stage_validated_rows
from stocktide.sources.store import TableStore, Transaction
from stocktide.specs import PRODUCTS, SHIPMENTS, TableSpec


def merge_products(store: TableStore, sheet: DataFrame) -> DataFrame:
    """Upsert the latest row per part number by ``saved_at``, so late-arriving files cannot override newer rows."""
    key = PRODUCTS.key
    with audited(store) as txn:
        valid_rows = _stage_accepted_rows(
            txn,
            require_values(
                check_rows(repartition_small_scan(sheet, "row_id"), PRODUCTS), [key]
            ),
            PRODUCTS,
        )
        return _merge(
            txn,
            keep_first(valid_rows, [key], [desc("saved_at"), "row_id"]),
            PRODUCTS,
            key,
        )


def merge_shipments(store: TableStore, sheet: DataFrame) -> DataFrame:
    """Consolidate shipment rows by the stored key and upsert them into the shipment table."""
    key = SHIPMENTS.consolidation.label
    merge_spec = replace(
        SHIPMENTS, consolidation=replace(SHIPMENTS.consolidation, keys=(key,))
    )
    with audited(store) as txn:
        return _merge(
            txn,
            _stage_accepted_rows(
                txn,
                check_rows(repartition_small_scan(sheet, "row_id"), merge_spec),
                merge_spec,
            ),
            merge_spec,
            key,
        )


def _stage_accepted_rows(
    txn: Transaction, validated_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    accepted, rejected = stage_validated_rows(txn, validated_rows, spec)
    txn.recreate(spec.rejects_name, rejected)
    return accepted.read(txn.spark)


def _merge(txn: Transaction, source: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    txn.create(spec.name, spec.schema)
    target = txn.read(spec.name)
    update_columns = [name for name in spec.column_names if name != key]
    preserved_fields = [
        field for field in target.schema if field.name not in (key, *update_columns)
    ]
    null_defaults = {
        field.name: lit(None).cast(field.dataType)
        for field in preserved_fields
        if field.name not in source.columns
    }
    merged = upsert_rows(
        target,
        source.withColumns(null_defaults),
        key,
        update_columns,
        [field.name for field in preserved_fields],
    )
    files = txn.stage(spec.name, merged)
    txn.reload(spec.name, files.select(target.columns))
    txn.recreate(f"{spec.name}_merge", files.select([key, *update_columns, "outcome"]))
    return txn.read(f"{spec.name}_merge")


def product_change_set(products: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates that a full refresh from ``sheet`` would apply to the product master."""
    attributes = [name for name in PRODUCTS.column_names if name != PRODUCTS.key]
    return compute_change_set(
        products, get_valid_rows(sheet, PRODUCTS), PRODUCTS.key, attributes
    )


def product_price_history(sheet: DataFrame) -> DataFrame:
    """Build each part's list price history with validity periods (SCD Type 2), which a full refresh does not retain."""
    prices = (
        check_rows(repartition_small_scan(sheet, "row_id"), PRODUCTS)
        .filter(is_accepted() & isnotnull("part_no") & isnotnull("unit_price"))
        .groupBy("part_no", "saved_at")
        .agg(min_by("unit_price", "row_id").alias("unit_price"))
    )
    partition_by, order_by = ["part_no"], ["saved_at"]
    previous = RunningAggregate(
        F.max, struct("saved_at", "unit_price"), WindowFrame.BEFORE
    )
    changes = with_running_aggregates(
        in_blocks(prices, [*partition_by, *order_by]),
        partition_by,
        order_by,
        previous=previous,
    ).filter("NOT unit_price <=> previous.unit_price")
    versions = with_running_aggregates(
        changes,
        partition_by,
        order_by,
        version_no=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, col("saved_at"), WindowFrame.AFTER),
    )
    return versions.selectExpr(
        "part_no",
        "CAST(version_no AS INT) AS version_no",
        "unit_price",
        "saved_at AS valid_from",
        "valid_to",
    )
