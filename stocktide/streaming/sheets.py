"""Streaming jobs that validate raw sheet rows, consolidate them or deduplicate them to the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.order_lines import ship_day
from stocktide.operators.skew import repartition_small_scan
from stocktide.operators.validation import (
    RAW,
    check_rows,
    coerce_cells,
    consolidate,
    require_values,
)
from stocktide.plans.loading.refresh import stage_validated_rows
from stocktide.sources.store import TableStore, Transaction
from stocktide.specs import ORDERS, LINEAGE_COLUMNS, SHIPMENTS
from stocktide.streaming.sink import write_to_store

ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS = "quarantined_orders"
CONSOLIDATED_SHIPMENTS = "consolidated_shipments"
CURRENT_ORDER_LINES = "current_order_lines"
REJECTED_ORDER_LINES = "order_lines_set_aside"

_LINE_KEY = ["estimate_no", "part_no"]
_LINE_VERSION_COLUMNS = ["row_id", "saved_at", "status", "quantity", "ship_day"]


def validate_orders(
    raw_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append valid, typed rows to ``accepted_orders`` and invalid rows to ``quarantined_orders`` with reasons."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        accepted, rejected = stage_validated_rows(
            txn, check_rows(repartition_small_scan(batch, "row_id"), ORDERS), ORDERS
        )
        txn.append(
            ACCEPTED_ORDERS, accepted.select([*LINEAGE_COLUMNS, *ORDERS.column_names])
        )
        txn.append(QUARANTINED_ORDERS, rejected)

    return write_to_store(raw_df, store, ACCEPTED_ORDERS, process_batch, interval)


def consolidate_shipments(
    raw_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert one aggregated row per part and arrival date into ``consolidated_shipments``.

    The state keeps fractional quantities; only the output is truncated, and is null on 32-bit overflow.
    """
    rule = SHIPMENTS.consolidation
    consolidated = (
        consolidate(coerce_cells(raw_df, SHIPMENTS), SHIPMENTS)
        .withColumn(rule.total, col(rule.total).try_cast("int"))
        .withColumnRenamed("row_id", "first_row_id")
        .drop(RAW)
    )

    def process_batch(updates: DataFrame, txn: Transaction) -> None:
        txn.upsert(CONSOLIDATED_SHIPMENTS, updates, rule.keys)

    return write_to_store(
        consolidated, store, CONSOLIDATED_SHIPMENTS, process_batch, interval
    )


def track_order_lines(
    raw_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the most recently saved version of each estimate and part into ``current_order_lines``.

    The table itself is the state: a batch reads and rewrites only the stored rows matching its keys, so its
    cost does not grow with the table. Invalid rows and rows with null keys go to ``order_lines_set_aside``.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        validated = require_values(
            check_rows(repartition_small_scan(batch, "row_id"), ORDERS), _LINE_KEY
        )
        accepted, rejected = stage_validated_rows(txn, validated, ORDERS)
        txn.append(REJECTED_ORDER_LINES, rejected)
        versions = (
            accepted.read(txn.spark)
            .withColumn("ship_day", ship_day())
            .selectExpr(*_LINE_KEY, *_LINE_VERSION_COLUMNS, "1L AS versions")
        )
        if CURRENT_ORDER_LINES in txn.tables:
            versions = versions.unionByName(
                txn.read_matching(CURRENT_ORDER_LINES, versions)
            )
        txn.upsert(CURRENT_ORDER_LINES, _get_latest_versions(versions), _LINE_KEY)

    return write_to_store(raw_df, store, CURRENT_ORDER_LINES, process_batch, interval)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_then_lowest_id = struct("saved_at", bitwise_not("row_id"))
    latest_version = max_by(struct(_LINE_VERSION_COLUMNS), latest_then_lowest_id)
    return (
        versions.groupBy(_LINE_KEY)
        .agg(latest_version.alias("line"), F.sum("versions").alias("versions"))
        .select(*_LINE_KEY, "line.*", "versions")
    )
