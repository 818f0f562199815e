"""The ``load_audit`` table: one row per table of a committed load, and one per failed run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stocktide.functions.aggregates import total
from stocktide.functions.cells import quoted
from stocktide.operators.cleansing import match_columns
from stocktide.operators.reshape import union_by_name
from stocktide.sources.store import Snapshot, TableStore, Transaction
from stocktide.sources.tables import create_literal_df
from stocktide.specs import STORED_TABLES, TableSpec

AUDIT_TABLE = "load_audit"

_RUN_FIELDS = "version bigint, committed boolean, cause string"
_TABLE_FIELDS = (
    "table_name string, unmapped_columns array<string>, absent_columns array<string>"
)
_COUNT_COLUMNS = (
    "rows_before",
    "rows_read",
    "rows_loaded",
    "rows_rejected",
    "control_total",
)
_SCHEMA = ", ".join(
    [_RUN_FIELDS, _TABLE_FIELDS, *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


@contextmanager
def audited(store: TableStore) -> Iterator[Transaction]:
    """Open a transaction. If it fails, record the cause in the audit table and re-raise."""
    try:
        with store.transaction() as txn:
            yield txn
    except Exception as error:
        with store.transaction() as audit_txn:
            audit_txn.create(AUDIT_TABLE, StructType.fromDDL(_SCHEMA))
            cause = f"{type(error).__name__}: {error}"
            audit_txn.append(
                AUDIT_TABLE,
                create_literal_df(
                    store.spark, [(audit_txn.version, False, cause)], _RUN_FIELDS
                ),
            )
        raise


def write_load_audit(
    txn: Transaction, sheets: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> None:
    """Append an audit row per loaded table, with counts taken from its files. Only control columns are read."""
    audit_rows, metric_dfs = [], []
    for spec in specs:
        match = match_columns(sheets[spec.name], spec)
        audit_rows.append(
            (
                txn.version,
                True,
                None,
                spec.name,
                match.unmapped,
                match.absent,
                *[0] * len(_COUNT_COLUMNS),
            )
        )
        metric_dfs += [
            _select_audit_metrics(sheets[spec.name], spec, "rows_read"),
            _select_audit_metrics(
                txn.read(spec.name), spec, "rows_loaded", with_control=True
            ),
            _select_audit_metrics(txn.read(spec.rejects_name), spec, "rows_rejected"),
        ]
        if spec.name in txn.base.tables:
            metric_dfs.append(
                _select_audit_metrics(txn.base.read(spec.name), spec, "rows_before")
            )
    metadata = create_literal_df(txn.spark, audit_rows, _SCHEMA)
    agg_exprs = (
        (total if name in _COUNT_COLUMNS else F.max)(name).alias(name)
        for name in metadata.columns
        if name != "table_name"
    )
    txn.append(
        AUDIT_TABLE,
        union_by_name([metadata, *metric_dfs])
        .groupBy("table_name")
        .agg(*agg_exprs)
        .select(metadata.columns),
    )


def summarize_audit(snapshot: Snapshot) -> DataFrame:
    """Return per-table audit counts, plus a ``total`` row, for the load that produced the snapshot."""
    return (
        snapshot.read(AUDIT_TABLE)
        .filter(col("version") == snapshot.version)
        .rollup("table_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna({"table_name": "total"})
    )


def compute_table_totals(
    snapshot: Snapshot, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Compute each table's ``row_count`` and ``control_total`` from the data in the snapshot."""
    table_names = create_literal_df(
        snapshot.spark, [[spec.name] for spec in specs], "table_name string"
    )
    metric_dfs = (
        _select_audit_metrics(
            snapshot.read(spec.name), spec, "row_count", with_control=True
        )
        for spec in specs
    )
    return (
        union_by_name([table_names, *metric_dfs])
        .groupBy("table_name")
        .agg(
            total("row_count").alias("row_count"),
            total("control_total").alias("control_total"),
        )
    )


def _select_audit_metrics(
    df: DataFrame, spec: TableSpec, count_column: str, with_control: bool = False
) -> DataFrame:
    control_expr = (
        quoted(spec.control_column) if with_control and spec.control_column else "NULL"
    )
    return df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"1L AS {count_column}",
        f"BIGINT({control_expr}) AS control_total",
    )
