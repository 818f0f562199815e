"""Fully refresh stored tables from their sheets in a single atomic commit.

Invalid rows never fail a run. They go to ``<table>_rejects`` with their lineage, reject reasons and raw cells.
Any other error fails the whole run and leaves the tables unchanged. Both successful and failed runs
are recorded in the ``load_audit`` table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StructField, StructType

from stocktide.operators.ordering import number_valid_rows
from stocktide.operators.skew import repartition_small_scan
from stocktide.operators.validation import (
    REJECT_COLUMNS,
    check_rows,
    enforce_unique_key,
    with_reject_reasons,
    is_accepted,
    precheck_rows,
)
from stocktide.plans.loading.audit import audited, write_load_audit
from stocktide.session import run_in_parallel
from stocktide.sources.files import HadoopFolder
from stocktide.sources.store import Snapshot, TableFiles, TableStore, Transaction
from stocktide.sources.tables import read_sheet, table_file_name
from stocktide.specs import STORED_TABLES, TableSpec


class SheetUnavailable(LookupError):
    """Raised when a table selected for refresh has no source sheet."""


def import_tables(
    store: TableStore, data_dir: str, specs: Sequence[TableSpec] = STORED_TABLES
) -> TableStore:
    """Initialize a store from the tables in a data folder, skipping those it already has.

    This is a shallow copy. The store references the files without modifying them, and they must remain immutable.
    """
    data_folder = HadoopFolder(store.spark, data_dir)
    with store.transaction() as txn:
        for spec in specs:
            if spec.name not in txn.tables and data_folder.has(
                table_file_name(spec.name)
            ):
                txn.recreate(
                    spec.name,
                    TableFiles(
                        spec.schema,
                        (f"{data_folder.uri}/{table_file_name(spec.name)}",),
                    ),
                )
    return store


def validate_rows(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate all rows of a sheet, and either enforce the table's unique key or assign serial numbers."""
    if not spec.serial:
        return enforce_unique_key(
            repartition_small_scan(sheet, "row_id"), spec, is_checked=False
        )
    check = partial(check_rows, spec=spec)
    precheck = partial(precheck_rows, spec=spec)
    return number_valid_rows(
        sheet, spec.serial, "row_id", check, is_accepted(), precheck
    )


def stage_validated_rows(
    txn: Transaction, validated_rows: DataFrame, spec: TableSpec
) -> tuple[TableFiles, TableFiles]:
    """Stage validated rows in a single write, split into accepted and rejected files."""
    df = with_reject_reasons(validated_rows, spec)
    if spec.position:
        # The position column may share its name with a lineage column, whose value rejected rows must keep.
        source_position = col(spec.position) if spec.position in df.columns else None
        df = df.withColumn(
            spec.position, when(is_accepted(), col("row_id")).otherwise(source_position)
        )
    accepted, rejected = txn.stage_split(spec.name, df, is_accepted())
    return accepted, rejected.select(REJECT_COLUMNS)


def _load_table(
    txn: Transaction, sheet: DataFrame, spec: TableSpec, recreate: bool
) -> None:
    accepted, rejected = stage_validated_rows(txn, validate_rows(sheet, spec), spec)
    # Tables created here include ``row_id`` for lineage; imported tables keep their existing schema.
    include_row_id = (
        recreate
        or spec.name not in txn.tables
        or "row_id" in txn.tables[spec.name].schema.names
    )
    table_files = accepted.select(
        [*spec.schema.names, *(["row_id"] if include_row_id else [])]
    )
    (txn.recreate if recreate else txn.reload)(spec.name, table_files)
    txn.recreate(spec.rejects_name, rejected)


def read_with_row_id(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    """Read a loaded table with ``row_id``, which its data files contain even if the table schema omits it."""
    schema = StructType([*spec.schema, StructField("row_id", LongType())])
    return replace(snapshot.tables[spec.name], schema=schema).read(snapshot.spark)


def load_sheets(
    txn: Transaction,
    sheets: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    recreate: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda sheet: sheet,
) -> None:
    """Within a transaction, load tables in parallel from ``sheets`` (keyed by table name) and audit them.

    ``prepare`` adds columns required by the load. The audit counts the raw sheets to avoid repeating that step.
    """
    if missing := [spec.sheet_table for spec in specs if spec.name not in sheets]:
        raise SheetUnavailable(", ".join(missing))
    run_in_parallel(
        txn.spark,
        lambda spec: _load_table(txn, prepare(sheets[spec.name]), spec, recreate),
        specs,
    )
    write_load_audit(txn, sheets, specs)


def refresh(
    store: TableStore,
    sheets: Mapping[str, DataFrame],
    specs: Sequence[TableSpec] = STORED_TABLES,
    recreate: bool = False,
) -> Snapshot:
    """Overwrite only the tables in ``specs`` and return the committed snapshot.

    Missing tables are created. Existing tables keep their schema unless ``recreate`` is set.
    """
    with audited(store) as txn:
        load_sheets(txn, sheets, specs, recreate)
    return txn


def refresh_from_folder(
    store: TableStore,
    data_dir: str,
    specs: Sequence[TableSpec] = STORED_TABLES,
    recreate: bool = False,
) -> Snapshot:
    """Like :func:`refresh`, but read the scanned sheets from a data folder. Only sheets for ``specs`` are read."""
    with audited(store) as txn:
        load_sheets(
            txn,
            {spec.name: read_sheet(store.spark, data_dir, spec) for spec in specs},
            specs,
            recreate,
        )
    return txn
