"""Load workbooks into the stored tables, directly from files or from previously staged rows.

In both cases files are ordered by name, and consolidation and key constraints apply across all files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktide.operators.ordering import number_rows
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import join_dimension
from stocktide.plans.loading.audit import audited
from stocktide.plans.loading.refresh import load_sheets
from stocktide.session import release_materialized, materialize
from stocktide.sources.store import Snapshot, TableStore
from stocktide.sources.workbooks import (
    filter_complete_files,
    summarize_file_outcomes,
    scan_workbooks,
    extract_sheet_rows,
    list_workbook_files,
)
from stocktide.sources.xlsx_reader import MAX_ROWS
from stocktide.specs import STORED_TABLES, TableSpec

SKIPPED_FILES = "skipped_files"
INTAKE_LOG = "workbook_intake"


class NoUsableWorkbook(ValueError):
    """Raised when no input workbook is usable, since loading would only empty the tables."""


def ingest_folder(
    store: TableStore,
    path: str,
    specs: Sequence[TableSpec] = STORED_TABLES,
    allow_empty: bool = False,
) -> Snapshot:
    """Overwrite the tables in ``specs`` from a workbook or a folder of workbooks, reading only the required sheets.

    Files that are unreadable or missing a required sheet are skipped and listed in ``skipped_files``. If
    no files remain, the run fails and leaves the target tables unchanged, unless ``allow_empty`` is set.
    """
    try:
        with audited(store) as txn:
            chunks = materialize(
                scan_workbooks(list_workbook_files(store.spark, path), specs)
            )
            outcomes = summarize_file_outcomes(chunks, specs).select(
                "src_file", "outcome", "reason"
            )
            skipped = txn.stage(SKIPPED_FILES, outcomes.filter("outcome <> 'staged'"))
            txn.recreate(SKIPPED_FILES, skipped)
            valid_chunks = filter_complete_files(chunks, specs)
            if not allow_empty and valid_chunks.isEmpty():
                raise NoUsableWorkbook(
                    f"{path} has no readable workbook with the needed sheets; see {SKIPPED_FILES}"
                )
            sheets = {
                spec.name: extract_sheet_rows(valid_chunks, spec) for spec in specs
            }
            load_sheets(
                txn,
                sheets,
                specs,
                prepare=partial(_with_row_id, turns=_rank_source_files(valid_chunks)),
            )
    except NoUsableWorkbook:
        store.publish(SKIPPED_FILES, skipped)
        raise
    release_materialized(chunks)
    return txn


def ingest_staged(
    store: TableStore,
    specs: Sequence[TableSpec] = STORED_TABLES,
    allow_empty: bool = False,
) -> Snapshot:
    """Overwrite the tables from all rows staged so far by the drop folder watcher.

    The run fails if no workbook has been staged, unless ``allow_empty`` is set.
    """
    with audited(store) as txn:
        if (
            not allow_empty
            and txn.read(INTAKE_LOG).filter("outcome = 'staged'").isEmpty()
        ):
            raise NoUsableWorkbook(f"no workbook has been staged; see {INTAKE_LOG}")
        sheets = {spec.name: txn.read(spec.staging_name) for spec in specs}
        load_sheets(
            txn,
            sheets,
            specs,
            prepare=partial(
                _with_row_id, turns=_rank_source_files(union_by_name(sheets.values()))
            ),
        )
    return txn


def _rank_source_files(rows: DataFrame) -> DataFrame:
    return number_rows(rows.select("src_file").distinct(), "file_no", ["src_file"])


def _with_row_id(rows: DataFrame, turns: DataFrame) -> DataFrame:
    """Derive ``row_id`` from the file rank in ``turns`` and the source row number, which avoids sorting the rows."""
    row_id = col("file_no") * MAX_ROWS + col("src_row")
    return (
        join_dimension(rows, turns, "src_file", "src_row")
        .withColumn("row_id", row_id)
        .drop("file_no")
    )
