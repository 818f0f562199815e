"""Ingest workbooks from a drop folder into staging tables as the files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktide.plans.loading.ingest import INTAKE_LOG
from stocktide.session import run_in_parallel
from stocktide.sources import workbooks
from stocktide.sources.listings import stream_listing
from stocktide.sources.store import TableStore, Transaction
from stocktide.specs import STORED_TABLES, TableSpec
from stocktide.streaming.sink import write_to_store


def watch_workbooks(
    folder: str,
    store: TableStore,
    interval: str | None = None,
    specs: Sequence[TableSpec] = STORED_TABLES,
) -> StreamingQuery:
    """Atomically append each new workbook's raw mapped cells to one staging table per sheet.

    ``workbook_intake`` logs every file with its outcome, the reason if it was skipped, and its row counts.
    Each batch anti-joins file names against that log, so only new files are opened, in the executor tasks.
    A file is read only once, so give it its ``.xlsx`` name only after it is fully written.
    """

    def process_batch(files: DataFrame, txn: Transaction) -> None:
        if INTAKE_LOG in txn.tables:
            files = files.join(txn.read(INTAKE_LOG), "src_file", "left_anti")
        chunks = workbooks.scan_workbooks(files, specs).persist()
        try:
            txn.append(INTAKE_LOG, workbooks.summarize_file_outcomes(chunks, specs))
            valid_chunks = workbooks.filter_complete_files(chunks, specs)
            staged = {
                spec.staging_name: workbooks.extract_sheet_rows(valid_chunks, spec)
                for spec in specs
            }
            run_in_parallel(
                txn.spark, lambda name: txn.append(name, staged[name]), list(staged)
            )
        finally:
            chunks.unpersist()

    file_stream = workbooks.with_src_file(
        stream_listing(store.spark, folder, workbooks.SUFFIX)
    )
    return write_to_store(file_stream, store, INTAKE_LOG, process_batch, interval)
