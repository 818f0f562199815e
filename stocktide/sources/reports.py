"""Report storage at predictable paths based on the run time: ``<root>/<report>/<yyyy-MM-dd_HH-mm>/``."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stocktide.operators.reshape import union_by_name
from stocktide.sources.files import HadoopFolder
from stocktide.sources.store import TableStore

SUPERSEDED = "_superseded"


def run_stamp(run_time: datetime) -> str:
    return run_time.strftime("%Y-%m-%d_%H-%M")


def archive_superseded(root: HadoopFolder, name: str) -> None:
    """Move an outdated report file or folder to the ``_superseded`` archive."""
    root.move(name, f"{SUPERSEDED}/{name}.{uuid.uuid4().hex[:8]}")


def write_report(
    report: DataFrame,
    store: TableStore,
    name: str,
    run_time: datetime,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a report to ``<name>/<yyyy-MM-dd_HH-mm>`` as Parquet or CSV, and read it back.

    Output is staged and moved into place once complete. A rerun replaces only that run's report.
    """
    root = HadoopFolder(store.spark, store.root)
    report_path = f"{name}/{run_stamp(run_time)}"
    with store.transaction() as txn:
        staged = txn.stage("_drafts", report, file_format)
        if root.has(report_path):
            archive_superseded(root, report_path)
        root.move(staged.folders[0].removeprefix(f"{root.uri}/"), report_path)
        txn.recreate(
            report_path, replace(staged, folders=(f"{root.uri}/{report_path}",))
        )
    return txn.read(report_path)


def read_reports(store: TableStore, name: str) -> DataFrame:
    """Union all saved runs of a report, adding a ``run_stamp`` column to identify each run."""
    snapshot = store.snapshot()
    prefix = f"{name}/"
    run_dfs = [
        snapshot.read(table).select(
            lit(table.removeprefix(prefix)).alias("run_stamp"), "*"
        )
        for table in sorted(snapshot.tables)
        if table.startswith(prefix)
    ]
    if not run_dfs:
        raise KeyError(f"no {name} report has been saved in {store.root}")
    return union_by_name(run_dfs)
