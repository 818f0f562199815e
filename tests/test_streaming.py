"""Test that streaming results match batch results regardless of batching, input order, restarts and replays."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stocktide.plans.loading.ingest import (
    INTAKE_LOG,
    NoUsableWorkbook,
    ingest_folder,
    ingest_staged,
)
from stocktide.sources.files import HadoopFolder
from stocktide.sources.store import TableStore
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS, STORED_TABLES
from stocktide.streaming import queries, sql
from stocktide.streaming.demand import SHORTAGE_ALERTS
from stocktide.streaming.intake import watch_workbooks
from tests.awkward import append_parquet_file, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.xlsx_samples import (
    has_required_sheets,
    extract_mapped_rows,
    extract_workbooks,
)

STREAMED_TABLES = (
    ORDERS.name,
    SHIPMENTS.name,
    ORDERS.sheet_table,
    SHIPMENTS.sheet_table,
)


@contextmanager
def crashing_after_the_next_commit() -> Iterator[None]:
    """Simulate a crash after the table commit but before Spark records the micro-batch in its commit log."""
    original_publish = HadoopFolder.publish_text

    def publish_then_crash(*args) -> None:
        original_publish(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopFolder, "publish_text", publish_then_crash)
        yield


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.stream_order_validation, sql.STREAM_ORDER_VALIDATION_SQL),
        (queries.stream_shipment_consolidation, sql.STREAM_SHIPMENT_CONSOLIDATION_SQL),
        (queries.stream_latest_order_lines, sql.STREAM_LATEST_ORDER_LINES_SQL),
        (queries.stream_weekly_demand, sql.STREAM_WEEKLY_DEMAND_SQL),
        (queries.stream_shortage_alerts, sql.STREAM_SHORTAGE_ALERTS_SQL),
    ],
    ids=["validation", "shipments", "latest lines", "weekly demand", "alerts"],
)
def test_micro_batching_and_crash_recovery_do_not_change_result(
    spark, store, tmp_path, awkward_rows, query, expected
):
    data_path = tmp_path / "data"
    data_dir = write_tables(
        data_path,
        awkward_rows | {name: awkward_rows[name][::3] for name in STREAMED_TABLES},
    )
    with crashing_after_the_next_commit():
        query(spark, data_dir, store.root)
    for name in STREAMED_TABLES:
        append_parquet_file(data_path, name, awkward_rows[name][1::3])
        append_parquet_file(data_path, name, awkward_rows[name][2::3])
    assert_matches_sql(
        query(spark, data_dir, store.root, files_per_batch=1), data_dir, expected
    )
    assert store.latest_version() == 3


def test_shortage_alert_is_raised_without_movements_and_cleared_by_shipment(
    spark, store, tmp_path
):
    data_path = tmp_path / "data"
    data_dir = write_tables(
        data_path,
        {"product_info": [{"part_no": "A", "month_end_stock": -2, "src_row": 1}]},
    )
    assert collect_rows(
        queries.stream_shortage_alerts(spark, data_dir, store.root)
    ) == [("A", date(2025, 3, 1), 181, -2)]
    append_parquet_file(
        data_path,
        SHIPMENTS.name,
        [{"shipment_key": "A1", "part_no": "A", "qty": 2, "eta": date(2025, 3, 1)}],
    )
    assert (
        collect_rows(queries.stream_shortage_alerts(spark, data_dir, store.root)) == []
    )


def test_micro_batch_recomputes_and_writes_only_affected_main_parts(
    spark, store, tmp_path
):
    data_path = tmp_path / "data"
    first_day = date(2025, 3, 1)
    tables = {
        "product_info": [
            {"part_no": part, "month_end_stock": -2, "src_row": 1}
            for part in ("A", "A(free)", "B")
        ],
        "product_aliases": [
            {"variant_no": "A(free)", "main_no": "A", "kind": "pair", "rule_no": 1}
        ],
    }
    data_dir = write_tables(data_path, tables)
    queries.stream_shortage_alerts(spark, data_dir, store.root)
    append_parquet_file(
        data_path,
        SHIPMENTS.name,
        [{"shipment_key": "A1", "part_no": "A(free)", "qty": 3, "eta": first_day}],
    )
    alerts_df = queries.stream_shortage_alerts(spark, data_dir, store.root)
    assert sorted(collect_rows(alerts_df)) == [
        ("A", first_day, 181, -1),
        ("B", first_day, 181, -2),
    ]
    last_batch_df = spark.read.parquet(
        store.snapshot().tables[SHORTAGE_ALERTS].folders[-1]
    )
    assert collect_rows(last_batch_df.select("part_no")) == [("A",)]


def test_each_workbook_is_staged_exactly_once_or_rejected(
    store: TableStore, tmp_path: Path, sample_dir
):
    workbooks = extract_workbooks(sample_dir, tmp_path / "outbox")
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()

    def copy_to_landing_dir(names: list[str]) -> None:
        for name in names:
            (landing_dir / name).write_bytes((tmp_path / "outbox" / name).read_bytes())

    watch_workbooks(str(landing_dir), store)
    assert store.read(INTAKE_LOG).isEmpty()
    with pytest.raises(NoUsableWorkbook):
        ingest_staged(store)
    copy_to_landing_dir(list(workbooks)[1::2])
    with crashing_after_the_next_commit():
        watch_workbooks(str(landing_dir), store)
    copy_to_landing_dir(list(workbooks)[::2])
    watch_workbooks(str(landing_dir), store)
    assert store.read(INTAKE_LOG).count() == len(workbooks)
    (landing_dir / "empty.xlsx").touch()
    valid_name = next(
        name for name, sheets in workbooks.items() if has_required_sheets(sheets)
    )
    for hidden_name in ("_march.xlsx", ".april.xlsx"):
        (landing_dir / hidden_name).write_bytes((landing_dir / valid_name).read_bytes())
        workbooks[hidden_name] = workbooks[valid_name]
    watch_workbooks(str(landing_dir), store)

    def get_expected_outcome(sheets: dict | None) -> str:
        if sheets is None:
            return "unreadable"
        return "staged" if has_required_sheets(sheets) else "incomplete"

    log_rows = store.read(INTAKE_LOG).collect()
    expected = [
        (name, get_expected_outcome(sheets))
        for name, sheets in (workbooks | {"empty.xlsx": None}).items()
    ]
    assert_same_rows([(row.src_file, row.outcome) for row in log_rows], expected)
    assert all((row.reason is None) == (row.outcome == "staged") for row in log_rows)
    for spec in STORED_TABLES:
        expected_staged_rows = [
            (name, *row.values())
            for name, sheets in workbooks.items()
            if get_expected_outcome(sheets) == "staged"
            for row in extract_mapped_rows(sheets, spec)
        ]
        assert_same_rows(
            collect_rows(store.read(spec.staging_name)), expected_staged_rows
        )
        assert sum(row[f"{spec.name}_rows"] for row in log_rows) == len(
            expected_staged_rows
        )

    from_folder_df = ingest_folder(TableStore(store.spark), str(landing_dir)).read(
        PRODUCTS.name
    )
    from_staging_df = ingest_staged(store, [PRODUCTS]).read(PRODUCTS.name)
    assert_same_rows(
        *(
            collect_rows(df.select(PRODUCTS.column_names))
            for df in (from_staging_df, from_folder_df)
        )
    )
