"""Test the table store and report output."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from stocktide import session
from stocktide.plans.reports.summary import export_summary
from stocktide.sources import store as store_module
from stocktide.sources.reports import read_reports, write_report
from stocktide.sources.store import (
    ConcurrentCommitError,
    DefinitionMismatch,
    TableStore,
)
from stocktide.sources.tables import create_literal_df
from tests.awkward import TEXTS
from tests.compare import assert_same_rows, collect_rows

RUN_TIME = datetime(2025, 3, 15, 9, 5, 59)


def test_multi_table_commit_is_atomic_and_old_versions_stay_readable(spark, store):
    store.publish("a", spark.range(1))
    with store.transaction() as txn:
        txn.reload("a", spark.range(2))
        txn.append("b", spark.range(3))
        assert store.read("a").count() == 1 and "b" not in store.snapshot().tables
    assert (
        store.read("a").count(),
        store.read("b").count(),
        store.snapshot(1).read("a").count(),
    ) == (2, 3, 1)


def test_latest_version_increments_with_each_commit(store):
    for version in range(10):
        assert store.latest_version() == version
        with store.transaction():
            pass


def test_concurrent_commit_rejects_stale_transaction(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as stale_txn:
        stale_txn.recreate("a", spark.range(5))
        store.publish("a", spark.range(1))
    assert store.read("a").count() == 1


def test_reload_preserves_schema_and_recreate_replaces_it(spark, store):
    store.publish("t", create_literal_df(spark, [(1, "old")], "id long, note string"))
    with store.transaction() as txn:
        txn.reload("t", spark.range(7, 8))
    assert collect_rows(store.read("t")) == [(7, None)]
    string_id_df = create_literal_df(spark, [["x"]], "id string")
    with pytest.raises(
        DefinitionMismatch, match="id:string"
    ), store.transaction() as txn:
        txn.reload("t", string_id_df)
    assert store.publish("t", string_id_df).dtypes == [("id", "string")]


def test_upserts_keep_latest_value_per_key_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 3)
    expected = {}
    for updates in ({"a": 1, None: 1}, {"a": 2}, {None: 3, "b": 3}, {"b": None}):
        with store.transaction() as txn:
            txn.upsert(
                "t",
                create_literal_df(spark, updates.items(), "key string, value int"),
                ["key"],
            )
        expected |= updates
        assert_same_rows(collect_rows(store.read("t")), list(expected.items()))
    assert len(store.snapshot().tables["t"].folders) == 2


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 3)
    with store.transaction() as txn:
        txn.upsert(
            "t", spark.range(0, 400_000, 1, 1).selectExpr("id", "1 AS value"), ["id"]
        )
    (base_folder,) = txn.tables["t"].folders
    for update in ((7, 2), (8, 0), (9, 3), (7, 4)):
        with store.transaction() as txn:
            txn.upsert(
                "t",
                create_literal_df(spark, [update], "id long, value int"),
                ["id"],
                gone_if="value = 0",
            )
    assert txn.tables["t"].folders[:-1] == (base_folder,)

    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    matched_df = (
        TableStore(no_aqe_spark, store.root)
        .snapshot()
        .read_matching("t", no_aqe_spark.range(6, 10))
    )
    assert sorted(matched_df.collect()) == [(6, 1), (7, 4), (9, 3)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_csv_round_trips_special_characters_nulls_and_empty_strings(spark, store):
    rows = [
        (text, i, text)
        for i, text in enumerate(
            [*TEXTS, '"', '""', "\\N", "\r", "\t", 'a\\"', "x" * 9000]
        )
    ]
    report_df = create_literal_df(spark, rows, "first string, number int, last string")
    assert_same_rows(
        collect_rows(write_report(report_df, store, "notes", RUN_TIME, "csv")), rows
    )


def test_rerun_overwrites_only_its_own_report(spark, store):
    for run_time, value in (
        (RUN_TIME, 1),
        (datetime(2025, 4, 1), 2),
        (RUN_TIME.replace(second=0), 3),
    ):
        write_report(spark.range(value, value + 1), store, "stock", run_time)
    assert_same_rows(
        collect_rows(read_reports(store, "stock")),
        [("2025-03-15_09-05", 3), ("2025-04-01_00-00", 2)],
    )
    for timestamp, value in (("2025-03-15_09-05", 3), ("2025-04-01_00-00", 2)):
        assert collect_rows(
            spark.read.parquet(
                f"{store.root}/stock/{timestamp}", recursiveFileLookup=True
            )
        ) == [(value,)]


def test_failed_write_preserves_previous_report(spark, store):
    write_report(spark.range(1), store, "stock", RUN_TIME)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_report(
            spark.range(3).selectExpr("1 DIV id AS id"), store, "stock", RUN_TIME
        )
    assert collect_rows(spark.read.parquet(f"{store.root}/stock/2025-03-15_09-05")) == [
        (0,)
    ]


def test_named_view_exports_with_header_iso_dates_and_blank_nulls(spark, store):
    rows = [("局", "2025/3/4", date(2025, 1, 2)), ("b", "TBD", None)]
    create_literal_df(
        spark, rows, "site string, desired_date string, order_date date"
    ).coalesce(1).createTempView("mine")
    export_summary("mine", store, RUN_TIME)
    (csv_path,) = Path(store.root.removeprefix("file:")).glob(
        "order_summary/2025-03-15_09-05/*.csv"
    )
    assert list(csv.reader(csv_path.read_text("utf-8").splitlines())) == [
        ["site", "desired_date", "order_date"],
        ["局", "2025-03-04", "2025-01-02"],
        ["b", "", ""],
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = session.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_release_materialized_deletes_only_intermediate_tables(spark, store):
    materialized_df = session.materialize(spark.range(3))
    published_df = store.publish("t", spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (materialized_df, published_df)
    ]
    session.release_materialized(materialized_df, published_df)
    assert [file.exists() for file in files] == [False, True]


@pytest.mark.parametrize(
    ("master", "expected"),
    [("local", True), ("local[*]", True), ("local-cluster[2,1,9]", False)],
)
def test_is_local_only_for_single_jvm_masters(master, expected):
    assert (
        session.is_local(SimpleNamespace(sparkContext=SimpleNamespace(master=master)))
        == expected
    )
