"""Test the CLI end to end, from drop folder ingestion to published reports."""

from __future__ import annotations

from datetime import date

import pytest

from stocktide.cli import main, discover_queries
from stocktide.plans.loading.audit import AUDIT_TABLE
from stocktide.plans.loading.refresh import import_tables
from stocktide.plans.reports.sql import INVENTORY_REPORT_SQL
from stocktide.sources.database import Database
from stocktide.specs import ORDERS
from tests.compare import assert_matches_sql
from tests.xlsx_samples import extract_workbooks


def test_ingest_project_and_export(store, tmp_path, sample_dir, capsys):
    extract_workbooks(sample_dir, tmp_path / "drop")
    main(["ingest", str(tmp_path / "drop"), store.root])
    assert "rows_loaded" in capsys.readouterr().out

    source_args = ["--store", store.root, "--run-time", "2025-04-01T18:30"]
    main(
        [
            "project",
            store.root,
            "--lists",
            sample_dir,
            "--days",
            "9",
            "--format",
            "parquet",
            *source_args,
        ]
    )
    assert (
        store.read("stock_projection/2025-04-01_18-30").select("day").distinct().count()
        == 10
    )
    main(["export", "order_summary", store.root, *source_args])
    assert (
        store.read("order_summary/2025-04-01_18-30").count()
        == store.read(ORDERS.name).count()
    )


def test_publish_to_database_and_generate_reports(spark, store, awkward_dir):
    import_tables(store, awkward_dir)
    spark.conf.set("spark.stocktide.jdbc.url", Database.embedded(spark).url)
    try:
        main(["publish", store.root, "--table-prefix", "my_"])
        source_args = ["--database", "--run-time", "2025-03-15"]
        main(
            [
                "project",
                store.root,
                "--lists",
                awkward_dir,
                "--table-prefix",
                "my_",
                *source_args,
            ]
        )
        main(
            [
                "export",
                "my_order_info",
                store.root,
                "--format",
                "xlsx",
                "--key",
                "line_id",
                *source_args,
            ]
        )
    finally:
        spark.conf.unset("spark.stocktide.jdbc.url")
    assert_matches_sql(
        store.read("stock_matrix/2025-03-15_00-00"), awkward_dir, INVENTORY_REPORT_SQL
    )
    assert store.read("my_order_info_workbooks/2025-03-15_00-00").count() == 1


def test_fatal_error_is_raised_and_audited(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["ingest", str(tmp_path / "nowhere"), store.root])
    assert "nowhere" in store.read(AUDIT_TABLE).first().cause


def test_rejects_unknown_table_before_refresh_starts(store, sample_dir):
    with pytest.raises(SystemExit):
        main(["refresh", sample_dir, store.root, "--only", "products"])
    assert store.latest_version() == 0


def test_runs_query_by_name_with_custom_run_time(spark, tmp_path, sample_dir):
    main(
        [
            "run",
            "goods_in_transit",
            sample_dir,
            "--run-time",
            "2024-06-10",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        str(spark.read.parquet(str(tmp_path / "out")).selectExpr("min(day)").first()[0])
        == "2024-06-01"
    )


def test_run_time_defaults_to_today(spark, tmp_path, awkward_dir):
    main(["run", "horizon_calendar", awkward_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).selectExpr("min(day)").first()[
        0
    ] == date.today().replace(day=1)


def test_database_export_requires_partition_key(store):
    with pytest.raises(SystemExit, match="needs --key"):
        main(["export", "some_view", store.root, "--database"])


def test_rejects_unsupported_query_option(spark, sample_dir):
    with pytest.raises(SystemExit, match="takes no target"):
        main(["run", "stock_cover", sample_dir, "--target", "unused"])


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
