"""Test load guarantees: quarantine, auditing, atomicity and idempotency."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error, when

from stocktide.operators.validation import (
    FAULTS,
    RAW,
    check_rows,
    is_accepted,
    precheck_rows,
)
from stocktide.plans.loading import queries, sql
from stocktide.plans.loading.audit import AUDIT_TABLE, compute_table_totals
from stocktide.plans.loading.refresh import (
    SheetUnavailable,
    import_tables,
    refresh,
    refresh_from_folder,
    validate_rows,
)
from stocktide.plans.reports.queries import load_then_export, load_then_project
from stocktide.sources.store import DefinitionMismatch
from stocktide.sources.tables import read_sheet
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRICE_LIST,
    PRODUCTS,
    SHIPMENTS,
    STORED_TABLES,
    UNIQUE_ORDERS,
)
from tests.awkward import append_parquet_file, with_lineage, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.plans import get_shuffle_columns


def load(store, tmp_path, spec, rows):
    snapshot = refresh_from_folder(
        store,
        write_tables(tmp_path / "data", {spec.sheet_table: with_lineage(rows)}),
        [spec],
    )
    return (
        snapshot.read(spec.name),
        snapshot.read(spec.rejects_name).orderBy("row_id").collect(),
    )


def get_table_files(store) -> dict:
    return {spec.name: store.snapshot().tables[spec.name] for spec in STORED_TABLES}


def test_single_table_loads_overwrite_rows_and_preserve_schemas(
    spark, store, awkward_dir
):
    queries.refresh_all_tables(spark, awkward_dir, store.root)
    for load_table in (
        queries.load_orders,
        queries.load_shipments,
        queries.load_products,
        queries.load_customer_codes,
    ):
        load_table(spark, awkward_dir, store.root)
        expected_sql = getattr(sql, f"{load_table.__name__.upper()}_SQL")
        assert_matches_sql(
            load_table(spark, awkward_dir, store.root), awkward_dir, expected_sql
        )
    assert [files.schema for files in get_table_files(store).values()] == [
        spec.schema for spec in STORED_TABLES
    ]


def test_order_lines_are_numbered_without_materialization(spark, awkward_dir):
    sheet_df = read_sheet(spark, awkward_dir, ORDERS)
    assert set(validate_rows(sheet_df, ORDERS).inputFiles()) == set(
        sheet_df.inputFiles()
    )


@pytest.mark.parametrize(
    "spec", [ORDERS, PRODUCTS, CUSTOMERS], ids=lambda spec: spec.name
)
def test_precheck_accepts_same_rows_as_full_validation(case, spec):
    sheet_df = read_sheet(*case, spec)
    precheck_results, full_results = (
        collect_rows(check(sheet_df, spec).select("row_id", is_accepted()))
        for check in (precheck_rows, check_rows)
    )
    assert_same_rows(precheck_results, full_results)


def test_line_numbers_have_no_gaps_when_normalization_changes_text_length(
    store, tmp_path
):
    # Synthetic values that normalization expands or shrinks to either side of the length limit.
    within_limit = [
        "ﷺ" * 14,
        "ﷺ" * 14 + "xxx",
        f" {'x' * 255} ",
        "ｶﾞ" * 255,
        " " * 300,
        "😀" * 127,
        None,
    ]
    over_limit = ["ﷺ" * 15, "ﷺ" * 14 + "xxxx", "x" * 256, "㍿" * 64, "😀" * 128]
    loaded_df, rejects = load(
        store,
        tmp_path,
        ORDERS,
        [{"recipient": text} for text in (over_limit + within_limit) * 3],
    )
    assert sorted(line.line_id for line in loaded_df.collect()) == list(
        range(1, 3 * len(within_limit) + 1)
    )
    assert [row.reasons for row in rejects] == [{"recipient": "too_long"}] * 3 * len(
        over_limit
    )


def test_reject_reasons_distinguish_invalid_values_null_keys_and_duplicate_keys(
    store, tmp_path
):
    rows = [
        {
            "part_no": "K",
            "unit_price": " abc",
            "lead_days": "3000000000",
            "model": "x" * 256,
        },
        {"part_no": "Ｋ ", "unit_price": "12.9"},
        {"part_no": "K", "unit_price": "13"},
        {"part_no": "N/A"},
    ]
    loaded_df, rejects = load(store, tmp_path, PRODUCTS, rows)
    assert collect_rows(loaded_df.select("part_no", "unit_price", "row_id")) == [
        ("K", 12, 2)
    ]
    assert [(row.src_file, row.src_row, row.reasons) for row in rejects] == [
        (
            "sheet.xlsx",
            2,
            {
                "unit_price": "bad_number",
                "lead_days": "out_of_range",
                "model": "too_long",
            },
        ),
        ("sheet.xlsx", 4, {"part_no": "repeated_key"}),
        ("sheet.xlsx", 5, {"part_no": "null_key"}),
    ]
    assert rejects[0].raw_cells == dict.fromkeys(PRODUCTS.column_names) | rows[0]
    audit = store.read(AUDIT_TABLE).first()
    assert (
        audit.rows_read,
        audit.rows_loaded,
        audit.rows_rejected,
        audit.unmapped_columns,
    ) == (4, 1, 3, ["memo"])


@pytest.mark.parametrize(
    ("ignore_case", "expected"), [(False, ["Acme", "acme"]), (True, ["acme"])]
)
def test_key_case_sensitivity_is_configurable(store, tmp_path, ignore_case, expected):
    spec = replace(CUSTOMERS, ignore_key_case=ignore_case)
    loaded_df, _ = load(
        store, tmp_path, spec, [{"contractor": "acme"}, {"contractor": "Acme"}]
    )
    assert sorted(row.contractor for row in loaded_df.collect()) == expected


def test_shipments_are_consolidated_before_validation(store, tmp_path):
    rows = [
        {"part_no": "AB", "eta": "2025/3/4", "qty": "5.5"},
        {
            "part_no": "ＡＢ",
            "eta": "45720",
            "qty": "6.5",
            "po_no": "P2",
            "eta_year": "2024",
        },
        {"part_no": "AB", "eta": "2025-03-04 10:00:00", "qty": "1,200", "po_no": "P3"},
        {"part_no": "AB", "eta": "TBD"},
        {"part_no": "BIG", "qty": "2e9"},
        {"part_no": "BIG", "qty": "2e9"},
    ]
    loaded_df, rejects = load(store, tmp_path, SHIPMENTS, rows)
    assert_same_rows(
        collect_rows(
            loaded_df.select("shipment_key", "eta", "qty", "po_no", "eta_year")
        ),
        [
            ("AB2025-03-04", date(2025, 3, 4), 12, "P2", "2025"),
            ("AB", None, 0, None, None),
        ],
    )
    (overflow_row,) = rejects
    assert (
        overflow_row.src_row,
        overflow_row.reasons,
        overflow_row.raw_cells["qty"],
    ) == (6, {"qty": "out_of_range"}, "2e9")


def test_legacy_order_spec_keeps_first_line_and_rejects_duplicates(store, tmp_path):
    lines = [("1", "23", "2"), ("1", "23", "3"), ("12", "3", "4")]
    rows = [
        dict(zip(("estimate_no", "part_no", "quantity"), line, strict=True))
        for line in lines
    ]
    loaded_df, rejects = load(store, tmp_path, UNIQUE_ORDERS, rows)
    assert_same_rows(
        collect_rows(loaded_df.select("row_id", "quantity")), [(1, 2), (3, 4)]
    )
    assert [(row.row_id, row.reasons["part_no"]) for row in rejects] == [
        (2, "repeated_key")
    ]


@pytest.mark.parametrize("copies", [1, 100], ids=["rare keys", "hot keys"])
def test_dedup_shuffles_unparsed_rows_once_and_keeps_first_valid_row(
    wide_spark, tmp_path, copies
):
    # Synthetic data with null and full-width keys, unparseable quantities, and each row duplicated with the same ID.
    keys = [(None, "N/A"), ("Ｅ1 ", None), (None, "E1"), ("E1", "A")]
    lines = [
        {"estimate_no": estimate_no, "part_no": part_no, "quantity": quantity}
        for quantity in ["many", *["2"] * copies]
        for estimate_no, part_no in keys
    ]
    lines += [{"estimate_no": "never stored", "quantity": "many"}] * copies + [
        {"estimate_no": "last"}
    ]
    data_dir = write_tables(
        tmp_path, {ORDERS.sheet_table: with_lineage(lines) * 2}, files=2
    )
    validated_df = validate_rows(
        read_sheet(wide_spark, data_dir, ORDERS), UNIQUE_ORDERS
    )
    (shuffled_columns,) = [
        columns
        for columns in get_shuffle_columns(validated_df)
        if "recipient" in columns
    ]
    assert RAW not in shuffled_columns

    accepted_df = validated_df.filter(is_accepted()).select(
        "row_id", "estimate_no", "part_no"
    )
    expected = [
        (5, None, None),
        (6, "E1", None),
        (7, None, "E1"),
        (8, "E1", "A"),
        (len(lines), "last", None),
    ]
    assert_same_rows(collect_rows(accepted_df), expected)
    assert dict(collect_rows(validated_df.groupBy(FAULTS).count())) == {
        "": 5,
        "quantity:bad_number": 2 * (4 + copies),
        "estimate_no:repeated_key,part_no:repeated_key": 2 * (4 * copies + 1) - 5,
    }


def test_keys_are_compared_as_typed_values(store, tmp_path):
    spec = replace(UNIQUE_ORDERS, unique=("quantity", "order_date"))
    lines = [("2", "2025/3/1"), ("2.9", "45717"), ("2", "2025-03-02")]
    loaded_df, rejects = load(
        store,
        tmp_path,
        spec,
        [dict(zip(spec.unique, line, strict=True)) for line in lines],
    )
    assert sorted(row.row_id for row in loaded_df.collect()) == [1, 3]
    assert [(row.row_id, row.raw_cells["quantity"]) for row in rejects] == [(2, "2.9")]


def test_failed_refresh_leaves_tables_unchanged_and_retry_is_idempotent(
    spark, store, awkward_dir
):
    files_before = get_table_files(import_tables(store, awkward_dir))
    sheets = {spec.name: read_sheet(spark, awkward_dir, spec) for spec in STORED_TABLES}
    failing_column = when(col("row_id") > 0, raise_error("disk on fire")).otherwise(
        col("status")
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        refresh(
            store,
            sheets
            | {ORDERS.name: sheets[ORDERS.name].withColumn("status", failing_column)},
        )
    with pytest.raises(SheetUnavailable):
        refresh(store, {CUSTOMERS.name: sheets[CUSTOMERS.name]})
    assert get_table_files(store) == files_before
    first_audit, second_audit = store.read(AUDIT_TABLE).orderBy("version").collect()
    assert (
        not first_audit.committed
        and "disk on fire" in first_audit.cause
        and "sheet_orders" in second_audit.cause
    )

    first_totals, second_totals = (
        collect_rows(compute_table_totals(refresh(store, sheets))) for _ in range(2)
    )
    assert_same_rows(first_totals, second_totals)
    files_after = get_table_files(store)
    assert all(
        files_after[name].schema == table.schema and files_after[name] != table
        for name, table in files_before.items()
    )


def test_selective_refresh_reads_and_updates_only_selected_table(
    store, tmp_path, awkward_dir
):
    files_before = get_table_files(import_tables(store, awkward_dir))
    append_parquet_file(
        tmp_path / "data", CUSTOMERS.sheet_table, with_lineage([{"contractor": "new"}])
    )
    refresh_from_folder(store, str(tmp_path / "data"), [CUSTOMERS])
    assert [
        name
        for name, table in get_table_files(store).items()
        if table != files_before[name]
    ] == [CUSTOMERS.name]


def test_unknown_table_is_rejected_before_any_write(spark, tmp_path, awkward_dir):
    with pytest.raises(ValueError, match="unknown table"):
        queries.refresh_selected(spark, awkward_dir, str(tmp_path), choice="products")
    assert list(tmp_path.iterdir()) == []


def test_incompatible_schema_requires_recreate(store, awkward_dir):
    import_tables(store, awkward_dir)
    with pytest.raises(DefinitionMismatch, match="unit_price"):
        refresh_from_folder(store, awkward_dir, [PRICE_LIST])
    snapshot = refresh_from_folder(store, awkward_dir, [PRICE_LIST], recreate=True)
    assert snapshot.read(PRODUCTS.name).columns == [*PRICE_LIST.column_names, "row_id"]
    audit = snapshot.read(AUDIT_TABLE).filter("committed").first()
    assert audit.unmapped_columns == ["remark", "pack_mark", "month_end_stock", "memo"]


@pytest.mark.parametrize(
    ("merge", "spec"),
    [(queries.upsert_products, PRODUCTS), (queries.upsert_shipments, SHIPMENTS)],
)
def test_upsert_is_idempotent(spark, store, awkward_dir, merge, spec):
    merge(spark, awkward_dir, store.root)
    first_run_df = store.read(spec.name)
    assert {row.outcome for row in merge(spark, awkward_dir, store.root).collect()} == {
        "unchanged",
        "kept",
    }
    assert_same_rows(collect_rows(store.read(spec.name)), collect_rows(first_run_df))
    assert (
        first_run_df.schema == spec.schema
        and not store.read(spec.rejects_name).isEmpty()
    )


@pytest.mark.parametrize("job", [load_then_export, load_then_project])
def test_failed_load_produces_no_report(spark, store, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "nowhere"), store.root)
    assert list(store.snapshot().tables) == [AUDIT_TABLE]
