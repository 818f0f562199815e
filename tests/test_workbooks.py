"""Tests for reading, ingesting and exporting workbooks. The corrupt files used here are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from io import BytesIO
from itertools import batched
from pathlib import Path
from unittest.mock import patch
from zipfile import ZipFile

import pytest

from stocktide.plans.loading import sql as loading_sql
from stocktide.plans.loading.audit import AUDIT_TABLE, summarize_audit
from stocktide.plans.loading.ingest import (
    SKIPPED_FILES,
    NoUsableWorkbook,
    ingest_folder,
)
from stocktide.plans.loading.refresh import import_tables
from stocktide.plans.quality import queries
from stocktide.plans.quality.workbooks import rewrite_date_cells
from stocktide.plans.reports.contractors import (
    CONTRACTOR_WORKBOOKS,
    export_contractor_workbooks,
)
from stocktide.plans.reports.queries import inventory_report
from stocktide.plans.steps import queries as steps
from stocktide.sources import workbook_export
from stocktide.sources.store import TableStore
from stocktide.sources.tables import create_literal_df, read_table
from stocktide.sources.workbook_export import SheetLayout, publish_workbooks
from stocktide.sources.workbooks import scan_workbooks, extract_cells
from stocktide.sources.xlsx_reader import Workbook, is_date_format
from stocktide.sources.xlsx_writer import Style
from stocktide.specs import ORDERS, PRODUCTS, STORED_TABLES
from tests.awkward import TEXTS, with_lineage, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.plain_cells import to_date
from tests.plans import get_shuffle_columns
from tests.xlsx_samples import (
    read_workbooks,
    has_required_sheets,
    extract_mapped_rows,
    build_package,
    read_cells,
    find_sheet,
    extract_workbooks,
    build_workbook,
)

STYLES = """<numFmts><numFmt numFmtId="164" formatCode="yyyy/m/d;@"/>
    <numFmt numFmtId="165" formatCode="0&quot; days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def expected_body_cells(data_dir: str) -> list[tuple]:
    return [
        (file_id, sheet_name, row, column, cells.get((1, column)), text)
        for file_id, sheets in read_workbooks(data_dir).items()
        for sheet_name, cells in (sheets or {}).items()
        for (row, column), text in cells.items()
        if row > 1
    ]


def test_parses_all_cell_types():
    shared_strings = """<si><r><t>電</t></r><r><t>設</t></r><rPh><t>デンセツ</t></rPh></si>
        <si><t>a_x000D__x005F_x0041_</t></si><si><t/></si>"""
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
        <row><c s="1"><v>45717.9</v></c><c s="2"><v>45718</v></c><c s="3"><v>30</v></c><c><v>1.50E+2</v></c></row>
        <row r="5"><c r="A5" s="1"/></row>
        <row r="9"><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v> x</v></c><c><f>1+1</f><v>2</v></c>
            <c t="b"><v>1</v></c><c t="d"><v>2025-03-04T10:00:00</v></c><c s="1"><v>1e99</v></c></row>"""
    assert list(
        Workbook(build_package({"s": rows_xml}, shared_strings, STYLES)).rows("s")
    ) == [
        (2, [None, "電設", "a\r_x0041_"]),
        (3, ["2025-03-01", "2025-03-02", "30", "1.50E+2"]),
        (9, ["#N/A", " x", "2", "TRUE", "2025-03-04", "1e99"]),
    ]


def test_column_pruning_returns_only_selected_columns():
    table = [
        [f"{row}/c>{column}" if (row + column) % 7 else None for column in range(30)]
        for row in range(300)
    ]
    actual = Workbook(build_workbook({"s": table})).rows("s", only_columns={1, 28})
    assert [[text for text in cells if text] for _, cells in actual] == [
        list(filter(None, row[::27])) for row in table
    ]
    missing_ref_xlsx = build_package(
        {"s": '<row><c r="A1"/><c r="B1"><v>2</v></c><c><v>3</v></c></row>'}
    )
    assert list(Workbook(missing_ref_xlsx).rows("s", only_columns={3})) == [
        (1, [None, None, "3"])
    ]


def test_scan_tolerates_corrupt_files(spark):
    content = build_workbook({"s": [["header"], ["cell"]]})
    rng = random.Random(1)
    corrupt_files = [
        (i, content[:i] + rng.randbytes(2) + content[i + 2 :])
        for i in range(len(content))
    ]
    chunks = scan_workbooks(
        create_literal_df(spark, corrupt_files, "file_id long, content binary")
    )
    assert chunks.select("file_id").distinct().count() == len(corrupt_files)


def test_supports_1904_date_system():
    content = build_package(
        {"s": '<row><c s="1"><v>1</v></c></row>'},
        styles=STYLES,
        settings='<workbookPr date1904="1"/>',
    )
    assert list(Workbook(content).rows("s")) == [(1, ["1904-01-02"])]


def test_detects_date_formats():
    assert all(
        map(is_date_format, ["yyyy-mm-dd h:mm", '[$-411]ggge"年"m"月"d"日"', "mmm"])
    )
    assert not any(
        map(
            is_date_format,
            [
                "General",
                '0" days"',
                r"0\d",
                "#,##0;[Red]-#,##0",
                "h:mm",
                "[h]:mm",
                "0.0E+00",
            ],
        )
    )


def test_file_with_corrupt_last_sheet_yields_no_cells(spark):
    long_sheet = [["n"], *([str(number)] for number in range(1200))]
    files = [
        (1, build_workbook({"long": long_sheet})),
        (
            2,
            build_package({"good": "<row/><row><c><v>1</v></c></row>", "bad": "<row>"}),
        ),
    ]
    chunks = scan_workbooks(
        create_literal_df(spark, files, "file_id long, content binary")
    )
    assert_same_rows(
        collect_rows(extract_cells(chunks)),
        [(1, "long", number + 2, 1, "n", str(number)) for number in range(1200)],
    )
    assert [
        row.file_id for row in chunks.filter("problem LIKE 'ParseError%'").collect()
    ] == [2]


def test_scan_extracts_cells_and_records_unreadable_files(case, store):
    assert_same_rows(
        collect_rows(queries.workbook_scan(*case, store.root)),
        expected_body_cells(case[1]),
    )
    unreadable = dict(collect_rows(store.read("unreadable_files")))
    assert all(unreadable.values())
    assert unreadable.keys() == {
        file_id for file_id, sheets in read_workbooks(case[1]).items() if sheets is None
    }


def test_date_columns_are_inferred_from_headers(case):
    expected = [
        (*location, header.strip(), to_date(text) and str(to_date(text)))
        for *location, header, text in expected_body_cells(case[1])
        if header and "Date" in header
    ]
    assert_same_rows(collect_rows(queries.infer_date_columns(*case)), expected)


def test_non_date_columns_are_unchanged(spark):
    cells = create_literal_df(
        spark,
        [("注文日", "45717"), ("台数", " 45717"), (None, "N/A")],
        "header string, cell_text string",
    )
    assert [
        text for _, text in collect_rows(rewrite_date_cells(cells, token="日"))
    ] == ["2025-03-01", " 45717", "N/A"]


def test_header_mapping_report_lists_findings(case):
    expected = set()
    for file_id, sheets in read_workbooks(case[1]).items():
        for spec in STORED_TABLES:
            if sheets is None:
                expected.add((file_id, None, None, "unreadable"))
            elif (cells := find_sheet(sheets, spec)) is None:
                expected.add((file_id, spec.name, None, "no_sheet"))
            else:
                raw_headers = {text for (row, _), text in cells.items() if row == 1}
                present = {text.strip() for text in raw_headers} - {""}
                mapped = set(spec.headers)
                padded = {text.strip() for text in raw_headers if text != text.strip()}
                findings = {
                    "unmapped": present - mapped,
                    "absent": mapped - present,
                    "padded": padded & mapped,
                }
                expected |= {
                    (file_id, spec.name, header, finding)
                    for finding in findings
                    for header in findings[finding]
                }
    assert_same_rows(collect_rows(queries.header_mapping_report(*case)), list(expected))


def test_headers_are_trimmed_and_columns_mapped(spark, awkward_dir):
    workbooks = {
        file_id: sheets
        for file_id, sheets in read_workbooks(awkward_dir).items()
        if sheets
    }
    headers = {
        (file_id, sheet_name, text, text.strip())
        for file_id, sheets in workbooks.items()
        for sheet_name, cells in sheets.items()
        for (row, _), text in cells.items()
        if row == 1
    }
    assert_same_rows(
        collect_rows(steps.trim_headers(spark, awkward_dir)), list(headers)
    )
    products = [
        (file_id, *row.values())
        for file_id, sheets in workbooks.items()
        for row in extract_mapped_rows(sheets, PRODUCTS)
    ]
    assert_same_rows(collect_rows(steps.map_columns(spark, awkward_dir)), products)


def test_ingest_folder_matches_loading_concatenated_sheets(case, tmp_path):
    session, data_dir = case
    workbooks = extract_workbooks(data_dir, tmp_path / "drop 受注")
    valid_workbooks = {
        name: sheets
        for name, sheets in workbooks.items()
        if has_required_sheets(sheets)
    }
    sheet_tables = {
        spec.sheet_table: with_lineage(
            [
                row
                for sheets in valid_workbooks.values()
                for row in extract_mapped_rows(sheets, spec)
            ]
        )
        for spec in STORED_TABLES
    }
    sheets_dir = write_tables(tmp_path / "sheets", sheet_tables)

    tables = ingest_folder(TableStore(session), str(tmp_path / "drop 受注"))
    assert_matches_sql(
        summarize_audit(tables), sheets_dir, loading_sql.REFRESH_ALL_TABLES_SQL
    )
    expected_orders_sql = (
        f"SELECT * EXCLUDE (row_id) FROM ({loading_sql.LOAD_ORDERS_SQL})"
    )
    assert_matches_sql(
        tables.read(ORDERS.name).drop("row_id"), sheets_dir, expected_orders_sql
    )
    skipped = tables.read(SKIPPED_FILES).collect()
    assert skipped and all(row.reason for row in skipped)
    assert sorted(row.src_file for row in skipped) == sorted(
        workbooks.keys() - valid_workbooks.keys()
    )
    assert {
        row.src_file for row in tables.read(PRODUCTS.rejects_name).collect()
    } <= valid_workbooks.keys()


def test_ingest_includes_hidden_files_and_reads_only_requested_sheet(store, tmp_path):
    def build_product_workbook(part_no: str) -> bytes:
        rows_xml = "".join(
            f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>'
            for text in ("PartNO", part_no)
        )
        return build_package({"Productinfo": rows_xml, "Orderinfo": "<row>"})

    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    files = {
        "_march.xlsx": build_product_workbook("M"),
        ".april.xlsx": build_product_workbook("A"),
        "._may.xlsx": b"no workbook",
    }
    for name, content in (
        files | {"notes.xlsx": build_workbook({"notes": [["x"]]})}
    ).items():
        (input_dir / name).write_bytes(content)

    tables = ingest_folder(store, str(input_dir), [PRODUCTS])
    assert sorted(collect_rows(tables.read(PRODUCTS.name).select("part_no"))) == [
        ("A",),
        ("M",),
    ]
    skipped = tables.read(SKIPPED_FILES).select("src_file", "outcome")
    assert sorted(collect_rows(skipped)) == [
        ("._may.xlsx", "unreadable"),
        ("notes.xlsx", "incomplete"),
    ]
    single_file_tables = ingest_folder(
        store, str(input_dir / "_march.xlsx"), [PRODUCTS]
    )
    assert collect_rows(single_file_tables.read(PRODUCTS.name).select("part_no")) == [
        ("M",)
    ]


def test_ingest_without_usable_workbook_preserves_tables_and_records_failure(
    store, tmp_path, awkward_dir
):
    before = import_tables(store, awkward_dir).snapshot().tables
    (tmp_path / "cut.xlsx").write_bytes(
        build_workbook({"Productinfo": [["PartNO"]]})[:99]
    )
    with pytest.raises(NoUsableWorkbook):
        ingest_folder(store, str(tmp_path))
    assert {name: store.snapshot().tables[name] for name in before} == before
    assert collect_rows(store.read(AUDIT_TABLE).select("committed")) == [(False,)]
    assert collect_rows(store.read(SKIPPED_FILES).select("src_file", "outcome")) == [
        ("cut.xlsx", "unreadable")
    ]


def test_reexport_removes_stale_contractor_files(spark, store, tmp_path):
    def export_and_verify(*contractors: str) -> None:
        lines = [
            {"line_id": line_id, "contractor": name}
            for line_id, name in enumerate(contractors)
        ]
        orders = read_table(
            spark,
            write_tables(tmp_path / str(len(lines)), {ORDERS.name: lines}),
            ORDERS.name,
        )
        index = export_contractor_workbooks(orders, store).collect()
        assert {row.contractor for row in index} == set(contractors)
        output_dir = tmp_path / "store" / CONTRACTOR_WORKBOOKS
        assert sorted(tmp_path.rglob("*.xlsx")) == sorted(
            output_dir / row.file_name for row in index
        )

    export_and_verify("stays", "goes")
    export_and_verify("stays", "stays", "comes")


def test_contractor_workbooks_contain_each_line_once_in_order(
    wide_spark, awkward_dir, awkward_rows
):
    report_store = TableStore(wide_spark)
    layout = SheetLayout("orders", rows_per_file=70)
    index = export_contractor_workbooks(
        read_table(wide_spark, awkward_dir, ORDERS.name), report_store, layout
    ).collect()
    files = {
        Path(row.path).name: bytes(row.content)
        for row in report_store.read(CONTRACTOR_WORKBOOKS).collect()
    }
    assert sorted(files) == sorted(row.file_name for row in index)

    lines = sorted(awkward_rows[ORDERS.name], key=lambda line: line["line_id"])
    expected = {
        (contractor, file_no): batch
        for contractor in {line["contractor"] for line in lines}
        for file_no, batch in enumerate(
            batched((line for line in lines if line["contractor"] == contractor), 70), 1
        )
    }
    assert len(index) == len(expected)
    for row in index:
        batch = expected.pop((row.contractor, row.file_no))
        table = [
            ORDERS.schema.names,
            *([line.get(name) for name in ORDERS.schema.names] for line in batch),
        ]
        assert read_cells(files[row.file_name])["orders"] == {
            (row_no, column_no): str(value)
            for row_no, values in enumerate(table, 1)
            for column_no, value in enumerate(values, 1)
            if value not in (None, "")
        }
        assert (row.first_line_id, row.last_line_id) == (
            batch[0]["line_id"],
            batch[-1]["line_id"],
        )
        assert row.line_count == len(batch)
        assert row.units == sum(line["quantity"] or 0 for line in batch)
        assert row.unshipped == sum(line["actual_ship_date"] is None for line in batch)


def test_export_shuffles_once_without_file_name_column(spark, store):
    df = create_literal_df(spark, enumerate(["a", "b", None]), "id int, owner string")
    with patch.object(
        workbook_export, "materialize", wraps=workbook_export.materialize
    ) as materialize_spy:
        publish_workbooks(df, store, "set", SheetLayout("s"), ["id"], by="owner")
    (shuffle_columns,) = get_shuffle_columns(materialize_spy.call_args.args[0])
    assert set(shuffle_columns) <= {"id", "owner", "_file_no"}


@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UTF8_LCASE"])
def test_only_groups_exceeding_rows_per_file_are_ranked(wide_spark, collation):
    # Synthetic edge cases: a duplicate id spanning a file boundary, and null, empty or near-identical owners.
    expected_files = [
        (None, [1, 2, 3]),
        (None, [3, 4]),
        ("", [5]),
        ("a b", [6, 8, 10]),
        ("A B", [7, 9]),
        ("a-b", [7, 7]),
    ]
    rows = [(row_id, owner) for owner, ids in expected_files for row_id in ids]
    df = create_literal_df(wide_spark, rows[::-1], "id int, owner string")
    df = df.selectExpr("id", f"owner COLLATE {collation} AS owner")
    report_store = TableStore(wide_spark)
    with patch.object(
        workbook_export, "in_blocks", wraps=workbook_export.in_blocks
    ) as in_blocks_spy:
        publish_workbooks(
            df,
            report_store,
            "set",
            SheetLayout("s", hidden=["owner"], rows_per_file=3),
            ["id"],
            "owner",
        )
    sheets = (
        Workbook(file.content).rows("s") for file in report_store.read("set").collect()
    )
    written_ids = [
        [int(cells[0]) for row_no, cells in sheet if row_no > 1] for sheet in sheets
    ]
    assert sorted(written_ids) == sorted(ids for _, ids in expected_files)
    assert (
        collect_rows(in_blocks_spy.call_args.args[0].select("owner")) == [(None,)] * 5
    )


def test_text_round_trips_and_reexport_overwrites_files(spark, store):
    texts = [
        text
        for text in (
            *TEXTS,
            "\x00\x1f\uffff",
            "_x0041_",
            "_x0041\x01",
            "a_b",
            "</t>&amp;",
            "007",
        )
        if text
    ]
    df = create_literal_df(spark, enumerate(texts), "id int, `a<b` string")
    publish_workbooks(df, store, "set", SheetLayout("s"), ["id"], by="a<b")
    publish_workbooks(df, store, "set", SheetLayout("s"), ["id"])
    (file,) = store.read("set").collect()
    expected = [
        ["id", "a<b"],
        *([str(row_id), text] for row_id, text in enumerate(texts)),
    ]
    assert [cells for _, cells in Workbook(file.content).rows("s")] == expected
    xml = ZipFile(BytesIO(file.content)).read("xl/worksheets/sheet1.xml").decode()
    assert '<c r="A2"><v>0</v></c>' in xml and "<f>" not in xml


def test_stock_workbook_matches_matrix_with_date_headers_and_bold_month_ends(
    spark, store, awkward_dir
):
    matrix = inventory_report(
        spark, awkward_dir, store.root, datetime(2025, 3, 15, 9, 5)
    ).orderBy("report_row")
    matrix = matrix.drop("report_row")
    (file,) = store.read("stock_matrix_workbooks/2025-03-15_09-05").collect()
    cells = read_cells(bytes(file.content))["stock"]
    for row_no, values in enumerate([matrix.columns, *collect_rows(matrix)], 1):
        actual = [
            cells.get((row_no, column_no), "")
            for column_no in range(1, len(values) + 1)
        ]
        assert actual == ["" if value is None else str(value) for value in values]
    xml = ZipFile(BytesIO(file.content)).read("xl/worksheets/sheet1.xml").decode()
    assert [cells[1, column] for column in (1, 2, 3, 33)] == [
        "part_no",
        "model",
        "2025-03-01",
        "2025-03-31",
    ]
    assert f'<c r="C1" s="{Style.DATE_HEADER}"><v>45717</v></c>' in xml
    assert (
        f'r="AG2" s="{Style.BOLD_BALANCE}"' in xml
        and f'r="AF2" s="{Style.BALANCE}"' in xml
    )
