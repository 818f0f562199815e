"""Build and read small xlsx files independently of stocktide's reader and writer."""

from __future__ import annotations

import re
from datetime import date, timedelta
from io import BytesIO
from pathlib import Path
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

from stocktide.specs import STORED_TABLES, TableSpec
from tests.compare import run_sql

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [
    *ascii_uppercase,
    *(first + second for first in ascii_uppercase for second in ascii_uppercase),
]

Cells = dict[tuple[int, int], str]


def build_package(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build an xlsx package from the inner XML of its sheets, shared strings and styles."""

    def build_relationships(*entries: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(entries)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    worksheet_rels = [
        ("worksheet", f"/xl/s{index}.xml") for index in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            *worksheet_rels,
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}">{styles}</styleSheet>',
    }
    for index, rows_xml in enumerate(sheets.values()):
        parts[f"xl/s{index}.xml"] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(sheets: dict[str, list[list[str | None]]]) -> bytes:
    """Build a workbook of inline string cells from each sheet's rows."""

    def build_row_xml(row_no: int, values: list[str | None]) -> str:
        cells = (
            f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
            for column, text in zip(COLUMN_LETTERS, values, strict=False)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_package(
        {
            name: "".join(build_row_xml(*entry) for entry in enumerate(rows, 1))
            for name, rows in sheets.items()
        }
    )


def read_cells(content: bytes) -> dict[str, Cells] | None:
    """Return each sheet's non-empty raw cell text by (row, column) number, or None if the file is not a valid zip."""
    try:
        archive = ZipFile(BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        elements = (
            element
            for element in node.getElementsByTagName(tag)
            if element.parentNode.tagName != "rPh"
        )
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("xl/styles.xml", "numFmt")
    date_format_ids = {
        "14",
        *(
            item.getAttribute("numFmtId")
            for item in custom_formats
            if "yy" in item.getAttribute("formatCode")
        ),
    }
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("xl/styles.xml", "xf")
        if xf.parentNode.tagName == "cellXfs"
    ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }

    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            cell_type = cell.getAttribute("t")
            style = cell.getAttribute("s")
            text = get_text(cell, "v") or get_text(cell, "t")
            if cell_type == "s":
                text = shared_strings[int(text)]
            elif (
                text
                and style
                and not cell_type
                and format_ids[int(style)] in date_format_ids
            ):
                text = str(date(1899, 12, 30) + timedelta(int(float(text))))
            if text:
                column, row = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                cells[int(row), COLUMN_LETTERS.index(column) + 1] = text
    return sheets


def read_workbooks(data_dir: str) -> dict[int, dict[str, Cells] | None]:
    """Return the cells of each file in the ``workbooks`` table, keyed by ``file_id``."""
    return {
        file_id: read_cells(content)
        for file_id, content in run_sql(
            data_dir, "SELECT file_id, content FROM workbooks"
        )
    }


def extract_workbooks(
    data_dir: str, folder: Path
) -> dict[str, dict[str, Cells] | None]:
    """Write the ``workbooks`` table to files numbered in arrival order, and return their cells by file name."""
    folder.mkdir()
    workbooks = {}
    for index, (name, content) in enumerate(
        run_sql(data_dir, "SELECT file_name, content FROM workbooks ORDER BY file_id")
    ):
        path = folder / f"{index:04} [{index}%] {name.upper() if index % 3 else name}"
        path.write_bytes(content)
        workbooks[path.name] = read_cells(content)
    return workbooks


def find_sheet(sheets: dict[str, Cells], spec: TableSpec) -> Cells | None:
    return next((sheets[name] for name in spec.sheet_names if name in sheets), None)


def has_required_sheets(sheets: dict[str, Cells] | None) -> bool:
    return sheets is not None and all(
        find_sheet(sheets, spec) is not None for spec in STORED_TABLES
    )


def extract_mapped_rows(sheets: dict[str, Cells], spec: TableSpec) -> list[dict]:
    """Return the data rows of a table's sheet, each with ``src_row`` and raw values keyed by target column name."""
    cells = find_sheet(sheets, spec) or {}
    header_positions = {
        text.strip(): column for (row, column), text in cells.items() if row == 1
    }
    return [
        {
            "src_row": row,
            **{
                column.name: cells.get((row, header_positions.get(column.header)))
                for column in spec.columns
            },
        }
        for row in sorted({row for row, _ in cells} - {1})
    ]
