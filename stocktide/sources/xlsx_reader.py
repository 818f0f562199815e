"""Executor-side xlsx reader that unzips a workbook and extracts its cell values as strings."""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterator, Set
from datetime import date, timedelta
from functools import cache, partial
from io import BytesIO
from math import floor
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

from stocktide.sources.xlsx_writer import column_letters

# Exceptions that reading a corrupt, encrypted or non-xlsx file can raise.
READ_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
_READ_BUFFER_BYTES = 1 << 14

# Built-in number format IDs for dates, including East Asian formats (ECMA-376, 18.8.30).
BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    34,
    35,
    36,
    *range(50, 59),
}

Row = tuple[int, list[str | None]]


def is_date_format(code: str) -> bool:
    """Check whether a custom number format displays a date, ignoring quoted literals and ``m`` used for minutes."""
    symbols = set(re.sub(r'"[^"]*"|[\\_*].|\[(?![hs]+\])[^\]]*\]', "", code.lower()))
    return bool(symbols & {"y", "d"}) or ("m" in symbols and not symbols & {"h", "s"})


class Workbook:
    """Reader for one xlsx file. Sheets are parsed incrementally to avoid loading their full XML into memory."""

    def __init__(self, content: bytes) -> None:
        self._zip = ZipFile(BytesIO(content))
        if any(
            entry.compress_type not in (ZIP_STORED, ZIP_DEFLATED)
            for entry in self._zip.infolist()
        ):
            raise ValueError(
                "the archive is compressed in a way that workbooks are not"
            )
        workbook_part = dict(self._links("").values())["officeDocument"]
        workbook = ElementTree.fromstring(self._zip.read(workbook_part))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        self._ns = workbook.tag.removesuffix("workbook")
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())
        self.sheets: dict[str, str] = {
            sheet.attrib["name"]: relationships[rel_id][1]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        }
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self._epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared = (
            self._children(self._pieces(parts["sharedStrings"]), "*", "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._string(item) for item in shared]

    def rows(
        self, sheet_name: str, only_columns: Set[int] = frozenset()
    ) -> Iterator[Row]:
        """Yield the row number and raw cell values of each non-empty row. Empty cells are ``None``."""
        row_no = 0
        value_tag = f"{self._ns}v"
        cell_tag = f"{self._ns}c"
        get_column_number = cache(_column_number)
        chunks = self._pieces(self.sheets[sheet_name])
        for row in self._children(
            _prune_columns(chunks, only_columns) if only_columns else chunks,
            "*/{*}sheetData",
            "row",
        ):
            row_no = int(row.get("r", row_no + 1))
            values, column_no = {}, 0
            for cell in row.findall(cell_tag):
                column_no = (
                    get_column_number(cell.get("r", "").rstrip(digits)) or column_no + 1
                )
                if only_columns and column_no not in only_columns:
                    continue
                if text := self._cell_text(cell, cell.findtext(value_tag)):
                    values[column_no] = text
            if not 0 < row_no <= MAX_ROWS or max(values, default=0) > MAX_COLUMNS:
                raise ValueError(f"row {row_no} of {sheet_name} lies outside the sheet")
            if values:
                yield row_no, list(map(values.get, range(1, max(values) + 1)))

    def _cell_text(self, cell: Element, value: str | None) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(f"{self._ns}is")))
        if not value:
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            return (
                self._date_text(value)
                if cell.get("s", "0") in self._date_styles
                else value
            )
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        return value.partition("T")[0] if cell_type == "d" else _unescape(value)

    def _date_text(self, serial: str) -> str:
        try:
            return (self._epoch + timedelta(floor(float(serial)))).isoformat()
        except (OverflowError, ValueError):
            return serial

    def _string(self, item: Element) -> str:
        """Concatenate a string's text runs, excluding phonetic guides, which are stored in separate elements."""
        text_tag = f"{self._ns}t"
        runs = [run.findtext(text_tag, "") for run in item.findall(f"{self._ns}r")]
        return _unescape(item.findtext(text_tag, "") + "".join(runs))

    def _read_date_styles(self, part: str) -> set[str]:
        styles = ElementTree.fromstring(self._zip.read(part))
        formats = styles.iterfind("{*}numFmts/{*}numFmt")
        custom = {
            int(item.attrib["numFmtId"]): is_date_format(item.get("formatCode", ""))
            for item in formats
        }
        fmt_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(i)
            for i, fmt_id in enumerate(fmt_ids)
            if custom.get(fmt_id, fmt_id in BUILT_IN_DATE_FORMATS)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping of ID to ``(type, target path)``."""
        folder, name = posixpath.split(part)
        relationships = ElementTree.fromstring(
            self._zip.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in relationships
        }

    def _pieces(self, part: str) -> Iterator[bytes]:
        with self._zip.open(part) as stream:
            yield from iter(partial(stream.read, _READ_BUFFER_BYTES), b"")

    def _children(
        self, chunks: Iterator[bytes], parent_path: str, tag: str
    ) -> Iterator[Element]:
        """Parse XML incrementally, yielding completed ``tag`` children of ``parent_path`` and then freeing them."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        for chunk in chunks:
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                yield from (
                    child for child in parent[:-1] if child.tag == self._ns + tag
                )
                del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/{self._ns}{tag}")


def _prune_columns(chunks: Iterator[bytes], columns: Set[int]) -> Iterator[bytes]:
    """Strip cells outside ``columns`` from the raw XML, which is several times faster than parsing them."""
    selected_columns = "|".join(map(column_letters, columns))
    pattern = rf"""<c\ r="(?!(?:{selected_columns})\d) [^>]*+ (?<!/)>    # the start of a cell in another column,
                   [^/]*+ (?:/(?!c>) [^/]*+)*+ /c>            # all of it,
                   (?=<c\ r=|</)                              # unless the next cell counts on it for its place
               """
    excluded_cell_re = re.compile(pattern.encode(), re.VERBOSE)
    return (excluded_cell_re.sub(b"", chunk) for chunk in chunks)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes that workbooks use for characters not allowed in XML."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
