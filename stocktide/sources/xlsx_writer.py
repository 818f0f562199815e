"""Executor-side xlsx writer that wraps pre-rendered XML rows in an xlsx package."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from enum import IntEnum
from itertools import batched
from typing import BinaryIO
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile


class Style(IntEnum):
    """Cell style indices into ``_STYLES``. Balance styles use thousands separators and show negatives in red."""

    PLAIN = 0
    DATE = 1
    HEADER = 2
    BALANCE = 3
    BOLD_BALANCE = 4
    DATE_HEADER = 5


# Replaced with the row number once the row's position in the file is known. Cannot occur in XML-escaped text.
ROW_NUMBER_PLACEHOLDER = "&n;"

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_CONTENT_TYPES = f"""<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>
</Types>"""

_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts count="2">
<numFmt numFmtId="164" formatCode="yyyy-mm-dd"/><numFmt numFmtId="165" formatCode="#,##0;[Red]-#,##0"/>
</numFmts>
<fonts count="2">
<font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font>
</fonts>
<fills count="2">
<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
</fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0"/></cellStyleXfs>
<cellXfs count="6">
<xf numFmtId="0" fontId="0" xfId="0"/>
<xf numFmtId="164" fontId="0" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="0" fontId="1" xfId="0" applyFont="1"/>
<xf numFmtId="165" fontId="0" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="165" fontId="1" xfId="0" applyNumberFormat="1" applyFont="1"/>
<xf numFmtId="164" fontId="1" xfId="0" applyNumberFormat="1" applyFont="1"/>
</cellXfs>
</styleSheet>"""

_FROZEN_HEADER = (
    '<sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    "</sheetView></sheetViews>"
)

# Matches characters not allowed in XML, and literal underscores that could be misread as starting an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)


def column_letters(number: int) -> str:
    """Convert a 1-based column number to Excel column letters, e.g. 1 to ``A`` and 27 to ``AA``."""
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _links(**targets: str) -> str:
    rels = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">{rels}</Relationships>'


def write_package(
    stream: BinaryIO, sheet_name: str, rows: Iterable[str], widths: Sequence[int] = ()
) -> None:
    """Write a single-sheet workbook, streaming ``<row>`` elements into the compressed archive."""
    sheet = f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="worksheet"/>'
    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _links(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/styles.xml": _STYLES,
    }
    columns = "".join(
        f'<col min="{number}" max="{number}" width="{min(width, 255)}" customWidth="1"/>'
        for number, width in enumerate(widths, 1)
    )
    layout = _FROZEN_HEADER + (f"<cols>{columns}</cols>" if columns else "")
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as package:
        for name, text in parts.items():
            package.writestr(name, _XML_DECLARATION + text)
        with package.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=True
        ) as sheet_file:
            sheet_file.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}">{layout}<sheetData>'.encode()
            )
            numbered_rows = (
                row.replace(ROW_NUMBER_PLACEHOLDER, str(row_no))
                for row_no, row in enumerate(rows, 1)
            )
            for batch in batched(numbered_rows, 1000):
                sheet_file.write(
                    _NEEDS_ESCAPE.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", "".join(batch)
                    ).encode()
                )
            sheet_file.write(b"</sheetData></worksheet>")
