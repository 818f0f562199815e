"""Expressions that clean spreadsheet cells and parse them as dates or numbers.

Each function takes a column name and evaluates inside the JVM. The expressions are written as SQL
strings because they are applied to dozens of columns at a time, and parsing one string is much
faster than building the expression tree call by call from Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit

from stocktide.specs import CellType

# Strings that spreadsheets and export tools use to represent null.
MISSING_MARKERS = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

MAX_TEXT_UNITS = 255
# Worst-case NFKC expansion: U+FDFA grows from three bytes to 18 UTF-16 code units.
MAX_UNITS_PER_RAW_BYTE = 6
SERIAL_EPOCH = "1899-12-30"

DATE_PATTERN = (
    r"(19|[2-9][0-9])[0-9]{2}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
SERIAL_PATTERN = r"[0-9]{5}(\.[0-9]+)?"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Fast path for most cells: trimmed printable ASCII, kana and common kanji need no normalization.
_CLEAN_TEXT_PATTERN = r"(?! )[ -~ぁ-ゖァ-ヺー一-龥]++(?<! )"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier so it can safely contain dots, slashes and spaces."""
    return "`" + column.replace("`", "``") + "`"


def _full_match_sql(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{pattern}\z'"


def strip_text(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and full-width spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(column: str) -> Column:
    """Strip whitespace, normalize to NFKC and replace U+2010 with ``-``. Missing values become null.

    NFKC uses the ICU library that Spark bundles for collations. Spark treats the Java call as
    nondeterministic, so select the result as a column before joining or aggregating on it.
    """
    return expr(_clean_text_sql(quoted(column)))


def _clean_text_sql(cell: str) -> str:
    null_markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    stripped = f"btrim({cell}, '{WHITE_SPACE}')"
    normalized = (
        f"java_method('com.ibm.icu.text.Normalizer', 'compose', {stripped}, true)"
    )
    is_trimmed_ascii = f"octet_length({cell}) = length({cell}) AND {cell} >= '!' AND substr({cell}, -1) >= '!'"
    return f"""CASE WHEN {cell} IS NULL OR {cell} IN ({null_markers}) THEN NULL
                    WHEN ({is_trimmed_ascii}) OR {_full_match_sql(cell, _CLEAN_TEXT_PATTERN)} THEN {cell}
                    WHEN {stripped} <> '' THEN replace({normalized}, '\N{HYPHEN}', '-') END"""


def read_date(column: str) -> Column:
    """Parse a cleaned ``Y-M-D``, ``Y/M/D`` or five-digit serial date, dropping any time; null if invalid."""
    cell = quoted(column)
    return expr(
        f"""CASE WHEN {_full_match_sql(cell, DATE_PATTERN)}
                 THEN try_cast(replace(substring_index({cell}, ' ', 1), '/', '-') AS DATE)
                 WHEN {_full_match_sql(cell, SERIAL_PATTERN)}
                 THEN date_add(DATE '{SERIAL_EPOCH}', try_cast(substring_index({cell}, '.', 1) AS INT)) END"""
    )


def read_number(column: str) -> Column:
    """Parse a cleaned number to six decimal places; null if invalid or its magnitude is 10^20 or more.

    The magnitude is checked as a double first, because parsing ``1e-99999999`` as a decimal takes minutes.
    """
    cell = quoted(column)
    magnitude = f"abs(try_cast({cell} AS DOUBLE))"
    return expr(
        f"""CAST(CASE WHEN NOT {_full_match_sql(cell, NUMBER_PATTERN)} THEN NULL
                      WHEN {magnitude} < 1e-7 THEN 0
                      WHEN {magnitude} < 1e21 THEN try_cast({cell} AS DECIMAL(26, 6)) END AS DECIMAL(38, 6))"""
    )


def read_integer(column: str) -> Column:
    """Parse a cleaned number as a 32-bit integer, truncating toward zero; null if invalid or out of range."""
    return read_number(column).try_cast(CellType.INTEGER.value)


def read_money(column: str) -> Column:
    """Parse a cleaned number as decimal(15,2), rounding half away from zero; null if invalid or out of range."""
    return read_number(column).try_cast(CellType.MONEY.value)


def parse_cell(column: str, cell_type: CellType) -> Column:
    """Parse a cleaned cell as the given type; null if invalid."""
    parsers = {
        CellType.DATE: read_date,
        CellType.INTEGER: read_integer,
        CellType.MONEY: read_money,
    }
    return parsers[cell_type](column) if cell_type in parsers else col(quoted(column))


def is_over_long(column: str) -> Column:
    """Check whether text exceeds the column length limit, which databases count in UTF-16 code units."""
    return expr(_exceeds_max_length_sql(quoted(column)))


def any_exceeds_max_length(raw_columns: Sequence[str]) -> Column:
    """Check whether any cell exceeds the length limit after cleaning. Cells too short to do so are skipped."""
    cells = f"array({', '.join(map(quoted, raw_columns))})"
    candidates = f"filter({cells}, cell -> octet_length(cell) > {MAX_TEXT_UNITS // MAX_UNITS_PER_RAW_BYTE})"
    return expr(
        f"exists(transform({candidates}, cell -> {_clean_text_sql('cell')}), cell -> {_exceeds_max_length_sql('cell')}) IS TRUE"
    )


def _exceeds_max_length_sql(cell: str) -> str:
    return (
        f"octet_length({cell}) > {MAX_TEXT_UNITS} "
        f"AND octet_length(encode({cell}, 'UTF-16BE')) > {2 * MAX_TEXT_UNITS}"
    )
