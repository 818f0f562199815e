"""Small test tables covering the edge cases the schemas allow. All values are synthetic.

The data is skewed: one part, contractor, estimate and site each account for about a third of the rows. Keys
collide, ids are negative or sparse, numbers sit at the 32-bit limits, and text is deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    STORED_TABLES,
    CellType,
    TableSpec,
)
from tests.xlsx_samples import build_workbook

INT_MAX = 2**31 - 1
HOT_PART = "QRM-2400-H"
BASE_PARTS = [
    HOT_PART,
    "QRM-2410-H",
    "A",
    "B",
    "AB",
    "BA",
    "ABB",
    "ab",
    "007",
    "",
    "😀",
    "ﬁx",
    *"CDEFGH",
]
VARIANTS = [
    "A(free)",
    "B(free)",
    "GONE(free)",
    "(free)",
    "A(Brework)",
    "C(Brework)",
    "C(Drework)",
    "E(Drework)",
]
UNMATCHED_PARTS = [
    None,
    "ＡＢ",
    " A",
    "A ",
    "QRM-2040-H",
    "QRM-240-H",
    "qrm-2400-hh",
    "N/A",
    "ZZZZZZ",
    "A2025-03-01",
]
TEXTS = [
    None,
    "",
    " ",
    "x",
    " pad\u3000",
    "a,b",
    'say "hi"',
    "two\r\nlines\n",
    "=1+1",
    "0",
    "#N/A",
    "ｶﾞｲﾄﾞ㈱",
    "😀",
    "\\",
    "#c",
]
STATUSES = [
    None,
    "ordered",
    "ordered",
    "ordered",
    "Cancel",
    "cancel ",
    "cancel",
    "double cancel",
    "quotation",
    "confirming",
]
DATE_TEXTS = [
    "2025-03-04",
    "2025/3/4",
    "2025-3-31 23:59:59",
    "45717",
    "45730.75",
    "２０２５／４／１",
    " 2025-08-28\n",
    "9999-12-31",
]
BAD_DATES = [
    "TBD",
    "2025-02-30",
    "20250304",
    "2025-03/04",
    "1899-12-31",
    "2025-03-04 24:00:00",
    "4571",
]
NUMBER_TEXTS = [
    "1",
    "2",
    "12.0",
    "1e3",
    "2.5E+0",
    "-.5",
    "+7.",
    "0.9999995",
    "１２",
    "1.005",
    str(INT_MAX),
]
BAD_NUMBERS = ["1,200", "12d", "Infinity", "2147483648", "1e19", "1e20", "-", "."]
LONG_TEXTS = ["x" * 255, "x" * 256, "😀" * 128, "ｶﾞ" * 255, "㈱" * 86]

_LINEAGE_FIELDS = {
    "row_id": pa.int64(),
    "src_file": pa.string(),
    "src_row": pa.int64(),
    "saved_at": pa.timestamp("us"),
}
SCHEMAS = {
    **{spec.name: to_arrow_schema(spec.schema) for spec in STORED_TABLES},
    **{
        spec.sheet_table: pa.schema(
            {
                **_LINEAGE_FIELDS,
                **dict.fromkeys([*spec.column_names, "memo"], pa.string()),
            }
        )
        for spec in STORED_TABLES
    },
    "product_aliases": pa.schema(
        {
            "variant_no": "string",
            "main_no": "string",
            "kind": "string",
            "rule_no": "int64",
        }
    ),
    "product_exclusions": pa.schema({"part_no": "string"}),
    "workbooks": pa.schema(
        {
            "file_id": "int64",
            "file_name": "string",
            "saved_at": pa.timestamp("us"),
            "content": "binary",
        }
    ),
    "order_status_history": pa.schema(
        {
            "change_id": "int64",
            "line_id": "int64",
            "status": "string",
            "changed_at": pa.timestamp("us"),
        }
    ),
    "eta_history": pa.schema(
        {
            "revision_id": "int64",
            "shipment_key": "string",
            "eta": "date32",
            "revised_at": pa.timestamp("us"),
        }
    ),
    "stock_counts": pa.schema(
        {
            "count_id": "int64",
            "part_no": "string",
            "month_end": "date32",
            "counted_qty": "int32",
        }
    ),
}


def append_parquet_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table; columns missing from a row are null."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write every table to a data directory; tables not provided are written empty."""
    for name in SCHEMAS:
        for index in range(files):
            append_parquet_file(folder, name, tables.get(name, [])[index::files])
    return str(folder)


def with_lineage(rows: list[dict]) -> list[dict]:
    """Add lineage columns, numbering the rows in input order."""
    saved_at = datetime(2025, 3, 1)
    return [
        {
            "row_id": row_id,
            "src_file": "sheet.xlsx",
            "src_row": row_id + 1,
            "saved_at": saved_at,
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    ]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        master = [
            part
            for part in (*BASE_PARTS, *VARIANTS)
            if part == HOT_PART or self.random.random() < 0.9
        ]
        chained_aliases = {
            "F": "G",
            "G": "H",
            "H": "F",
            "BA": "BA",
            "ab": "AB",
            "AB": "ABB",
            "L0": "F",
        }
        aliases = {
            **dict(
                zip(
                    VARIANTS,
                    ["A", "B", "GONE", "GONE", "B", "B", "D", "D"],
                    strict=True,
                )
            ),
            **chained_aliases,
            **{f"R{step}": f"R{step + 1}" for step in range(9)},
        }
        tables = {
            ORDERS.name: [self._order(line_id) for line_id in self._ids(600)],
            SHIPMENTS.name: [self._shipment(f"S{key}") for key in self._ids(200)],
            PRODUCTS.name: [
                self._product(*entry)
                for entry in zip(master, self._ids(len(master)), strict=True)
            ],
            CUSTOMERS.name: [
                {"contractor": name, "customer_code": code}
                for name, code in [
                    ("big", "K1"),
                    ("small", None),
                    ("idle", "K1"),
                    ("", "K2"),
                    ("K2", "K9"),
                ]
            ],
            "product_aliases": [
                {
                    "variant_no": variant,
                    "main_no": main,
                    "kind": self.pick(["pair", "group"]),
                    "rule_no": rule_no,
                }
                for (variant, main), rule_no in zip(
                    aliases.items(), self._ids(len(aliases)), strict=True
                )
            ],
            "product_exclusions": [
                {"part_no": part} for part in ("A", "007", "007", "B(free)", "nothing")
            ],
            "workbooks": [self._workbook(file_id) for file_id in self._ids(14)],
        }
        for spec in STORED_TABLES:
            tables[spec.sheet_table] = [
                self._origin(row_id) | self._cells(spec) for row_id in self._ids(200)
            ]
        return tables | self._histories(tables[ORDERS.name], tables[SHIPMENTS.name])

    def _histories(
        self, orders: list[dict], shipments: list[dict]
    ) -> dict[str, list[dict]]:
        line_ids = [*(line["line_id"] for line in orders[:150]), 10**9]
        keys = [*(shipment["shipment_key"] for shipment in shipments), "deleted"]
        month_ends = [
            date(2023, 1, 31),
            date(2023, 2, 28),
            date(2024, 8, 31),
            date(2024, 12, 31),
            date(2025, 1, 31),
        ]
        times = [
            datetime.combine(end, time()) + timedelta(hours=hours)
            for end in month_ends
            for hours in (-99, 23, 24)
        ]
        count_dates = [
            *month_ends,
            date(2024, 12, 15),
            date(2025, 3, 1),
            date(2025, 4, 30),
        ]

        def build_table(
            name: str, count: int, make_row: Callable[[], tuple]
        ) -> dict[str, list[dict]]:
            return {
                name: [
                    dict(zip(SCHEMAS[name].names, (id_, *make_row()), strict=True))
                    for id_ in self._ids(count)
                ]
            }

        pick_skewed, pick = self._hot, self.pick
        return (
            build_table(
                "order_status_history",
                900,
                lambda: (
                    pick_skewed(line_ids[0], line_ids),
                    pick(STATUSES),
                    pick(times),
                ),
            )
            | build_table(
                "eta_history",
                600,
                lambda: (pick_skewed(keys[0], keys), self._day(-190, 0), pick(times)),
            )
            | build_table(
                "stock_counts",
                300,
                lambda: (self._part(), pick(count_dates), self._units()),
            )
        )

    def _ids(self, count: int) -> list[int]:
        ids = [
            *self.random.sample(range(-count, 2 * count), count - 2),
            2**62,
            -(2**62),
        ]
        return self.random.sample(ids, count)

    def _hot(self, hot_value, other_values):
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def _part(self) -> str | None:
        return self._hot(HOT_PART, [*BASE_PARTS, *VARIANTS, *UNMATCHED_PARTS])

    def _day(self, min_offset: int = -30, max_offset: int = 200) -> date | None:
        if self.random.random() < 0.15:
            return self.pick(
                [
                    None,
                    None,
                    date(2025, 3, 1),
                    date(2025, 3, 15),
                    date(2025, 8, 28),
                    date(2025, 8, 29),
                ]
            )
        return date(2025, 3, 1) + timedelta(self.random.randint(min_offset, max_offset))

    def _units(self) -> int | None:
        if self.random.random() < 0.08:
            return self.pick([None, None, 0, -3, -3, 400, 400, INT_MAX, -INT_MAX - 1])
        return self._hot(5, range(1, 12))

    def _order(self, line_id: int) -> dict:
        amounts = [None, "N/A", *NUMBER_TEXTS, *BAD_NUMBERS]
        return {
            **{
                name: self.pick(TEXTS)
                for name in ("recipient", "contact_notes", "reply_status")
            },
            **{
                name: self.pick(amounts)
                for name in ("unit_price", "amount", "amount_with_tax")
            },
            "line_id": line_id,
            "estimate_no": self._hot(
                "E", [None, "", *(f"E{number}" for number in range(25))]
            ),
            "order_date": self._day(*self._hot((-9, 0), [(-750, 14)])),
            "status": self.pick(STATUSES),
            "actual_ship_date": self.pick([None, None, self._day(-400, 14)]),
            "estimated_ship_date": self._day(-120),
            "delivery_date": self._day(-60, 60),
            "desired_delivery": self.pick([None, *DATE_TEXTS, *BAD_DATES]),
            "station_name": self.pick([None, "", "north", "north", "north"]),
            "foc_option": self.pick([None, "FOC", "foc"]),
            "part_no": self._part(),
            "quantity": self._units(),
            "contractor": self._hot(
                "big", [None, "big", "big", "Big", "small", "", "a/b: c*", "<&>"]
            ),
            "contact_address": self._hot(
                "1-1",
                [
                    None,
                    None,
                    "N/A",
                    "１‐１",
                    *(f"lot {number}" for number in range(90)),
                ],
            ),
            "contact_phone": self.pick(
                [None, "-", "12345678", f"tel 000-0000-{self.random.randrange(300):04}"]
            ),
            "customer_code": self.pick([None, "K1", "K2", ""]),
        }

    def _shipment(self, key: str) -> dict:
        return {
            **{name: self._day(-200) for name in ("etd", "original_eta")},
            "shipment_key": key,
            "part_no": self._part(),
            "qty": self._units(),
            "eta": self._day(),
            "po_no": self.pick([None, "F1-1", "F2-1", "F3"]),
            "ship_method": self.pick([None, "sea", "SEA ", "ｓｅａ", "N/A", "Äir"]),
            "status": self.pick([None, "cancel", "open"]),
        }

    def _product(self, part_no: str, src_row: int) -> dict:
        return {
            "part_no": part_no,
            "model": self.pick(TEXTS),
            "category": self.pick([None, "", "Cable", "Battery"]),
            "unit_price": self.pick([None, 0, -1, 2, 12, 12, INT_MAX]),
            "lead_days": self.pick([None, -5, 0, 30, 30, 3651, INT_MAX, -INT_MAX]),
            "month_end_stock": self.pick([None, -4, 0, 9, 40, 150]),
            "src_row": src_row,
        }

    def _origin(self, row_id: int) -> dict:
        file_no = self.random.randrange(6)
        return {
            "row_id": row_id,
            "src_file": f"{file_no}.xlsx",
            "src_row": row_id % 97,
            "saved_at": datetime(2025, 3, 9, file_no),
        }

    def _cells(self, spec: TableSpec) -> dict[str, str | None]:
        valid_values = {
            CellType.TEXT: TEXTS,
            CellType.DATE: [None, *DATE_TEXTS],
            CellType.INTEGER: [None, *NUMBER_TEXTS],
        }
        bad_values = {
            CellType.TEXT: LONG_TEXTS,
            CellType.DATE: BAD_DATES,
            CellType.INTEGER: BAD_NUMBERS,
        }
        cells = {
            column.name: self.pick(valid_values[column.type]) for column in spec.columns
        }
        cells |= {
            name: value
            for name, value in [
                ("part_no", self._part()),
                ("status", self.pick(STATUSES)),
            ]
            if name in cells
        }
        for column in self.random.sample(spec.columns, self.pick([0, 0, 0, 0, 1, 2])):
            cells[column.name] = self.pick(bad_values[column.type])
        return cells if self.random.random() < 0.98 else dict.fromkeys(cells)

    def _workbook(self, file_id: int) -> dict:
        sheets = {
            "notes": [[], [None, "no header"]],
            "more": [["Due Date "], ["45717"]],
        }
        for spec in STORED_TABLES:
            columns = self.random.sample(
                spec.columns, len(spec.columns) - self.pick([0, 0, 1])
            )
            headers = [
                self._hot(f"\u3000{column.header} ", [column.header])
                for column in columns
            ]
            rows = [self._cells(spec) for _ in range(self.pick([0, 6, 12]))]
            if self.random.random() < 0.93:
                body = [
                    [*(row[column.name] for column in columns), "extra"] for row in rows
                ]
                sheets[self.pick(spec.sheet_names)] = [
                    [*headers, self.pick([None, " ", "SO#"])],
                    *body,
                ]
        content = build_workbook(sheets)
        maybe_corrupt = self.pick(
            [b"", content[: len(content) // 2], b"locked", *[content] * 12]
        )
        return {
            "file_id": file_id,
            "file_name": "same name.xlsx",
            "saved_at": datetime(2025, 3, 9),
            "content": maybe_corrupt,
        }
