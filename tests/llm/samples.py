"""Small test corpora for the text operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stocktide.sources.tables import create_literal_df

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}
# Ids and texts that are null, blank, duplicated, or outside the Unicode Basic Multilingual Plane.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "😀 e\u0301\u00a0x \x00 İ"),
    (-5, "twice the same row"),
    (-5, "twice the same row"),
    (-6, "one id"),
    (-6, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc_key variant row size hash count place start end path host key keys node component leader findings "
    "prediction score n_tokens epoch digest payload original verdict fingerprint position _salt _block a.b"
).split()
SYLLABLES = {
    "en": "the th er on an re ed nd ha ing wh sh".split(),
    "de": "der sch ung keit ein ich ver pf tz ä ü ß".split(),
    "fr": "les eau oi que ier aux eux elle é è ê ç".split(),
}


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "en") -> str:
    return " ".join(random_words(rng, count, language))


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + num_removed] = [f"new{rng.getrandbits(40)}"] * num_added
    return words


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table to a data directory; tables not provided are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            {
                column: "int64" if column.endswith(("_id", "_chars")) else "string"
                for column in columns
            }
        )
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
