"""Group conversations stored as one row per turn for formatting, and audit the formatted output.

Long conversations are split into *parts*. Templates render turns sequentially, so concatenating the formatted
parts gives the formatted conversation, and no task has to hold a long conversation in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.llm.chat_format import ChatTemplate

TURNS_PER_PART = 256

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "layout": pa.string(),
    }
)


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ``messages`` per ``conv_id`` and sortable ``part`` key.

    Use ``to_json(struct("messages"))`` as input to :func:`~stocktide.llm.chat_format.format_chats`. Every row is
    a turn, including duplicates. Null turn numbers sort last, and ties are broken by role, then text. Null roles
    and texts become empty strings, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows. ``is_whole`` is true if the conversation has only one part.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, content = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    entry = struct(
        turn.alias("turn"),
        struct(role.alias("role"), content.alias("content")).alias("message"),
    )
    turns = df.select(col("conv_id").cast("long"), entry.alias("entry"))
    turns = turns.selectExpr(
        f"struct(conv_id, entry.turn DIV {turns_per_part} AS number) AS stretch",
        "entry",
    )
    total_turns = F.sum("count").over(Window.partitionBy("stretch.conv_id"))
    is_whole = total_turns == least("count", lit(turns_per_part))
    buckets = turns.groupBy("stretch").count().withColumn("is_whole", is_whole)
    # Turn numbers are not necessarily unique, so split each bucket further by row count.
    row_number = F.row_number().over(Window.partitionBy("stretch").orderBy("entry"))
    grouped = turns.withColumn("piece", ceil(row_number / turns_per_part)).groupBy(
        "stretch", "piece"
    )
    parts = grouped.agg(
        sort_array(collect_list("entry"))["message"].alias("messages")
    ).join(buckets, "stretch")
    return parts.select(
        "stretch.conv_id",
        struct("stretch.number", "piece").alias("part"),
        "is_whole",
        "messages",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and compute digests of each conversation's turns and the text in its loss spans.

    ``turns_sha256`` covers every role and text, each followed by a line feed. Single-part conversations are hashed
    without a shuffle. Hashing is sequential, so each multipart conversation is streamed through one task in batches.
    ``layout`` is taken from the first part.
    """
    compute_digests = partial(_digest_conversations, template=template)
    multipart = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parts = (
        formatted.where("is_whole")
        .union(multipart)
        .select("conv_id", "layout", "formatted", "loss_spans")
    )
    return parts.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    )
    for rows in batched(
        (
            _digest_conversation(conv_id, parts, template)
            for conv_id, parts in conversations
        ),
        10_000,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        text = part["formatted"]
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        row["n_turns"] += len(turns)
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(text)
        row.setdefault("layout", part["layout"])
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
