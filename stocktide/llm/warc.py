"""Write web pages to WARC 1.1 archives and read them back, with one record stream per task.

Each record is a separate gzip member, so an index can locate it by offset and length. A payload is
stored once, in a ``response`` record. Duplicate captures are ``revisit`` records that reference it by
record id and also by URL and timestamp, which are the keys used for index lookups.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.horizon import DEFAULT_RUN_TIME
from stocktide.llm.corpus import checkpoint_and_release_shuffles
from stocktide.operators.skew import find_hot_keys, join_dimension
from stocktide.sources.files import HadoopFolder, open_file, replacing_file

SUFFIX = ".warc.gz"
RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | str = DEFAULT_RUN_TIME,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder; return each file's ``name`` and ``records``.

    ``captured_at`` is a UTC timestamp or the name of a UTC timestamp column. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the largest id is the response and the rest are revisits. Rows
    tied on that id, such as duplicates, are all responses, and null ids sort lowest. Null html becomes an
    empty payload, a null url an empty string, and a null timestamp the Unix epoch. Payloads are never
    truncated. Other columns are ignored, and empty input yields an empty folder.

    Record ids are derived from page id, timestamp, URL and payload, so only rows that match on all four share one.
    File names and contents are deterministic given a task's rows, so a retried task overwrites its own files.
    """
    target = HadoopFolder(pages.sparkSession, folder)
    if target.file_system.exists(target.path):
        raise FileExistsError(f"{target.uri} exists; archives go to a new folder")
    timestamp = (
        col(captured_at)
        if isinstance(captured_at, str)
        else lit(captured_at.isoformat()).cast("timestamp_ntz")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("")).alias("url"),
        coalesce(
            date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            lit("1970-01-01T00:00:00Z"),
        ).alias("date"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    by_payload = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    payload_counts = by_payload.agg(
        F.max(struct("page_id", "date", "url")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = checkpoint_and_release_shuffles(payload_counts.where("copies > 1"))
    with_originals = join_dimension(
        captures,
        duplicates,
        "digest",
        "page_id",
        hot=find_hot_keys(duplicates, "digest", weight="copies"),
    )

    target.file_system.mkdirs(target.path)
    write_partition = partial(_write_files, folder=target.uri, max_bytes=max_file_bytes)
    sorted_captures = with_originals.sortWithinPartitions(
        "page_id", "url", "date", "digest"
    )
    return checkpoint_and_release_shuffles(
        sorted_captures.mapInArrow(write_partition, "name string, records bigint")
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Return one row per response or revisit in a folder's archives, with its ``archive``, ``offset`` and ``length``.

    For a response, ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the bytes read. A
    revisit has no ``payload`` and reports the size and digest of the payload it references. Other record types are
    skipped, and a corrupt archive fails the job.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _CAPTURE_SCHEMA
    )
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path")
    )
    captures = paths.mapInArrow(
        partial(_read_files, schema=schema), from_arrow_schema(schema)
    )
    return captures.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp_ntz")
    )


def _record_id(capture: dict, digest: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(capture: dict) -> str:
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), capture["url"])


def _serialize_record(page: dict) -> bytes:
    original = page["original"] or page
    is_revisit = original["page_id"] != page["page_id"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    block = http_header + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = original["date"]
        fields["Refers-To-Page-ID"] = original["page_id"]
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _serialize_record(page) for batch in batches for page in batch.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{SUFFIX}"
        )
        record_count = 0
        with replacing_file(folder, file_name) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                record_count += 1
                if stream.tell() >= max_bytes:
                    break
        yield pa.record_batch({"name": [file_name], "records": [record_count]})


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    start = 0
    while start < len(content):
        body_start = content.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        fields = _parse_header_fields(content[start:body_start])
        end = body_start + int(fields["content-length"])
        if not (
            content.startswith(b"WARC/", start) and content.startswith(_BLANK_LINE, end)
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is malformed")
        yield fields, content[body_start:end]
        start = end + len(_BLANK_LINE)


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    http_header, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == REVISIT:
        size = parse_int(_parse_header_fields(http_header).get("content-length"))
        payload = None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, buffered_bytes = [], 0
        with open_file(path) as stream:
            for offset, length, content in _iter_gzip_members(stream):
                location = {
                    "archive": path.rpartition("/")[2],
                    "offset": offset,
                    "length": length,
                }
                capture_records = (
                    record
                    for record in _parse_records(content)
                    if record[0].get("warc-type") in (RESPONSE, REVISIT)
                )
                rows += (
                    _parse_capture(*record) | location for record in capture_records
                )
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
