"""Test WARC round trips and check the capture index against a reference sort. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import heapq
import random
from base64 import b32encode
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stocktide.llm.capture_index import index_captures, loser_tree_merge
from stocktide.llm.warc import read_archives, write_archives
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import with_conflicting_columns

FORGED_RECORD_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n😀"
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def captures(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "url string, captured_at timestamp_ntz")
    )


def test_edge_case_and_long_pages_round_trip_and_duplicates_refer_to_max_id(
    wide_spark, tmp_path
):
    long_page = random.Random(8).randbytes(1_500_000).hex()
    rows = [
        (1, "http://a.invalid/é x\r\nWARC-Type: revisit", FORGED_RECORD_PAYLOAD, None),
        (2, None, None, 3),
        (3, "", "", None),
        (4, "http://a.invalid/long", long_page, None),
        (None, "http://a.invalid/", "hot", 99),
        (None, "http://a.invalid/", "alone", None),
        *((page_id, "http://a.invalid/", "hot", 99) for page_id in range(10, 99)),
        *[(99, "http://a.invalid/", "hot", None)] * 2,
    ]
    archive_dir = str(tmp_path / "archives")
    files = collect_rows(
        write_archives(
            pages(wide_spark, [row[:3] for row in rows]),
            archive_dir,
            max_file_bytes=2000,
        )
    )
    assert sum(record_count for _, record_count in files) == len(rows)
    assert sorted(name for name, _ in files) == sorted(
        path.name for path in Path(archive_dir).iterdir()
    )

    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", refers_to, None) if refers_to else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    records_df = read_archives(wide_spark, archive_dir, with_payloads=True)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(collect_rows(records_df.select(*columns)), expected)

    for archive, offset, length, record_id in collect_rows(
        records_df.select("archive", "offset", "length", "record_id")
    ):
        record = gzip.decompress(
            Path(archive_dir, archive).read_bytes()[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {record_id}\r\n".encode() in record
        )


def test_small_payloads_are_not_deduplicated_and_timestamp_column_is_used(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(1, "u", "é"), (2, "u", "é"), (3, "u", "éa"), (4, "u", "éa")]
    )
    timestamped_df = pages_df.selectExpr(
        "*",
        "IF(page_id > 1, make_timestamp_ntz(2025, 3, page_id, 4, 5, 6), NULL) AS seen",
    )
    write_archives(
        timestamped_df, str(tmp_path / "archives"), "seen", min_revisit_bytes=3
    )
    records_df = read_archives(spark, str(tmp_path / "archives")).select(
        "page_id", "refers_to", "captured_at"
    )
    assert sorted(collect_rows(records_df)) == [
        (1, None, datetime(1970, 1, 1)),
        (2, None, datetime(2025, 3, 2, 4, 5, 6)),
        (3, 4, datetime(2025, 3, 3, 4, 5, 6)),
        (4, None, datetime(2025, 3, 4, 4, 5, 6)),
    ]


def test_record_ids_are_unique_and_revisit_refers_to_its_response(spark, tmp_path):
    rows = [
        (1, "http://a.invalid/", "old", datetime(2025, 3, 1)),
        (1, "http://a.invalid/", "new", datetime(2025, 3, 2)),
        (2, "http://b.invalid/é", "new", datetime(2025, 3, 3)),
        (2, "http://b.invalid/é", "newer", datetime(2025, 3, 4)),
        (None, None, "one without an id", None),
        (None, None, "and another", None),
    ]
    archive_dir = tmp_path / "archives"
    timestamped_df = create_literal_df(
        spark, rows, "page_id long, url string, html string, seen timestamp_ntz"
    )
    write_archives(timestamped_df, str(archive_dir), "seen")
    records = read_archives(spark, str(archive_dir)).collect()
    assert len({record.record_id for record in records}) == len(rows)

    (revisit,) = (record for record in records if record.record_type == "revisit")
    (response,) = (
        record for record in records if record.captured_at == datetime(2025, 3, 3)
    )
    revisit_bytes = gzip.decompress(
        (archive_dir / revisit.archive).read_bytes()[revisit.offset :][: revisit.length]
    )
    assert set(revisit_bytes.decode().splitlines()) >= {
        f"WARC-Refers-To: {response.record_id}",
        "WARC-Refers-To-Target-URI: http://b.invalid/%C3%A9",
        "WARC-Refers-To-Date: 2025-03-03T00:00:00Z",
    }


def test_non_empty_output_dir_and_truncated_archive_raise_errors(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    pages_df = pages(spark, [(1, "u", "page")])
    ((name, _),) = collect_rows(write_archives(pages_df, str(archive_dir)))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))
    (archive_dir / name).write_bytes((archive_dir / name).read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(archive_dir)).collect()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_is_stable(runs):
    typed_runs = [
        [(float if index % 2 else int)(item) for item in run]
        for index, run in enumerate(runs)
    ]
    assert repr(list(loser_tree_merge(typed_runs))) == repr(
        list(heapq.merge(*typed_runs))
    )


def test_index_is_globally_sorted_when_url_key_spans_range_partitions(wide_spark):
    rng = random.Random(9)
    url_keys = {
        "https://www.Hot.invalid:443/A?b#c": "invalid,hot)/a?b",
        "http://hot.invalid/a?B": "invalid,hot)/a?b",
        "http://hot.invalid": "invalid,hot)/",
        "http://b.hot.invalid/😀": "invalid,hot,b)/😀",
        "no address": ")/",
        None: ")/",
    }
    timestamps = [
        None,
        *(
            datetime(2025, 3, 1) + timedelta(minutes=rng.randrange(9999))
            for _ in range(200)
        ),
    ]
    rows = [(rng.choice(list(url_keys)), rng.choice(timestamps)) for _ in range(1200)]
    index_df = index_captures(captures(wide_spark, rows).repartition(5), range_rows=50)

    capture_counts, expected = Counter(), []
    keyed_rows = [(url_keys[url], timestamp) for url, timestamp in rows]
    for key, timestamp in sorted(
        keyed_rows, key=lambda row: (row[0], row[1] or datetime.min)
    ):
        capture_counts[key] += 1
        expected.append(
            (len(expected) + 1, key, timestamp, capture_counts[key], "my row")
        )
    assert (
        sorted(
            collect_rows(
                index_df.select(
                    "position", "url_key", "captured_at", "capture_no", "row"
                )
            )
        )
        == expected
    )


def test_empty_input(spark, tmp_path):
    assert (
        collect_rows(write_archives(pages(spark, []), str(tmp_path / "archives"))) == []
    )
    assert (
        collect_rows(index_captures(read_archives(spark, str(tmp_path / "archives"))))
        == []
    )
