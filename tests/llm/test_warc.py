"""Tests for WARC write/read round trips and global ordering of the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from shelfwise.llm import capture_index, warc
from shelfwise.llm.tables import TABLE_SCHEMAS
from tests.llm.texts import generate_prose
from tests.support import assert_rows_equal, create_df, collect_rows

# Synthetic pages, some of which deliberately attempt WARC header or record injection.
PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{generate_prose(200, n % 30, 'es')}</p>")
        for n in range(60, 0, -1)
    ),
    (61, None, None),
    (62, "http://example.org/a b\r\nWARC-Type: forged", ""),
    (63, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    *[(64, "http://example.org/long", generate_prose(100_000, 1))] * 2,
]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, either_plan):
    pages_df = create_df(spark, PAGES, TABLE_SCHEMAS["pages"]).withColumns(
        dict.fromkeys(["payload", "date", "first"], lit(1))
    )
    warc.write_archives(pages_df, str(tmp_path / "warc"), archive_bytes=3000)
    records_df = warc.read_archives(spark, str(tmp_path / "warc"))

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", warc.RECORD_ID_TEMPLATE.format(first_id), None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                warc.RECORD_ID_TEMPLATE.format(page_id),
                len(payload),
                digest,
                *record_fields,
            )
        )
    columns = [
        "record_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    actual = collect_rows(records_df.select("archive", "offset", "length", *columns))
    assert_rows_equal([row[3:] for row in actual], expected)

    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "warc").glob("part-*")
    }
    assert len(archives) > 8
    assert all(
        gzip.decompress(content).endswith(b"\r\n\r\n")
        for content in archives.values()
        if content
    )
    for archive, offset, length, record_id, *_ in actual:
        record = gzip.decompress(
            archives[archive.rpartition("/")[2]][offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {record_id}\r\n".encode() in record
        )


def test_handles_small_payloads_timestamps_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        (3, "u", "larger"),
        (4, "u", "larger"),
        (None, "u", "larger"),
    ]
    pages_df = create_df(spark, rows, TABLE_SCHEMAS["pages"]).withColumn(
        "fetched_at", timestamp_seconds("page_id")
    )
    warc.write_archives(pages_df, str(tmp_path / "warc"), min_revisit_bytes=5)
    expected = [
        (f"1970-01-01T00:00:0{n}Z", "revisit" if n == 4 else "response")
        for n in range(5)
    ]
    assert_rows_equal(
        warc.read_archives(spark, str(tmp_path / "warc")).select("date", "record_type"),
        expected,
    )


def test_raises_on_corrupt_or_truncated_records():
    record = warc._format_record(1, "u", warc.UNKNOWN_TIME, b"payload", None)
    with pytest.raises(ValueError, match="digest"):
        warc._parse_record(record.replace(b"payload", b"tampers"), with_payload=True)
    with pytest.raises(ValueError, match="ends inside"):
        list(warc._iter_gzip_members(memoryview(gzip.compress(record)[:-3])))


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        create_df(spark, [], TABLE_SCHEMAS["pages"]), str(tmp_path / "warc")
    )
    assert (
        collect_rows(
            capture_index.build_capture_index(
                warc.read_archives(spark, str(tmp_path / "warc"))
            )
        )
        == []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_arbitrary_sorted_runs(runs):
    assert list(capture_index.merge_sorted_runs(runs)) == sorted(
        item for run in runs for item in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "about:blank": ")about:blank",
        None: ")/",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert_rows_equal(
        urls_df.select("url", capture_index.url_key(col("url"))), expected_keys.items()
    )


def test_captures_are_ordered_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 40)
    rng = random.Random(1)
    urls = [f"http://s.org/{rng.choice([7, rng.randrange(99)])}" for _ in range(500)]
    rows = [(url, f"{rng.randrange(50):02}", f"r{n}") for n, url in enumerate(urls)]
    rows += [rows[0]] * 150 + [(None, None, None)]
    records_df = create_df(spark, rows, "url string, date string, record_id string")
    records_df = records_df.withColumns({"position": lit(0), "key": lit(0)})
    capture_counts, expected = Counter(), []
    for position, row in enumerate(
        sorted(rows, key=lambda row: [value or "" for value in row]), 1
    ):
        capture_counts[row[0]] += 1
        expected.append((position, capture_counts[row[0]], *row, 0))
    assert_rows_equal(
        capture_index.build_capture_index(records_df).drop("url_key"), expected
    )
