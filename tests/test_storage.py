"""Tests for readers, writers and versioned tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import readers, writers
from shelfwise.sources.versioned import KeyedTable, VersionedTable
from tests.odd_rows import EDGE_CASE_IDS, LARGE_ID
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    stopping_at,
    write_lines,
)


def test_write_table_does_not_overwrite_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        writers.write_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_split_round_trip_preserves_large_ids_and_invalid_ratings(spark, tmp_path):
    rows = [
        (LARGE_ID, -1, 4.5),
        (1, 2, None),
        (1, 3, math.nan),
        (1, 4, math.inf),
        (1, 5, -math.inf),
    ]
    writers.write_split(create_df(spark, rows, "ratings_train"), str(tmp_path))
    assert_rows_equal(readers.read_split(spark, str(tmp_path)), rows)


def test_read_split_raises_on_malformed_record(spark, tmp_path):
    path = write_lines(tmp_path / "train.csv", ["userId,itemId,rating", "1,two,3.0"])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        readers.read_split(spark, path).collect()


def test_ratings_csv_round_trip_preserves_edge_case_ids(spark, tmp_path):
    ids = [value for value in EDGE_CASE_IDS if value] + [
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "back\\slash",
        "u1 ",
        "\\",
        '"',
    ]
    rows = [(value, value, " 4.0", "5") for value in ids]
    writers.write_csv(
        create_df(spark, rows, "a string, b string, c string, d string"), str(tmp_path)
    )
    assert_rows_equal(
        readers.read_raw_ratings(spark, str(tmp_path), multiline=True),
        [(*row, None) for row in rows],
    )


def test_versioned_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read_all().count() == 0
    table.write(0, spark.range(2))
    table.write(0, spark.range(50))
    with stopping_at("table", 1):
        table.write(1, spark.range(50))
    assert table.numbers() == [0]
    table.write(1, spark.range(5, 6))
    assert_rows_equal(spark.read.parquet(table.path), [(0, 0), (1, 0), (5, 1)])


def test_keyed_table_merges_changes_across_snapshots(spark, tmp_path):
    schema = "key string, latest int, total bigint"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        combine={"total": F.sum},
        snapshot_every=2,
    )
    for version in range(5):
        table.upsert(
            version,
            create_df(
                spark, [("every", -version, 1), (f"only{version}", None, 10)], schema
            ),
        )
    assert table.snapshots.numbers() == [1, 3]
    assert_rows_equal(
        table.read(), [("every", -4, 5), *((f"only{n}", None, 10) for n in range(5))]
    )
    assert_rows_equal(
        table.read(2, only=lambda df: df.where("key = 'every'")), [("every", -2, 3)]
    )
    assert_rows_equal(table.read(-1), [])


def test_upsert_keeps_latest_value_per_key_even_if_null(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "value int, key string", ["key"], snapshot_every=3
    )
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {"b": None, "c": 4}, {"c": 5}]
    ):
        table.upsert(
            version, create_df(spark, updates.items(), "key string, value int")
        )
        expected |= updates
        assert_rows_equal(
            table.read(), [(value, key) for key, value in expected.items()]
        )


def test_multiline_read_splits_files_without_quoted_newlines(spark, tmp_path):
    single_line_rows = [(f"u{n}", 'say "a,\rb"', "5", "1") for n in range(5000)]
    (tmp_path / "large.csv").write_text(
        "".join(f'{user},"say ""a,\rb""",5,1\n' for user, *_ in single_line_rows),
        newline="",
    )
    (tmp_path / "odd [1] 100%.csv").write_text('"two\nlines",i,4,2\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        ratings_df = readers.read_raw_ratings(spark, str(tmp_path), multiline=True)
        rows = collect_rows(ratings_df.selectExpr("*", "spark_partition_id()"))
    assert_rows_equal(
        [row[:4] for row in rows], [*single_line_rows, ("two\nlines", "i", "4", "2")]
    )
    assert len({row[-1] for row in rows}) > 5
