"""Build a globally sorted web archive index with an external merge sort.

Tasks sort their captures into runs and split every run at the same sampled range bounds. One task per
key range then merges its segment of each run with a loser tree. Bounds may fall within one URL's history
and even between identical rows, so skew cannot make a range too large for a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    reverse,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from shelfwise.llm.batches import to_list_array, counts_to_offsets
from shelfwise.plans.parallel import estimate_task_count
from shelfwise.plans.workspace import ScratchScope, materialize_with_count, stage

T = TypeVar("T")

CAPTURES_PER_RANGE = 200_000
CAPTURES_PER_RUN = 200_000
SAMPLES_PER_RANGE = 30

# Regex groups: host, non-default port, path and query string.
SITE = r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b|(:\d+))?"
URL_PARTS = rf"^(?:{SITE})?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Return the SURT-style sort key of a URL, which groups pages by site: ``org,example)/path?a=1&b=2``.

    Case, scheme, user info, ``www``, default ports, fragment and query parameter order are ignored.
    """
    lowered = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowered, URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    sorted_query = concat(
        lit("?"), array_join(sort_array(split(nullif(query, lit("")), "&")), "&")
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat_ws(
        "",
        reversed_host,
        port,
        lit(")"),
        coalesce(nullif(path, lit("")), lit("/")),
        sorted_query,
    )


def merge_sorted_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Perform a stable k-way merge of sorted runs with a loser tree. Ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. After the winning run
    advances, only the nodes on its path to the root are updated: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    k = len(iterators)
    if not k:
        return

    def next_entry(run: int) -> tuple:
        """Return the run's next ``(is_exhausted, item, run)`` entry. Exhausted runs sort last."""
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    winners = [None] * k + [next_entry(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = next_entry(run), (k + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index ``url, date, record_id, ...`` rows in order of URL key, date and record id.

    Adds ``url_key``, the global ``position`` and the per-URL ``capture_no``, both 1-based. Existing
    columns with these names are replaced and others pass through. Nulls sort as empty strings.
    Tied rows, including duplicates, get consecutive numbers. Empty input produces empty output.
    """
    spark = records.sparkSession
    records = records.drop("url_key", "position", "capture_no")
    date, record_id = (
        coalesce(col(name).cast("string"), lit("")) for name in ("date", "record_id")
    )
    # The row id makes keys unique. It is materialized before use, so it is stable across task retries.
    key = concat_ws(
        "\0", url_key(col("url")), date, record_id, monotonically_increasing_id()
    ).cast("binary")
    with ScratchScope() as scratch:
        captures, n_captures = materialize_with_count(
            records.select(key.alias("key"), struct("*").alias("row")), stage
        )
        n_ranges = estimate_task_count(spark, n_captures, CAPTURES_PER_RANGE)
        bounds = spark.sparkContext.broadcast(
            _sample_range_bounds(captures, n_captures, n_ranges)
        )

        row_type = captures.schema["row"].dataType.simpleString()
        segments = captures.mapInArrow(
            lambda batches: _sort_and_split_runs(batches, bounds.value),
            f"range int, keys array<binary>, rows array<{row_type}>",
        )
        merged = stage(
            segments.repartitionById(n_ranges, "range")
            .groupBy("range")
            .applyInArrow(
                _merge_range,
                f"range int, place bigint, url_key string, url_place bigint, row {row_type}",
            )
        )
        url_offset = when(col("url_key") == col("first_key"), col("carried")).otherwise(
            0
        )
        return (
            scratch.keep(merged)
            .join(broadcast(_range_offsets(merged)), "range")
            .select(
                "url_key",
                (col("before") + col("place")).alias("position"),
                (url_offset + col("url_place")).alias("capture_no"),
                "row.*",
            )
        )


def _sample_range_bounds(
    captures: DataFrame, n_captures: int, n_ranges: int
) -> list[bytes]:
    """Sample the keys and return bounds that split the sample into equal-sized ranges."""
    n_samples = SAMPLES_PER_RANGE * n_ranges
    sample = captures.where(
        pmod(xxhash64("key"), max(1, n_captures // n_samples)) == 0
    ).select("key")
    keys = sorted(sample.toArrow()["key"].to_pylist())
    step = math.ceil(max(1, len(keys)) / n_ranges)
    return keys[step::step]


def _sort_and_split_runs(
    batches: Iterator[pa.RecordBatch], bounds: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Sort a partition's captures into runs of bounded length, emitting one row per range that a run overlaps."""

    def sort_and_split(run: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_run = pa.concat_batches(run).sort_by("key")
        ranges = np.searchsorted(
            np.array(bounds, object),
            sorted_run["key"].to_numpy(zero_copy_only=False),
            "right",
        )
        range_ids, sizes = np.unique(ranges, return_counts=True)
        list_columns = {
            "keys": to_list_array(sorted_run["key"], sizes),
            "rows": to_list_array(sorted_run["row"], sizes),
        }
        return pa.record_batch({"range": range_ids.astype(np.int32), **list_columns})

    run = []
    for batch in batches:
        run.append(batch)
        if sum(map(len, run)) >= CAPTURES_PER_RUN:
            yield sort_and_split(run)
            run = []
    if run:
        yield sort_and_split(run)


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge a range's sorted segments, numbering its captures overall (``place``) and per URL (``url_place``)."""
    starts = counts_to_offsets(pc.list_value_length(pieces["keys"]).to_numpy()).tolist()
    runs = [
        zip(keys, range(start, start + len(keys)))
        for keys, start in zip(pieces["keys"].to_pylist(), starts)
    ]
    url_keys, url_positions, sort_indices = [], [], []
    for key, index in merge_sorted_runs(runs):
        current_url_key = key.rsplit(b"\0", 3)[0].decode()
        url_positions.append(
            url_positions[-1] + 1 if url_keys and url_keys[-1] == current_url_key else 1
        )
        url_keys.append(current_url_key)
        sort_indices.append(index)
    return pa.table(
        {
            "range": pa.repeat(pieces["range"][0], len(sort_indices)),
            "place": np.arange(1, len(sort_indices) + 1),
            "url_key": url_keys,
            "url_place": url_positions,
            "row": pc.list_flatten(pieces["rows"]).take(sort_indices),
        }
    )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the captures in earlier ranges: overall (``before``) and of its first URL (``carried``)."""
    ranges = merged.groupBy("range").agg(
        count("*").alias("size"),
        min_by("url_key", "place").alias("first_key"),
        max_by(struct("url_key", "url_place"), "place").alias("last"),
    )
    ranges = ranges.withColumn(
        "before", F.sum("size").over(Window.orderBy("range")) - col("size")
    )
    # Emit two rows per range for the running sum: its first URL with 0, and its last URL with its capture count.
    endpoints = ranges.selectExpr(
        "range",
        "before",
        "stack(2, 0, first_key, 0L, 1, last.url_key, last.url_place) AS (side, first_key, n)",
    )
    endpoints = endpoints.withColumn(
        "carried",
        F.sum("n").over(Window.partitionBy("first_key").orderBy("range", "side")),
    )
    return endpoints.where("side = 0").select("range", "before", "first_key", "carried")
