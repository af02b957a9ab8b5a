"""Near-duplicate detection using LSH banding of SetSketch registers, verified on full shingle sets.

Documents whose registers match across a whole band share a *bucket*. A bucket may hold millions of
copies or of pages with the same boilerplate, so no step enumerates all of its pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. The rest are compared with their buckets' pivots (most central documents), which merges nearly every group.
3. In buckets that still span several groups, an exact bound prunes the documents that share too
   few shingles with other groups. All remaining pairs are then compared.

Comparisons run in *tiles* of bounded size (the ``room`` column). For each tile, a task estimates the similarity
of documents that share a bucket, verifies the plausible pairs, and returns at most one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    struct,
    xxhash64,
)

from shelfwise.llm import setsketch
from shelfwise.llm.batches import (
    to_list_array,
    counts_to_offsets,
    segment_sums,
    expand_ranges,
    slice_text_batches,
)
from shelfwise.llm.columns import unique_column_name
from shelfwise.llm.components import connected_components
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.parallel import get_shuffle_partitions, estimate_task_count
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize_with_count,
    release_shuffles,
    stage,
)

# Target tile size and fixed per-document overhead, both measured in shingles.
ROOM_SHINGLES = 500_000
SHINGLES_PER_SEAT = 1000

# Skip verifying a pair if its registers make the threshold e^16 times less likely than the estimated similarity.
DECISIVE_EVIDENCE = 16.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if the Jaccard similarity of their shingles is at least ``percent`` percent.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** n_bands``. With
    the defaults that is 2 in a million at the threshold, and 5 in a billion at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 48
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive, and percent from 1 to 100: {self}"
            )

    def sketch(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        shingle_sets = setsketch.build_shingle_sets(texts, self.shingle_words)
        return shingle_sets, setsketch.compute_registers(
            shingle_sets, self.n_bands * self.band_size
        )


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated.
    Rows with a null id are dropped. Rows that share an id are treated as one document, using the text
    with the most shingles. Other columns are ignored, and empty input gives an empty result.
    """
    return _build_versioned_groups(docs, similarity).drop("version")


def deduplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per group, the one ``find_duplicate_groups`` marks as kept, with all its columns."""
    version_col = unique_column_name(docs, "version")
    kept_keys = (
        _build_versioned_groups(docs, similarity)
        .where("kept")
        .select("doc_id", col("version").alias(version_col))
    )
    release_shuffles(docs.sparkSession)
    kept_rows = docs.withColumn(version_col, xxhash64("text")).join(
        kept_keys, kept_keys.columns, "left_semi"
    )
    return kept_rows.dropDuplicates(kept_keys.columns).select(
        *(f"`{name}`" for name in docs.columns)
    )


def _build_versioned_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the output of ``find_duplicate_groups`` plus ``version``, the hash of the text used for each document."""
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
        "text",
    )
    with ScratchScope() as scratch:
        sketches = stage(_compute_sketches(texts, similarity))
        grouped = stage(_group_exact_duplicates(sketches))
        representatives = grouped.where("doc_id = component AND n_shingles > 0").drop(
            "component"
        )
        candidates = stage(
            _find_shared_buckets(_select_matching_rows(representatives, sketches)).join(
                representatives, "doc_id"
            )
        )
        scratch.sweep(grouped, candidates)
        texts = stage(_select_matching_rows(candidates, texts))

        candidates = candidates.withColumn("component", col("doc_id"))
        for assign_blocks in (
            _assign_to_pivots,
            lambda rows: _assign_unresolved_candidates(rows, texts, similarity),
        ):
            edges = _verify_candidates(assign_blocks(candidates), texts, similarity)
            if edges is not None:
                merges = Lookup(connected_components(edges), "high", is_stored=True)
                grouped, candidates = _apply_merges(grouped, merges), _apply_merges(
                    candidates, merges
                )
        is_kept = col("doc_id") == col("component")
        return scratch.keep(
            grouped.withColumn("kept", is_kept).withColumnRenamed(
                "component", "component_id"
            )
        )


def _select_matching_rows(documents: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(documents, ["doc_id", "version"], "left_semi").dropDuplicates(
        ["doc_id", "version"]
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, a 128-bit ``fingerprint`` of its shingle set, and its LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, n_rows=512):
            shingle_sets, registers = similarity.sketch(batch["text"])
            band_keys = setsketch.compute_band_keys(registers, similarity.n_bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": to_list_array(
                        band_keys.reshape(-1),
                        np.full(len(shingle_sets), similarity.n_bands),
                    ),
                }
            )

    schema = "doc_id bigint, version bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per document, with ``component`` set to the smallest id with the same non-empty shingle set."""
    largest_version = F.max(struct("n_shingles", "version", "fingerprint"))
    documents = stage(
        sketches.groupBy("doc_id")
        .agg(largest_version.alias("row"))
        .select("doc_id", "row.*")
    )
    by_fingerprint = documents.where("n_shingles > 0").groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    ).where("n > 1")
    documents = Lookup(duplicates, "fingerprint", load="n").join(
        documents, "original", how="left"
    )
    return documents.select(
        "doc_id",
        "version",
        "n_shingles",
        coalesce("original", "doc_id").alias("component"),
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the documents that share ``buckets`` with others. ``centrality`` is the total size of those buckets."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = Lookup(
        entries.groupBy("bucket").count().where("count > 1"), "bucket", load="count"
    )
    by_document = shared_buckets.join(entries, "count").groupBy("doc_id")
    return by_document.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )


def _entries(candidates: DataFrame) -> DataFrame:
    """Explode to one row per document and bucket. A bucket's pivot is the document with the highest ``standing``."""
    pivot_priority = struct(
        "centrality",
        bitwise_not("doc_id").alias("seniority"),
        "component",
        "n_shingles",
    )
    entries = candidates.withColumn("standing", pivot_priority).withColumn(
        "bucket", explode("buckets")
    )
    return entries.drop("buckets", "centrality", "version")


def _assign_to_pivots(candidates: DataFrame) -> DataFrame:
    """Block each document with its most and least central pivots: its cluster's hub and a likely close match."""
    entries = _entries(candidates)
    buckets = entries.groupBy("bucket").agg(
        F.max("standing").alias("pivot"), count("*").alias("n")
    )
    entries = Lookup(buckets, "bucket", load="n").join(entries, "pivot")
    doc_pivots = entries.where("pivot.component != doc_id").groupBy(
        "doc_id", "n_shingles"
    )
    doc_pivots = doc_pivots.agg(
        explode(array_distinct(array(F.max("pivot"), F.min("pivot")))).alias("pivot")
    )
    assignments = doc_pivots.selectExpr(
        "pivot.component AS circle",
        "stack(2, doc_id, n_shingles, false, pivot.component, pivot.n_shingles, true)"
        " AS (doc_id, n_shingles, is_guest)",
    )
    return assignments.distinct().withColumn("component", col("doc_id"))


def _assign_unresolved_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Block together all documents from different groups that share a bucket and could still match.

    Buckets whose pivots are in one group form a block (``circle``). Documents outside it are probes (``is_guest``).
    """
    entries = _entries(stage(candidates))
    entries = stage(_find_multi_group_keys(entries, "bucket").keep(entries))
    unresolved_docs = entries.select("doc_id", "component", "n_shingles").distinct()
    max_partner_sizes = _compute_max_partner_sizes(
        texts.join(unresolved_docs, "doc_id"), similarity
    )
    entries = stage(entries.join(max_partner_sizes, "doc_id"))
    buckets = _find_multi_group_keys(
        entries, "bucket", F.min("n_shingles").alias("smallest")
    )
    entries = stage(buckets.join(entries, "smallest").where("reach >= smallest"))
    buckets = _find_multi_group_keys(
        entries, "bucket", F.max("standing")["component"].alias("circle")
    )
    assignments = (
        buckets.join(entries, "circle")
        .select("circle", "doc_id", "n_shingles", "component")
        .distinct()
    )
    return assignments.withColumn("is_guest", col("component") != col("circle"))


def _find_multi_group_keys(entries: DataFrame, key: str, *aggregates: Column) -> Lookup:
    """Return a lookup of the keys (buckets or shingles) that occur in more than one group."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    key_stats = entries.groupBy(key).agg(is_mixed, count("*").alias("n"), *aggregates)
    return Lookup(key_stats.where("is_mixed").drop("is_mixed"), key, load="n")


def _compute_max_partner_sizes(
    unresolved_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each document that could match another group, compute the size of its largest possible match (``reach``).

    A match between sets of sizes n and m needs ``percent * (n + m) / (100 + percent)`` common shingles,
    and a document's overlap with another group is at most its number of shingles that occur in several groups.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = setsketch.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            shingle_lists = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                np.array([len(shingles) for shingles in shingle_sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_lists)

    schema = (
        "doc_id bigint, component bigint, n_shingles bigint, shingles array<bigint>"
    )
    shingled_docs = stage(
        unresolved_docs.select("doc_id", "component", "n_shingles", "text").mapInArrow(
            shingle_batches, schema
        )
    )
    postings = shingled_docs.select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_counts = (
        _find_multi_group_keys(postings, "shingle")
        .keep(postings)
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    percent = similarity.percent
    return shared_counts.where(f"100 * count >= {percent} * n_shingles").selectExpr(
        "doc_id", f"({100 + percent} * count) div {percent} - n_shingles AS reach"
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Compare each probe (``is_guest``) with the rest of its block (``circle``) and return ``high, low`` group edges.

    A block too large for one tile is split into a grid of probe chunks by chunks of all its documents. Small
    blocks share tiles. Returns ``None`` if there is nothing to compare.
    """
    spark = assignments.sparkSession
    assignments, n_assignments = materialize_with_count(
        assignments.withColumn("weight", col("n_shingles") + SHINGLES_PER_SEAT), stage
    )
    if not n_assignments:
        return None
    blocks = assignments.groupBy("circle").agg(
        expr(
            f"least(count_if(is_guest), ceil(sum(weight) FILTER (WHERE is_guest) / {ROOM_SHINGLES})) AS height"
        ),
        expr(f"least(count(*), ceil(sum(weight) / {ROOM_SHINGLES})) AS width"),
        expr("sum(weight) FILTER (WHERE is_guest) AS guest_weight"),
        expr("sum(weight) AS weight"),
        expr("count(*) AS n"),
    )
    total_work = expr("sum(weight * height + guest_weight * (width - 1))")
    blocks = Lookup(blocks, "circle", load="n", measures={"work": total_work})
    n_tiles = estimate_task_count(spark, blocks.measures["work"], ROOM_SHINGLES)
    tile_ids = expr(f"""transform(
            concat(transform(sequence(0, height - 1), line -> line * width + pmod(xxhash64(doc_id, 0), width)),
                   if(is_guest, transform(sequence(0, width - 1), at -> pmod(xxhash64(doc_id, 1), height) * width + at),
                      array())),
            cell -> int(pmod(hash(circle) + cell, {n_tiles})))""")
    doc_tiles = blocks.join(assignments, "height", "width").select(
        "doc_id", "component", explode(tile_ids).alias("room")
    )
    tiled_texts = texts.join(
        doc_tiles.groupBy("doc_id", "component").agg(
            collect_set("room").alias("rooms")
        ),
        "doc_id",
    )
    tiled_texts = tiled_texts.select(
        explode("rooms").alias("room"), "doc_id", "component", "text"
    )
    n_partitions = min(
        n_tiles,
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    by_tile = tiled_texts.repartitionById(n_partitions, "room").groupBy("room")
    return by_tile.applyInArrow(
        lambda tile: _link_tile(tile, similarity), "high bigint, low bigint"
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return an edge from each group in the tile to the smallest group id reachable through verified matches."""
    tile = tile.sort_by("doc_id")
    sketches = [
        similarity.sketch(batch["text"])
        for batch in slice_text_batches(tile.to_batches(), n_rows=512)
    ]
    shingle_sets = [shingles for batch_sets, _ in sketches for shingles in batch_sets]
    registers = np.concatenate([batch_registers for _, batch_registers in sketches])
    band_keys = setsketch.compute_band_keys(registers, similarity.n_bands)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = counts_to_offsets(sizes)
    distinct_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_in = np.full(len(distinct_shingles), -1)
    initial_groups = tile["component"].to_numpy()
    groups = initial_groups.copy()

    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(
            (band_keys[:i] == band_keys[i]).any(axis=1) & (groups[:i] != groups[i])
        )
        if not len(candidates):
            continue
        estimates, evidence = setsketch.estimate_similarity(
            registers[i],
            sizes[i],
            registers[candidates],
            sizes[candidates],
            similarity.percent / 100,
        )
        descending_order = np.argsort(-estimates, kind="stable")
        candidates = candidates[descending_order][
            evidence[descending_order] < DECISIVE_EVIDENCE
        ]
        last_seen_in[codes[offsets[i] : offsets[i + 1]]] = i
        chunk_size = 1
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            overlap = segment_sums(
                last_seen_in[codes[expand_ranges(offsets[chunk], sizes[chunk])]] == i,
                sizes[chunk],
                np.int64,
            )
            matches = chunk[
                100 * overlap
                >= similarity.percent * (sizes[i] + sizes[chunk] - overlap)
            ]
            if len(matches):
                groups_to_merge = np.append(groups[matches], groups[i])
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
                candidates = candidates[groups[candidates] != groups[i]]
            chunk_size *= 4
    edges = np.unique(
        np.column_stack([initial_groups, groups])[initial_groups != groups], axis=0
    )
    return pa.table({"high": edges[:, 0], "low": edges[:, 1]})


def _apply_merges(rows: DataFrame, merges: Lookup) -> DataFrame:
    joined = merges.join(rows, "low", how="left", by="component")
    return joined.withColumn("component", coalesce("low", "component")).select(
        *rows.columns
    )
