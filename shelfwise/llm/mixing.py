"""Weighted source mixing by Sainte-Laguë apportionment, using built-in Spark functions.

The mix consists of blocks with a fixed number of words. Each source's target is divided by 1, 3, 5, ... and
blocks are allocated to the highest quotients. Consecutive ranges of that ranking form the shards, so every
shard gets an integer block quota per source. A source fills its blocks from its documents in seeded order,
starting a new epoch when they are exhausted. The source table stays distributed throughout, so the number
of sources is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    substr,
    to_json,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from shelfwise.llm.columns import (
    WORD_PATTERN,
    nested_literal,
    unique_column_name,
    text_or_empty,
)
from shelfwise.plans.lookup import Lookup
from shelfwise.plans.ordering import add_row_numbers_by_range
from shelfwise.plans.workspace import (
    ScratchScope,
    materialize_with_metrics,
    compute_metrics,
    stage,
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of ``volume`` times the corpus word count, with at most ``max_epochs`` per source.

    ``weights`` maps each source to its weight; unlisted sources get 0. If it is a sequence, the weights are
    assigned cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 64
    shard_blocks: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        sizes = self.max_epochs, self.block_words, self.shard_blocks
        if not weights or min(*weights, self.volume) < 0 or min(sizes) < 1:
            raise ValueError(
                f"weights and volume must not be negative, and the sizes must be positive: {self}"
            )


class Mixture:
    """A deterministic mix of ``doc_id, text, source`` rows, defined by a ``MixConfig``.

    A document's size is the word count of its full text; null and empty texts have size 0 and are never
    selected. Null sources and ids are treated as ordinary values. Rows are deduplicated on id, text and
    source. Ties between quotients are broken by source sort order. Other columns are ignored, and empty
    input returns empty results.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs = docs
        self._recipe = config
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
        with ScratchScope() as scratch:
            doc_sizes_df = stage(
                docs.select(
                    "doc_id",
                    _encode_source_key(),
                    self._lot().alias("lot"),
                    word_count.alias("size"),
                ).distinct()
            )
            sources_df = doc_sizes_df.groupBy("source_key").agg(
                F.sum("size").alias("source_size"), count("*").alias("n_docs")
            )
            sources_df = _with_targets(
                stage(_with_weights(stage(sources_df), config.weights)), config
            )
            sources_df = apportion(
                sources_df, "source_key", "target", config.block_words
            )
            self._sources = Lookup(
                sources_df,
                "source_key",
                load="n_docs",
                measures={"n_blocks": F.sum("n_blocks")},
            )
            self._n_shards = max(
                1,
                math.ceil(
                    (self._sources.measures["n_blocks"] or 0) / config.shard_blocks
                ),
            )
            doc_sizes_df = self._sources.join(
                doc_sizes_df, "source_size", "n_docs", "target", "n_blocks", "unit"
            )
            self._placed = scratch.keep(_with_offsets(doc_sizes_df))
            scratch.keep(self._sources.table)

    def quotas(self) -> DataFrame:
        """Return the non-zero block quotas per shard and source as ``shard, source, n_blocks``."""
        # For sources with fewer blocks than shards, enumerate only the shards that contain their blocks.
        indices = sequence(
            lit(0), least("n_blocks", lit(self._n_shards)).cast("int") - 1
        )
        occupied_shards = when(
            col("n_blocks") < self._n_shards,
            array_distinct(transform(indices, self._shard_of)),
        )
        shards_df = self._sources.table.where("n_blocks > 0").withColumn(
            "shard", explode(occupied_shards.otherwise(indices))
        )
        quota = self._blocks_before(col("shard") + 1) - self._blocks_before(
            col("shard")
        )
        return shards_df.select(
            "shard", _decode_source_key(), quota.alias("n_blocks")
        ).where("n_blocks > 0")

    def documents(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, first_shard`` for each document.

        ``taken`` counts the document's words in allocated blocks; ``first_shard`` is null if that count is 0.
        """
        first_block = expr(f"offset div {self._recipe.block_words}")
        first_shard = when(self._taken() > 0, self._shard_of(first_block)).alias(
            "first_shard"
        )
        selected_words = self._taken().alias("taken")
        return self._placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            _decode_source_key(),
            first_shard,
        )

    def pieces(self) -> DataFrame:
        """Return the text spans in each block as ``shard, source, block, doc_id, first_word, n_words``.

        Only a source's last block can be partial, which happens when the source reaches ``max_epochs``.
        """
        block_size = self._recipe.block_words
        epochs_df = self._placed.withColumn(
            "epoch", explode(lit(list(range(self._recipe.max_epochs))))
        )
        start = col("epoch") * col("source_size") + col("offset")
        spans_df = epochs_df.withColumns(
            {"start": start, "stop": start + self._words_in(col("epoch"))}
        )
        blocks_df = spans_df.where("stop > start").withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_size}, (stop - 1) div {block_size})")
            ),
        )
        span_start = greatest("start", col("block") * block_size)
        span_stop = least("stop", (col("block") + 1) * block_size)
        return blocks_df.select(
            self._shard_of(col("block")).alias("shard"),
            _decode_source_key(),
            "block",
            "doc_id",
            (span_start - col("start")).alias("first_word"),
            (span_stop - span_start).alias("n_words"),
        )

    def rows(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it appears in the mix.

        Texts are never split: if a source's last block ends mid-document, that document's copy count is rounded.
        """
        hash_col = unique_column_name(self._docs, "lot")
        copies_col = unique_column_name(self._docs, "copies")
        n_copies = F.round(try_divide(self._taken(), "size")).cast("int")
        selected_df = self._placed.select(
            col("lot").alias(hash_col), n_copies.alias(copies_col)
        ).where(col(copies_col) > 0)
        deduplicated_df = self._docs.groupBy(self._lot().alias(hash_col)).agg(
            first(struct("*")).alias("row")
        )
        return deduplicated_df.join(selected_df, hash_col).select(
            inline(array_repeat("row", col(copies_col)))
        )

    def _lot(self) -> Column:
        """Return a seeded 128-bit hash used as both the document key and its sort key."""
        fields = struct(
            lit(self._recipe.seed).alias("seed"),
            "doc_id",
            "source",
            xxhash64("text").alias("text"),
        )
        return unhex(md5(to_json(fields)))

    def _taken(self) -> Column:
        return sum(
            self._words_in(lit(epoch)) for epoch in range(self._recipe.max_epochs)
        )

    def _words_in(self, epoch: Column) -> Column:
        remaining_words = (
            col("n_blocks") * self._recipe.block_words
            - epoch * col("source_size")
            - col("offset")
        )
        return greatest(least("size", remaining_words), lit(0))

    def _blocks_before(self, shard: Column) -> Column:
        """Count a source's blocks in earlier shards, i.e. those with quotients above the shard boundary threshold."""
        n_above_threshold = floor(
            col("target") / col("unit") * shard / self._n_shards + 0.5
        )
        return when(
            shard < self._n_shards, least(n_above_threshold, "n_blocks")
        ).otherwise(col("n_blocks"))

    def _shard_of(self, block: Column) -> Column:
        """Return a block's shard by inverting ``_blocks_before``. Rounding can put the initial estimate off by one."""
        estimate = floor((block + 0.5) * col("unit") * self._n_shards / col("target"))
        estimate = least(estimate, lit(self._n_shards - 1))
        too_high = self._blocks_before(estimate) > block
        too_low = self._blocks_before(estimate + 1) <= block
        return (estimate - too_high.cast("int") + too_low.cast("int")).cast("int")


def apportion(
    parties_df: DataFrame, key_col: str, votes_col: str, votes_per_seat: float
) -> DataFrame:
    """Add each party's Sainte-Laguë seat count as ``n_blocks``, and the exact votes per seat as ``unit``.

    The number of seats is the total votes divided by ``votes_per_seat``, rounded. Each party's rounding
    error is at most half a seat, so all but about one seat per party are guaranteed. Only the quotients
    for the contested seats are generated and ranked.
    """
    parties_df, totals = materialize_with_metrics(
        parties_df, stage, votes=F.sum(votes_col), n=count("*")
    )
    n_seats = math.floor((totals["votes"] or 0) / votes_per_seat + 0.5)
    if not n_seats:
        return parties_df.withColumns(
            {"n_blocks": lit(0).cast("bigint"), "unit": lit(float(votes_per_seat))}
        )

    vote_share = col(votes_col) / totals["votes"]
    margin = totals["n"] / 2 + 1
    min_seats, max_seats = (
        floor(vote_share * max(0, n_seats + sign * margin) + 0.5) for sign in (-1, 1)
    )
    n_remaining = n_seats - compute_metrics(parties_df, n=F.sum(min_seats))["n"]
    contested_seat = explode(sequence(min_seats + 1, max_seats)).alias("k")
    candidates_df = parties_df.where(max_seats > min_seats).select(
        key_col, votes_col, contested_seat
    )
    ranked_df = add_row_numbers_by_range(
        candidates_df, [], [(col(votes_col) / (2 * col("k") - 1)).desc(), key_col]
    )
    allocated_df = (
        ranked_df.where(col("pos") <= n_remaining)
        .groupBy(key_col)
        .agg(F.max("k").alias("n_blocks"))
    )
    seat_columns = {
        "n_blocks": coalesce("n_blocks", min_seats),
        "unit": lit(totals["votes"] / n_seats),
    }
    return parties_df.join(allocated_df, key_col, "left").withColumns(seat_columns)


def _encode_source_key() -> Column:
    """Encode the source as a non-null join key that sorts null sources last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _decode_source_key() -> Column:
    return when(col("source_key") != "1", substr("source_key", lit(2))).alias("source")


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "1" if source is None else f"0{source}": weight
            for source, weight in weights.items()
        }
        weight = coalesce(
            try_element_at(
                nested_literal(weights_by_key, "map<string, double>"), "source_key"
            ),
            lit(0.0),
        )
        return sources_df.withColumn("weight", weight)
    weight = nested_literal(list(weights), "array<double>")[
        (col("pos") - 1) % len(weights)
    ]
    return add_row_numbers_by_range(sources_df, [], ["source_key"]).select(
        *sources_df.columns, weight.alias("weight")
    )


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, redistributing the excess from capped sources."""
    capacity = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        totals = compute_metrics(
            sources_df,
            words=F.sum("source_size"),
            full=F.sum(when(is_capped, capacity).otherwise(0)),
            open_weight=F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        )
        if not totals["open_weight"]:
            break
        next_words_per_weight = (
            config.volume * totals["words"] - totals["full"]
        ) / float(totals["open_weight"])
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources_df.withColumn(
        "target", least(capacity.cast("double"), col("weight") * words_per_weight)
    )


def _with_offsets(doc_sizes_df: DataFrame) -> DataFrame:
    """Add each document's ``offset``: the number of words preceding it in its source's seeded order.

    A source with n documents is hashed into sqrt(n) buckets, so no window partition exceeds about sqrt(n) rows.
    """
    bucketed_df = doc_sizes_df.withColumn(
        "slice", pmod(xxhash64("lot"), ceil(sqrt("n_docs")))
    )
    bucket_keys = ["source_key", "slice"]
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("slice")
    ) - col("words")
    bucketed_df = bucketed_df.join(
        bucket_totals_df.select(*bucket_keys, bucket_offset.alias("before")),
        bucket_keys,
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("lot")
    ) - col("size")
    return bucketed_df.withColumn("offset", col("before") + offset_in_bucket).drop(
        "slice", "before"
    )
