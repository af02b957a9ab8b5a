"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from shelfwise.plans.parallel import get_shuffle_partitions
from shelfwise.plans.workspace import materialize_with_metrics

HOT_KEY_SETTING = "spark.shelfwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
HOT_KEYS_PER_PARTITION = 4
SAMPLED_ROWS_PER_HOT_KEY = 200
SALT_COLUMN = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the group size up to which a key is not considered skewed."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def compute_hot_key_threshold(
    spark: SparkSession, n_rows: int, row_cost: int = 1
) -> float:
    """Return the row count above which a key is hot: at least a quarter of an average shuffle partition.

    A table of any size therefore has at most four hot keys per shuffle partition, so they can always
    be broadcast.
    """
    return max(
        1,
        get_min_hot_key_rows(spark) / row_cost,
        n_rows / (HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)),
    )


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows over non-null keys.

    ``hot`` holds each hot key with the number of salt buckets (``_pieces``) needed to bring it within
    the threshold, or is ``None`` when there is no skew.
    """

    keys: list[str]
    n_rows: int
    n_keys: int | None
    hot: DataFrame | None

    @classmethod
    def take(
        cls, df: DataFrame, keys: Sequence[str], row_cost: int = 1, exact: bool = False
    ) -> KeyDistribution:
        """Count rows per key in one pass over the key columns.

        Unless ``exact`` is set, counts are estimated from a sample, which shuffles far less data. The
        set of hot keys affects only how rows are routed, never the result. ``row_cost`` is the
        downstream processing cost of one row, relative to a plain row.
        """
        spark = df.sparkSession
        min_threshold = compute_hot_key_threshold(spark, 0, row_cost)
        scale_factor = (
            1 if exact else max(1, int(min_threshold / SAMPLED_ROWS_PER_HOT_KEY))
        )
        sampled_df = df.sample(1 / scale_factor, seed=0) if scale_factor > 1 else df
        size = col("_size")
        candidate_keys, metrics = materialize_with_metrics(
            sampled_df.groupBy(*keys).agg((count("*") * scale_factor).alias("_size")),
            keep=size > min_threshold,
            total=F.sum(size),
            keys=count("*"),
            most=F.max(size),
        )
        counts = {name: value or 0 for name, value in metrics.items()}
        threshold = compute_hot_key_threshold(spark, counts["total"], row_cost)
        hot_keys = None
        if counts["most"] > threshold:
            hot_keys = candidate_keys.where(size > threshold).select(
                *keys, ceil(size / threshold).alias("_pieces")
            )
        return cls(
            list(keys), counts["total"], counts["keys"] if exact else None, hot_keys
        )

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, and union the results."""
        if self.hot is None:
            return ordinary(df)
        hot_keys = broadcast(self.hot.select(*self.keys))
        return ordinary(df.join(hot_keys, self.keys, "left_anti")).unionByName(
            hot(df.join(hot_keys, self.keys, "left_semi"))
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of ``salt`` and ``replicate``."""
        return self.keys if self.hot is None else [*self.keys, SALT_COLUMN]

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign the rows of each hot key to salt buckets, deterministically across task retries.

        The hash includes the input partition id so that duplicate rows are spread too. Floating-point
        columns are excluded because a recomputed sum can differ in its last bit.
        """
        stable_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (StringType, IntegralType))
        ]
        return self._with_salt(
            df,
            lambda n_buckets: pmod(
                xxhash64(spark_partition_id(), *stable_cols), n_buckets
            ),
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt bucket."""
        return self._with_salt(
            table, lambda n_buckets: explode(sequence(lit(0), n_buckets - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_func: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return df
        salt = salt_func(coalesce("_pieces", lit(1)))
        return (
            df.join(broadcast(self.hot), self.keys, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_pieces")
        )


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``df`` to ``table``, salting the hot keys of ``df``."""
    key_stats = KeyDistribution.take(df, on)
    return (
        key_stats.salt(df)
        .join(key_stats.replicate(table), key_stats.salted_keys, how)
        .drop(SALT_COLUMN)
    )
