"""Skew-safe top-k, row numbers and running totals that avoid sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from shelfwise.plans.parallel import get_shuffle_partitions
from shelfwise.plans.skew import KeyDistribution, get_min_hot_key_rows
from shelfwise.plans.workspace import materialize

SortOrder = Sequence[Column | str]

# Scores are compared at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-SCORE_DECIMALS


def order_by_score_desc(
    score_col: str, *tiebreakers: Column | str
) -> list[Column | str]:
    """Return the sort order for a ranking: score descending, then ``tiebreakers`` ascending."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), *tiebreakers]


def get_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``pos``. Each task emits only its local top ``k``."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(row_number().over(Window.orderBy(*order)).alias("pos"), "*")


def sample_rows(
    df: DataFrame, key: str, k: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` rows by applying ``get_top_k`` to a hash of the unique ``key``.

    Rows whose hash is too high to be in the first ``k`` of ``n_rows`` are filtered out before the shuffle.
    """
    uniform_hash = pmod(xxhash64(lit(seed), key), 2**62) / 2**62
    return get_top_k(df.where(uniform_hash * n_rows < 2 * k + 100), [uniform_hash], k)


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows before the shuffle, so a skewed group costs no more than
    others. This optimization applies only to small ``k``; larger values use ``add_row_numbers``.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.where(col(output_col) <= k)
    ranked = add_row_numbers(materialize(df), keys, order, output_col).drop(
        "group_size"
    )
    return ranked.where(col(output_col) <= k).withColumn(
        output_col, col(output_col).cast("int")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str = "pos",
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the ``group_size``.

    With ``weight``, each row counts as that many rows and its number is the running total of the weights.
    Non-skewed groups use a window function; skewed groups are range-partitioned across tasks.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(weight) if weight else count("*")
    key_stats = KeyDistribution.take(df, keys)
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        key_stats.n_rows // get_min_hot_key_rows(df.sparkSession) + 1,
    )
    return key_stats.route(
        df,
        ordinary=lambda subset: subset.withColumns(
            {
                output_col: total.over(running_window),
                "group_size": total.over(full_window),
            }
        ),
        hot=lambda subset: add_row_numbers_by_range(
            subset, keys, order, output_col, weight, n_partitions
        ),
    )


def add_row_numbers_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str = "pos",
    weight: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Like ``add_row_numbers``, for a few very large groups, or the whole table if ``keys`` is empty.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus its
    group's size in earlier partitions, so computing offsets shuffles only one row per partition and group.
    If ``n_partitions`` is omitted, Spark chooses it from the shuffle size.
    """
    # Range bounds are sampled, so materialize the partitions before deriving anything from them.
    # The input partition id is the last range key, which lets a run of equal rows span partitions.
    range_keys = [*keys, *order, "_origin"]
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            *([n_partitions, *range_keys] if n_partitions else range_keys)
        )
        .sortWithinPartitions(*keys, *order)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    partition_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys)
    partition_stats = partitioned.groupBy(*partition_keys).agg(
        F.min("_row").alias("_first"),
        (F.sum(weight) if weight else count("*")).alias("_size"),
    )
    offsets = partition_stats.select(
        *partition_keys,
        "_first",
        (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    if weight:
        local_position = F.sum(weight).over(
            Window.partitionBy(*partition_keys).orderBy("_row")
        )
    else:
        local_position = col("_row") - col("_first") + 1
    return partitioned.join(broadcast(offsets), partition_keys).select(
        *df.columns, (col("_before") + local_position).alias(output_col), "group_size"
    )
