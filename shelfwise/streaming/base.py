"""Base classes for streaming jobs, with checkpointing and idempotent micro-batch processing.

Batch N reads stored tables as of version N - 1 and writes version N of each. After a restart, Spark
replays the unfinished batch with the same rows and batch ID; existing versions are skipped, so each
row is counted exactly once. No job sets a watermark, so data may arrive arbitrarily late.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.workspace import ScratchScope
from shelfwise.sources.versioned import KeyedTable


def compute_running_counts(stream: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each key's running count ``n`` and whether it ``is_new`` in this batch, for update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    """
    # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
    timestamped = stream.withColumn("_seen_at", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        count("*").alias("n"), (F.min("_seen_at") == F.max("_seen_at")).alias("is_new")
    )


class StreamJob(ABC):
    """A streaming job that stores all its state under ``path``. Reuse the path to resume the job.

    ``source`` names the dataset table whose schema the input stream must match.
    """

    source: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream and write the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            self.apply(batch, batch_id)


class AggregateJob(StreamJob):
    """A stateful streaming aggregation that upserts its changed rows into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def changes(self, batch: DataFrame) -> DataFrame:
        return batch

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            # The output is already committed, but the batch must be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        self.table.upsert(batch_id, self.changes(batch))

    def read(self) -> DataFrame:
        return self.table.read()
