"""Base class for streams, covering the output directory, checkpointing and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlytics.sources.versioned import MAX_PENDING_CHANGES, VersionedTable

# A table becomes eligible for compaction after this many batches have written deltas.
MAINTENANCE_INTERVAL_BATCHES = MAX_PENDING_CHANGES

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class TableStream(ABC):
    """Applies each micro-batch of a stream to tables under ``folder``.

    The directory also holds Spark's checkpoint, so a restarted stream resumes where it stopped.
    Spark replays the unfinished batch on restart, so `apply_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables: list[VersionedTable] = []

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return rows

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's output for the batches processed so far."""

    def start(
        self, rows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval``, such as "1 minute", a batch runs at that interval. Otherwise
        the query processes all available input and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(rows)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, rows: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(rows).awaitTermination()
        return self.result()

    def _table(
        self, name: str, keys: Sequence[str], *clustered_by: str
    ) -> VersionedTable:
        self.tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", keys, clustered_by)
        )
        return self.tables[-1]

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of cached plans. The batch's session is private to the stream.
        batch.sparkSession.conf.set(_COALESCE_CACHED_PLANS, "true")
        self.apply_batch(batch, batch_id)
        for table in filter(VersionedTable.exists, self.tables):
            table.tidy(MAINTENANCE_INTERVAL_BATCHES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
