"""Streaming aggregations that count each tick exactly once, despite late or duplicate delivery."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, unix_date

from barlytics.functions.numeric import floor_div
from barlytics.functions.temporal import epoch_micros, seconds
from barlytics.operators import resample
from barlytics.operators import ticks as tick_ops
from barlytics.operators.partitioning import ROWS_PER_TASK, spread
from barlytics.sources import files
from barlytics.streaming.base import TableStream, cached

# Ticks are partitioned by contract and receipt-time bucket to make partial aggregation effective.
_TIME_BUCKET_MICROS = 600_000_000


class SeenTicks:
    """Store of tick ids for cross-batch deduplication, partitioned by day of first receipt.

    A duplicate carries the receipt time of the original tick, so a batch reads only the partitions
    for its own days, from its earliest receipt time on, regardless of the stream's age. Ids apply
    only to later batches, so those written by an incomplete batch do not affect its retry.
    """

    schema = "tick_id bigint, received bigint, batch_id bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ticks within the batch and against earlier batches."""
        time_bucket = floor_div(epoch_micros("received_at"), _TIME_BUCKET_MICROS)
        ticks = self._without_earlier(batch, batch_id).withColumn("spell", time_bucket)
        partitioned = spread(ticks, ["symbol", "spell"], batch.count() / ROWS_PER_TASK)
        return partitioned.distinct().drop("spell")

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's tick ids. Duplicates are harmless and are kept to avoid a shuffle."""
        received = epoch_micros("received_at").alias("received")
        ids = batch.select("tick_id", received, _receipt_day())
        tagged_ids = ids.withColumn("batch_id", lit(batch_id).cast("long"))
        tagged_ids.write.mode("append").partitionBy("day").parquet(self.folder)

    def _without_earlier(self, batch: DataFrame, batch_id: int) -> DataFrame:
        partition_paths = self._day_folders(batch)
        if not partition_paths:
            return batch
        seen_ids = self.spark.read.schema(self.schema).parquet(*partition_paths)
        in_range = (
            col("received") >= batch.select(F.min(epoch_micros("received_at"))).scalar()
        )
        prior_ids = seen_ids.filter(in_range & (col("batch_id") < batch_id))
        return batch.join(prior_ids, "tick_id", "left_anti")

    def _day_folders(self, batch: DataFrame) -> list[str]:
        partition_paths = files.glob(
            self.spark, f"{files.escape_glob(self.folder)}/day=*"
        )
        if not partition_paths:
            return []
        days = {
            str(row.day) for row in batch.select(_receipt_day()).distinct().collect()
        }
        return [path for path in partition_paths if path.rpartition("=")[2] in days]


def _receipt_day() -> Column:
    return col("received_at").cast("date").alias("day")


class TickSummaryStream(TableStream):
    """Aggregate each batch's deduplicated ticks and merge the summary into one table.

    Merging adds counts and is not idempotent, so each table version is labelled with its batch.

    The key also includes ``day``, and files are sorted by it. A batch reads the table only from its
    earliest day on. A filter on the timezone-naive timestamps would not be pushed down to Parquet.
    """

    table_name: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = SeenTicks(spark, f"{self.folder}/seen_ticks")
        self.table = self._table(self.table_name, (*self.keys, "day"), "day")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.last_label() == label:
            return
        summary = self.summarize(self.seen.unseen(batch, batch_id), batch)
        self.seen.record(batch, batch_id)
        if self.table.exists():
            with cached(summary):
                self.merge(summary, label)
        else:
            self.table.publish(summary, label)

    @abstractmethod
    def summarize(self, new_ticks: DataFrame, raw_ticks: DataFrame) -> DataFrame:
        """Aggregate a single batch into rows with the table's schema."""

    @abstractmethod
    def merge(self, summary: DataFrame, label: str) -> None:
        """Merge a summary with the affected stored rows and commit it as one table version."""

    def _stored_since(self, summary: DataFrame, day: Column) -> DataFrame:
        """Read the stored rows on or after the minimum value of ``day`` in the summary."""
        first_day = summary.select(unix_date(F.min(day))).first()[0]
        return self.table.read().filter(
            col("day") >= date_from_unix_date(lit(first_day))
        )

    def _with_stored_rows(self, summary: DataFrame) -> DataFrame:
        """Union the summary with the stored rows that match its keys."""
        recent = self._stored_since(summary, col("day"))
        return summary.unionByName(recent.join(summary, list(self.keys), "left_semi"))


def _with_day_column(summaries: DataFrame, time: str) -> DataFrame:
    return summaries.withColumn("day", col(time).cast("date"))


class MinuteBars(TickSummaryStream):
    """Maintain one-minute bars in market time, updating them when late ticks arrive."""

    table_name = "minute_bars"
    keys = ("symbol", "bar_start")

    def summarize(self, new_ticks: DataFrame, raw_ticks: DataFrame) -> DataFrame:
        minute_summaries = resample.summarize_intervals(
            tick_ops.filter_valid_ticks(new_ticks), 60
        )
        return _with_day_column(minute_summaries, "bar_start")

    def merge(self, summary: DataFrame, label: str) -> None:
        partial_summaries = self._with_stored_rows(summary)
        self.table.upsert(
            resample.merge_summaries(partial_summaries, *self.table.keys), label
        )

    def result(self) -> DataFrame:
        return resample.summaries_to_bars(self.table.read(), *self.keys)


class TradingSessions(TickSummaryStream):
    """Maintain one bar per trading session. A late tick can extend a session or merge two."""

    table_name = "sessions"
    keys = ("symbol", "first_tick")

    def summarize(self, new_ticks: DataFrame, raw_ticks: DataFrame) -> DataFrame:
        sessions = resample.summarize_sessions(tick_ops.filter_valid_ticks(new_ticks))
        return _with_day_column(sessions, "last.traded_at")

    def merge(self, summary: DataFrame, label: str) -> None:
        lookback_start = col("first.traded_at") - seconds(resample.SESSION_GAP_SECONDS)
        stored_sessions = (
            self._stored_since(summary, lookback_start.cast("date"))
            .join(
                summary.groupBy("symbol").agg(F.min(lookback_start).alias("reach")),
                "symbol",
            )
            .filter(col("last.traded_at") >= col("reach"))
            .drop("reach")
        )
        merged = resample.merge_into_sessions(summary.unionByName(stored_sessions))
        self.table.upsert(
            _with_day_column(merged, "last.traded_at"), label, replacing=stored_sessions
        )

    def result(self) -> DataFrame:
        return resample.sessions_to_bars(self.table.read())


class FeedHealth(TickSummaryStream):
    """Track duplicates, invalid ticks and latency per minute of receipt."""

    table_name = "health"
    keys = ("received_minute",)
    counts = ("deliveries", "ticks", "unusable", "late", "early")

    def summarize(self, new_ticks: DataFrame, raw_ticks: DataFrame) -> DataFrame:
        return (
            raw_ticks.groupBy(tick_ops.received_minute())
            .agg(count("*").alias("deliveries"))
            .join(tick_ops.tick_health(new_ticks), "received_minute", "left")
            .fillna(0, subset=self.counts)
            .transform(_with_day_column, "received_minute")
        )

    def merge(self, summary: DataFrame, label: str) -> None:
        totals = [F.sum(name).alias(name) for name in self.counts]
        by_minute = self._with_stored_rows(summary).groupBy(self.table.keys)
        self.table.upsert(
            by_minute.agg(*totals, F.max("max_delay").alias("max_delay")), label
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")
