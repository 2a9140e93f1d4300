"""Finalized bars, emitted once and never revised, for strategies that trade on them immediately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from barlytics.functions.temporal import (
    check_interval_length,
    event_time,
    window_start,
    market_time,
    seconds,
    utc_from_micros,
)
from barlytics.operators.resample import summaries_to_bars, summarize_ticks
from barlytics.operators.ticks import LATE_THRESHOLD_SECONDS, filter_valid_ticks
from barlytics.streaming.base import TableStream, cached

BAR_SECONDS = 300
LATE, EARLY = "late", "early"


class FinalBars(TableStream):
    """Emits each bar once the event-time watermark has passed it.

    A bar closes once any contract trades in a bar that starts at least ``wait_seconds`` after its
    end. Spark's state store holds the open bars and their tick IDs, and the same watermark evicts
    both, so the state stays bounded. The latest bars stay open until later ticks arrive. To limit
    skew, a high-volume contract's ticks are deduplicated by ID and partially aggregated across
    many tasks before the final aggregation.

    Every valid tick is either included in a bar or reported by `set_aside`. For bars that are
    updated by late ticks, see `barlytics.streaming.ticks.MinuteBars`. ``bar_seconds`` and
    ``wait_seconds`` must not change when resuming from a checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bar_seconds: int = BAR_SECONDS,
        wait_seconds: int = LATE_THRESHOLD_SECONDS,
    ) -> None:
        check_interval_length(bar_seconds)
        if wait_seconds < 0:
            raise ValueError(f"wait_seconds must not be negative, got {wait_seconds}")
        super().__init__(spark, folder)
        self.bar_seconds = bar_seconds
        self.wait_seconds = wait_seconds
        self.open_seconds = bar_seconds + wait_seconds
        self.bars = self._table("bars", ["day", "symbol", "bar_start"], "day")
        self.refused = self._table("set_aside", ["tick_id"])
        self.clock = self._table("clock", ["batch_id"])

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Union the finalized bars with every valid tick delivery, packed in a ``tick`` struct."""
        ticks = filter_valid_ticks(rows, "received_at").withColumns(
            {
                "opens": event_time(
                    window_start(market_time("traded_at"), self.bar_seconds)
                ),
                "early": col("traded_at")
                > col("received_at") + seconds(self.wait_seconds),
            }
        )
        watermarked = ticks.filter(~col("early")).withWatermark(
            "opens", f"{self.open_seconds} seconds"
        )
        summaries = summarize_ticks(
            watermarked.dropDuplicates(["tick_id", "opens"]), "symbol", "opens"
        )
        bar_start = utc_from_micros(unix_micros("opens")).alias("bar_start")
        bars = summaries_to_bars(summaries, "symbol", bar_start)
        return bars.unionByName(
            ticks.select(struct("*").alias("tick")), allowMissingColumns=True
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._outcomes(batch, batch_id)) as outcomes:
            bars = outcomes.filter(isnotnull("bar_start")).drop("refused", "opens")
            self.bars.upsert(bars.withColumn("day", col("bar_start").cast("date")))
            self.refused.upsert(
                outcomes.filter(isnotnull("refused")).select("refused.*")
            )
            batch_id_column = lit(batch_id).cast("long").alias("batch_id")
            self.clock.upsert(
                outcomes.select(batch_id_column, F.max("opens").alias("newest"))
            )

    def result(self) -> DataFrame:
        return self.bars.read().drop("day")

    def set_aside(self) -> DataFrame:
        """Return each tick that had a rejected delivery, with the rejection ``reason``.

        "late" means its bar had already closed, even if that bar includes an earlier delivery.
        "early" means its trade time was more than ``wait_seconds`` after its receipt, which would
        have advanced the watermark and closed bars prematurely.
        """
        return self.refused.read()

    def _outcomes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the bars and rejected ticks, reducing accepted ticks to their bar start times."""
        bar_start = unix_seconds("tick.opens")
        is_early = col("tick.early")
        reason = when(is_early, EARLY).when(
            bar_start <= self._closed_until(batch_id), LATE
        )
        tick = col("tick").dropFields("opens", "early").withField("reason", reason)
        outcome_columns = {
            "refused": when(reason.isNotNull(), tick),
            "opens": when(~is_early, bar_start),
        }
        return batch.withColumns(outcome_columns).drop("tick").distinct()

    def _closed_until(self, batch_id: int) -> Column:
        """Return the late-data cutoff: the previous batch's starting watermark, initially null."""
        if batch_id < 2:
            return lit(None)
        earlier_batches = self.clock.read().filter(col("batch_id") < batch_id - 1)
        return lit(
            earlier_batches.select(F.max("newest") - self.open_seconds).first()[0]
        )
