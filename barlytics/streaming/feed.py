"""Streaming queries over the vendor's daily bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    isnotnull,
    lit,
    max_by,
    nullif,
    when,
)

from barlytics.operators import feed as feed_ops
from barlytics.operators.catalog import enrich_with_catalog
from barlytics.operators.joins import get_pushdown_bounds
from barlytics.operators.merge import filter_newer_than_stored
from barlytics.plans.backtest import strategy_positions
from barlytics.plans.refresh import first_affected_dates
from barlytics.session import materialize
from barlytics.settings import FULL_HISTORY
from barlytics.sources.bar_store import BarStore, with_origin
from barlytics.sources.schemas import BAR_KEY
from barlytics.streaming.base import TableStream, cached

# Days to look back before a batch when searching the signal table for a row to resume from.
RESUME_DAYS = 31


class FeedUpsert(TableStream):
    """Upserts traded bars of catalogued contracts into the store as they arrive.

    Each bar is stored with its ``feed_seq``, so a late or duplicate row never replaces a newer one.
    """

    def __init__(self, store: BarStore, catalog: DataFrame, folder: str) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.catalog = catalog
        self.tables.append(store)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return feed_ops.drop_zero_volume(rows)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_with_catalog(
            feed_ops.newest_versions(batch), self.catalog, "inner"
        )
        with cached(
            with_origin("stream", feed_ops.to_canonical_bars(enriched, "feed_seq"))
        ) as bars:
            self.apply_bars(bars)

    def apply_bars(self, bars: DataFrame) -> None:
        """Upsert a batch of bars that is already deduplicated and enriched from the catalog."""
        if self.store.exists():
            bars = filter_newer_than_stored(
                bars, self.store.rivals_of(bars), "feed_seq"
            )
        self.store.upsert(bars)

    def result(self) -> DataFrame:
        return feed_ops.to_canonical_bars(self.store.read(), "feed_seq")


class CrossoverSignals(FeedUpsert):
    """Updates the store and maintains the crossover signal for every streamed bar.

    A revised close changes later moving averages and may invalidate a signal, so each affected
    contract is recomputed from its earliest affected bar. The computation resumes from the last
    signal row before that bar and the store's recent months. Only contracts without a recent
    signal row need their full history for warm-up.
    """

    def __init__(self, store: BarStore, catalog: DataFrame, folder: str) -> None:
        super().__init__(store, catalog, folder)
        self.signals = self._table("signals", BAR_KEY, "trade_date", "symbol")

    def apply_bars(self, bars: DataFrame) -> None:
        super().apply_bars(bars)
        resume_points = self._resume_points(materialize(first_affected_dates(bars)))
        start_date = coalesce(date_add("resume_on", 1), lit("0001-01-01").cast("date"))
        histories = self.store.bars_since(
            resume_points.withColumn("since", start_date), FULL_HISTORY.n
        )
        # A crossover never goes flat, so a side of 0 means no signal since the resume point.
        side = coalesce(nullif("next_side", lit(0)), "resume_side", lit(0))
        is_before_start = col("trade_date") < col("since")
        warm_up = feed_ops.latest_bars(
            histories.filter(is_before_start), FULL_HISTORY.n
        )
        input_bars = histories.filter(~is_before_start).unionByName(
            warm_up.drop("recency")
        )
        self.signals.upsert(
            strategy_positions(input_bars, FULL_HISTORY)
            .filter(isnotnull("feed_seq") & (col("trade_date") >= col("touched_on")))
            .select(*BAR_KEY, "close", "ma", "signal", side.alias("next_side"))
        )

    def result(self) -> DataFrame:
        return self.signals.read()

    def _resume_points(self, affected: DataFrame) -> DataFrame:
        """Add the date and side of each symbol's latest unaffected signal row, if any."""
        if not self.signals.exists():
            null_date = lit(None).cast("date")
            return affected.withColumns({"resume_on": null_date, "resume_side": lit(0)})
        unaffected_date = when(col("trade_date") < col("touched_on"), col("trade_date"))
        symbol_filter, min_date = get_pushdown_bounds(
            affected.withColumnRenamed("touched_on", "since")
        )
        is_recent = col("trade_date") >= date_sub(min_date, RESUME_DAYS)
        return (
            affected.join(
                self.signals.read().filter(symbol_filter & is_recent), "symbol", "left"
            )
            .groupBy(*affected.columns)
            .agg(
                F.max(unaffected_date).alias("resume_on"),
                max_by("next_side", unaffected_date).alias("resume_side"),
            )
        )
