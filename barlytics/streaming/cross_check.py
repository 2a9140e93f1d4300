"""Streaming reconciliation of vendor bars against trade ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from barlytics.functions.series import SeriesSpec
from barlytics.functions.temporal import (
    MARKET_OFFSET_HOURS,
    event_time,
    window_start,
    market_date,
    seconds,
)
from barlytics.operators.feed import to_dated_rows
from barlytics.operators.joins import min_date_literal
from barlytics.operators.ticks import is_valid_tick
from barlytics.sources.schemas import BAR_KEY
from barlytics.streaming.base import TableStream, cached

_FEED_ROW_COLUMNS = ("feed_seq", "symbol", "trade_date", "low", "high")
_LEVEL_COLUMNS = (*BAR_KEY, "first_minute", "price")
_OUTSIDE_RANGE_CONDITION = "(price < low OR price > high)"
_NOON_UTC_SECONDS = (12 - MARKET_OFFSET_HOURS) * 3600


class RangeBreaches(TableStream):
    """Finds feed rows for which a tick on the same day traded outside the low-high range.

    Each result has the lowest price traded ``below`` the low, the highest ``above`` the high, and
    the ``first_minute`` (UTC) with either breach. A null low or high is never breached.

    Either side may arrive first, so both are buffered in Parquet. For ticks, only minutes that set
    a new daily low or high are stored, since no other minute can hold the first or largest breach.
    Each batch is joined to the buffered rows. Duplicates do not affect the result.

    Args:
        feed: The stream of feed rows. Pass the tick stream to `start` or `catch_up`.
        max_lateness: Watermark delay, such as "45 days". If unset, both sides are buffered
            indefinitely. If set, they are buffered in Spark's state store instead: a day is evicted
            once both streams are that far past it, and later rows for it are dropped. It must exceed
            a download's lookback period, and can't be added or removed when resuming.
    """

    def __init__(
        self, feed: DataFrame, folder: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(feed.sparkSession, folder)
        self.feed, self.max_lateness = feed, max_lateness
        self.breaches = self._table(
            "breaches", ["feed_seq", "trade_date"], "trade_date"
        )
        self.bars = self._table("bars", ["feed_seq", *BAR_KEY], "trade_date")
        self.records = self._table("records", _LEVEL_COLUMNS, "trade_date")

    def prepare(self, rows: DataFrame) -> DataFrame:
        minute = window_start("traded_at", 60).alias("first_minute")
        prices = rows.filter(is_valid_tick()).select("symbol", minute, "price")
        prices = prices.withColumn("trade_date", market_date("first_minute"))
        bars = to_dated_rows(self.feed).select(*_FEED_ROW_COLUMNS)
        if self.max_lateness:
            return _join_breach_streams(prices, bars, self.max_lateness)
        return prices.unionByName(bars, allowMissingColumns=True)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        joined = batch if self.max_lateness else self._meet_in_tables(batch)
        price = col("price")
        breaches = joined.select(
            *_FEED_ROW_COLUMNS,
            when(price < col("low"), price).alias("below"),
            when(price > col("high"), price).alias("above"),
            "first_minute",
        )
        with cached(_aggregate_breaches(breaches)) as updates:
            if self.breaches.exists():
                stored = _filter_from_batch_start(self.breaches.read(), updates).join(
                    updates, "feed_seq", "left_semi"
                )
                updates = _aggregate_breaches(updates.unionByName(stored))
            self.breaches.upsert(updates)

    def result(self) -> DataFrame:
        return self.breaches.read()

    def _meet_in_tables(self, batch: DataFrame) -> DataFrame:
        """Store the batch, then join bars to out-of-range prices where either side is new."""
        existing_bars = self.bars.read() if self.bars.exists() else None
        new_bars = self.bars.add(
            batch.filter(isnull("price")).select(*_FEED_ROW_COLUMNS)
        )
        new_extremes = self.records.add(
            _select_new_price_extremes(batch.filter(isnotnull("price")))
        )
        joined = new_bars.join(
            _filter_from_batch_start(self.records.read(), new_bars), list(BAR_KEY)
        )
        if existing_bars is not None:
            joined = joined.unionByName(
                _filter_from_batch_start(existing_bars, new_extremes).join(
                    new_extremes, list(BAR_KEY)
                )
            )
        return joined.filter(_OUTSIDE_RANGE_CONDITION)


def _join_breach_streams(
    prices: DataFrame, bars: DataFrame, max_lateness: str
) -> DataFrame:
    """Match bars to out-of-range prices with a stream-stream join on the bar's time interval."""
    # Use noon as the bar's event time, since adding a whole day depends on the session's DST rules.
    noon = col("trade_date").cast("timestamp_ntz") + seconds(_NOON_UTC_SECONDS)
    bars = bars.withColumn("noon", event_time(noon)).withWatermark("noon", max_lateness)
    prices = prices.withColumn("traded", event_time("first_minute"))
    prices = prices.withWatermark("traded", max_lateness).distinct()
    join_condition = expr(
        "tick.symbol = bar.symbol AND tick.trade_date = bar.trade_date"
        " AND traded >= noon - INTERVAL 12 HOURS AND traded < noon + INTERVAL 12 HOURS"
        f" AND {_OUTSIDE_RANGE_CONDITION}"
    )
    joined = prices.alias("tick").join(bars.alias("bar"), join_condition)
    return joined.select(
        *(f"bar.{name}" for name in _FEED_ROW_COLUMNS), "first_minute", "price"
    )


def _select_new_price_extremes(prices: DataFrame) -> DataFrame:
    """Return the per-minute minimum and maximum prices that set a new daily low or high."""
    preceding_window = SeriesSpec(tuple(BAR_KEY), "first_minute").before
    lowest = col("lowest")
    highest = col("highest")
    new_extremes = array(
        when(F.min(lowest).over(preceding_window) <= lowest, None).otherwise(lowest),
        when(F.max(highest).over(preceding_window) >= highest, None).otherwise(highest),
    )
    return (
        prices.groupBy(*BAR_KEY, "first_minute")
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
        .withColumn("records", new_extremes)
        .withColumn("price", explode(array_distinct("records")))
        .dropna(subset="price")
        .select(*_LEVEL_COLUMNS)
    )


def _filter_from_batch_start(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return stored.filter(col("trade_date") >= min_date_literal(batch, "trade_date"))


def _aggregate_breaches(breaches: DataFrame) -> DataFrame:
    return breaches.groupBy(*_FEED_ROW_COLUMNS).agg(
        F.min("below").alias("below"),
        F.max("above").alias("above"),
        F.min("first_minute").alias("first_minute"),
    )
