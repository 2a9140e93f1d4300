"""Bars sampled by volume, turnover or price range instead of by time.

Each bar boundary depends on the previous one, which window functions cannot express. Each task
therefore processes its periods' ticks in order, one Arrow batch at a time, keeping only constant
state for the current bar. Partitioning by period spreads a skewed contract across many tasks.
Most periods are small, so one batch typically spans many of them.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, max_by, min_by, rint, row_number

from barlytics.functions.temporal import window_start, market_time

BAR_VOLUME = 200
BAR_TURNOVER = 250_000
BAR_RANGE = 0.002
PERIOD_SECONDS = 3600

# Accumulate in fixed point (millionths of a lot, hundredths of a currency unit) so that bar
# boundaries do not depend on floating-point rounding.
_LOT_UNITS, _MONEY_UNITS = 1_000_000, 100

_PARTIAL_BAR_SCHEMA = (
    "symbol string, period_start timestamp_ntz, bar long, part long, first_tick timestamp_ntz,"
    " last_tick timestamp_ntz, open double, high double, low double, close double, volume double,"
    " ticks long"
)


def volume_bars(
    clean_ticks: DataFrame,
    bar_volume: float = BAR_VOLUME,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Build volume bars per contract, numbered from 0 within each period of market time.

    A bar closes on the tick that brings its volume to ``bar_volume``, or at the end of its period.
    Ticks are ordered by time, then ID, and are never split across bars. Tick timestamps in the
    output are also in market time.
    """
    return _threshold_bars(
        clean_ticks, col("volume"), bar_volume, _LOT_UNITS, period_seconds
    )


def turnover_bars(
    clean_ticks: DataFrame,
    bar_turnover: float = BAR_TURNOVER,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Build bars like `volume_bars`, but with a threshold on turnover (price times volume).

    This lets a single threshold work across price levels.
    """
    turnover = col("price") * col("volume")
    return _threshold_bars(
        clean_ticks, turnover, bar_turnover, _MONEY_UNITS, period_seconds
    )


def range_bars(
    clean_ticks: DataFrame,
    bar_range: float = BAR_RANGE,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Build bars like `volume_bars`, but close each once ``high >= low * (1 + bar_range)``."""
    _validate_bar_size(bar_range)
    return _aggregate_bars(
        clean_ticks, _RangeBarSplitter(1.0 + bar_range), period_seconds
    )


def _validate_bar_size(size: float) -> None:
    if not 0 < size < math.inf:
        raise ValueError(f"the size of a bar must be finite and above zero, got {size}")


def _threshold_bars(
    ticks: DataFrame, amount: Column, size: float, scale: int, period_seconds: int
) -> DataFrame:
    _validate_bar_size(size)
    scaled_ticks = ticks.withColumn(
        "fill", rint(least(amount, lit(size)) * scale).cast("long")
    )
    return _aggregate_bars(
        scaled_ticks, _ThresholdBarSplitter(max(1, round(size * scale))), period_seconds
    )


def _aggregate_bars(
    ticks: DataFrame, splitter: _BarSplitter, period_seconds: int
) -> DataFrame:
    local_ticks = ticks.withColumn("traded_at", market_time("traded_at"))
    local_ticks = local_ticks.withColumn(
        "period_start", window_start("traded_at", period_seconds)
    )
    partition_cols = ["period_start", "symbol"]
    order_cols = ["traded_at", "tick_id"]
    is_first = (
        row_number().over(Window.partitionBy(partition_cols).orderBy(order_cols)) == 1
    )
    sorted_ticks = local_ticks.withColumn("opens", is_first).sortWithinPartitions(
        *partition_cols, *order_cols
    )
    partial_bars = sorted_ticks.mapInArrow(splitter.summarize, _PARTIAL_BAR_SCHEMA)
    return partial_bars.groupBy("symbol", "period_start", "bar").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        min_by("open", "part").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "part").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
    )


class _BarSplitter(ABC):
    """Splits a partition's sorted ticks into bars. ``opens`` flags each period's first tick."""

    def __init__(self, limit: float) -> None:
        self.limit, self.bar = limit, 0

    @abstractmethod
    def numbers(
        self, ticks: pa.RecordBatch, period_start_flags: list[bool]
    ) -> Iterator[int]:
        """Yield the bar number of each tick in the partition's next batch."""

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate ticks into partial bars. A bar spanning batches has one ``part`` per batch."""
        for batch_idx, ticks in enumerate(filter(len, batches)):
            period_start_flags = ticks["opens"].to_numpy(zero_copy_only=False)
            bar_numbers = np.fromiter(
                self.numbers(ticks, period_start_flags.tolist()), np.int64
            )
            first_idx = np.flatnonzero(
                period_start_flags | (np.diff(bar_numbers, prepend=-1) != 0)
            )
            last_idx = np.append(first_idx[1:], len(ticks)) - 1
            prices = ticks["price"].to_numpy()
            yield pa.record_batch(
                {
                    "symbol": ticks["symbol"].take(first_idx),
                    "period_start": ticks["period_start"].take(first_idx),
                    "bar": bar_numbers[first_idx],
                    "part": np.full(len(first_idx), batch_idx),
                    "first_tick": ticks["traded_at"].take(first_idx),
                    "last_tick": ticks["traded_at"].take(last_idx),
                    "open": prices[first_idx],
                    "high": np.maximum.reduceat(prices, first_idx),
                    "low": np.minimum.reduceat(prices, first_idx),
                    "close": prices[last_idx],
                    "volume": np.add.reduceat(ticks["volume"].to_numpy(), first_idx),
                    "ticks": last_idx - first_idx + 1,
                }
            )


class _ThresholdBarSplitter(_BarSplitter):
    filled = 0

    def numbers(
        self, ticks: pa.RecordBatch, period_start_flags: list[bool]
    ) -> Iterator[int]:
        bar, running_total = self.bar, self.filled
        for is_first, amount in zip(
            period_start_flags, ticks["fill"].to_numpy().tolist()
        ):
            if is_first or running_total >= self.limit:
                bar, running_total = 0 if is_first else bar + 1, 0
            running_total += amount
            yield bar
        self.bar, self.filled = bar, running_total


class _RangeBarSplitter(_BarSplitter):
    high, low = 0.0, math.inf

    def numbers(
        self, ticks: pa.RecordBatch, period_start_flags: list[bool]
    ) -> Iterator[int]:
        bar, high, low = self.bar, self.high, self.low
        for is_first, price in zip(
            period_start_flags, ticks["price"].to_numpy().tolist()
        ):
            if is_first or high >= low * self.limit:
                bar = 0 if is_first else bar + 1
                high = price
                low = price
            high, low = max(high, price), min(low, price)
            yield bar
        self.bar, self.high, self.low = bar, high, low
