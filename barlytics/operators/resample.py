"""Aggregate ticks into bars and resample bars to longer intervals."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from barlytics.functions.series import SeriesSpec
from barlytics.functions.temporal import (
    check_interval_length,
    epoch_micros,
    window_start,
    market_date,
    market_time,
    seconds,
)

# A gap between ticks longer than this ends a trading session.
SESSION_GAP_SECONDS = 30 * 60

_TICK_BAR_COLUMNS = ("open", "high", "low", "close", "volume", "ticks")


def summarize_ticks(ticks: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate cleaned ticks into one summary per key.

    Each summary stores its ``first`` and ``last`` tick, so partial summaries can be merged in any
    order to produce the summary of the full period.
    """
    tick = struct("traded_at", "tick_id", "price")
    return ticks.groupBy(*keys).agg(
        F.min(tick).alias("first"),
        F.max(tick).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        count("*").alias("ticks"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries of disjoint sets of ticks into one summary per key."""
    return summaries.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
    )


def summaries_to_bars(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert summaries to OHLCV bars with a tick count."""
    bars = summaries.withColumns(
        {"open": col("first.price"), "close": col("last.price")}
    )
    return bars.select(*keys, *_TICK_BAR_COLUMNS)


def summarize_intervals(ticks: DataFrame, length_seconds: int) -> DataFrame:
    """Summarize ticks per symbol and tumbling window, aligned to midnight in market time."""
    start = window_start(market_time("traded_at"), length_seconds)
    return summarize_ticks(ticks, start.alias("bar_start"), "symbol")


def daily_bars(
    ticks: DataFrame, date_fn: Callable[[str], Column] = market_date
) -> DataFrame:
    """Build one bar per symbol and day from cleaned ticks. ``date_fn`` maps timestamps to dates."""
    return _aggregate_ticks_to_bars(ticks, date_fn("traded_at").alias("trade_date"))


def build_intraday_bars(ticks: DataFrame, length_seconds: int) -> DataFrame:
    """Build one bar per symbol and interval from cleaned ticks, keyed by local ``bar_start``."""
    start = window_start(market_time("traded_at"), length_seconds)
    return _aggregate_ticks_to_bars(ticks, start.alias("bar_start"))


def _aggregate_ticks_to_bars(ticks: DataFrame, period: Column) -> DataFrame:
    """Aggregate ticks into one OHLCV bar per symbol and period.

    The timestamp and tick ID are packed into one decimal sort key, because Spark only uses hash
    aggregation for fixed-width aggregation buffers.
    """
    sort_key = epoch_micros("traded_at") * lit(Decimal(2**64)) + col("tick_id")
    return (
        ticks.withColumn("_turn", sort_key)
        .groupBy("symbol", period)
        .agg(
            min_by("price", "_turn").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "_turn").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("ticks"),
        )
    )


def build_intraday_bar_sets(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build bars of several lengths, keyed by ``bar_seconds``. Ticks are aggregated only once."""
    for length in lengths:
        check_interval_length(length)
    start = col("part_start")
    second_of_day = (start - start.cast("date").cast("timestamp_ntz")).cast("long")
    return (
        build_intraday_bars(ticks, math.gcd(*lengths))
        .withColumnRenamed("bar_start", "part_start")
        .withColumn("second", second_of_day)
        .withColumn("bar_seconds", explode(lit(list(lengths))))
        .withColumn("bar_start", start - seconds(col("second") % col("bar_seconds")))
        .groupBy("bar_seconds", "symbol", "bar_start")
        .agg(*_ohlcv_aggregates("part_start"), F.sum("ticks").alias("ticks"))
    )


def build_calendar_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to calendar periods, including incomplete periods."""
    period_starts = [
        struct(
            lit(period).alias("period"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        bars.select("*", inline(array(*period_starts)))
        .groupBy("period", "symbol", "period_start")
        .agg(*_ohlcv_aggregates("trade_date"), count("*").alias("bars"))
    )


def _ohlcv_aggregates(time_col: str) -> list[Column]:
    """Return aggregates that combine several bars into one, ignoring nulls in each column."""

    def time_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col(time_col))

    return [
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def summarize_sessions(
    ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarize cleaned ticks per symbol and session, splitting at gaps over ``gap_seconds``."""
    return merge_into_sessions(summarize_intervals(ticks, gap_seconds), gap_seconds)


def merge_into_sessions(
    summaries: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each symbol's summaries that overlap or are at most ``gap_seconds`` apart.

    No input summary may itself contain a longer gap. This holds for completed sessions and for
    intervals of at most ``gap_seconds``, so each symbol contributes only a few rows per day
    regardless of its tick count.
    """
    by_start = SeriesSpec(("symbol",), "first")
    gap = col("first.traded_at") - F.max("last.traded_at").over(by_start.before)
    flagged = summaries.withColumn("opens", gap > seconds(gap_seconds))
    sessionized = flagged.withColumn("session", count_if("opens").over(by_start.so_far))
    sessions = merge_summaries(sessionized, "symbol", "session").drop("session")
    return sessions.withColumn("first_tick", market_time("first.traded_at"))


def sessions_to_bars(sessions: DataFrame) -> DataFrame:
    """Convert sessions to bars, with ``first_tick`` and ``last_tick`` in local market time."""
    last_tick = market_time("last.traded_at").alias("last_tick")
    return summaries_to_bars(sessions, "symbol", "first_tick", last_tick)
