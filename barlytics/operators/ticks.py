"""Tick-level operators.

Tick data is skewed: one contract can account for a large share of all rows. To avoid sending all
of its ticks to one task, these operators rely on map-side partial aggregation or split the ticks
into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from barlytics.functions.numeric import positive_or_null
from barlytics.functions.temporal import window_start, market_date, seconds
from barlytics.operators.ordering import find_skewed_keys, with_previous_row
from barlytics.sources.schemas import BAR_KEY

# A longer gap between consecutive ticks is treated as a trading pause and yields no price move.
MAX_MOVE_GAP_SECONDS = 60

# A tick is late if it is received more than this many seconds after its trade time.
LATE_THRESHOLD_SECONDS = 60


def is_valid_tick() -> Column:
    """Return whether a tick has a symbol, a trade time and a positive price. Never null."""
    return (
        isnotnull("symbol")
        & isnotnull("traded_at")
        & positive_or_null("price").isNotNull()
    )


def filter_valid_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid ticks, including duplicates. Null or non-positive volumes become 0."""
    volume = coalesce(positive_or_null("volume"), lit(0.0)).alias("volume")
    valid_ticks = ticks.filter(is_valid_tick())
    return valid_ticks.select(
        "tick_id", "symbol", "traded_at", "price", volume, *extra_columns
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks and deduplicate the rest."""
    return filter_valid_ticks(ticks).distinct()


def compute_tick_moves(
    ticks: DataFrame, max_gap_seconds: int = MAX_MOVE_GAP_SECONDS
) -> DataFrame:
    """Compute the absolute price ``move`` between consecutive valid ticks of each symbol.

    Pairs more than ``max_gap_seconds`` apart are excluded.
    """
    deduped_ticks = filter_valid_ticks(ticks).drop("volume").distinct()
    skewed_keys = find_skewed_keys(ticks, ["symbol"])
    gap = col("traded_at") - col("previous.traded_at")
    return (
        with_previous_row(
            deduped_ticks, ["symbol"], ["traded_at", "tick_id"], crowded=skewed_keys
        )
        .filter(gap <= seconds(max_gap_seconds))
        .select("symbol", F.abs(col("price") - col("previous.price")).alias("move"))
    )


def find_hot_symbols(ticks: DataFrame, min_share: float) -> DataFrame:
    """Find symbols with at least ``min_share`` of all ticks, including duplicate and invalid ones.

    Partial aggregation already reduces each task to one counter per symbol, so exact counts cost
    no more than an approximate sketch.
    """
    counts = (
        ticks.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(count("*").alias("deliveries"))
    )
    share = col("deliveries") / ticks.select(count("symbol")).scalar()
    return counts.withColumn("share", share).filter(col("share") >= min_share)


def reconcile_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile valid, deduplicated ticks against the stored bar for their symbol and date.

    To keep the join small, ticks are pre-aggregated by price level and bars dated before the first
    tick are filtered out.
    """
    price_levels = (
        clean_ticks(ticks)
        .groupBy("symbol", market_date("traded_at").alias("trade_date"), "price")
        .agg(count("*").alias("ticks"), F.sum("volume").alias("traded"))
    )
    first_tick_date = ticks.select(market_date(F.min("traded_at"))).scalar()
    recent_bars = bars.filter(col("trade_date") >= first_tick_date)
    price = col("price")
    low = col("low")
    high = col("high")
    ticks_outside = when((price < low) | (price > high), col("ticks")).otherwise(0)
    bar_ranges = recent_bars.select(
        *BAR_KEY, "low", "high", "volume", lit(True).alias("has_bar")
    )
    status = (
        when(isnull("has_bar"), "no_bar")
        .when(isnull("outside"), "no_range")
        .when(col("outside") > 0, "outside")
        .otherwise("ok")
    )
    return (
        price_levels.join(bar_ranges, list(BAR_KEY), "left")
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum(when(low.isNotNull() & high.isNotNull(), ticks_outside)).alias(
                "outside"
            ),
            (F.sum("traded") / F.max(positive_or_null("volume"))).alias("volume_share"),
            F.max("has_bar").alias("has_bar"),
        )
        .withColumn("status", status)
        .drop("has_bar")
    )


def tick_health(distinct_ticks: DataFrame) -> DataFrame:
    """Compute total, invalid, late and early tick counts and the max delay per arrival minute."""
    delay = (
        (col("received_at") - col("traded_at")).cast("decimal(20, 6)").cast("double")
    )
    return (
        distinct_ticks.withColumn("delay", delay)
        .groupBy(received_minute())
        .agg(
            count("*").alias("ticks"),
            count_if(~is_valid_tick()).alias("unusable"),
            count_if(col("delay") > LATE_THRESHOLD_SECONDS).alias("late"),
            count_if(col("delay") < 0).alias("early"),
            F.max("delay").alias("max_delay"),
        )
    )


def received_minute() -> Column:
    """Return a tick's arrival time truncated to the UTC minute."""
    return window_start("received_at", 60).alias("received_minute")
