"""Data quality checks for stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    when,
)

from barlytics.functions.numeric import positive_or_null
from barlytics.functions.series import BY_SYMBOL, CALENDAR
from barlytics.operators.feed import is_incomplete
from barlytics.operators.rolls import JUMP_THRESHOLD, is_jump
from barlytics.sources.schemas import PRICE_COLUMNS


def audit_bars(bars: DataFrame, jump_threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Count quality issues per symbol that would distort a backtest. A bar can have several."""
    close = col("close")
    previous_close = col("previous_close")
    row_number = col("place")
    opening_ratio = col("open") / positive_or_null(previous_close)
    high_too_low = col("high") < greatest("low", "open", "close")
    low_too_high = col("low") > least("open", "close")
    last_change_row = BY_SYMBOL.carried(
        when(~close.eqNullSafe(previous_close), row_number)
    )
    return (
        bars.withColumns(
            {"previous_close": BY_SYMBOL.previous(close), "place": BY_SYMBOL.place()}
        )
        .withColumn(
            "freeze",
            when(close.isNull(), 0).otherwise(row_number - last_change_row + 1),
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            count_distinct("product").alias("names"),
            count_if(is_incomplete()).alias("incomplete"),
            count_if(least(*PRICE_COLUMNS) <= 0).alias("nonpositive"),
            count_if(high_too_low | low_too_high).alias("inconsistent"),
            count_if(col("volume") <= 0).alias("bad_volume"),
            count_if(is_jump(opening_ratio, jump_threshold)).alias("jumps"),
            F.max("freeze").alias("longest_freeze"),
        )
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find pairs of a symbol's consecutive bars that skip days on which other symbols traded.

    The trading calendar has one small row per date, so it is broadcast regardless of store size.
    """
    trading_days = bars.select("trade_date").distinct()
    calendar = broadcast(trading_days.withColumn("day_no", CALENDAR.place()))
    date_pairs = bars.select(
        "symbol",
        BY_SYMBOL.previous("trade_date").alias("bar_before"),
        col("trade_date").alias("bar_after"),
    )
    missing_days = col("day_after") - col("day_before") - 1
    return (
        date_pairs.filter(datediff("bar_after", "bar_before") > 1)
        .join(calendar.toDF("bar_before", "day_before"), "bar_before")
        .join(calendar.toDF("bar_after", "day_after"), "bar_after")
        .select("symbol", "bar_before", "bar_after", missing_days.alias("missing_days"))
        .filter(col("missing_days") > 0)
    )
