"""Validate ticks and flag outlier prices as misprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from barlytics.functions.numeric import positive_or_null
from barlytics.functions.series import BY_SYMBOL
from barlytics.operators.joins import broadcast_if_small, min_date_literal
from barlytics.session import materialize
from barlytics.sources.schemas import BAR_KEY

VERDICT_OK = "ok"

# A price that differs from the last close by more than this factor is flagged as a misprint.
MISPRINT_FACTOR = 2


def build_close_validity_intervals(bars: DataFrame) -> DataFrame:
    """Return each positive close as ``last_close``, valid for dates in (``since``, ``until``].

    A contract's latest close has an open-ended interval, with a null ``until``.
    """
    return bars.filter(isnotnull(positive_or_null("close"))).select(
        "symbol",
        col("trade_date").alias("since"),
        BY_SYMBOL.following("trade_date").alias("until"),
        col("close").alias("last_close"),
    )


def flag_misprints(
    ticks: DataFrame, close_intervals: DataFrame, symbol_dates: DataFrame | None = None
) -> DataFrame:
    """Add the ``last_close`` before each tick's ``trade_date``, and its validation ``verdict``.

    ``close_intervals`` comes from `build_close_validity_intervals` and is looked up once per symbol
    and date. Intervals that expired before the earliest date are not read. Pass ``symbol_dates``
    if it provides the lookup keys more cheaply than scanning ``ticks``.
    """
    symbol_dates = materialize(
        (ticks if symbol_dates is None else symbol_dates)
        .select(*BAR_KEY)
        .dropna()
        .distinct()
    )
    trade_date = col("trade_date")
    valid_until = col("until")
    active_intervals = close_intervals.filter(
        valid_until.isNull()
        | (valid_until >= min_date_literal(symbol_dates, "trade_date"))
    )
    in_interval = (col("since") < trade_date) & (
        valid_until.isNull() | (trade_date <= valid_until)
    )
    close_lookup = materialize(
        symbol_dates.join(active_intervals, "symbol")
        .filter(in_interval)
        .select(*BAR_KEY, "last_close")
    )

    price = col("price")
    last_close = col("last_close")
    verdict = (
        when(isnull("symbol"), "no_symbol")
        .when(isnull("traded_at"), "no_time")
        .when(isnull(positive_or_null(price)), "bad_price")
        .when(isnull(positive_or_null("volume")), "bad_volume")
        .when(
            (price > last_close * MISPRINT_FACTOR)
            | (price < last_close / MISPRINT_FACTOR),
            "misprint",
        )
        .otherwise(VERDICT_OK)
    )
    enriched_df = ticks.join(broadcast_if_small(close_lookup), list(BAR_KEY), "left")
    return enriched_df.withColumn("verdict", verdict)
