"""Evaluate trailing stops using compact summaries of short time slices of a contract's ticks.

Whatever a trade's best price is on entering a slice, its stop can only trigger at a tick that sets
a new worst price in the slice, or one where the slice's own best price would trigger it. A slice's
*outline* holds these candidate ticks, each with the running best price within the slice. It ends at
the tick that triggers the slice's own stop, or otherwise at the last tick. Trades are therefore
joined only to outlines, never to raw ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from barlytics.functions.numeric import COMPARISON_DECIMALS, round_half_even
from barlytics.functions.series import BY_BOOK
from barlytics.functions.temporal import utc_from_micros
from barlytics.operators.accounting import assign_trades, mark_trade_bounds
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.partitioning import repartition_by_row_count
from barlytics.session import materialize

TRAILING_STOP_FRACTION = 0.02

# Approximate memory footprint of an outline row relative to a regular row.
_OUTLINE_ROW_WEIGHT = 4

_STOP_WINDOW_KEY = ["symbol", "side", "first_day", "last_day"]


def get_trade_intervals(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``symbol``, ``side``, ``start_time`` and ``end_time`` per trade in ``books``."""
    return (
        assign_trades(mark_trade_bounds(positions, BY_BOOK), BY_BOOK)
        .filter("is_close")
        .join(books.select("book_id", "symbol"), "book_id")
        .select(
            "book_id",
            "start_time",
            col("trade_date").alias("end_time"),
            "symbol",
            "side",
        )
    )


def build_price_outline(
    ticks: DataFrame, stop_fraction: float = TRAILING_STOP_FRACTION
) -> DataFrame:
    """Collect the candidate exit ``ticks`` per ``slice``, ``symbol`` and ``side``.

    The input also needs ``micros``, ``tick_id`` and ``price``. It may be unsorted and contain
    duplicates.
    """
    keys = ["slice", "symbol"]
    tick_cols = ["micros", "tick_id", "price"]
    price = col("price")
    window = Window.partitionBy(keys).orderBy(tick_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        "high": F.max(price).over(preceding_window),
        "low": F.min(price).over(preceding_window),
        "is_last": isnull(lead("micros").over(window)),
    }

    def tick_if_candidate(
        side: int, best_price: Column, previous_worst: Column
    ) -> Column:
        triggers_stop = (
            round_half_even(side * (1 - price / best_price)) >= stop_fraction
        )
        is_new_worst = previous_worst.isNull() | (side * price < side * previous_worst)
        already_triggered = F.max(triggers_stop).over(preceding_window).eqNullSafe(True)
        is_candidate = ~already_triggered & (
            is_new_worst | triggers_stop | col("is_last")
        )
        return when(is_candidate, struct(*tick_cols, best_price.alias("best_price")))

    side_cols = {
        "long": tick_if_candidate(1, greatest("high", price), col("low")),
        "short": tick_if_candidate(-1, least("low", price), col("high")),
    }
    unpivoted_sides = stack(lit(2), lit(1), "long", lit(-1), "short").alias(
        "side", "ticks"
    )
    return (
        repartition_by_row_count(ticks, keys)
        .withColumns(window_cols)
        .withColumns(side_cols)
        .groupBy(keys)
        .agg(*(sort_array(collect_list(name)).alias(name) for name in side_cols))
        .select(*keys, unpivoted_sides)
    )


def evaluate_trailing_stops(
    trades: DataFrame,
    outlines: DataFrame,
    stop_fraction: float = TRAILING_STOP_FRACTION,
) -> DataFrame:
    """Return each trade's ``stopped`` flag and its triggering tick, or last tick if not stopped.

    Trades without ticks are omitted. ``outlines`` has one row per ``symbol``, ``side``, ``day`` and
    ``slice``, with sorted ``ticks``. Trades with the same symbol, side and date range are evaluated
    once, regardless of how many books hold them.
    """
    date_ranges = outlines.groupBy("symbol").agg(
        F.min("day").alias("from"), F.max("day").alias("to")
    )
    clamped_dates = {
        "first_day": greatest("start_time", "from"),
        "last_day": least("end_time", "to"),
    }
    trades = trades.join(broadcast_if_small(date_ranges), "symbol").withColumns(
        clamped_dates
    )
    stop_windows = trades.select(_STOP_WINDOW_KEY).distinct()
    outlines = repartition_by_row_count(
        outlines, ["symbol", "side"], _OUTLINE_ROW_WEIGHT
    )
    matched_outlines = outlines.join(stop_windows, ["symbol", "side"]).filter(
        "day BETWEEN first_day AND last_day"
    )
    exit_ticks = materialize(_find_exit_ticks(matched_outlines, stop_fraction))
    return trades.join(broadcast_if_small(exit_ticks), _STOP_WINDOW_KEY).select(
        "book_id",
        "start_time",
        "symbol",
        "side",
        "tick.stopped",
        "tick.tick_id",
        utc_from_micros("tick.micros").alias("traded_at"),
        "tick.price",
        "tick.best_price",
    )


def _find_exit_ticks(outlines: DataFrame, stop_fraction: float) -> DataFrame:
    side = col("side")
    window = Window.partitionBy(_STOP_WINDOW_KEY).orderBy("slice")
    max_signed_price = F.max(side * element_at("ticks", -1)["best_price"])
    previous_best = side * max_signed_price.over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def evaluate_tick(tick: Column) -> Column:
        best_price = side * greatest(side * tick["best_price"], side * col("brought"))
        stopped = (
            round_half_even(side * (1 - tick["price"] / best_price)) >= stop_fraction
        )
        return tick.withField("best_price", best_price).withField("stopped", stopped)

    first_stop = get(F.filter("ticks", lambda tick: tick["stopped"]), 0)
    return (
        outlines.withColumn("brought", previous_best)
        .withColumn("ticks", transform("ticks", evaluate_tick))
        .groupBy(_STOP_WINDOW_KEY)
        .agg(coalesce(F.min(first_stop), F.max(element_at("ticks", -1))).alias("tick"))
    )
