"""Simulate fills for backtest orders from historical ticks.

A popular contract has both many orders and many ticks per day, so the two are never joined
directly. Each day's ticks are split into blocks, and each order size is assigned to the block in
which it finishes filling. There it is unioned with the ticks and sorted by cumulative volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    last,
    least,
    lit,
    struct,
    when,
)

from barlytics.functions.series import BY_BOOK, SeriesSpec
from barlytics.functions.temporal import market_date
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.ordering import assign_window_blocks
from barlytics.operators.ticks import filter_valid_ticks
from barlytics.session import materialize

_DAY_KEY = ["symbol", "order_date"]
_BLOCK_KEY = [*_DAY_KEY, "block"]


def extract_orders(ledger: DataFrame) -> DataFrame:
    """Return the entry and exit orders of each trade of at least one lot.

    Trades that were liquidated or are still open have no exit order.
    """

    def build_leg(
        name: str, date_column: str, direction: Column, price_column: str
    ) -> Column:
        return struct(
            lit(name).alias("leg"),
            col(date_column).alias("order_date"),
            direction.alias("direction"),
            col(price_column).alias("assumed_price"),
        )

    entry_leg = build_leg("entry", "start_time", col("side"), "entry_price")
    exit_leg = build_leg("exit", "next_date", -col("side"), "exit_price")
    has_exit = ~col("liquidated") & isnotnull("exit_price")
    return (
        ledger.withColumn("next_date", BY_BOOK.following("trade_date"))
        .filter(col("is_close") & (col("lots") > 0))
        .withColumn(
            "legs",
            when(has_exit, array(entry_leg, exit_leg)).otherwise(array(entry_leg)),
        )
        .select(
            "book_id", "start_time", "symbol", "lots", "volume_per_lot", inline("legs")
        )
    )


def fill_orders(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Fill each order from its day's ticks in time order, until it is complete or the ticks run out.

    Adds ``filled_lots``, the volume-weighted ``fill_price``, ``last_fill_at`` and ``extra_cost``,
    the slippage against the assumed price. Orders do not compete for volume.
    """
    orders = materialize(orders)
    order_sizes = orders.select(*_DAY_KEY, "lots").distinct()
    eligible_ticks = (
        filter_valid_ticks(ticks)
        .filter(col("volume") > 0)
        .withColumn("order_date", market_date("traded_at"))
        .join(
            broadcast_if_small(order_sizes.select(_DAY_KEY).distinct()),
            _DAY_KEY,
            "left_semi",
        )
        .distinct()
    )
    fills = _compute_fills_by_size(
        order_sizes,
        assign_window_blocks(eligible_ticks, _DAY_KEY, ["traded_at", "tick_id"]),
    )
    slippage = col("direction") * (col("fill_price") - col("assumed_price"))
    return orders.join(fills, [*_DAY_KEY, "lots"], "left").select(
        "book_id",
        "start_time",
        "leg",
        *_DAY_KEY,
        "direction",
        "lots",
        "assumed_price",
        coalesce("filled_lots", lit(0.0)).alias("filled_lots"),
        "fill_price",
        "last_fill_at",
        (slippage * col("filled_lots") * col("volume_per_lot")).alias("extra_cost"),
    )


def fill_summary(fills: DataFrame) -> DataFrame:
    """Count the orders by fill status: ``wholly``, ``partly`` and ``not_at_all``."""
    filled_lots = col("filled_lots")
    lots = col("lots")
    return fills.select(
        count_if(filled_lots >= lots).alias("wholly"),
        count_if((filled_lots > 0) & (filled_lots < lots)).alias("partly"),
        count_if(filled_lots == 0).alias("not_at_all"),
    )


def _compute_fills_by_size(order_sizes: DataFrame, ticks: DataFrame) -> DataFrame:
    ticks = ticks.withColumn("turnover", col("price") * col("volume"))
    by_block = SeriesSpec(tuple(_DAY_KEY), "block")
    block_totals = (
        ticks.groupBy(_BLOCK_KEY)
        .agg(F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"))
        .select(
            *_BLOCK_KEY,
            _sum_preceding_rows("volume", by_block).alias("earlier_volume"),
            _sum_preceding_rows("turnover", by_block).alias("earlier_turnover"),
            F.sum("volume").over(by_block.so_far).alias("reach"),
            by_block.following("block").isNull().alias("is_last"),
        )
    )
    remaining_lots = col("lots") - col("earlier_volume")
    ends_in_block = (remaining_lots > 0) & (
        (col("lots") <= col("reach")) | col("is_last")
    )
    size_rows = (
        order_sizes.join(block_totals, _DAY_KEY)
        .filter(ends_in_block)
        .withColumn("level", remaining_lots)
    )

    within_block = SeriesSpec(tuple(_BLOCK_KEY), "place")
    cumulative_df = ticks.withColumns(
        {
            "level": _sum_preceding_rows("volume", within_block),
            "paid": _sum_preceding_rows("turnover", within_block),
        }
    )
    tick_rows = cumulative_df.select(
        *_BLOCK_KEY,
        "level",
        struct("level", "paid", "price", "volume", "traded_at").alias("tick"),
    )
    # On ties, an order size sorts before the tick that starts at the same cumulative volume.
    volume_window = Window.partitionBy(_BLOCK_KEY).orderBy("level", isnotnull("tick"))
    last_tick = last("tick", True).over(
        volume_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_volume = col("earlier_volume") + col("last.level")
    filled_lots = least("lots", prior_volume + col("last.volume"))
    prior_turnover = col("earlier_turnover") + col("last.paid")
    cost = prior_turnover + (filled_lots - prior_volume) * col("last.price")
    return (
        tick_rows.unionByName(size_rows, allowMissingColumns=True)
        .withColumn("last", last_tick)
        .filter(isnotnull("lots"))
        .select(
            *_DAY_KEY,
            "lots",
            filled_lots.alias("filled_lots"),
            (cost / filled_lots).alias("fill_price"),
            col("last.traded_at").alias("last_fill_at"),
        )
    )


def _sum_preceding_rows(column: str, series: SeriesSpec) -> Column:
    return coalesce(F.sum(column).over(series.before), lit(0.0))
