"""Trade-level and daily aggregations of a ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    try_sum,
    when,
)

from barlytics.functions.margin import MarginTerms
from barlytics.functions.numeric import finite
from barlytics.functions.series import BY_BOOK, SeriesSpec

# A profit or loss within this tolerance is break-even, so rounding error is never a win or a loss.
BREAKEVEN_TOLERANCE = 1e-6


def with_book_settings(positions: DataFrame, books: DataFrame) -> DataFrame:
    """Join each position to its book's settings, dropping positions with no matching book.

    Positions are repartitioned before the join so the settings are not shuffled with every row.
    """
    return positions.repartition("book_id").join(books, "book_id")


def build_trade_blotter(ledger: DataFrame, series: SeriesSpec = BY_BOOK) -> DataFrame:
    """Return one row per trade with its fills, size, fees, net profit and worst running profit."""
    net_profit = when(col("is_close"), col("net_value") - col("initial_cash"))
    return (
        ledger.filter(col("side") != 0)
        .groupBy(*series.keys, "start_time")
        .agg(
            F.max(series.time).alias("end_time"),
            F.max("side").alias("side"),
            count("*").alias("bars"),
            F.max("entry_price").alias("entry_price"),
            F.max("exit_price").alias("exit_price"),
            F.max("lots").alias("lots"),
            finite(F.max("entry_fee")).alias("entry_fee"),
            finite(F.max("exit_fee")).alias("exit_fee"),
            F.max(net_profit).alias("net_profit"),
            F.min("worst_profit").alias("worst_profit"),
            F.max("liquidated").alias("liquidated"),
        )
    )


def compute_trade_statistics(
    blotter: DataFrame, series: SeriesSpec = BY_BOOK
) -> DataFrame:
    """Compute win rate, profit factor, holding time and longest losing streak of settled trades."""
    trade_series = SeriesSpec(series.keys, "start_time")
    profit = col("net_profit")
    running_losses = col("losses_so_far")
    is_win = profit > BREAKEVEN_TOLERANCE
    is_loss = profit < -BREAKEVEN_TOLERANCE
    streak_offset = coalesce(
        trade_series.carried(when(~is_loss, running_losses)), lit(0)
    )
    winning_profit = F.sum(when(is_win, profit).otherwise(0.0))
    return (
        blotter.dropna(subset="net_profit")
        .withColumn("losses_so_far", count_if(is_loss).over(trade_series.so_far))
        .withColumn("streak", running_losses - streak_offset)
        .groupBy(*series.keys)
        .agg(
            count("*").alias("trades"),
            count_if(is_win).alias("wins"),
            count_if(is_loss).alias("losses"),
            avg(is_win.cast("double")).alias("win_rate"),
            F.sum(profit).alias("total_profit"),
            (winning_profit / -F.sum(when(is_loss, profit))).alias("profit_factor"),
            avg("bars").alias("mean_bars"),
            F.max("streak").alias("longest_losing_streak"),
        )
    )


def compute_cost_attribution(
    ledger: DataFrame, series: SeriesSpec = BY_BOOK
) -> DataFrame:
    """Break down the net profit of settled trades into gross profit and trading costs.

    ``net_profit`` is ``gross_profit`` minus slippage, fees and liquidation losses. A liquidated
    trade is attributed only to ``liquidation_loss``, for the full amount of its capital.
    """
    terms = MarginTerms.of_row()
    lots = col("lots")
    liquidated = col("liquidated")
    slippage_cost = 2 * terms.notional(terms.slippage, lots)

    def sum_non_liquidated(amount: Column) -> Column:
        return F.sum(when(liquidated, 0.0).otherwise(amount))

    return (
        ledger.filter(col("is_close") & isnotnull("net_value"))
        .groupBy(*series.keys)
        .agg(
            count("*").alias("trades"),
            sum_non_liquidated(col("profit") + slippage_cost).alias("gross_profit"),
            sum_non_liquidated(slippage_cost).alias("slippage_cost"),
            sum_non_liquidated(col("entry_fee") + col("exit_fee")).alias("fees"),
            F.sum(when(liquidated, terms.initial_cash).otherwise(0.0)).alias(
                "liquidation_loss"
            ),
            F.sum(col("net_value") - terms.initial_cash).alias("net_profit"),
        )
    )


def compute_trade_outcomes(
    ledger: DataFrame, series: SeriesSpec = BY_BOOK
) -> DataFrame:
    """Return one row per trade with the date, margin ratio and cause of its liquidation, if any."""
    liquidation_date = when(col("liquidated"), col(series.time))
    is_margin_call = MarginTerms.of_row().is_margin_call(col("margin_ratio"))
    cause = when(is_margin_call, "margin").otherwise("exit_gap")
    return (
        ledger.filter(col("side") != 0)
        .groupBy(*series.keys, "start_time", "side", "lots")
        .agg(
            F.min(liquidation_date).alias("alert_date"),
            min_by("margin_ratio", liquidation_date).alias("margin_ratio"),
            min_by(cause, liquidation_date).alias("cause"),
        )
    )


def compute_margin_exposure(ledger: DataFrame) -> DataFrame:
    """Aggregate the lots, notional and required margin of open trades by symbol and date."""
    terms = MarginTerms.of_row()
    side = col("side")
    lots = col("lots")
    notional = finite(terms.notional(col("close"), lots))
    return (
        ledger.filter((side != 0) & lots.isNotNull() & ~col("liquidated"))
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("books"),
            try_sum(when(side == 1, lots).otherwise(0)).alias("long_lots"),
            try_sum(when(side == -1, lots).otherwise(0)).alias("short_lots"),
            F.sum(notional).alias("gross_notional"),
            F.sum(notional * terms.min_margin_ratio).alias("margin_required"),
            F.min("margin_ratio").alias("lowest_margin_ratio"),
        )
    )
