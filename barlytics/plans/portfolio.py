"""Portfolio-level strategy performance and comparison with a buy-and-hold benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, product, year

from barlytics.functions.series import CALENDAR
from barlytics.operators import accounting
from barlytics.operators.metrics import drawdown
from barlytics.settings import MONEY_COLUMNS
from barlytics.sources.schemas import BAR_KEY, PRICE_COLUMNS


def equal_weight_curve(curves: DataFrame) -> DataFrame:
    """Combine all contracts' backtests into an equal-weighted equity curve, rebalanced daily."""
    side = col("position_side")
    daily_returns = curves.groupBy("trade_date").agg(
        count("*").alias("symbols"),
        count_if(side == 1).alias("longs"),
        count_if(side == -1).alias("shorts"),
        avg("change_initial").alias("portfolio_return"),
    )
    equity = product(1 + col("portfolio_return")).over(CALENDAR.so_far)
    return drawdown(daily_returns.withColumn("equity", equity), CALENDAR).drop(
        "peak", "peak_date"
    )


def versus_buy_and_hold(curves: DataFrame) -> DataFrame:
    """Compare the backtest return with the buy-and-hold return for each symbol and year.

    The benchmark is computed on the same rows, which are already sorted, so no join is needed.
    """
    benchmark_positions = curves.select(
        *BAR_KEY,
        *PRICE_COLUMNS,
        *MONEY_COLUMNS,
        col("position_side").alias("strategy_side"),
        col("change_initial").alias("strategy_change"),
        lit(1).alias("position_side"),
    )
    strategy_return = accounting.compounded_return("strategy_change")
    hold_return = accounting.compounded_return("change_initial")
    side = col("strategy_side")
    bar_count = count("*")
    return (
        accounting.build_equity_ledger(benchmark_positions)
        .groupBy("symbol", year("trade_date").alias("trade_year"))
        .agg(
            bar_count.alias("bars"),
            strategy_return.alias("strategy_return"),
            hold_return.alias("hold_return"),
            (strategy_return - hold_return).alias("excess_return"),
            (count_if(side == 1) / bar_count).alias("long_share"),
            (count_if(side == -1) / bar_count).alias("short_share"),
        )
    )
