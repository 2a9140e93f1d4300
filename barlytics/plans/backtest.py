"""Backtest pipeline: indicators, signals, positions, margin accounting, equity curve and report.

Moving averages warm up on the bars before the date range, while signals use only bars within it,
so every run starts flat. With one set of settings, the whole pipeline needs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, signum

from barlytics.functions.numeric import finite
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators import accounting, indicators, metrics
from barlytics.operators.positions import forward_fill_signal, position_next
from barlytics.operators.strategies import CROSSOVER_STRATEGY, Strategy
from barlytics.settings import (
    AVERAGE_LENGTHS,
    DEFAULT_SETTINGS,
    INSTANT_MODE,
    NEXT_BAR_MODE,
    BacktestSettings,
)

ACTIVITY_COLUMNS = ("bars", "trades", "liquidations")
REPORT_COLUMNS = (*ACTIVITY_COLUMNS, *metrics.REPORT_METRICS)


def indicators_in_range(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    settings: BacktestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the bars in the configured date range, with indicators warmed up on earlier bars."""
    history = indicators.filter_date_range(bars, end=settings.date_end)
    with_indicators = indicators.add_indicators(history, lengths)
    return indicators.filter_date_range(with_indicators, start=settings.date_start)


def strategy_positions(
    bars: DataFrame,
    settings: BacktestSettings = DEFAULT_SETTINGS,
    strategy: Strategy = CROSSOVER_STRATEGY,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Return the bars in range with ``ma``, ``signal``, ``position_side`` and ``next_side``."""
    return forward_fill_signal(
        position_next(_compute_signals(bars, settings, strategy, series), series),
        series,
    )


def _compute_signals(
    bars: DataFrame, settings: BacktestSettings, strategy: Strategy, series: SeriesSpec
) -> DataFrame:
    if settings.commodity is not None:
        bars = bars.filter(col("product") == settings.commodity)
    return (
        bars.transform(indicators.filter_date_range, end=settings.date_end)
        .transform(
            indicators.moving_averages, sorted({settings.n, *strategy.lengths}), series
        )
        .transform(indicators.bias, strategy.lengths)
        .withColumn("ma", col(f"ma{settings.n}"))
        .transform(indicators.filter_date_range, start=settings.date_start)
        .transform(strategy.rule, series)
    )


def equity_curves(
    bars: DataFrame,
    settings: BacktestSettings = DEFAULT_SETTINGS,
    strategy: Strategy = CROSSOVER_STRATEGY,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Backtest each series, returning per-bar positions, ledger and equity on both bases."""
    signals = accounting.with_money(
        _compute_signals(bars, settings, strategy, series), settings.money
    )
    is_instant = settings.trade_mode == INSTANT_MODE
    return accounting.trade_signals(
        signals, series, accounting.fill_at_close if is_instant else None
    )


def report(
    curves: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    extras: Sequence[Column] = (),
    trade_mode: str = NEXT_BAR_MODE,
) -> DataFrame:
    """Return one row per series with ``extras``, activity counts and ``auto`` curve metrics.

    The last column, ``compounded_equity``, is the final value of the compounding ``initial`` curve.
    """
    compounded_equity = finite(max_by("equity_initial", series.time)).alias(
        "compounded_equity"
    )
    aggregates = [*extras, *activity_counts(trade_mode), compounded_equity]
    summary = metrics.build_strategy_report(curves, series, "equity_auto", aggregates)
    other_columns = [name for name in summary.columns if name != "compounded_equity"]
    return summary.select(*other_columns, "compounded_equity")


def report_per_basis(
    curves: DataFrame,
    series: SeriesSpec,
    bases: Sequence[str] = accounting.EQUITY_BASES,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per series and ``basis`` with ``aggregates``, activity counts and metrics."""
    equity_columns = {basis: f"equity_{basis}" for basis in bases}
    reports = metrics.compare_curves(
        curves,
        series,
        equity_columns,
        **aggregates,
        **_activity_aggregates(NEXT_BAR_MODE),
    )
    return reports.select(*series.keys, *aggregates, "basis", *REPORT_COLUMNS)


def activity_counts(trade_mode: str = NEXT_BAR_MODE) -> list[Column]:
    """Return aggregates that count a ledger's bars, trades (open or closed) and liquidations.

    In instant mode a trade is counted at its signal, even if no later bar records it in the ledger.
    """
    return [
        count.alias(name) for name, count in _activity_aggregates(trade_mode).items()
    ]


def _activity_aggregates(trade_mode: str) -> dict[str, Column]:
    is_entry_signal = (col("next_side") != 0) & (signum("next_side") != col("side"))
    return {
        "bars": F.count("*"),
        "trades": count_if(
            is_entry_signal if trade_mode == INSTANT_MODE else "is_open"
        ),
        "liquidations": count_if(col("is_close") & col("liquidated")),
    }
