"""Backtest jobs. Each publishes its tables under ``out`` and returns its ``report``.

Each table is published atomically, so an interrupted job can be rerun without producing partial
or duplicate results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.functions.series import BY_BOOK
from barlytics.operators import accounting, metrics, requests, supplied_signals
from barlytics.operators.strategies import CROSSOVER_STRATEGY, Strategy
from barlytics.operators.supplied_signals import BY_STRATEGY
from barlytics.operators.trades import with_book_settings
from barlytics.plans import backtest, shared_account, sweep
from barlytics.session import materialize
from barlytics.settings import DEFAULT_SETTINGS, BacktestSettings, MoneySettings
from barlytics.sources import schemas
from barlytics.sources.parquet import conform_to_schema
from barlytics.sources.versioned import publish


def run_backtest(
    bars: DataFrame,
    out: str,
    settings: BacktestSettings = DEFAULT_SETTINGS,
    strategy: Strategy = CROSSOVER_STRATEGY,
) -> DataFrame:
    """Backtest all contracts, or only those of the configured product. Also publish ``drawdowns``."""
    curves = backtest.equity_curves(bars, settings, strategy)
    drawdown_aggs = metrics.drawdown_aggregates("equity_auto_drawdown")
    report = backtest.report(
        curves, extras=drawdown_aggs, trade_mode=settings.trade_mode
    )
    summary = materialize(report)
    publish(summary.select("symbol", *metrics.DRAWDOWN_STATS), f"{out}/drawdowns")
    return publish(summary.drop(*metrics.DRAWDOWN_STATS), f"{out}/report")


def run_shared_accounts(
    bars: DataFrame,
    out: str,
    settings: BacktestSettings = DEFAULT_SETTINGS,
    positions: int = shared_account.MAX_POSITIONS,
    strategy: Strategy = CROSSOVER_STRATEGY,
) -> DataFrame:
    """Backtest one account per exchange. Also publish the equity ``curves``.

    ``positions`` is the maximum number of open positions per account.
    """
    curves = shared_account.account_curves(bars, settings, positions, strategy)
    report = metrics.build_strategy_report(
        publish(curves, f"{out}/curves"), shared_account.BY_EXCHANGE
    )
    return publish(report, f"{out}/report")


def run_requests(
    bars: DataFrame,
    submitted_requests: DataFrame,
    out: str,
    strategy: Strategy = CROSSOVER_STRATEGY,
) -> DataFrame:
    """Run the valid requests and publish invalid ones to ``rejected`` with the rejection reason."""
    validated_requests = materialize(
        requests.validate_requests(submitted_requests, bars)
    )
    publish(requests.get_rejected_requests(validated_requests), f"{out}/rejected")
    reports = sweep.evaluate_requests(
        bars, requests.get_accepted_requests(validated_requests), strategy
    )
    return publish(reports, f"{out}/report")


def run_sweep(
    bars: DataFrame, grid: DataFrame, out: str, strategy: Strategy = CROSSOVER_STRATEGY
) -> DataFrame:
    """Evaluate a strategy on every contract for each parameter set in ``grid``."""
    return publish(sweep.evaluate_strategies(bars, grid, strategy), f"{out}/report")


def run_supplied_signals(
    bars: DataFrame,
    signals: DataFrame,
    out: str,
    money: MoneySettings = DEFAULT_SETTINGS.money,
) -> DataFrame:
    """Backtest external signals and publish unusable ones to ``doubtful_signals``."""
    publish(supplied_signals.doubtful_signals(signals, bars), f"{out}/doubtful_signals")
    reports = (
        supplied_signals.align_signals_to_bars(signals, bars)
        .transform(accounting.with_money, money)
        .transform(accounting.trade_signals, BY_STRATEGY)
        .transform(backtest.report, BY_STRATEGY)
        .select("strategy", "symbol", *backtest.REPORT_COLUMNS, "compounded_equity")
    )
    return publish(reports, f"{out}/report")


def score_positions(positions: DataFrame, books: DataFrame, out: str) -> DataFrame:
    """Report the performance of positions on both equity bases, using each book's settings."""
    positions_with_settings = with_book_settings(
        conform_to_schema(positions, schemas.POSITIONS, "positions"),
        conform_to_schema(books, schemas.BOOKS, "books"),
    )
    curves = accounting.build_equity_ledger(positions_with_settings, BY_BOOK)
    return publish(backtest.report_per_basis(curves, BY_BOOK), f"{out}/report")
