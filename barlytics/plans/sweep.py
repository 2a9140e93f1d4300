"""Batched backtests, each with its own date range, moving average length and money settings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnull,
    row_number,
    when,
)

from barlytics.functions.numeric import round_half_even
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators import accounting, fanout, indicators
from barlytics.operators.ordering import exact_median
from barlytics.operators.strategies import CROSSOVER_STRATEGY, Strategy
from barlytics.plans import backtest
from barlytics.session import materialize

_BY_SYMBOL_AND_PRODUCT = SeriesSpec(("symbol", "product"))

BY_GRID_RUN = SeriesSpec(fanout.GRID_RUN_KEYS, sorted_by=indicators.RANGE_AXIS_COLUMN)

# run_id is the leading key because numbers are much cheaper to sort than strings.
BY_REQUEST = SeriesSpec(
    ("run_id", *_BY_SYMBOL_AND_PRODUCT.keys, fanout.SLICE_COLUMN),
    sorted_by=indicators.RANGE_AXIS_COLUMN,
)

# Up to this many distinct lengths, moving average windows are computed per contract, not per run.
MAX_SHARED_LENGTHS = 32

# A run is profitable only if its final equity exceeds 1 by more than floating-point error.
BREAK_EVEN_EQUITY = 1.000000001

# Decimal places to which the return-to-drawdown ratio is rounded for ranking.
RANKING_DECIMALS = 6


def sweep_curves(
    bars: DataFrame, grid: DataFrame, strategy: Strategy = CROSSOVER_STRATEGY
) -> DataFrame:
    """Compute per-bar equity curves for every contract and parameter set with a valid length."""
    valid_grid = grid.filter(col("n") >= 1)
    lengths = sorted(
        row.n for row in valid_grid.select("n").distinct().head(MAX_SHARED_LENGTHS + 1)
    )
    if not 0 < len(lengths) <= MAX_SHARED_LENGTHS:
        runs = fanout.attach_grid(
            bars, valid_grid, partial(_add_shared_running_totals, strategy)
        )
        return _run_curves(
            _add_per_run_averages(runs, BY_GRID_RUN), strategy, BY_GRID_RUN
        )
    runs = fanout.attach_grid(
        bars, valid_grid, partial(_add_shared_lagged_totals, strategy, lengths)
    )
    return _run_curves(
        indicators.with_average_from_lagged_totals(runs, lengths), strategy, BY_GRID_RUN
    )


def evaluate_strategies(
    bars: DataFrame,
    grid: DataFrame,
    strategy: Strategy = CROSSOVER_STRATEGY,
    bases: Sequence[str] = accounting.EQUITY_BASES,
) -> DataFrame:
    """Return one report per parameter set, equity basis and contract with bars in its date range."""
    curves = sweep_curves(bars, grid, strategy)
    reports = backtest.report_per_basis(
        curves, BY_GRID_RUN, bases, symbol=F.max("_last_symbol")
    )
    return reports.select("grid_id", "symbol", "basis", *backtest.REPORT_COLUMNS)


def evaluate_requests(
    bars: DataFrame, requests: DataFrame, strategy: Strategy = CROSSOVER_STRATEGY
) -> DataFrame:
    """Return one report per accepted request and contract in its product's ``symbols``.

    A request uses only the bars stored under its product, including for moving average warm-up.
    """
    symbol_requests = requests.withColumnRenamed("commodity", "product")
    symbol_requests = symbol_requests.withColumn("symbol", explode("symbols")).drop(
        "symbols"
    )
    shared_transform = partial(_add_shared_running_totals, strategy)
    runs = fanout.attach_runs(
        bars, symbol_requests, _BY_SYMBOL_AND_PRODUCT, "run_id", shared_transform
    )
    curves = _run_curves(_add_per_run_averages(runs, BY_REQUEST), strategy, BY_REQUEST)
    return backtest.report(curves, BY_REQUEST).select(
        "run_id", "symbol", *backtest.REPORT_COLUMNS
    )


def _add_shared_running_totals(
    strategy: Strategy, bars: DataFrame, series: SeriesSpec
) -> DataFrame:
    return (
        bars.transform(indicators.moving_averages, strategy.lengths, series)
        .transform(indicators.bias, strategy.lengths)
        .transform(indicators.running_totals, series)
    )


def _add_shared_lagged_totals(
    strategy: Strategy, lengths: Sequence[int], bars: DataFrame, series: SeriesSpec
) -> DataFrame:
    return indicators.with_lagged_totals(
        _add_shared_running_totals(strategy, bars, series), lengths, series
    )


def _add_per_run_averages(runs: DataFrame, series: SeriesSpec) -> DataFrame:
    through_end_date = indicators.filter_date_range(runs, end=col("date_end"))
    return indicators.with_variable_length_average(through_end_date, series)


def _run_curves(
    runs_with_ma: DataFrame, strategy: Strategy, series: SeriesSpec
) -> DataFrame:
    return (
        runs_with_ma.transform(
            indicators.filter_date_range, col("date_start"), col("date_end")
        )
        .transform(strategy.rule, series)
        .transform(accounting.trade_signals, series, _add_fill_prices_and_last_symbol)
    )


def _add_fill_prices_and_last_symbol(bounded: DataFrame) -> DataFrame:
    """Apply `fill_prices` and set ``_last_symbol`` on bars with no next open, such as the last bar.

    Reports read the symbol from this sparse column, so later stages need not copy it on every row.
    """
    with_last_symbol = bounded.withColumn(
        "_last_symbol", when(isnull("next_open"), col("symbol"))
    )
    return accounting.fill_prices(with_last_symbol)


def best_parameters(reports: DataFrame, grid: DataFrame, top: int = 3) -> DataFrame:
    """Return each contract's top parameter sets by return-to-drawdown ratio.

    Runs with any liquidation are excluded.
    """
    score = round_half_even("return_drawdown_ratio", RANKING_DECIMALS)
    rank_window = Window.partitionBy("symbol").orderBy(score.desc(), "grid_id")
    return (
        reports.filter(
            (col("liquidations") == 0) & col("return_drawdown_ratio").isNotNull()
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .join(grid.select("grid_id", "n"), "grid_id")
        .select(
            "symbol",
            "place",
            "grid_id",
            "n",
            "annual_return",
            "max_drawdown",
            "return_drawdown_ratio",
        )
    )


def leaderboard(reports: DataFrame) -> DataFrame:
    """Aggregate sweep reports by parameter set. The reports must all use the same equity basis."""
    reports = materialize(
        reports.select(
            "grid_id",
            "trades",
            "liquidations",
            "final_equity",
            "annual_return",
            "max_drawdown",
        )
    )
    totals = reports.groupBy("grid_id").agg(
        count("*").alias("symbols"),
        count_if(col("final_equity") > BREAK_EVEN_EQUITY).alias("profitable"),
        count_if(col("liquidations") > 0).alias("liquidated"),
        F.sum("trades").alias("trades"),
        avg("max_drawdown").alias("mean_max_drawdown"),
        F.min("max_drawdown").alias("worst_max_drawdown"),
    )
    medians = exact_median(reports, ["grid_id"], "annual_return")
    return totals.join(medians, "grid_id", "left").select(
        "grid_id",
        "symbols",
        "profitable",
        "liquidated",
        "trades",
        col("median").alias("median_annual_return"),
        "mean_max_drawdown",
        "worst_max_drawdown",
    )
