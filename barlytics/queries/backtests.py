"""Queries for per-contract backtests, parameter sweeps and analysis of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from barlytics.functions.series import SeriesSpec
from barlytics.jobs import backtests as jobs
from barlytics.jobs.nightly import run_nightly
from barlytics.jobs.store import StoreFolders
from barlytics.operators import metrics, strategies
from barlytics.operators.requests import validate_requests
from barlytics.operators.resample import build_intraday_bars
from barlytics.operators.sketches import approx_quantile_aggregates
from barlytics.plans import backtest, portfolio, selection, sweep
from barlytics.queries.feed import read_feed_and_catalog
from barlytics.queries.ticks import clean_ticks
from barlytics.session import new_work_folder
from barlytics.settings import FULL_HISTORY, InstantSettings
from barlytics.sources.dataset import Dataset
from barlytics.sources.schemas import BAR_KEY
from barlytics.sources.versioned import VersionedTable, publish


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 60-bar crossover on each contract with the default settings."""
    output_dir = new_work_folder(spark, "backtest")
    return jobs.run_backtest(Dataset(spark, data_dir).bars(), output_dir).drop(
        "compounded_equity"
    )


def instant_mode_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default backtest with each position entered at the close of its signal bar."""
    output_dir = new_work_folder(spark, "instant-backtest")
    return jobs.run_backtest(
        Dataset(spark, data_dir).bars(), output_dir, InstantSettings()
    )


def shared_account_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossover's daily equity curves with one shared account per exchange."""
    output_dir = new_work_folder(spark, "shared-accounts")
    jobs.run_shared_accounts(Dataset(spark, data_dir).bars(), output_dir)
    return VersionedTable(spark, f"{output_dir}/curves").read()


def backtest_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default backtest's signal, position, lots, net value and equity per bar."""
    curves = backtest.equity_curves(Dataset(spark, data_dir).bars()).select(
        *BAR_KEY,
        "signal",
        "position_side",
        "lots",
        "net_value",
        "liquidated",
        "equity_auto",
        "change_initial",
        "equity_initial",
    )
    return publish(curves, new_work_folder(spark, "curves"))


def dual_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover of the 20-bar and 60-bar moving averages."""
    bars = Dataset(spark, data_dir).bars()
    return backtest.report(
        backtest.equity_curves(bars, strategy=strategies.dual_average())
    )


def bias_reversion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest mean reversion: trade against a large 20-bar bias and exit once it narrows."""
    bars = Dataset(spark, data_dir).bars()
    return backtest.report(
        backtest.equity_curves(bars, strategy=strategies.bias_reversion())
    )


def intraday_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover on five-minute bars resampled from ticks."""
    series = SeriesSpec(("symbol",), "bar_start")
    bars = build_intraday_bars(clean_ticks(Dataset(spark, data_dir)), 300)
    curves = backtest.equity_curves(bars, FULL_HISTORY, series=series)
    return (
        metrics.drawdown(curves, series, "equity_auto")
        .groupBy("symbol")
        .agg(
            *backtest.activity_counts(),
            max_by("equity_auto", "bar_start").alias("final_equity"),
            max_by("equity_initial", "bar_start").alias("compounded_equity"),
            F.min("drawdown").alias("max_drawdown"),
        )
    )


def backtest_supplied_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest externally supplied signals, returning one report per strategy and contract."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "supplied-signals")
    return jobs.run_supplied_signals(
        dataset.bars(), dataset.read("strategy_signals"), output_dir
    )


def nightly_refresh_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store, backtest on the updated bars, and report the next position side."""
    dataset = Dataset(spark, data_dir)
    feed, catalog = read_feed_and_catalog(dataset)
    output_dir = new_work_folder(spark, "nightly")
    report = run_nightly(
        feed,
        catalog,
        StoreFolders.under(output_dir),
        output_dir,
        "first",
        history=dataset.bars(),
    )
    return report.drop("compounded_equity")


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted request, returning ``ok`` or its first validation error."""
    dataset = Dataset(spark, data_dir)
    validated = validate_requests(dataset.read("run_configs"), dataset.bars())
    return validated.select("run_id", "verdict", "missing_key")


def backtest_configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid request with its own product, date range, length and money settings."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "requests")
    return jobs.run_requests(dataset.bars(), dataset.read("run_configs"), output_dir)


def backtest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossover report for every contract, parameter set and equity basis."""
    dataset = Dataset(spark, data_dir)
    return jobs.run_sweep(
        dataset.bars(), dataset.read("param_grid"), new_work_folder(spark, "sweep")
    )


def best_parameters_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's top three parameter sets by compounded return-to-drawdown ratio."""
    dataset = Dataset(spark, data_dir)
    grid = dataset.read("param_grid")
    reports = sweep.evaluate_strategies(dataset.bars(), grid, bases=["initial"])
    return sweep.best_parameters(reports, grid)


def sweep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each parameter set's compounded performance across all contracts."""
    dataset = Dataset(spark, data_dir)
    reports = sweep.evaluate_strategies(
        dataset.bars(), dataset.read("param_grid"), bases=["initial"]
    )
    return sweep.leaderboard(reports)


def approx_sweep_drawdown_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter set's drawdown quantiles across all contracts and days."""
    dataset = Dataset(spark, data_dir)
    curves = sweep.sweep_curves(dataset.bars(), dataset.read("param_grid"))
    drawdowns = metrics.drawdown(curves, sweep.BY_GRID_RUN, "equity_initial")
    quantile_aggs = approx_quantile_aggregates(
        "drawdown", (5, 25, 50, 75), rank_error=0.001
    )
    return drawdowns.groupBy("grid_id").agg(*quantile_aggs)


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly walk-forward test using each contract's best prior-year moving average length."""
    return selection.walk_forward(
        selection.curves_per_length(Dataset(spark, data_dir).bars())
    )


def sweep_overfit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a contract's best in-sample length is below the median out of sample.

    Half of the contract's history is used as the in-sample data.
    """
    return selection.overfit_rate(
        selection.curves_per_length(Dataset(spark, data_dir).bars())
    )


def portfolio_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default strategy's equal-weighted equity curve across all contracts."""
    return portfolio.equal_weight_curve(
        backtest.equity_curves(Dataset(spark, data_dir).bars())
    )


def strategy_vs_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default strategy with buy-and-hold, per contract and year."""
    return portfolio.versus_buy_and_hold(
        backtest.equity_curves(Dataset(spark, data_dir).bars())
    )
