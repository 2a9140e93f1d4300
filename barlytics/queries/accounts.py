"""Performance and risk queries over the equity curves reported by external accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.series import BY_ACCOUNT
from barlytics.operators import accounts, metrics
from barlytics.operators.custom_metrics import (
    expected_shortfall,
    compute_custom_metrics,
    median_slope,
)
from barlytics.sources.dataset import Dataset


def equity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report final equity, annual return, max drawdown with dates, and return-to-drawdown ratio."""
    return metrics.build_strategy_report(
        account_curves(Dataset(spark, data_dir)), BY_ACCOUNT
    )


def equity_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `equity_report` rounded and formatted for display."""
    return metrics.format_report(equity_report(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily running peak and drawdown."""
    return metrics.drawdown(account_curves(Dataset(spark, data_dir)), BY_ACCOUNT)


def drawdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each account's daily drawdowns."""
    return metrics.compute_drawdown_stats(
        account_curves(Dataset(spark, data_dir)), BY_ACCOUNT
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which an account's equity was below its running peak."""
    return accounts.find_drawdown_episodes(account_curves(Dataset(spark, data_dir)))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly and year-to-date returns."""
    return accounts.compute_monthly_returns(account_curves(Dataset(spark, data_dir)))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling volatility, Sharpe ratio and max drawdown over 60 returns."""
    return accounts.compute_rolling_risk(account_curves(Dataset(spark, data_dir)))


def custom_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's expected shortfall and median slope (an outlier-robust trend)."""
    metric_fns = {
        "expected_shortfall": expected_shortfall,
        "median_slope": median_slope,
    }
    return compute_custom_metrics(
        account_curves(Dataset(spark, data_dir)), BY_ACCOUNT, metric_fns
    )


def account_curves(dataset: Dataset) -> DataFrame:
    """Read and clean the reported equity values, returning one row per account and date."""
    return accounts.clean_curves(dataset.read("account_equity"))
