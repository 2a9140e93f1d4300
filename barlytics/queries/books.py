"""Accounting queries for trading books with caller-supplied positions and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.series import BY_BOOK
from barlytics.jobs import audits
from barlytics.jobs.backtests import score_positions
from barlytics.operators import accounting, trades, what_if
from barlytics.session import new_work_folder
from barlytics.sources.dataset import Dataset


def book_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's per-bar trade, fills, lots, net value, margin ratio and liquidation flag."""
    return full_ledger(Dataset(spark, data_dir)).select(
        "book_id",
        "trade_date",
        "side",
        "start_time",
        "entry_price",
        "lots",
        "exit_price",
        "net_value",
        "margin_ratio",
        "liquidated",
    )


def book_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's daily returns and equity on the default and compounding bases."""
    curves = accounting.build_equity_ledger(
        positions_with_settings(Dataset(spark, data_dir)), BY_BOOK
    )
    basis_columns = [
        f"{metric}_{basis}"
        for basis in accounting.EQUITY_BASES
        for metric in ("change", "equity")
    ]
    return curves.select("book_id", "trade_date", "net_value", *basis_columns)


def score_supplied_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's performance report on both equity bases."""
    positions, books = _read_positions_and_books(Dataset(spark, data_dir))
    return score_positions(positions, books, new_work_folder(spark, "books"))


def trade_blotter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trade with its dates, fills, size, fees, net profit and worst unrealized P&L."""
    return trades.build_trade_blotter(full_ledger(Dataset(spark, data_dir)))


def trade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's win rate, profit factor, holding period and longest losing streak."""
    return trades.compute_trade_statistics(trade_blotter(spark, data_dir))


def trade_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each book's P&L into gross profit, slippage, fees and liquidation losses."""
    return trades.compute_cost_attribution(full_ledger(Dataset(spark, data_dir)))


def daily_margin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lots, notional and margin across all books by contract and day."""
    return trades.compute_margin_exposure(full_ledger(Dataset(spark, data_dir)))


def reinvested_trade_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each trade with its size based on the capital remaining after earlier trades."""
    return what_if.reinvested_capital(
        *_read_positions_and_books(Dataset(spark, data_dir))
    )


def max_safe_invest_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest fraction of cash each book could have invested without being liquidated."""
    return what_if.safe_invest_ratio(
        *_read_positions_and_books(Dataset(spark, data_dir))
    )


def breakeven_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slippage at which each profitable book breaks even."""
    return what_if.breakeven_slippage(
        *_read_positions_and_books(Dataset(spark, data_dir))
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily 99% value at risk across all books with the next day's loss."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "value-at-risk")
    return audits.audit_value_at_risk(
        *_read_positions_and_books(dataset), dataset.bars(), output_dir
    )


def fill_orders_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate fills for each book's orders using the trade ticks from the order date."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "fills")
    return audits.audit_fills(
        *_read_positions_and_books(dataset), dataset.read("trade_ticks"), output_dir
    )


def positions_with_settings(dataset: Dataset) -> DataFrame:
    """Join the dataset's positions with their book settings."""
    return trades.with_book_settings(*_read_positions_and_books(dataset))


def full_ledger(dataset: Dataset) -> DataFrame:
    """Build the ledger for the dataset's books, including all intermediate columns."""
    return accounting.build_ledger(positions_with_settings(dataset), BY_BOOK)


def _read_positions_and_books(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.read("book_positions"), dataset.read("trading_books")
