"""Individual steps of the refresh and backtest pipelines, each run over a full table.

These queries expose intermediate columns that the full jobs omit, to help debug a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.series import BY_ACCOUNT, BY_BOOK, BY_SYMBOL
from barlytics.functions.temporal import SECONDS_PER_DAY
from barlytics.jobs import store as store_jobs
from barlytics.operators import (
    accounting,
    catalog,
    feed,
    indicators,
    merge,
    metrics,
    positions,
)
from barlytics.operators.resample import build_intraday_bars
from barlytics.plans import backtest, refresh, sweep
from barlytics.queries.accounts import account_curves
from barlytics.queries.books import full_ledger, positions_with_settings
from barlytics.queries.feed import read_feed_and_catalog, list_catalog_products
from barlytics.queries.store import create_seeded_store
from barlytics.queries.ticks import clean_ticks
from barlytics.session import materialize, new_work_folder
from barlytics.settings import AVERAGE_LENGTHS, DEFAULT_SETTINGS, FULL_HISTORY
from barlytics.sources.dataset import Dataset
from barlytics.sources.schemas import BAR_COLUMNS, BAR_KEY

_BOOK_DAY_KEY = ("book_id", "trade_date")


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored bars, replacing NaN and infinite values with null."""
    return Dataset(spark, data_dir).bars()


def scan_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw feed rows, replacing NaN and infinite values with null."""
    return Dataset(spark, data_dir).read("feed_bars")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps each symbol to its exchange and product name."""
    parsed_df = catalog.parse_documents(Dataset(spark, data_dir).read("catalog_docs"))
    return catalog.deduplicate_catalog(catalog.explode_catalog_entries(parsed_df)).drop(
        "catalog_id", "entries"
    )


def write_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars to a new store and read them back."""
    return create_seeded_store(Dataset(spark, data_dir)).bars()


def snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the bars and read it back."""
    bars_df = Dataset(spark, data_dir).bars()
    return store_jobs.snapshot_bars(
        bars_df, new_work_folder(spark, "snapshots")
    ).select(*BAR_COLUMNS)


def localize_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's start time in UTC and in the market time zone."""
    localized_df = feed.localize_bar_time(scan_raw_bars(spark, data_dir))
    return localized_df.select(
        "feed_seq", "datetime", "utc_time", "local_time", "local_clock"
    )


def derive_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the trade date of each feed row."""
    localized_df = feed.localize_bar_time(scan_raw_bars(spark, data_dir))
    return feed.derive_trade_date(localized_df).select(
        "feed_seq", "symbol", "trade_date"
    )


def coerce_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported row's raw date string and parsed trade date."""
    imported_df = Dataset(spark, data_dir).read("imported_bars")
    return merge.coerce_trade_date(imported_df).select(
        "import_seq", "date_text", "trade_date"
    )


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows with a null symbol, timestamp or OHLCV value."""
    return feed.drop_incomplete_bars(scan_raw_bars(spark, data_dir))


def drop_zero_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows whose volume is exactly 0."""
    return feed.drop_zero_volume(scan_raw_bars(spark, data_dir))


def to_canonical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every feed row that has a trade date to the store's nine-column schema."""
    feed_df, catalog_df = read_feed_and_catalog(Dataset(spark, data_dir))
    return feed.to_canonical_bars(
        catalog.enrich_with_catalog(feed.to_dated_rows(feed_df), catalog_df)
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored bars to the default backtest date range."""
    start = DEFAULT_SETTINGS.date_start
    end = DEFAULT_SETTINGS.date_end
    return indicators.filter_date_range(scan_bars(spark, data_dir), start, end)


def enrich_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed row's exchange and product; both are null for unmatched symbols."""
    enriched_df = catalog.enrich_with_catalog(
        *read_feed_and_catalog(Dataset(spark, data_dir))
    )
    return enriched_df.select("feed_seq", "symbol", "exchange", "product")


def filter_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to symbols present in the catalog."""
    return catalog.filter_to_catalog(*read_feed_and_catalog(Dataset(spark, data_dir)))


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's symbols, numbered in sorted order."""
    return feed.list_symbols(scan_raw_bars(spark, data_dir))


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's product names, numbered in file order."""
    return list_catalog_products(spark, data_dir).select("place", "product")


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged bars, giving staged bars the higher source rank."""
    dataset = Dataset(spark, data_dir)
    return merge.union_bars(
        dataset.bars(), refresh.stage_batch(*read_feed_and_catalog(dataset))
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the most recently fetched version of each bar."""
    return merge.dedup_keep_last(
        feed.to_dated_rows(scan_raw_bars(spark, data_dir)), "feed_seq"
    )


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row number to the stored bars, per symbol in date order."""
    return merge.sort_bars(scan_bars(spark, data_dir))


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every feed bar with a catalog match, regardless of age."""
    dataset = Dataset(spark, data_dir)
    feed_df, catalog_df = read_feed_and_catalog(dataset)
    batch_df = catalog.enrich_with_catalog(
        feed.newest_versions(feed_df), catalog_df, "inner"
    )
    return merge.upsert_bars(
        dataset.bars(), materialize(feed.to_canonical_bars(batch_df))
    )


def refresh_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars a refresh would publish, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return refresh.refresh_bars(dataset.bars(), *read_feed_and_catalog(dataset))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks into 86,400-second bars, labeled by local start time."""
    return build_intraday_bars(clean_ticks(Dataset(spark, data_dir)), SECONDS_PER_DAY)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored close with its relative change from the previous close."""
    return indicators.pct_change(_closes(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored close with its seven moving averages."""
    return indicators.moving_averages(_closes(spark, data_dir))


def bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored close's relative deviation from each of its moving averages."""
    bias_df = indicators.bias(moving_averages(spark, data_dir))
    return bias_df.select(*BAR_KEY, *(f"bias{n}" for n in AVERAGE_LENGTHS))


def ma_cross_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse crossover signal over each symbol's full history."""
    return _crossover(spark, data_dir).select(*BAR_KEY, "close", "ma", "signal")


def hold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each crossover signal until the next one."""
    return _crossover(spark, data_dir).select(*BAR_KEY, "signal", "next_side")


def position_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crossover positions with execution on the bar after the signal."""
    return _crossover(spark, data_dir).select(*BAR_KEY, "signal", "position_side")


def position_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crossover positions with execution on the same bar as the signal."""
    return positions.position_instant(
        _crossover(spark, data_dir).select(*BAR_KEY, "signal")
    )


def mark_trade_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bars on which each book opens or closes a trade."""
    return _ledger(spark, data_dir, "side", "is_open", "is_close")


def assign_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book's bars to trades, identified by their start date."""
    return _ledger(spark, data_dir, "side", "start_time")


def fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open prices used for trade entry and exit, before slippage."""
    return _ledger(spark, data_dir, "entry_quote", "exit_quote")


def apply_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill prices after slippage, populated only on entry and exit bars."""
    trade_bounds_df = accounting.mark_trade_bounds(
        positions_with_settings(Dataset(spark, data_dir)), BY_BOOK
    )
    fills_df = accounting.apply_slippage(accounting.fill_prices(trade_bounds_df))
    return fills_df.select(*_BOOK_DAY_KEY, "entry_price", "exit_price")


def size_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's position size in lots, based on its entry price."""
    return _ledger(spark, data_dir, "entry_price", "lots")


def trade_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry and exit fees, and the cash balance after entry."""
    return _ledger(spark, data_dir, "entry_fee", "exit_fee", "cash")


def carry_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry state forward-filled across all bars of each trade."""
    return _ledger(spark, data_dir, "start_time", "entry_price", "lots", "cash")


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's profit since entry and resulting net value, before liquidation."""
    trade_bounds_df = accounting.mark_trade_bounds(
        positions_with_settings(Dataset(spark, data_dir)), BY_BOOK
    )
    valued_df = accounting.value_trades(
        accounting.fill_prices(trade_bounds_df), BY_BOOK
    )
    return valued_df.select(*_BOOK_DAY_KEY, "profit", "net_value")


def adverse_excursion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-case price, profit and account value within each bar."""
    return _ledger(spark, data_dir, "worst_price", "worst_profit", "worst_value")


def margin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of account value to notional at each bar's worst-case price."""
    return _ledger(spark, data_dir, "margin_ratio")


def flag_liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that breach the margin requirement or close with a negative balance."""
    return _ledger(spark, data_dir, "margin_ratio", "breached")


def apply_liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars from a breach to the end of the trade as liquidated, with a net value of 0."""
    return _ledger(spark, data_dir, "breached", "liquidated", "net_value")


def equity_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily return on the ``auto`` and ``initial`` bases."""
    return _book_curves(spark, data_dir).select(
        *_BOOK_DAY_KEY, "change_auto", "change_initial"
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's equity curve on the ``auto`` and ``initial`` bases."""
    return _book_curves(spark, data_dir).select(
        *_BOOK_DAY_KEY, "equity_auto", "equity_initial"
    )


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's running equity peak and drawdown."""
    drawdown_df = metrics.drawdown(
        _book_curves(spark, data_dir), BY_BOOK, "equity_auto"
    )
    return drawdown_df.select(*_BOOK_DAY_KEY, "peak", "drawdown")


def final_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's final equity."""
    return _account_metrics(spark, data_dir, "final_equity")


def annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's return, annualized over calendar time."""
    return _account_metrics(spark, data_dir, "annual_return")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's maximum drawdown and its trough date."""
    return _account_metrics(spark, data_dir, "max_drawdown", "drawdown_end")


def drawdown_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the peak preceding each account's maximum drawdown."""
    return _account_metrics(spark, data_dir, "drawdown_start")


def return_drawdown_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's ratio of annualized return to maximum drawdown."""
    return _account_metrics(spark, data_dir, "return_drawdown_ratio")


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default backtest's six metrics per symbol, formatted for display."""
    curves_df = backtest.equity_curves(scan_bars(spark, data_dir))
    return metrics.format_report(
        metrics.build_strategy_report(curves_df, BY_SYMBOL, "equity_auto")
    )


def evaluate_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every symbol and parameter set on the default basis, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return sweep.evaluate_strategies(
        dataset.bars(), dataset.read("param_grid"), bases=["auto"]
    )


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_bars(spark, data_dir).select(*BAR_KEY, "close")


def _crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.strategy_positions(_closes(spark, data_dir), FULL_HISTORY)


def _ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return full_ledger(Dataset(spark, data_dir)).select(*_BOOK_DAY_KEY, *columns)


def _book_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.build_equity_ledger(
        positions_with_settings(Dataset(spark, data_dir)), BY_BOOK
    )


def _account_metrics(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    report_df = metrics.build_strategy_report(
        account_curves(Dataset(spark, data_dir)), BY_ACCOUNT
    )
    return report_df.select("account_id", *columns)
