"""DuckDB SQL for the individual pipeline steps."""

from barlytics.queries.accounts_sql import EQUITY_REPORT, format_report
from barlytics.queries.backtests_sql import BACKTEST_REPORT, SWEEP_REPORTS
from barlytics.queries.books_sql import FULL_CURVES, FULL_LEDGER
from barlytics.queries.feed_sql import (
    CATALOG_ENTRIES,
    CATALOG_NAMES,
    DATED_FEED_ROWS,
    DATED_IMPORT_LINES,
    FEED_ROWS,
    LOCALIZED_FEED_ROWS,
)
from barlytics.queries.shared_sql import (
    BAR_COLUMNS,
    IN_DEFAULT_RANGE,
    IS_COMPLETE,
    AVERAGE_LENGTHS,
    STORED_BARS,
    drawdowns,
)
from barlytics.queries.signals_sql import FULL_HISTORY_INDICATORS, crossover
from barlytics.queries.store_sql import (
    CATALOGUED_FEED_ROWS,
    STAGED_BATCH,
    latest_per_bar,
    upsert_bars,
)


def _select_per_bar(columns: str, source_sql: str) -> str:
    return f"SELECT symbol, trade_date, {columns} FROM ({source_sql})"


def _select_per_book_day(columns: str, source_sql: str = FULL_LEDGER) -> str:
    return f"SELECT book_id, trade_date, {columns} FROM ({source_sql})"


def _select_per_account(columns: str) -> str:
    return f"SELECT account_id, {columns} FROM ({EQUITY_REPORT})"


BAR_TIMES = f"""
SELECT feed_seq, datetime, utc_time, local_time, local_clock FROM ({LOCALIZED_FEED_ROWS})"""
FEED_TRADE_DATES = f"SELECT feed_seq, symbol, trade_date FROM ({LOCALIZED_FEED_ROWS})"
IMPORT_DATES = f"SELECT import_seq, date_text, trade_date FROM ({DATED_IMPORT_LINES})"
COMPLETE_FEED_ROWS = f"""
SELECT * FROM ({FEED_ROWS}) WHERE {IS_COMPLETE} AND symbol IS NOT NULL AND datetime IS NOT NULL"""
TRADED_FEED_ROWS = f"SELECT * FROM ({FEED_ROWS}) WHERE volume IS DISTINCT FROM 0"
FEED_AS_BARS = f"""
SELECT {BAR_COLUMNS} FROM ({DATED_FEED_ROWS}) LEFT JOIN ({CATALOG_NAMES}) USING (symbol)"""
BARS_IN_RANGE = f"SELECT * FROM ({STORED_BARS}) WHERE {IN_DEFAULT_RANGE}"
FEED_NAMES = f"""
SELECT feed_seq, symbol, exchange, product
FROM feed_bars LEFT JOIN ({CATALOG_NAMES}) USING (symbol)"""
KNOWN_FEED_ROWS = (
    f"SELECT * FROM ({FEED_ROWS}) SEMI JOIN ({CATALOG_NAMES}) USING (symbol)"
)
PRODUCT_NAMES = f"SELECT place, product FROM ({CATALOG_ENTRIES})"
STORED_AND_STAGED_BARS = f"""
SELECT *, 0 AS source_rank FROM ({STORED_BARS}) UNION ALL SELECT *, 1 FROM ({STAGED_BATCH})"""
LATEST_FEED_ROWS = f"""
SELECT trade_date, feed_seq, fetched_at, symbol, open, high, low, close, volume
FROM ({latest_per_bar(DATED_FEED_ROWS)})"""
NUMBERED_BARS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS row_no
FROM ({STORED_BARS})"""
STORE_WITH_FULL_FEED = upsert_bars(
    f"SELECT {BAR_COLUMNS} FROM ({latest_per_bar(CATALOGUED_FEED_ROWS)})"
)

_AVERAGES, _BIASES = (
    ", ".join(f"{prefix}{n}" for n in AVERAGE_LENGTHS) for prefix in ("ma", "bias")
)
CLOSE_CHANGES = _select_per_bar("close, pct_change", FULL_HISTORY_INDICATORS)
MOVING_AVERAGES = _select_per_bar(f"close, {_AVERAGES}", FULL_HISTORY_INDICATORS)
BIASES = _select_per_bar(_BIASES, FULL_HISTORY_INDICATORS)

_CROSSOVER = crossover(where="true")
CROSS_SIGNALS = _select_per_bar("close, ma, signal", _CROSSOVER)
FORWARD_FILLED_SIGNALS = _select_per_bar("signal, next_side", _CROSSOVER)
NEXT_BAR_POSITIONS = _select_per_bar("signal, position_side", _CROSSOVER)
INSTANT_POSITIONS = _select_per_bar("signal, next_side AS position_side", _CROSSOVER)

TRADE_BOUNDS = _select_per_book_day("side, is_open, is_close")
TRADE_STARTS = _select_per_book_day("side, start_time")
QUOTES = _select_per_book_day(
    "CASE WHEN is_open THEN open END AS entry_quote,"
    " CASE WHEN is_close THEN next_open END AS exit_quote"
)
FILLS = _select_per_book_day(
    "CASE WHEN is_open THEN entry_price END AS entry_price, exit_price"
)
LOTS = _select_per_book_day("entry_price, lots")
FEES = _select_per_book_day("entry_fee, exit_fee, cash")
TRADE_STATE = _select_per_book_day("start_time, entry_price, lots, cash")
MARKED_VALUES = _select_per_book_day("profit, marked_value AS net_value")
WORST_CASE_VALUES = _select_per_book_day("worst_price, worst_profit, worst_value")
MARGIN_RATIOS = _select_per_book_day("margin_ratio")
BREACHES = _select_per_book_day("margin_ratio, breached")
LIQUIDATIONS = _select_per_book_day("breached, liquidated, net_value")
BOOK_RETURNS = _select_per_book_day("change_auto, change_initial", FULL_CURVES)
BOOK_EQUITY = _select_per_book_day("equity_auto, equity_initial", FULL_CURVES)
BOOK_DRAWDOWNS = _select_per_book_day(
    "peak, drawdown", drawdowns(FULL_CURVES, "book_id", "equity_auto")
)

FINAL_EQUITY = _select_per_account("final_equity")
ANNUAL_RETURN = _select_per_account("annual_return")
MAX_DRAWDOWN = _select_per_account("max_drawdown, drawdown_end")
DRAWDOWN_START = _select_per_account("drawdown_start")
RETURN_DRAWDOWN_RATIO = _select_per_account("return_drawdown_ratio")

FORMATTED_BACKTEST_REPORT = format_report(BACKTEST_REPORT, "symbol")
DEFAULT_BASIS_SWEEP = f"SELECT * FROM ({SWEEP_REPORTS}) WHERE basis = 'auto'"
