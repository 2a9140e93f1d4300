"""Schemas of all input tables."""

from __future__ import annotations

from barlytics.settings import MONEY_COLUMNS

# Column name -> Spark SQL type, in column order.
Schema = dict[str, str]

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "trade_date")

_IDENTIFIER_FIELDS = {"exchange": "string", "product": "string", "symbol": "string"}
_VALUE_FIELDS = dict.fromkeys(VALUE_COLUMNS, "double")
_MONEY_FIELDS = dict.fromkeys(MONEY_COLUMNS, "double")

BARS: Schema = {"trade_date": "date", **_IDENTIFIER_FIELDS, **_VALUE_FIELDS}
BAR_COLUMNS = tuple(BARS)

# Names of the bar columns in the store's files.
STORED_NAMES = {
    "trade_date": "交易日期",
    "exchange": "交易所",
    "product": "主连名称",
    "symbol": "合约代码",
    "open": "开盘价",
    "high": "最高价",
    "low": "最低价",
    "close": "收盘价",
    "volume": "成交量",
}
ENGLISH_NAMES = {stored: english for english, stored in STORED_NAMES.items()}
STORED_BARS: Schema = {STORED_NAMES[name]: dtype for name, dtype in BARS.items()}

FEED: Schema = {
    "feed_seq": "bigint",
    "fetched_at": "timestamp_ntz",
    "datetime": "bigint",
    "symbol": "string",
    **_VALUE_FIELDS,
}

TICKS: Schema = {
    "tick_id": "bigint",
    "symbol": "string",
    "traded_at": "timestamp_ntz",
    "price": "double",
    "volume": "double",
    "received_at": "timestamp_ntz",
}

CATALOG_DOCUMENTS: Schema = {"catalog_id": "bigint", "body": "string"}

IMPORTED_BARS: Schema = {
    "import_seq": "bigint",
    "date_text": "string",
    **_IDENTIFIER_FIELDS,
    **_VALUE_FIELDS,
}

RUN_REQUESTS: Schema = {
    "run_id": "bigint",
    "commodity": "string",
    "n": "int",
    "date_start": "string",
    "date_end": "string",
    "trade_mode": "string",
    **_MONEY_FIELDS,
}

PARAMETER_GRID: Schema = {
    "grid_id": "bigint",
    "n": "int",
    "date_start": "date",
    "date_end": "date",
    **_MONEY_FIELDS,
}

SIGNALS: Schema = {
    "signal_id": "bigint",
    "strategy": "string",
    "symbol": "string",
    "trade_date": "date",
    "signal": "int",
}

BOOKS: Schema = {"book_id": "bigint", "symbol": "string", **_MONEY_FIELDS}

POSITIONS: Schema = {
    "book_id": "bigint",
    "trade_date": "date",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "position_side": "int",
}

ACCOUNT_EQUITY: Schema = {
    "account_id": "bigint",
    "trade_date": "date",
    "equity": "double",
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
