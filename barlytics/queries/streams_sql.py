"""DuckDB SQL for each stream's expected final result, computed as one batch over all input."""

from barlytics.queries.accounts_sql import ACCOUNT_DRAWDOWNS
from barlytics.queries.books_sql import FULL_LEDGER, TRADE_BLOTTER
from barlytics.queries.feed_sql import DATED_FEED_ROWS
from barlytics.queries.shared_sql import (
    BAR_COLUMNS,
    STORED_BARS,
    with_moving_average,
    nullify_non_finite,
)
from barlytics.queries.signals_sql import crossover
from barlytics.queries.store_sql import (
    CATALOGUED_FEED_ROWS,
    IMPORTED_BATCH,
    latest_per_bar,
    stage_batch,
    upsert_bars,
)
from barlytics.queries.ticks_sql import (
    CLEAN_TICKS,
    IS_VALID_TICK,
    TICK_OHLC_AGGREGATES,
    tick_bars,
)

_TRADED_FEED_ROWS = f"""
SELECT {BAR_COLUMNS}, feed_seq FROM ({CATALOGUED_FEED_ROWS}) WHERE volume IS DISTINCT FROM 0"""

STREAMED_STORE = upsert_bars(latest_per_bar(_TRADED_FEED_ROWS))

_FEED_ROWS_WITH_RECENCY = f"""
SELECT * FROM ({CATALOGUED_FEED_ROWS})
JOIN (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at DESC) AS age
      FROM feed_bars GROUP BY fetched_at) USING (fetched_at)"""


def _apply_stream_updates(store_sql: str, age_filter: str) -> str:
    updates_sql = f"""
    SELECT {BAR_COLUMNS}, feed_seq, 'stream' AS origin FROM ({_FEED_ROWS_WITH_RECENCY})
    WHERE volume IS DISTINCT FROM 0 AND {age_filter}"""
    return latest_per_bar(f"({store_sql}) UNION ALL BY NAME ({updates_sql})")


def _apply_batch_upsert(store_sql: str, batch_sql: str) -> str:
    union_sql = f"""
    SELECT *, 0 AS turn FROM ({store_sql}) UNION ALL BY NAME SELECT *, 1 AS turn FROM ({batch_sql})"""
    return latest_per_bar(union_sql, "turn")


_LATEST_BATCH = stage_batch(
    f"{_FEED_ROWS_WITH_RECENCY} WHERE age = 1", keep="feed_seq, 'refresh' AS origin"
)
_STORE_BEFORE_IMPORT = _apply_stream_updates(upsert_bars(_LATEST_BATCH), "age = 2")

SHARED_STORE = f"""
SELECT {BAR_COLUMNS}, feed_seq, coalesce(origin, 'store') AS origin
FROM ({_apply_stream_updates(_apply_batch_upsert(_STORE_BEFORE_IMPORT, IMPORTED_BATCH), "age > 2")})"""

STREAMED_SIGNALS = f"""
SELECT symbol, trade_date, close, ma, signal, next_side
FROM ({crossover(STREAMED_STORE, where="true")}) WHERE feed_seq IS NOT NULL"""

MINUTE_BARS = f"""
SELECT symbol, date_trunc('minute', local_time) AS bar_start, {TICK_OHLC_AGGREGATES},
       sum(traded) AS volume, count(*) AS ticks
FROM ({CLEAN_TICKS}) GROUP BY ALL"""

_IS_NOT_FUTURE_TICK = """tick_id IN (
    SELECT tick_id FROM trade_ticks WHERE traded_at <= received_at + INTERVAL 1 MINUTE)"""

FINAL_BARS = f"""
SELECT * FROM ({tick_bars(300, where=_IS_NOT_FUTURE_TICK)})
QUALIFY bar_start + INTERVAL 6 MINUTE <= max(bar_start) OVER ()"""

TRADING_SESSIONS = f"""
WITH paused AS (
    SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY symbol ORDER BY traded_at, tick_id)
                          + INTERVAL 30 MINUTE AS opens
    FROM ({CLEAN_TICKS}))
SELECT symbol, min(local_time) AS first_tick, max(local_time) AS last_tick, {TICK_OHLC_AGGREGATES},
       count(*) AS ticks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY traded_at, tick_id)
                    AS session_no FROM paused)
GROUP BY symbol, session_no"""

TICK_FEED_HEALTH = f"""
SELECT date_trunc('minute', received_at) AS received_minute, count(*) AS deliveries,
       count(DISTINCT tick_id) AS ticks,
       count(DISTINCT tick_id) FILTER (({IS_VALID_TICK}) IS NOT TRUE) AS unusable,
       count(DISTINCT tick_id) FILTER (delay > 60) AS late,
       count(DISTINCT tick_id) FILTER (delay < 0) AS early, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS delay FROM trade_ticks)
GROUP BY ALL"""

LIVE_BIAS = f"""
WITH latest AS (
    SELECT * FROM ({CLEAN_TICKS})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY traded_at DESC, tick_id DESC) = 1)
SELECT t.symbol, traded_at, price, ma, (price - ma) / nullif(ma, 0) AS bias
FROM latest t ASOF LEFT JOIN ({with_moving_average(STORED_BARS)}) b
    ON b.symbol = t.symbol AND t.local_time::DATE > b.trade_date"""

LIQUIDATION_ALERTS = f"""
SELECT book_id, start_time, side, lots, trade_date AS alert_date, margin_ratio,
       if(margin_ratio <= min_margin_ratio + c_rate, 'margin', 'exit_gap') AS cause
FROM ({FULL_LEDGER}) WHERE liquidated
QUALIFY trade_date = min(trade_date) OVER (PARTITION BY book_id, start_time)"""

DRAWDOWN_STATUS = f"""
SELECT account_id, count(*) OVER account AS days, trade_date AS last_date, equity, peak, drawdown,
       min(drawdown) OVER account AS max_drawdown,
       min(trade_date) FILTER (round(drawdown, 9) <= -0.1) OVER account AS breach_date
FROM ({ACCOUNT_DRAWDOWNS})
WINDOW account AS (PARTITION BY account_id) QUALIFY trade_date = max(trade_date) OVER account"""

_MONITORED_TICKS = f"""
SELECT book_id, start_time, symbol, side, tick_id, traded_at, price,
       side * max(side * price) OVER (PARTITION BY book_id, start_time ORDER BY traded_at, tick_id)
           AS best_price
FROM ({TRADE_BLOTTER}) JOIN trading_books USING (book_id) JOIN ({CLEAN_TICKS}) USING (symbol)
WHERE local_time::DATE BETWEEN start_time AND end_time"""

TRAILING_STOPS = f"""
SELECT book_id, start_time, symbol, side, stopped, tick_id, traded_at, price, best_price
FROM (SELECT *, round(side * (1 - price / best_price), 9) >= 0.02 AS stopped,
             row_number() OVER (ORDER BY traded_at, tick_id) AS place
      FROM ({_MONITORED_TICKS}))
QUALIFY row_number() OVER (PARTITION BY book_id, start_time
                           ORDER BY stopped DESC, if(stopped, place, -place)) = 1"""

VALIDATED_TICKS = f"""
SELECT tick_id, tick.symbol, tick.trade_date, traded_at, received_at, price, tick.volume,
       bar.close AS last_close,
       CASE WHEN tick.symbol IS NULL THEN 'no_symbol'
            WHEN traded_at IS NULL THEN 'no_time'
            WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
            WHEN coalesce(tick.volume, 0) <= 0 THEN 'bad_volume'
            WHEN price > 2 * bar.close OR price < bar.close / 2 THEN 'misprint'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT *, (traded_at + INTERVAL 8 HOUR)::DATE AS trade_date
      FROM ({nullify_non_finite("trade_ticks", "price", "volume")})) tick
ASOF LEFT JOIN (FROM ({STORED_BARS}) WHERE close > 0) bar
    ON tick.symbol = bar.symbol AND tick.trade_date > bar.trade_date"""

RANGE_BREACHES = f"""
SELECT feed_seq, symbol, trade_date, low, high, min(price) FILTER (price < low) AS below,
       max(price) FILTER (price > high) AS above,
       date_trunc('minute', min(traded_at)) AS first_minute
FROM ({DATED_FEED_ROWS}) JOIN ({CLEAN_TICKS}) tick USING (symbol)
WHERE tick.local_time::DATE = trade_date AND (price < low OR price > high)
GROUP BY feed_seq, symbol, trade_date, low, high"""
