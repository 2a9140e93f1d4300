"""DuckDB SQL equivalents of the tick queries."""

from barlytics.queries.shared_sql import STORED_BARS

IS_VALID_TICK = (
    "symbol IS NOT NULL AND traded_at IS NOT NULL AND isfinite(price) AND price > 0"
)

CLEAN_TICKS = f"""
SELECT DISTINCT tick_id, symbol, traded_at, traded_at + INTERVAL 8 HOUR AS local_time, price,
       if(isfinite(volume) AND volume > 0, volume, 0) AS traded
FROM trade_ticks WHERE {IS_VALID_TICK}"""

TICK_OHLC_AGGREGATES = """
    first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, tick_id) AS close"""


def tick_bars(seconds: int, where: str = "true") -> str:
    """Return SQL that aggregates clean ticks into bars of the given duration."""
    return f"""
    SELECT symbol, time_bucket(INTERVAL {seconds} SECOND, local_time) AS bar_start, {TICK_OHLC_AGGREGATES},
           sum(traded) AS volume, count(*) AS ticks
    FROM ({CLEAN_TICKS}) WHERE {where} GROUP BY ALL"""


def _threshold_bars(close_condition: str, fill: str = "0") -> str:
    """Return a recursive query that assigns each hour's ticks to bars in order.

    ``close_condition`` can reference the current bar's ``filled``, ``hi`` and ``lo`` columns.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, date_trunc('hour', local_time) AS period_start, ({fill})::HUGEINT AS fill,
               row_number() OVER (PARTITION BY symbol, period_start ORDER BY traded_at, tick_id) n
        FROM ({CLEAN_TICKS})),
    walked(symbol, period_start, n, bar, filled, hi, lo) AS (
        SELECT symbol, period_start, n, 0::BIGINT, fill, price, price FROM numbered WHERE n = 1
        UNION ALL
        SELECT t.symbol, t.period_start, t.n, bar + ends::INT, if(ends, 0, filled) + fill,
               if(ends, price, greatest(hi, price)), if(ends, price, least(lo, price))
        FROM (SELECT *, {close_condition} AS ends FROM walked) w
        JOIN numbered t ON t.symbol = w.symbol AND t.period_start = w.period_start
                       AND t.n = w.n + 1)
    SELECT symbol, period_start, bar, min(local_time) AS first_tick, max(local_time) AS last_tick,
           {TICK_OHLC_AGGREGATES}, sum(traded) AS volume, count(*) AS ticks
    FROM numbered JOIN walked USING (symbol, period_start, n) GROUP BY ALL"""


VOLUME_BARS = _threshold_bars(
    "filled >= 200_000_000", fill="least(traded, 200) * 1_000_000"
)

TURNOVER_BARS = _threshold_bars(
    "filled >= 25_000_000", fill="least(price * traded, 250_000) * 100"
)

RANGE_BARS = _threshold_bars("hi >= lo * 1.002::DOUBLE")

ONE_DAY_BARS = tick_bars(86400)

DAILY_TICK_BARS = f"""
SELECT symbol, bar_start::DATE AS trade_date, open, high, low, close, volume, ticks
FROM ({ONE_DAY_BARS})"""

TRADING_DAY_BARS = f"""
SELECT symbol, due + CASE isodow(due) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS trade_date,
       {TICK_OHLC_AGGREGATES}, sum(traded) AS volume, count(*) AS ticks
FROM (SELECT *, local_time::DATE + (hour(local_time) >= 18)::INT AS due FROM ({CLEAN_TICKS}))
GROUP BY ALL"""

INTRADAY_BARS = " UNION ALL ".join(
    f"SELECT {seconds} AS bar_seconds, * FROM ({tick_bars(seconds)})"
    for seconds in (60, 300, 3600)
)

TICK_BAR_RECONCILIATION = f"""
SELECT t.symbol, t.local_time::DATE AS trade_date, count(*) AS ticks,
       CASE WHEN count(low + high) > 0 THEN count(*) FILTER (price < low OR price > high) END
           AS outside,
       sum(traded) / max(volume) FILTER (volume > 0) AS volume_share,
       CASE WHEN count(b.symbol) = 0 THEN 'no_bar' WHEN outside IS NULL THEN 'no_range'
            WHEN outside > 0 THEN 'outside' ELSE 'ok' END AS status
FROM ({CLEAN_TICKS}) t
LEFT JOIN ({STORED_BARS}) b ON b.symbol = t.symbol AND b.trade_date = t.local_time::DATE
GROUP BY 1, 2"""

TICK_MOVES = f"""
SELECT symbol, abs(price - lag(price) OVER w) AS move FROM ({CLEAN_TICKS})
WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, tick_id)
QUALIFY traded_at <= lag(traded_at) OVER w + INTERVAL 60 SECOND"""

BUSIEST_SYMBOLS = """
SELECT symbol, count(*) AS deliveries, count(*) / sum(count(*)) OVER () AS share
FROM trade_ticks WHERE symbol IS NOT NULL GROUP BY symbol QUALIFY share >= 0.002"""
