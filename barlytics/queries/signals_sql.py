"""DuckDB SQL for the indicator and signal queries."""

from barlytics.queries.shared_sql import (
    IN_DEFAULT_RANGE,
    AVERAGE_LENGTHS,
    STORED_BARS,
    with_moving_average,
    with_crossover_signals,
    held,
    moving_average,
)
from barlytics.queries.store_sql import REFRESHED_STORE, STAGED_BATCH, STAGED_DOWNLOADS


def _indicators(bars_sql: str) -> str:
    ma_exprs = ", ".join(f"{moving_average(n)} AS ma{n}" for n in AVERAGE_LENGTHS)
    bias_exprs = ", ".join(
        f"ma{n}, (close - ma{n}) / nullif(ma{n}, 0) AS bias{n}" for n in AVERAGE_LENGTHS
    )
    return f"""
    SELECT exchange, symbol, trade_date, close, pct_change, {bias_exprs}
    FROM (SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS pct_change, {ma_exprs}
          FROM ({bars_sql}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""


INDICATORS_WITH_EXCHANGE = (
    f"SELECT * FROM ({_indicators(STORED_BARS)}) WHERE {IN_DEFAULT_RANGE}"
)

INDICATORS = f"SELECT * EXCLUDE (exchange) FROM ({INDICATORS_WITH_EXCHANGE})"

FULL_HISTORY_INDICATORS = (
    f"SELECT * EXCLUDE (exchange) FROM ({_indicators(STORED_BARS)})"
)

REFRESHED_INDICATORS = (
    f"SELECT * EXCLUDE (exchange) FROM ({_indicators(REFRESHED_STORE)})"
)

UPDATED_INDICATORS = f"""
SELECT * EXCLUDE (touched_on) FROM ({REFRESHED_INDICATORS})
JOIN (SELECT symbol, min(trade_date) AS touched_on FROM ({STAGED_BATCH}) GROUP BY symbol)
    USING (symbol)
WHERE trade_date >= touched_on"""


def crossover(
    bars_sql: str = STORED_BARS, where: str = IN_DEFAULT_RANGE, length: int = 60
) -> str:
    """Build SQL for the bars matching ``where``, with moving average, signal and positions."""
    return with_crossover_signals(
        f"SELECT * FROM ({with_moving_average(bars_sql, length)}) WHERE {where}",
        "symbol",
    )


CROSSOVER_POSITIONS = f"""
SELECT symbol, trade_date, close, ma, signal, position_side FROM ({crossover()})"""

_POINT_IN_TIME_VIEWS = f"""
WITH versions AS (
    SELECT symbol, trade_date, close, fetched_at AS written FROM ({STAGED_DOWNLOADS})
    UNION ALL SELECT symbol, trade_date, close, NULL FROM ({STORED_BARS})),
views AS (
    SELECT * FROM (SELECT DISTINCT fetched_at FROM feed_bars)
    JOIN versions ON written IS NULL OR written <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY fetched_at, symbol, trade_date
                               ORDER BY written DESC NULLS LAST) = 1)
SELECT *, {moving_average(60)} AS ma FROM views
WINDOW w AS (PARTITION BY fetched_at, symbol ORDER BY trade_date)"""

SIGNAL_HISTORY = f"""
SELECT *, CASE WHEN signal IS NULL THEN if(final_signal IS NULL, 'none', 'added')
               WHEN final_signal IS NULL THEN 'withdrawn'
               ELSE if(signal = final_signal, 'kept', 'reversed') END AS outcome
FROM (SELECT fetched_at, symbol, trade_date, close, ma, signal,
             first_value(signal) OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC)
                 AS final_signal,
             signal IS NOT NULL AND lead(trade_date) OVER w IS NULL AS traded
      FROM ({with_crossover_signals(_POINT_IN_TIME_VIEWS, "fetched_at, symbol")})
      WINDOW w AS (PARTITION BY fetched_at, symbol ORDER BY trade_date)
      QUALIFY bool_or(written = fetched_at) OVER w)"""

_SIGNALS_ON_BARS = f"""
WITH winners AS (
    SELECT strategy, symbol, trade_date, arg_max_null(signal, signal_id) AS given
    FROM strategy_signals SEMI JOIN daily_bars USING (symbol, trade_date) GROUP BY ALL)
SELECT *, CASE WHEN given IN (-1, 0, 1) THEN given END AS signal
FROM (SELECT DISTINCT strategy, symbol FROM winners) JOIN ({STORED_BARS}) USING (symbol)
LEFT JOIN winners USING (strategy, symbol, trade_date)"""

FORWARD_FILLED_SUPPLIED_SIGNALS = held(_SIGNALS_ON_BARS, "strategy, symbol")

SUPPLIED_POSITIONS = f"""
SELECT strategy, symbol, trade_date, signal, next_side AS position_instant,
       position_side AS position_next
FROM ({FORWARD_FILLED_SUPPLIED_SIGNALS})"""

_EXPONENTIAL_AVERAGES = """
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, trade_date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place
    FROM daily_bars WHERE isfinite(close)),
smoothed AS (
    SELECT *, close AS ema FROM closes WHERE place = 1
    UNION ALL
    SELECT c.*, s.ema + 2 / 61 * (c.close - s.ema)
    FROM smoothed s JOIN closes c ON c.symbol = s.symbol AND c.place = s.place + 1)
SELECT * FROM smoothed"""

EXPONENTIAL_AVERAGE_SIGNALS = f"""
SELECT symbol, trade_date, close, ema, signal
FROM ({with_crossover_signals(_EXPONENTIAL_AVERAGES, "symbol", level="ema")})"""

_BARS_WITH_FORWARD_PRICES = f"""
SELECT *, lead(open) OVER w AS entry,
       [lead(close, 1) OVER w, lead(close, 5) OVER w, lead(close, 20) OVER w] AS exits
FROM ({STORED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

FORWARD_RETURNS = f"""
SELECT exchange, signal, horizon, count(*) AS events,
       avg(signal * (exit / entry - 1)) AS mean_return,
       avg((signal * (exit / entry - 1) > 0)::INT) AS hit_rate
FROM (SELECT exchange, signal, entry, unnest([1, 5, 20]) AS horizon, unnest(exits) AS exit
      FROM ({crossover(_BARS_WITH_FORWARD_PRICES)}) WHERE signal IS NOT NULL)
WHERE entry > 0 AND exit > 0 GROUP BY ALL"""

BIAS_QUINTILE_RETURNS = f"""
WITH next_closes AS (
    SELECT symbol, trade_date, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS later
    FROM ({STORED_BARS})),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY trade_date) AS k,
           row_number() OVER (PARTITION BY trade_date ORDER BY round(bias20, 9), symbol) - 1 AS i
    FROM ({INDICATORS}) JOIN next_closes USING (symbol, trade_date) WHERE bias20 IS NOT NULL)
SELECT trade_date, (1 + 5 * i // k)::INT AS quintile, count(*) AS symbols,
       avg(bias20) AS mean_bias,
       avg(later / close - 1) FILTER (later > 0 AND close > 0) AS mean_next_return
FROM ranked WHERE k >= 5 GROUP BY ALL"""

SIGNAL_SCREEN = f"""
WITH dated AS (
    SELECT *, max(trade_date) FILTER (signal IS NOT NULL) OVER (PARTITION BY symbol) AS signal_date
    FROM ({crossover(where="true")}))
SELECT symbol, exchange, product, trade_date, close, (close - ma) / nullif(ma, 0) AS bias,
       next_side, signal_date,
       sum((trade_date > signal_date)::INT) OVER (PARTITION BY symbol)::BIGINT AS bars_since,
       trade_date < max(trade_date) OVER () AS stale
FROM dated QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

MARKET_BREADTH = f"""
SELECT exchange, trade_date, count(*) AS symbols, count(*) FILTER (pct_change > 0) AS advancers,
       count(*) FILTER (pct_change < 0) AS decliners, avg(pct_change) AS mean_change,
       count(bias60) AS with_ma60, count(*) FILTER (bias60 > 1e-9) AS above_ma60,
       count(bias250) AS with_ma250, count(*) FILTER (bias250 > 1e-9) AS above_ma250
FROM ({INDICATORS_WITH_EXCHANGE}) GROUP BY ALL"""

BIASES_BY_LENGTH = f"""
SELECT exchange, unnest({list(AVERAGE_LENGTHS)}) AS n,
       unnest([{", ".join(f"bias{n}" for n in AVERAGE_LENGTHS)}]) AS bias
FROM ({INDICATORS_WITH_EXCHANGE})"""
