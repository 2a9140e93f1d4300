"""DuckDB SQL for model inputs and for the model queries that can be expressed in SQL."""

from barlytics.queries.shared_sql import STORED_BARS

DAILY_RETURNS = f"""
SELECT arg_max(exchange, trade_date) OVER (PARTITION BY symbol) AS exchange, symbol, trade_date,
       close / lag(close) OVER w - 1 AS change
FROM ({STORED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY close > 0 AND lag(close) OVER w > 0"""

RETURN_CORRELATIONS = f"""
WITH changes AS ({DAILY_RETURNS})
SELECT exchange, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN least(stddev_samp(a.change), stddev_samp(b.change)) >= 1e-9
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b USING (exchange, trade_date)
WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 60"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour
    FROM ({RETURN_CORRELATIONS}) WHERE round(correlation, 9) >= 0.6),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM daily_bars
    UNION
    SELECT reach.symbol, neighbour FROM reach JOIN linked ON linked.symbol = reached)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reach.symbol) AS links
FROM reach GROUP BY symbol"""

MONTHLY_FEATURES = f"""
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, avg(change) AS mean_return,
       stddev_samp(change) AS volatility
FROM ({DAILY_RETURNS}) GROUP BY ALL HAVING count(*) >= 10"""
