"""DuckDB SQL for the trading book queries."""

from barlytics.queries.models_sql import DAILY_RETURNS
from barlytics.queries.shared_sql import (
    MONEY_COLUMNS,
    nullify_non_finite,
    equity_ledger,
    ledger,
    report_per_basis,
)
from barlytics.queries.ticks_sql import CLEAN_TICKS

_POSITIONS_WITH_SETTINGS = f"""
SELECT * FROM ({nullify_non_finite("book_positions", "open", "high", "low", "close")})
JOIN ({nullify_non_finite("trading_books", *MONEY_COLUMNS)}) USING (book_id)"""

FULL_LEDGER = ledger(_POSITIONS_WITH_SETTINGS, "book_id")

FULL_CURVES = equity_ledger(_POSITIONS_WITH_SETTINGS, "book_id")

BOOK_LEDGER = f"""
SELECT book_id, trade_date, side, start_time, entry_price, lots, exit_price, net_value,
       margin_ratio, liquidated
FROM ({FULL_LEDGER})"""

BOOK_CURVES = f"""
SELECT book_id, trade_date, net_value, change_auto, equity_auto, change_initial, equity_initial
FROM ({FULL_CURVES})"""

BOOK_REPORTS = report_per_basis(FULL_CURVES, "book_id")

TRADE_BLOTTER = f"""
SELECT book_id, start_time, trade_date AS end_time, side, count(*) OVER trade AS bars,
       entry_price, exit_price, lots, entry_price * volume_per_lot * lots * c_rate AS entry_fee,
       exit_price * volume_per_lot * lots * c_rate AS exit_fee,
       net_value - initial_cash AS net_profit, min(worst_profit) OVER trade AS worst_profit,
       liquidated
FROM ({FULL_LEDGER}) WHERE side <> 0
WINDOW trade AS (PARTITION BY book_id, start_time) QUALIFY is_close"""

TRADE_STATISTICS = f"""
WITH settled AS (
    SELECT *, net_profit > 1e-6 AS won, net_profit < -1e-6 AS lost,
           count(*) FILTER (net_profit >= -1e-6) OVER (PARTITION BY book_id ORDER BY start_time)
               AS spell
    FROM ({TRADE_BLOTTER}) WHERE net_profit IS NOT NULL)
SELECT book_id, count(*) AS trades, count(*) FILTER (won) AS wins,
       count(*) FILTER (lost) AS losses, wins / trades AS win_rate,
       sum(net_profit) AS total_profit,
       coalesce(sum(net_profit) FILTER (won), 0) / abs(sum(net_profit) FILTER (lost))
           AS profit_factor,
       avg(bars) AS mean_bars, max(streak) AS longest_losing_streak
FROM (SELECT *, count(*) FILTER (lost) OVER (PARTITION BY book_id, spell) AS streak FROM settled)
GROUP BY book_id"""

COST_ATTRIBUTION = f"""
SELECT book_id, count(*) AS trades,
       sum(if(liquidated, 0, quantity * (next_open - first_open) * side)) AS gross_profit,
       sum(if(liquidated, 0, 2 * quantity * slippage)) AS slippage_cost,
       sum(if(liquidated, 0, entry_fee + exit_fee)) AS fees,
       sum(if(liquidated, initial_cash, 0)) AS liquidation_loss,
       gross_profit - slippage_cost - fees - liquidation_loss AS net_profit
FROM (SELECT *, first_value(open) OVER (PARTITION BY book_id, start_time ORDER BY trade_date)
                    AS first_open FROM ({FULL_LEDGER}))
WHERE is_close AND net_value IS NOT NULL GROUP BY book_id"""

MARGIN_EXPOSURE = f"""
SELECT symbol, trade_date, count(*) AS books, sum(if(side = 1, lots, 0))::BIGINT AS long_lots,
       sum(if(side = -1, lots, 0))::BIGINT AS short_lots, sum(quantity * close) AS gross_notional,
       sum(quantity * close * min_margin_ratio) AS margin_required,
       min(margin_ratio) AS lowest_margin_ratio
FROM ({FULL_LEDGER}) WHERE side <> 0 AND lots IS NOT NULL AND NOT liquidated GROUP BY ALL"""

VALUE_AT_RISK = f"""
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day
    FROM daily_bars GROUP BY trade_date),
losses AS (
    SELECT held.trade_date, scenario.day > today.day AS is_next, count(*) AS books,
           -sum(side * quantity * close * coalesce(change, 0)) AS loss
    FROM ({FULL_LEDGER}) held
    JOIN calendar today USING (trade_date)
    JOIN calendar scenario ON scenario.day BETWEEN today.day - 249 AND today.day + 1
    LEFT JOIN ({DAILY_RETURNS}) moves
        ON moves.symbol = held.symbol AND moves.trade_date = scenario.trade_date
    WHERE NOT liquidated AND lots IS NOT NULL AND close IS NOT NULL AND today.day > 250
    GROUP BY held.trade_date, scenario.day, today.day)
SELECT trade_date, books, worst[3] AS value_at_risk, list_avg(worst) AS tail_loss, next_loss,
       next_loss - worst[3] > 0.001 AS breach
FROM (SELECT trade_date, books, max(loss, 3) FILTER (NOT is_next) AS worst,
             max(loss) FILTER (is_next) AS next_loss
      FROM losses GROUP BY ALL)"""

ORDER_FILLS = f"""
WITH trades AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY book_id ORDER BY trade_date) AS next_date
    FROM ({FULL_LEDGER}) QUALIFY is_close AND lots > 0),
orders AS (
    SELECT book_id, start_time, 'entry' AS leg, symbol, start_time AS order_date,
           side AS direction, lots, entry_price AS assumed_price, volume_per_lot FROM trades
    UNION ALL
    SELECT book_id, start_time, 'exit', symbol, next_date, -side, lots, exit_price, volume_per_lot
    FROM trades WHERE NOT liquidated AND exit_price IS NOT NULL),
offers AS (
    SELECT symbol AS offered, local_time::DATE AS day, traded_at, price, traded,
           coalesce(sum(traded) OVER (PARTITION BY symbol, day ORDER BY traded_at, tick_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM ({CLEAN_TICKS}) WHERE traded > 0)
SELECT book_id, start_time, leg, symbol, order_date, direction, lots, assumed_price,
       coalesce(sum(taken), 0) AS filled_lots, sum(taken * price) / sum(taken) AS fill_price,
       max(traded_at) AS last_fill_at,
       direction * (fill_price - assumed_price) * filled_lots * volume_per_lot AS extra_cost
FROM (SELECT *, if(traded > 0, least(traded, lots - ahead), NULL) AS taken
      FROM orders LEFT JOIN offers ON offered = symbol AND day = order_date AND ahead < lots)
GROUP BY book_id, start_time, leg, symbol, order_date, direction, lots, assumed_price,
         volume_per_lot"""
