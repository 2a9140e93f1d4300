"""Shared DuckDB SQL fragments. Each fragment is a complete SELECT or an expression."""

from __future__ import annotations

BAR_COLUMNS = "trade_date, exchange, product, symbol, open, high, low, close, volume"
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
MONEY_COLUMNS = (
    "initial_cash",
    "invest_ratio",
    "slippage",
    "c_rate",
    "invest_margin_ratio",
    "min_margin_ratio",
    "volume_per_lot",
)
AVERAGE_LENGTHS = (5, 10, 20, 30, 60, 120, 250)
IN_DEFAULT_RANGE = "trade_date BETWEEN DATE '2016-02-02' AND DATE '2025-03-24'"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in VALUE_COLUMNS)
DEFAULT_MONEY_SETTINGS = """
    1e6 AS initial_cash, 0.1e0 AS invest_ratio, 1e0 AS slippage, 0.0001027e0 AS c_rate,
    0.15e0 AS invest_margin_ratio, 0.18e0 AS min_margin_ratio, 10e0 AS volume_per_lot"""

_NEXT_OPEN = "lead(open) OVER w"


def finite(expr: str) -> str:
    """Wrap an expression so that NaN and infinite values become null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def nullify_non_finite(table: str, *columns: str) -> str:
    """Select from a table, replacing NaN and infinite values in the given columns with null."""
    replacements = ", ".join(f"{finite(name)} AS {name}" for name in columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def moving_average(length: int, window: str = "w") -> str:
    """Average the last ``length`` closes over a named window, or yield null if any are missing."""
    frame = f"({window} ROWS {length - 1} PRECEDING)"
    return f"CASE WHEN count(close) OVER {frame} = {length} THEN avg(close) OVER {frame} END"


def with_moving_average(source: str, length: int = 60, time: str = "trade_date") -> str:
    """Add the per-symbol moving average column ``ma``."""
    return f"""
    SELECT *, {moving_average(length)} AS ma FROM ({source})
    WINDOW w AS (PARTITION BY symbol ORDER BY {time})"""


def with_crossover_signals(
    source: str,
    keys: str,
    time: str = "trade_date",
    price: str = "close",
    level: str = "ma",
) -> str:
    """Add the crossover ``signal`` and the position columns that `held` derives from it."""
    signals = f"""
    SELECT *, CASE WHEN above >= 0 AND lag(above) OVER w < 0 THEN 1
                   WHEN above <= 0 AND lag(above) OVER w > 0 THEN -1 END AS signal
    FROM (SELECT *, CASE WHEN abs({price} - {level}) <= 1e-9 * abs({level}) THEN 0
                         ELSE sign({price} - {level}) END AS above FROM ({source}))
    WINDOW w AS (PARTITION BY {keys} ORDER BY {time})"""
    return held(signals, keys, time)


def held(source: str, keys: str, time: str = "trade_date") -> str:
    """Add ``next_side`` (the forward-filled signal) and ``position_side`` (its one-bar lag)."""
    return f"""
    SELECT *, lag(next_side, 1, 0) OVER (PARTITION BY {keys} ORDER BY {time}) AS position_side
    FROM (SELECT *, coalesce(last_value(signal IGNORE NULLS)
                             OVER (PARTITION BY {keys} ORDER BY {time}), 0) AS next_side
          FROM ({source}))"""


def ledger(
    source: str, keys: str, time: str = "trade_date", exit_at: str = _NEXT_OPEN
) -> str:
    """Build the margin ledger from rows with prices, ``position_side`` and the money settings."""
    return f"""
    WITH sided AS (SELECT *, sign(position_side)::INT AS side FROM ({source})),
    bounded AS (
        SELECT *, side <> 0 AND side IS DISTINCT FROM lag(side) OVER w AS is_open,
               side <> 0 AND side IS DISTINCT FROM lead(side) OVER w AS is_close,
               {exit_at} AS next_open
        FROM sided WINDOW w AS (PARTITION BY {keys} ORDER BY {time})),
    named AS (
        SELECT *, CASE WHEN side <> 0 THEN max(CASE WHEN is_open THEN {time} END)
                       OVER (PARTITION BY {keys} ORDER BY {time}) END AS start_time
        FROM bounded),
    filled AS (
        SELECT *, CASE WHEN side <> 0 THEN first_value(open) OVER trade + slippage * side END
                      AS entry_price,
               CASE WHEN is_close THEN next_open - slippage * side END AS exit_price,
               CASE side WHEN 1 THEN low WHEN -1 THEN high END AS worst_price
        FROM named WINDOW trade AS (PARTITION BY {keys}, start_time ORDER BY {time})),
    sized AS (
        SELECT *, TRY_CAST(floor(initial_cash * invest_ratio / nullif(
                      volume_per_lot * entry_price * invest_margin_ratio, 0)) AS BIGINT) AS lots,
               volume_per_lot * lots AS quantity
        FROM filled),
    valued AS (
        SELECT *, entry_price * quantity * c_rate AS entry_fee,
               exit_price * quantity * c_rate AS exit_fee,
               initial_cash - entry_fee AS cash,
               quantity * (if(is_close, exit_price, close) - entry_price) * side AS profit,
               cash + profit - if(is_close, exit_fee, 0) AS marked_value,
               quantity * (worst_price - entry_price) * side AS worst_profit,
               cash + worst_profit AS worst_value,
               worst_value / nullif(quantity * worst_price, 0) AS margin_ratio,
               coalesce(margin_ratio <= min_margin_ratio + c_rate
                        OR (is_close AND marked_value < 0), false) AS breached
        FROM sized)
    SELECT *, bool_or(breached) OVER trade AS liquidated,
           if(bool_or(breached) OVER trade, 0, marked_value) AS net_value
    FROM valued WINDOW trade AS (PARTITION BY {keys}, start_time ORDER BY {time})"""


def equity_ledger(
    source: str, keys: str, time: str = "trade_date", exit_at: str = _NEXT_OPEN
) -> str:
    """Extend `ledger` with returns and equity on the ``auto`` and ``initial`` bases."""
    return f"""
    SELECT *, product(1 + change_auto) OVER w AS equity_auto,
           product(1 + change_initial) OVER w AS equity_initial
    FROM (
        SELECT *, coalesce(net_value / nullif(if(is_open AND first_value(is_open) OVER v,
                      initial_cash, lag(net_value) OVER v), 0) - 1, 0) AS change_auto,
               coalesce(net_value / nullif(if(is_open,
                      initial_cash, lag(net_value) OVER v), 0) - 1, 0) AS change_initial
        FROM ({ledger(source, keys, time, exit_at)})
        WINDOW v AS (PARTITION BY {keys} ORDER BY {time}))
    WINDOW w AS (PARTITION BY {keys} ORDER BY {time})"""


def default_curves(
    positions: str, keys: str = "symbol", time: str = "trade_date"
) -> str:
    """Build `equity_ledger` with the default money settings."""
    return equity_ledger(
        f"SELECT *, {DEFAULT_MONEY_SETTINGS} FROM ({positions})", keys, time
    )


def drawdowns(
    source: str, keys: str, equity_col: str = "equity", time: str = "trade_date"
) -> str:
    """Add the running equity ``peak`` and the ``drawdown`` from it."""
    return f"""
    SELECT *, CASE WHEN peak > 0 THEN {equity_col} / peak - 1 END AS drawdown
    FROM (SELECT *, max({equity_col}) OVER (PARTITION BY {keys} ORDER BY {time}) AS peak
          FROM ({source}))"""


ACTIVITY_AGGREGATES = """count(*) AS bars, count(DISTINCT start_time) AS trades,
    count(DISTINCT start_time) FILTER (liquidated) AS liquidations,"""
COMPOUNDED_EQUITY = "arg_max(equity_initial, trade_date) AS compounded_equity"


def report(
    source: str,
    keys: str,
    equity_col: str = "equity_auto",
    before: str = ACTIVITY_AGGREGATES,
    after: str = "",
) -> str:
    """Compute the six performance metrics per key.

    ``before`` and ``after`` are extra aggregates placed around the metrics in the select list.
    """
    final_equity = f"arg_max({equity_col}, trade_date)"
    annual_return = finite(
        f"pow(abs({final_equity}), 365 / nullif(max(trade_date) - min(trade_date), 0)) - 1"
    )
    return f"""
    WITH fallen AS (
        SELECT *, drawdown - min(drawdown) OVER (PARTITION BY {keys}) <= 1e-10 AS at_trough
        FROM ({drawdowns(source, keys, equity_col)})),
    anchored AS (
        SELECT *, arg_min(peak, trade_date) FILTER (at_trough) OVER (PARTITION BY {keys}) AS top
        FROM fallen)
    SELECT {keys}, {before} {final_equity} AS final_equity,
           CASE WHEN final_equity >= 0 THEN {annual_return} END AS annual_return,
           min(drawdown) AS max_drawdown,
           min(trade_date) FILTER (abs({equity_col} - top) <= 1e-10 * top) AS drawdown_start,
           min(trade_date) FILTER (at_trough) AS drawdown_end,
           CASE WHEN max_drawdown < -1e-10 THEN {finite("annual_return / -max_drawdown")} END
               AS return_drawdown_ratio, {after}
    FROM anchored GROUP BY {keys}"""


def report_per_basis(curves: str, keys: str) -> str:
    """Build `report` for both equity curves, with one row per key and ``basis``."""
    unpivoted = f"""
    SELECT *, unnest(['auto', 'initial']) AS basis, unnest([equity_auto, equity_initial]) AS equity
    FROM ({curves})"""
    return report(unpivoted, f"{keys}, basis", "equity")


STORED_BARS = (
    f"SELECT {BAR_COLUMNS} FROM ({nullify_non_finite('daily_bars', *VALUE_COLUMNS)})"
)
