"""DuckDB SQL for the backtest queries."""

from barlytics.queries.shared_sql import (
    ACTIVITY_AGGREGATES,
    COMPOUNDED_EQUITY,
    DEFAULT_MONEY_SETTINGS,
    AVERAGE_LENGTHS,
    MONEY_COLUMNS,
    STORED_BARS,
    with_moving_average,
    nullify_non_finite,
    with_crossover_signals,
    default_curves,
    drawdowns,
    equity_ledger,
    held,
    report,
    report_per_basis,
)
from barlytics.queries.signals_sql import (
    FORWARD_FILLED_SUPPLIED_SIGNALS,
    INDICATORS,
    crossover,
)
from barlytics.queries.store_sql import REFRESHED_STORE
from barlytics.queries.ticks_sql import tick_bars

DEFAULT_CURVES = default_curves(crossover())

BACKTEST_REPORT = report(DEFAULT_CURVES, "symbol")

_INSTANT_CURVES = equity_ledger(
    f"""SELECT * REPLACE (lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS open),
               {DEFAULT_MONEY_SETTINGS} FROM ({crossover()})""",
    "symbol",
    exit_at="if(next_side <> side, close, NULL)",
)

INSTANT_REPORT = report(
    _INSTANT_CURVES,
    "symbol",
    before="""count(*) AS bars, count(*) FILTER (signal <> position_side) AS trades,
        count(DISTINCT start_time) FILTER (liquidated) AS liquidations,""",
    after=COMPOUNDED_EQUITY,
)

EQUITY_CURVES = f"""
SELECT symbol, trade_date, signal, position_side, lots, net_value, liquidated, equity_auto,
       change_initial, equity_initial
FROM ({DEFAULT_CURVES})"""

_DUAL_AVERAGE_POSITIONS = with_crossover_signals(
    f"""SELECT * FROM ({STORED_BARS})
        JOIN (SELECT symbol, trade_date, ma20, ma60 FROM ({INDICATORS}))
            USING (symbol, trade_date)""",
    "symbol",
    price="ma20",
    level="ma60",
)

DUAL_AVERAGE_REPORT = report(
    default_curves(_DUAL_AVERAGE_POSITIONS), "symbol", after=COMPOUNDED_EQUITY
)

_REVERSION_SIGNALS = f"""
SELECT *, CASE WHEN b <= -0.05 THEN 1 WHEN b >= 0.05 THEN -1 WHEN abs(b) <= 0.01 THEN 0 END
              AS signal
FROM ({STORED_BARS})
JOIN (SELECT symbol, trade_date, round(bias20, 9) AS b FROM ({INDICATORS}))
    USING (symbol, trade_date)"""

BIAS_REVERSION_REPORT = report(
    default_curves(held(_REVERSION_SIGNALS, "symbol")),
    "symbol",
    after=COMPOUNDED_EQUITY,
)

_INTRADAY_CURVES = default_curves(
    with_crossover_signals(
        with_moving_average(tick_bars(300), time="bar_start"), "symbol", "bar_start"
    ),
    time="bar_start",
)

INTRADAY_REPORT = f"""
SELECT symbol, {ACTIVITY_AGGREGATES} arg_max(equity_auto, bar_start) AS final_equity,
       arg_max(equity_initial, bar_start) AS compounded_equity, min(drawdown) AS max_drawdown
FROM ({drawdowns(_INTRADAY_CURVES, "symbol", "equity_auto", "bar_start")}) GROUP BY symbol"""

SUPPLIED_SIGNAL_REPORTS = report(
    default_curves(FORWARD_FILLED_SUPPLIED_SIGNALS, "strategy, symbol"),
    "strategy, symbol",
    after=COMPOUNDED_EQUITY,
)

NIGHTLY_REPORT = report(
    default_curves(crossover(REFRESHED_STORE, "trade_date >= DATE '2016-02-02'")),
    "symbol",
    before=f"max(trade_date) AS last_date, arg_max(next_side, trade_date) AS next_side, {ACTIVITY_AGGREGATES}",
)

_MISSING_KEY_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'"
    for name in ("date_start", "date_end", "commodity", *MONEY_COLUMNS, "trade_mode")
)
_HAS_INVALID_MONEY_SETTING = " OR ".join(
    f"NOT isfinite({name}) OR {name} < 0" for name in MONEY_COLUMNS
)


def _parse_date_strict(column: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN TRY_CAST({column} AS DATE) END"


_VALIDATED_REQUESTS = f"""
SELECT *, CASE WHEN missing_key IS NOT NULL THEN 'missing_key'
               WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
               WHEN {_HAS_INVALID_MONEY_SETTING} OR n < 1
                    OR 0 IN (initial_cash, invest_margin_ratio, volume_per_lot) THEN 'bad_number'
               WHEN trade_mode <> 'NEXT' THEN 'unsupported_mode'
               WHEN commodity NOT IN (SELECT product FROM daily_bars) THEN 'unknown_commodity'
               WHEN NOT EXISTS (SELECT 1 FROM daily_bars WHERE product = commodity
                                AND trade_date BETWEEN first_day AND last_day) THEN 'no_bars'
               ELSE 'ok' END AS verdict
FROM (SELECT *, CASE {_MISSING_KEY_CASES} END AS missing_key,
             {_parse_date_strict("date_start")} AS first_day, {_parse_date_strict("date_end")} AS last_day
      FROM run_configs)"""

REQUEST_VALIDATION_RESULTS = (
    f"SELECT run_id, verdict, missing_key FROM ({_VALIDATED_REQUESTS})"
)


def _run_curves(run_bars: str, keys: str, date_filter: str) -> str:
    bars_with_ma = f"""
    SELECT *, CASE WHEN count(close) OVER w = n THEN avg(close) OVER w END AS ma
    FROM ({run_bars})
    WINDOW w AS (PARTITION BY {keys} ORDER BY trade_date ROWS n - 1 PRECEDING)
    QUALIFY {date_filter}"""
    return equity_ledger(with_crossover_signals(bars_with_ma, keys), keys)


_REQUEST_CURVES = _run_curves(
    f"""SELECT * REPLACE (coalesce(n, 60) AS n)
        FROM ({_VALIDATED_REQUESTS}) JOIN ({STORED_BARS}) ON product = commodity
        WHERE verdict = 'ok'""",
    "run_id, symbol",
    "trade_date BETWEEN first_day AND last_day",
)

REQUEST_REPORTS = report(_REQUEST_CURVES, "run_id, symbol")

_SWEEP_CURVES = _run_curves(
    f"""SELECT * FROM ({nullify_non_finite("param_grid", *MONEY_COLUMNS)}) JOIN ({STORED_BARS})
        ON n >= 1 AND trade_date <= coalesce(date_end, 'infinity')""",
    "grid_id, symbol",
    "coalesce(trade_date >= date_start, true)",
)

SWEEP_REPORTS = report_per_basis(_SWEEP_CURVES, "grid_id, symbol")

SWEEP_DRAWDOWNS = f"""
SELECT grid_id, drawdown FROM ({drawdowns(_SWEEP_CURVES, "grid_id, symbol", "equity_initial")})"""

_COMPOUNDED_SWEEP = report(_SWEEP_CURVES, "grid_id, symbol", "equity_initial")

BEST_PARAMETERS = f"""
SELECT symbol,
       row_number() OVER (PARTITION BY symbol
                          ORDER BY round(return_drawdown_ratio, 6) DESC, grid_id)::INT AS place,
       grid_id, n, annual_return, max_drawdown, return_drawdown_ratio
FROM ({_COMPOUNDED_SWEEP}) JOIN param_grid USING (grid_id)
WHERE liquidations = 0 AND return_drawdown_ratio IS NOT NULL QUALIFY place <= 3"""

LEADERBOARD = f"""
SELECT grid_id, count(*) AS symbols, count(*) FILTER (final_equity > 1.000000001) AS profitable,
       count(*) FILTER (liquidations > 0) AS liquidated, sum(trades)::BIGINT AS trades,
       median(annual_return) AS median_annual_return, avg(max_drawdown) AS mean_max_drawdown,
       min(max_drawdown) AS worst_max_drawdown
FROM ({_COMPOUNDED_SWEEP}) GROUP BY grid_id"""

_CURVES_PER_LENGTH = default_curves(
    " UNION ALL ".join(
        f"SELECT {n} AS n, * FROM ({crossover(length=n)})" for n in AVERAGE_LENGTHS
    ),
    "symbol, n",
)

WALK_FORWARD = f"""
WITH yearly AS (
    SELECT symbol, n, year(trade_date)::INT AS trade_year, product(1 + change_initial) - 1 AS gain
    FROM ({_CURVES_PER_LENGTH}) GROUP BY ALL),
contenders AS (
    SELECT b.symbol, b.trade_year AS test_year, b.n, a.gain AS train_return, b.gain AS test_return
    FROM yearly a JOIN yearly b
        ON a.symbol = b.symbol AND a.n = b.n AND a.trade_year = b.trade_year - 1
    QUALIFY a.gain >= max(a.gain) OVER (PARTITION BY b.symbol, b.trade_year) - 1e-9)
SELECT symbol, test_year, n AS chosen_n, train_return, test_return,
       product(1 + test_return) OVER (PARTITION BY symbol ORDER BY test_year) AS equity
FROM (SELECT * FROM contenders QUALIFY n = min(n) OVER (PARTITION BY symbol, test_year))"""

OVERFIT_RATES = f"""
WITH placed AS (
    SELECT symbol, n, change_initial, count(*) OVER (PARTITION BY symbol, n) AS bars,
           row_number() OVER (PARTITION BY symbol, n ORDER BY trade_date) - 1 AS i
    FROM ({_CURVES_PER_LENGTH}) QUALIFY bars >= 8),
blocks AS (
    SELECT symbol, bars, n, 8 * i // bars AS part, sum(change_initial) AS score
    FROM placed GROUP BY ALL),
halves AS (
    SELECT symbol, bars, half, n, sum(score) FILTER ((half >> part) & 1 = 1) AS train,
           sum(score) FILTER ((half >> part) & 1 = 0) AS test
    FROM (SELECT *, unnest(range(256)) AS half FROM blocks) WHERE bit_count(half) = 4 GROUP BY ALL),
judged AS (
    SELECT symbol, bars, half,
           median(test) - arg_min(test, n) FILTER (train >= best - 1e-9) > 1e-9 AS overfit
    FROM (SELECT *, max(train) OVER (PARTITION BY symbol, half) AS best FROM halves) GROUP BY ALL)
SELECT symbol, bars, (count(*) FILTER (overfit))::INT AS overfit_splits,
       overfit_splits / 70 AS overfit_rate
FROM judged GROUP BY symbol, bars"""

_PORTFOLIO_DAYS = f"""
SELECT trade_date, count(*) AS symbols, count(*) FILTER (position_side = 1) AS longs,
       count(*) FILTER (position_side = -1) AS shorts, avg(change_initial) AS portfolio_return,
       product(1 + avg(change_initial)) OVER (ORDER BY trade_date) AS equity
FROM ({DEFAULT_CURVES}) GROUP BY trade_date"""

PORTFOLIO_CURVE = f"SELECT * EXCLUDE (peak) FROM ({drawdowns(_PORTFOLIO_DAYS, 'true')})"

_BUY_AND_HOLD_CURVES = default_curves(
    f"SELECT * REPLACE (1 AS position_side) FROM ({crossover()})"
)

STRATEGY_VS_BUY_AND_HOLD = f"""
SELECT symbol, year(trade_date)::INT AS trade_year, count(*) AS bars,
       product(1 + s.change_initial) - 1 AS strategy_return,
       product(1 + h.change_initial) - 1 AS hold_return,
       strategy_return - hold_return AS excess_return,
       avg((s.position_side = 1)::INT) AS long_share,
       avg((s.position_side = -1)::INT) AS short_share
FROM ({DEFAULT_CURVES}) s JOIN ({_BUY_AND_HOLD_CURVES}) h USING (symbol, trade_date)
GROUP BY 1, 2"""
