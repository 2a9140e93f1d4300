"""DuckDB reference SQL for the account queries."""

from barlytics.queries.shared_sql import drawdowns, report

_CURVES = "SELECT DISTINCT * FROM account_equity WHERE isfinite(equity)"

ACCOUNT_DRAWDOWNS = drawdowns(_CURVES, "account_id")

EQUITY_REPORT = report(_CURVES, "account_id", "equity", before="")


def format_report(report_sql: str, keys: str) -> str:
    """Build SQL that rounds a report's metrics and formats them for display."""
    return f"""
    SELECT {keys}, round_even(final_equity * 100, 0) / 100 AS final_equity,
           regexp_replace({_format_percent("annual_return")}, '0%', '%') AS annual_return_text,
           {_format_percent("max_drawdown")} AS max_drawdown_text,
           strftime(drawdown_start, '%Y-%m-%d 00:00:00') AS drawdown_start_text,
           strftime(drawdown_end, '%Y-%m-%d 00:00:00') AS drawdown_end_text,
           round_even(return_drawdown_ratio * 100, 0) / 100 AS return_drawdown_ratio
    FROM ({report_sql})"""


def _format_percent(rate: str) -> str:
    digits = f"printf('%.2f', round_even(abs({rate}) * 100 * 100, 0) / 100)"
    return f"if({rate} < 0, '-', '') || {digits} || '%'"


FORMATTED_EQUITY_REPORT = format_report(EQUITY_REPORT, "account_id")

DRAWDOWN_SERIES = f"""
SELECT account_id, trade_date, equity, peak,
       min(trade_date) OVER (PARTITION BY account_id, peak) AS peak_date, drawdown
FROM ({ACCOUNT_DRAWDOWNS})"""

DRAWDOWN_STATS = f"""
SELECT account_id, count(*) AS days, avg(drawdown) AS mean_drawdown,
       stddev_samp(drawdown) AS std_drawdown, min(drawdown) AS lowest,
       quantile_cont(drawdown, 0.25) AS q25, quantile_cont(drawdown, 0.5) AS q50,
       quantile_cont(drawdown, 0.75) AS q75, max(drawdown) AS highest
FROM ({ACCOUNT_DRAWDOWNS}) WHERE drawdown IS NOT NULL GROUP BY account_id"""

DRAWDOWN_EPISODES = f"""
WITH spells AS (
    SELECT *, lead(trade_date) OVER w AS next_date,
           count(*) FILTER (equity >= peak) OVER w AS spell
    FROM ({ACCOUNT_DRAWDOWNS}) WINDOW w AS (PARTITION BY account_id ORDER BY trade_date))
SELECT account_id, min(trade_date) AS start_date,
       first(trade_date ORDER BY equity, trade_date) AS trough_date,
       arg_max_null(next_date, trade_date) AS recovery_date, count(*) AS days,
       min(drawdown) AS depth
FROM spells WHERE equity < peak AND peak > 0 GROUP BY account_id, spell"""


def _equity_before(date_expr: str) -> str:
    return f"""(
    SELECT coalesce(arg_max(equity, trade_date) FILTER (trade_date < {date_expr}),
                    arg_min(equity, trade_date))
    FROM curves c WHERE c.account_id = months.account_id)"""


MONTHLY_RETURNS = f"""
WITH curves AS ({_CURVES}),
months AS (
    SELECT account_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS days,
           arg_max(equity, trade_date) AS end_equity
    FROM curves GROUP BY ALL)
SELECT account_id, month_start, days, end_equity,
       CASE WHEN month_base > 0 THEN end_equity / month_base - 1 END AS month_return,
       CASE WHEN year_base > 0 THEN end_equity / year_base - 1 END AS year_to_date
FROM (SELECT *, {_equity_before("month_start")} AS month_base,
             {_equity_before("date_trunc('year', month_start)")} AS year_base
      FROM months)"""

ROLLING_RISK = f"""
WITH changes AS (
    SELECT *, equity / lag(equity) OVER w - 1 AS change, row_number() OVER w AS place
    FROM ({_CURVES}) WHERE equity > 0 WINDOW w AS (PARTITION BY account_id ORDER BY trade_date)),
spans AS (
    SELECT a.account_id, a.trade_date, CASE WHEN b.place > a.place - 60 THEN b.change END AS change,
           b.equity / max(b.equity) OVER (PARTITION BY a.account_id, a.place ORDER BY b.place) - 1
               AS fall
    FROM changes a JOIN changes b
        ON b.account_id = a.account_id AND b.place BETWEEN a.place - 60 AND a.place
    WHERE a.place > 60)
SELECT account_id, trade_date, stddev_samp(change) * sqrt(250) AS volatility,
       CASE WHEN volatility >= 1e-6 THEN avg(change) * 250 / volatility END AS sharpe,
       min(fall) AS span_drawdown
FROM spans GROUP BY account_id, trade_date"""

SHORTFALLS_AND_SLOPES = f"""
WITH steps AS (
    SELECT account_id, equity, row_number() OVER w AS step,
           if(lag(equity) OVER w > 0, equity / lag(equity) OVER w - 1, NULL) AS change
    FROM ({_CURVES}) WINDOW w AS (PARTITION BY account_id ORDER BY trade_date)
), worst AS (
    FROM steps WHERE change IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change)
            <= ceil(count(*) OVER (PARTITION BY account_id) / 20)
)
SELECT account_id, (SELECT avg(change) FROM worst w WHERE w.account_id = a.account_id)
           AS expected_shortfall,
       median((b.equity - a.equity) / (b.step - a.step)) FILTER (a.step < b.step) AS median_slope
FROM steps a JOIN steps b USING (account_id)
GROUP BY a.account_id"""
