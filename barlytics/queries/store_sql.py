"""DuckDB SQL for the bar store queries."""

from barlytics.queries.feed_sql import (
    CATALOG_NAMES,
    DATED_FEED_ROWS,
    DATED_IMPORT_LINES,
    DEDUPLICATED_IMPORT_LINES,
)
from barlytics.queries.shared_sql import (
    BAR_COLUMNS,
    IN_DEFAULT_RANGE,
    IS_COMPLETE,
    STORED_BARS,
    VALUE_COLUMNS,
)


def latest_per_bar(source_sql: str, order_by: str = "feed_seq", per: str = "") -> str:
    """Build SQL that deduplicates by symbol and trade date, keeping the highest ``order_by``."""
    return f"""
    SELECT * FROM ({source_sql})
    QUALIFY row_number() OVER (PARTITION BY {per} symbol, trade_date ORDER BY {order_by} DESC) = 1"""


def upsert_bars(batch_sql: str) -> str:
    """Build SQL that upserts a batch into the stored bars, keyed on symbol and trade date."""
    return f"""
    WITH batch AS ({batch_sql})
    SELECT * FROM batch UNION ALL BY NAME
    SELECT * FROM ({STORED_BARS}) ANTI JOIN batch USING (symbol, trade_date)"""


CATALOGUED_FEED_ROWS = (
    f"SELECT * FROM ({DATED_FEED_ROWS}) JOIN ({CATALOG_NAMES}) USING (symbol)"
)


def stage_batch(
    feed_sql: str = CATALOGUED_FEED_ROWS, per: str = "", keep: str = ""
) -> str:
    """Build SQL that selects each symbol's latest 20 feed bars, then drops zero-volume bars."""
    return f"""
    SELECT {BAR_COLUMNS}, {per} {keep} FROM (
        SELECT * FROM ({latest_per_bar(feed_sql, per=per)})
        QUALIFY row_number() OVER (PARTITION BY {per} symbol ORDER BY trade_date DESC) <= 20)
    WHERE volume IS DISTINCT FROM 0"""


STAGED_BATCH = stage_batch()

STAGED_DOWNLOADS = stage_batch(per="fetched_at,")

REFRESHED_STORE = upsert_bars(STAGED_BATCH)

REPLAYED_STORE = upsert_bars(latest_per_bar(STAGED_DOWNLOADS, "fetched_at"))

EARLIER_DOWNLOADS = f"""
SELECT * FROM ({STAGED_DOWNLOADS}) WHERE fetched_at < (SELECT max(fetched_at) FROM feed_bars)"""

RETAINED_STORE_VERSIONS = f"""
SELECT 'current' AS state, * FROM ({REPLAYED_STORE}) UNION ALL
SELECT 'previous', * FROM ({upsert_bars(latest_per_bar(EARLIER_DOWNLOADS, "fetched_at"))})"""

INITIAL_STORE = f"""
SELECT {BAR_COLUMNS} FROM ({latest_per_bar(CATALOGUED_FEED_ROWS)})
WHERE volume <> 0 AND {IS_COMPLETE}"""

STORE_MANIFEST = f"""
SELECT product, symbol, count(*) AS bars, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*) FILTER ({IS_COMPLETE}) AS complete_bars,
       sum(close) AS close_sum, sum(volume) AS volume_sum
FROM ({STORED_BARS}) GROUP BY ALL"""

ROLLBACK_STATES = f"""
SELECT state, symbol, count(*) AS bars, max(trade_date) AS last_date,
       sum(close) AS close_sum, sum(volume) AS volume_sum
FROM (SELECT *, unnest(['snapshot', 'restored']) AS state FROM ({STORED_BARS})
      UNION ALL SELECT *, 'refreshed' FROM ({REFRESHED_STORE}))
GROUP BY ALL"""

REQUESTED_BARS = f"""
SELECT * FROM ({STORED_BARS})
WHERE product IN (SELECT commodity FROM run_configs) AND {IN_DEFAULT_RANGE}"""

IMPORTED_BATCH = f"""
SELECT {BAR_COLUMNS}, 'import' AS origin FROM ({DEDUPLICATED_IMPORT_LINES}) WHERE trade_date IS NOT NULL"""

BACKFILLED_STORE = f"""
SELECT * REPLACE (coalesce(origin, 'store') AS origin),
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS row_no
FROM ({upsert_bars(IMPORTED_BATCH)})"""

NEW_LISTINGS = f"SELECT * FROM ({STAGED_BATCH}) ANTI JOIN daily_bars USING (symbol)"

LATEST_BARS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)::INT AS recency
FROM ({STORED_BARS}) QUALIFY recency <= 20"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN b.{column} IS DISTINCT FROM s.{column} THEN '{column}' END"
    for column in ("exchange", "product", *VALUE_COLUMNS)
)

CHANGE_LOG = f"""
SELECT b.symbol, b.trade_date,
       CASE WHEN s.symbol IS NULL THEN 'insert'
            WHEN concat_ws(',', {_DIFFERENCES}) = '' THEN 'same' ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN concat_ws(',', {_DIFFERENCES}) END AS changed,
       s.close AS old_close, b.close AS new_close
FROM ({STAGED_BATCH}) b
LEFT JOIN ({STORED_BARS}) s ON s.symbol = b.symbol AND s.trade_date = b.trade_date"""

QUALITY_AUDIT = f"""
WITH neighbours AS (
    SELECT *, lag(close) OVER w AS previous_close,
           row_number() OVER w
               - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date) AS island
    FROM ({STORED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, count(*) AS bars, count(DISTINCT product) AS names,
       count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive,
       count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close)
           AS inconsistent,
       count(*) FILTER (volume <= 0) AS bad_volume,
       count(*) FILTER (previous_close > 0 AND round(abs(open / previous_close - 1), 9) > 0.05)
           AS jumps,
       max(frozen) AS longest_freeze
FROM (SELECT *, count(close) OVER (PARTITION BY symbol, close, island) AS frozen FROM neighbours)
GROUP BY symbol"""

BAR_GAPS = f"""
SELECT symbol, lag(trade_date) OVER w AS bar_before, trade_date AS bar_after,
       day_no - lag(day_no) OVER w - 1 AS missing_days
FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM ({REFRESHED_STORE}))
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY missing_days > 0"""

ROLL_ADJUSTED_BARS = f"""
WITH gaps AS (
    SELECT *, if(open > 0, open, NULL) / lag(if(close > 0, close, NULL) IGNORE NULLS) OVER w AS gap,
           trade_date - lag(if(close > 0, trade_date, NULL) IGNORE NULLS) OVER w AS hole
    FROM ({STORED_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT trade_date, exchange, product, symbol, open * adjustment AS open, high * adjustment AS high,
       low * adjustment AS low, close * adjustment AS close, volume, adjustment,
       coalesce(round(abs(gap - 1), 9) > 0.05 AND hole > 14, false) AS doubtful_roll
FROM (SELECT *, coalesce(product(gap) FILTER (round(abs(gap - 1), 9) > 0.05) OVER (
                    PARTITION BY symbol ORDER BY trade_date
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
      FROM gaps)"""

WEEKLY_AND_MONTHLY_BARS = f"""
SELECT period, symbol, date_trunc(period, trade_date)::DATE AS period_start,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) AS close, sum(volume) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({STORED_BARS})) GROUP BY ALL"""

_IS_VALID_BAR = """coalesce(
    low > 0 AND volume > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high, false)"""
_OHLCV_STRUCT = f"struct_pack({', '.join(VALUE_COLUMNS)})"

_FALLBACK_BARS = latest_per_bar(
    f"""
    SELECT symbol, trade_date, {_OHLCV_STRUCT} AS spare, source, (source = 'feed', seq) AS preference
    FROM (SELECT *, 'feed' AS source, feed_seq AS seq FROM ({DATED_FEED_ROWS}) UNION ALL BY NAME
          SELECT *, 'import' AS source, import_seq AS seq FROM ({DATED_IMPORT_LINES}))
    WHERE {_IS_VALID_BAR}""",
    "preference",
)

REPAIRED_STORE = f"""
WITH stored AS (SELECT *, {_IS_VALID_BAR} AS sound FROM ({REFRESHED_STORE})),
     spares AS ({_FALLBACK_BARS})
SELECT trade_date, exchange, product, symbol,
       unnest(if(sound OR spare IS NULL, {_OHLCV_STRUCT}, spare)),
       CASE WHEN sound THEN 'kept' WHEN spare IS NULL THEN 'quarantined' ELSE 'replaced' END
           AS action,
       if(action = 'replaced', source, 'store') AS source
FROM stored LEFT JOIN spares USING (symbol, trade_date)
UNION ALL
SELECT spares.trade_date, exchange, product, spares.symbol, unnest(spare), 'filled', source
FROM spares ASOF JOIN stored
    ON spares.symbol = stored.symbol AND spares.trade_date >= stored.trade_date
WHERE spares.trade_date > stored.trade_date
  AND spares.trade_date < (SELECT max(trade_date) FROM stored s WHERE s.symbol = spares.symbol)"""

RESTORE_DIFFERENCES = f"""
WITH refreshed AS (SELECT {BAR_COLUMNS} FROM ({REFRESHED_STORE})), snapshot AS ({STORED_BARS})
SELECT 'removed' AS change, * FROM (FROM refreshed EXCEPT ALL FROM snapshot) UNION ALL
SELECT 'added', * FROM (FROM snapshot EXCEPT ALL FROM refreshed)"""

TURNOVER_ROLLUP = f"""
WITH totals AS (
    SELECT level, if(level = 'market', '', exchange) AS exchange,
           if(level = 'product', product, '') AS product, period,
           count(DISTINCT symbol) AS symbols, count(DISTINCT trade_date) AS days,
           sum(volume) AS volume, sum(close * volume) AS turnover
    FROM ({STORED_BARS}), unnest(['product', 'exchange', 'market']) AS levels(level),
         unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS p(period)
    WHERE close > 0 AND volume > 0
    GROUP BY 1, 2, 3, 4)
SELECT *, turnover / sum(turnover) OVER peers AS share
FROM totals WINDOW peers AS (PARTITION BY level, period, if(level = 'product', exchange, ''))"""
