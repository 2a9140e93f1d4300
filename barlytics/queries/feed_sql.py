"""DuckDB SQL for the catalog, feed and import queries."""

from barlytics.queries.shared_sql import IS_COMPLETE, VALUE_COLUMNS, nullify_non_finite

FEED_ROWS = f"""
SELECT feed_seq, fetched_at, datetime, symbol, open, high, low, close, volume
FROM ({nullify_non_finite("feed_bars", *VALUE_COLUMNS)})"""

LOCALIZED_FEED_ROWS = f"""
SELECT *, make_timestamp(datetime // 1000 - (datetime % 1000 < 0)::INT) AS utc_time,
       utc_time + INTERVAL 8 HOUR AS local_time,
       strftime(local_time, '%H:%M:%S') AS local_clock, local_time::DATE AS trade_date
FROM ({FEED_ROWS})"""

DATED_FEED_ROWS = f"""
SELECT * FROM ({LOCALIZED_FEED_ROWS}) WHERE symbol IS NOT NULL AND datetime IS NOT NULL"""

CATALOG_ENTRIES = """
WITH documents AS (
    SELECT catalog_id, CASE WHEN json_valid(body) THEN body END AS body FROM catalog_docs),
exchanges AS (
    SELECT catalog_id, e.key AS exchange, min(e.id) AS exchange_no,
           arg_max(e.type, e.id) AS kind, arg_max_null(e.value, e.id) AS products
    FROM documents, json_each(body) e WHERE json_type(body) = 'OBJECT' GROUP BY ALL),
entries AS (
    SELECT catalog_id, exchange, exchange_no, p.key AS product, min(p.id) AS product_no,
           arg_max(p.type, p.id) AS kind, arg_max_null(p.value, p.id) ->> '$' AS symbol
    FROM exchanges, json_each(products) p GROUP BY ALL),
misshapen AS (
    SELECT catalog_id FROM exchanges WHERE kind <> 'OBJECT'
    UNION SELECT catalog_id FROM entries WHERE kind <> 'VARCHAR')
SELECT row_number() OVER (ORDER BY catalog_id, exchange_no, product_no) AS place,
       catalog_id, exchange, product, symbol
FROM entries ANTI JOIN misshapen USING (catalog_id)"""

CONTRACT_CATALOG = f"""
SELECT symbol, exchange, product, catalog_id, count(*) OVER (PARTITION BY symbol) AS entries
FROM ({CATALOG_ENTRIES}) QUALIFY place = max(place) OVER (PARTITION BY symbol)"""

CATALOG_NAMES = f"SELECT symbol, exchange, product FROM ({CONTRACT_CATALOG})"

CATALOG_PRODUCTS = f"""
SELECT *, place < max(place) OVER (PARTITION BY symbol) AS overridden FROM ({CATALOG_ENTRIES})"""

FEED_SYMBOL_STATS = """
SELECT symbol, row_number() OVER (ORDER BY symbol) AS place,
       count(DISTINCT fetched_at) AS downloads
FROM feed_bars WHERE symbol IS NOT NULL GROUP BY symbol"""

FEED_SYMBOLS = f"""
SELECT *, symbol IN (SELECT symbol FROM daily_bars) AS "stored"
FROM ({FEED_SYMBOL_STATS}) LEFT JOIN ({CATALOG_NAMES}) USING (symbol)"""

LOCALIZED_ENRICHED_FEED = f"""
SELECT DISTINCT feed_seq, symbol, exchange, product, utc_time, local_time, local_clock, trade_date
FROM ({LOCALIZED_FEED_ROWS}) LEFT JOIN ({CATALOG_NAMES}) USING (symbol)"""

QUARANTINED_FEED_ROWS = f"""
SELECT DISTINCT feed_seq, fetched_at, symbol, datetime,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN datetime IS NULL THEN 'no_time'
            WHEN exchange IS NULL THEN 'unknown_symbol'
            WHEN volume = 0 THEN 'zero_volume'
            WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN low <= 0 OR least(open, close) < low OR greatest(open, close) > high
                THEN 'bad_prices' END AS reason
FROM ({FEED_ROWS}) LEFT JOIN ({CATALOG_NAMES}) USING (symbol) WHERE reason IS NOT NULL"""

REVISION_HISTORY = f"""
WITH compared AS (
    SELECT *, [open, high, low, close, volume] IS DISTINCT FROM
              lag([open, high, low, close, volume])
              OVER (PARTITION BY symbol, trade_date ORDER BY feed_seq) AS revised
    FROM (SELECT DISTINCT * FROM ({DATED_FEED_ROWS}))),
versions AS (
    SELECT symbol, trade_date, version, open, high, low, close, volume,
           arg_min(fetched_at, feed_seq) AS valid_from, count(*) AS sightings
    FROM (SELECT *, sum(revised::INT) OVER (PARTITION BY symbol, trade_date ORDER BY feed_seq)::INT
                        AS version FROM compared)
    GROUP BY ALL)
SELECT * EXCLUDE (sightings),
       lead(valid_from) OVER (PARTITION BY symbol, trade_date ORDER BY version) AS valid_to,
       sightings
FROM versions"""

DATED_IMPORT_LINES = rf"""
SELECT *, CASE WHEN regexp_full_match(word, '\d{{4}}(-\d\d-|/\d\d/|\d\d)\d\d')
                    AND NOT starts_with(word, '0000')
               THEN try_strptime(translate(word, '-/', ''), '%Y%m%d')::DATE END AS trade_date
FROM (SELECT *, split_part(trim(date_text, ' '), ' ', 1) AS word
      FROM ({nullify_non_finite("imported_bars", *VALUE_COLUMNS)}))"""

DEDUPLICATED_IMPORT_LINES = f"""
SELECT *, count(*) OVER bar AS line_count FROM ({DATED_IMPORT_LINES}) WHERE symbol IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, trade_date) QUALIFY import_seq = max(import_seq) OVER bar"""

SORTED_IMPORT_LINES = f"""
SELECT import_seq, symbol, date_text, trade_date, close, line_count,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date NULLS LAST) - 1 AS row_no
FROM ({DEDUPLICATED_IMPORT_LINES})"""
