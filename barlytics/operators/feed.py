"""Clean and normalize raw vendor feed rows into daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, greatest, isnull, substring, when

from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.functions.temporal import (
    MARKET_OFFSET_HOURS,
    market_time,
    utc_from_nanos,
)
from barlytics.operators.catalog import enrich_with_catalog
from barlytics.operators.ordering import deduplicate_keep_last, with_row_numbers
from barlytics.sources.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    ENGLISH_NAMES,
    STORED_NAMES,
    VALUE_COLUMNS,
)


def localize_bar_time(
    feed: DataFrame, offset_hours: int = MARKET_OFFSET_HOURS
) -> DataFrame:
    """Add ``utc_time``, ``local_time`` and the HH:mm:ss ``local_clock`` from epoch nanoseconds."""
    utc_time = utc_from_nanos("datetime")
    local_time = market_time(utc_time, offset_hours)
    # Avoid date_format: it uses the session time zone and would shift times in that zone's DST gap.
    local_clock = substring(local_time.cast("string"), 12, 8)
    return feed.withColumns(
        {"utc_time": utc_time, "local_time": local_time, "local_clock": local_clock}
    )


def derive_trade_date(localized: DataFrame) -> DataFrame:
    """Add ``trade_date``, the calendar day of ``local_time``."""
    return localized.withColumn("trade_date", col("local_time").cast("date"))


def to_dated_rows(feed: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or timestamp, and replace ``datetime`` with ``trade_date``."""
    other_columns = [name for name in feed.columns if name != "datetime"]
    valid_df = feed.filter(col("symbol").isNotNull() & col("datetime").isNotNull())
    return derive_trade_date(localize_bar_time(valid_df)).select(
        "trade_date", *other_columns
    )


def newest_versions(feed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the last-fetched version of each bar, using ``per`` as extra deduplication keys."""
    return deduplicate_keep_last(to_dated_rows(feed), [*per, *BAR_KEY], "feed_seq")


def is_untraded() -> Column:
    """Return a null-safe predicate for bars whose volume is exactly 0."""
    return col("volume").eqNullSafe(0)


def is_incomplete() -> Column:
    """Return a predicate for bars with a null price or volume."""
    return greatest(*map(isnull, VALUE_COLUMNS))


def drop_zero_volume(bars: DataFrame) -> DataFrame:
    """Drop bars with zero volume. Bars with null or negative volume are kept."""
    return bars.filter(~is_untraded())


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Drop bars or feed rows with a missing price, volume, symbol or time."""
    key_columns = [
        name for name in ("symbol", "datetime", "trade_date") if name in bars.columns
    ]
    return bars.dropna(subset=[*key_columns, *VALUE_COLUMNS])


def latest_bars(
    bars: DataFrame, count: int, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return the latest ``count`` bars per series with their ``recency`` rank.

    Spark applies the limit before the shuffle.
    """
    return bars.withColumn("recency", series.recency()).filter(col("recency") <= count)


def to_canonical_bars(bars: DataFrame, *extra: str, names: str = "en") -> DataFrame:
    """Select the nine bar columns in order, followed by ``extra``.

    The input may use either naming scheme. ``names`` sets the output scheme: ``"en"`` for the
    English names, or ``"stored"`` for those in the store's files.
    """
    if names not in ("en", "stored"):
        raise ValueError(f"names must be 'en' or 'stored', not {names!r}")
    canonical_df = bars.withColumnsRenamed(ENGLISH_NAMES).select(*BAR_COLUMNS, *extra)
    return (
        canonical_df if names == "en" else canonical_df.withColumnsRenamed(STORED_NAMES)
    )


def list_symbols(feed: DataFrame) -> DataFrame:
    """List the feed's symbols with their ``place`` in code point order and ``downloads`` count."""
    download_counts = (
        feed.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(count_distinct("fetched_at").alias("downloads"))
    )
    return with_row_numbers(download_counts, ["symbol"]).select(
        "symbol", "place", "downloads"
    )


def validate_feed_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct feed row with its first failed check as ``reason``, or null if valid."""
    low, high = col("low"), col("high")
    has_valid_prices = (
        (low > 0) & col("open").between(low, high) & col("close").between(low, high)
    )
    reason = (
        when(isnull("symbol"), "no_symbol")
        .when(isnull("datetime"), "no_time")
        .when(isnull("exchange"), "unknown_symbol")
        .when(is_untraded(), "zero_volume")
        .when(is_incomplete(), "incomplete")
        .when(col("volume") < 0, "negative_volume")
        .when(~has_valid_prices, "bad_prices")
    )
    enriched_df = enrich_with_catalog(feed.distinct(), catalog)
    return enriched_df.select(*feed.columns, reason.alias("reason"))
