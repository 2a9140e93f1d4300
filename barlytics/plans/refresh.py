"""Incremental refresh of the bar store and its derived indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators import feed as feed_ops
from barlytics.operators.catalog import enrich_with_catalog
from barlytics.operators.indicators import add_indicators, indicator_columns
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.merge import batch_date_predicate, upsert_bars
from barlytics.session import materialize
from barlytics.settings import AVERAGE_LENGTHS, REFRESH_BARS


def stage_batch(
    feed: DataFrame,
    catalog: DataFrame,
    bars_per_symbol: int = REFRESH_BARS,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the latest bars per contract and ``per`` group, and enrich them from the catalog.

    Contracts missing from the catalog are dropped. Zero-volume bars are dropped after the latest
    dates are selected, so fewer than ``bars_per_symbol`` may remain. The ``per`` and ``keep``
    columns are appended after the nine canonical bar columns.
    """
    return (
        feed.transform(feed_ops.newest_versions, per)
        .transform(feed_ops.latest_bars, bars_per_symbol, BY_SYMBOL.split_by(*per))
        .transform(feed_ops.drop_zero_volume)
        .transform(enrich_with_catalog, catalog, "inner")
        .transform(feed_ops.to_canonical_bars, *per, *keep)
    )


def refresh_bars(
    history: DataFrame,
    feed: DataFrame,
    catalog: DataFrame,
    bars_per_symbol: int = REFRESH_BARS,
    complete_only: bool = False,
) -> DataFrame:
    """Upsert the feed's latest bars into the history. The operation is idempotent.

    A fetched bar with missing values also overwrites the stored bar, unless ``complete_only``
    is set.
    """
    batch = stage_batch(feed, catalog, bars_per_symbol)
    if complete_only:
        batch = feed_ops.drop_incomplete_bars(batch)
    return upsert_bars(history, materialize(batch))


def first_affected_dates(batch: DataFrame) -> DataFrame:
    """Return each symbol's earliest batch date as ``touched_on``, where recomputation starts."""
    return batch.groupBy("symbol").agg(F.min("trade_date").alias("touched_on"))


def indicator_changes(
    refreshed_bars: DataFrame,
    batch: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
) -> DataFrame:
    """Recompute the indicator rows from each symbol's earliest date in the batch onward.

    Of the history before the batch, only the longest moving average's lookback window is shuffled.
    """
    closes = refreshed_bars.select("symbol", "trade_date", "close")
    is_recent = batch_date_predicate(batch)
    warm_up_bars = feed_ops.latest_bars(closes.filter(~is_recent), max(lengths)).drop(
        "recency"
    )
    start_dates = broadcast_if_small(first_affected_dates(batch))
    bars = warm_up_bars.unionByName(closes.filter(is_recent)).join(
        start_dates, "symbol"
    )
    is_affected = col("trade_date") >= col("touched_on")
    return (
        add_indicators(bars, lengths)
        .filter(is_affected)
        .select(indicator_columns(lengths))
    )
