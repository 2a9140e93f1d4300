"""Audit jobs that validate backtest assumptions against historical data.

Each job publishes a detail table and a one-row ``summary`` under ``out``, logs the summary and
returns the detail table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from barlytics.functions.series import BY_BOOK
from barlytics.operators import accounting, fills
from barlytics.operators.trades import with_book_settings
from barlytics.plans import point_in_time, value_at_risk
from barlytics.plans.refresh import stage_batch
from barlytics.session import materialize
from barlytics.settings import REFRESH_BARS
from barlytics.sources.versioned import publish

log = logging.getLogger(__name__)


def audit_signals(
    history: DataFrame,
    feed: DataFrame,
    catalog: DataFrame,
    out: str,
    bars_per_symbol: int = REFRESH_BARS,
) -> DataFrame:
    """Measure how often data revisions invalidated a traded signal.

    ``history`` holds the stored bars from before the downloads were applied.
    """
    downloads = materialize(
        stage_batch(feed, catalog, bars_per_symbol, per=["fetched_at"])
    )
    signals = point_in_time.signal_history(history, downloads)
    return _publish_with_summary(
        signals, f"{out}/signal_history", point_in_time.revision_summary, out
    )


def audit_value_at_risk(
    positions: DataFrame, books: DataFrame, bars: DataFrame, out: str
) -> DataFrame:
    """Compute daily value at risk across all books and how often the next day's loss exceeded it."""
    daily_var = value_at_risk.value_at_risk(_build_ledger(positions, books), bars)
    return _publish_with_summary(
        daily_var, f"{out}/value_at_risk", value_at_risk.breach_summary, out
    )


def audit_fills(
    positions: DataFrame, books: DataFrame, ticks: DataFrame, out: str
) -> DataFrame:
    """Simulate the fill price and filled quantity of each order against historical ticks."""
    order_fills = fills.fill_orders(
        fills.extract_orders(_build_ledger(positions, books)), ticks
    )
    return _publish_with_summary(order_fills, f"{out}/fills", fills.fill_summary, out)


def _build_ledger(positions: DataFrame, books: DataFrame) -> DataFrame:
    return accounting.build_ledger(with_book_settings(positions, books), BY_BOOK)


def _publish_with_summary(
    df: DataFrame,
    table_path: str,
    summarize: Callable[[DataFrame], DataFrame],
    out: str,
) -> DataFrame:
    published_df = publish(df, table_path)
    log.info(
        "%s: %s",
        table_path,
        publish(summarize(published_df), f"{out}/summary").first().asDict(),
    )
    return published_df
