"""Nightly pipeline: refresh the store, then backtest on the refreshed bars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from barlytics.jobs.store import StoreFolders, refresh_store
from barlytics.plans import backtest
from barlytics.settings import REFRESH_BARS, BacktestSettings
from barlytics.sources.bar_store import BarStore
from barlytics.sources.versioned import publish

log = logging.getLogger(__name__)

# Leave the end date unset so the newly loaded bars are included.
NIGHTLY_SETTINGS = BacktestSettings(date_end=None)


def run_nightly(
    feed: DataFrame,
    catalog: DataFrame,
    folders: StoreFolders,
    out: str,
    run_name: str,
    settings: BacktestSettings = NIGHTLY_SETTINGS,
    bars_per_symbol: int = REFRESH_BARS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Refresh the store, then publish and return a backtest ``report``.

    The report includes the position side to hold on the next bar.

    ``run_name``, such as the run date, labels the refreshed store version. A restart with the
    same name finds that label and skips the refresh. If the refresh fails, the error propagates
    and no report is published.
    """
    store = BarStore(feed.sparkSession, folders.store)
    label = f"nightly-{run_name}"
    if store.labelled(label):
        log.info("the refresh of %s is already published", run_name)
    else:
        refresh_store(feed, catalog, folders, bars_per_symbol, history, label)

    curves = backtest.equity_curves(
        store.bars(as_of=store.labelled(label).number), settings
    )
    latest_bar_aggs = [
        F.max("trade_date").alias("last_date"),
        max_by("next_side", "trade_date").alias("next_side"),
    ]
    report = backtest.report(
        curves, extras=latest_bar_aggs, trade_mode=settings.trade_mode
    )
    return publish(report, f"{out}/report")
