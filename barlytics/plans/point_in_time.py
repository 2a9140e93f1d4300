"""Point-in-time crossover signals as of each download, before any later revisions to the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
)

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators.feed import latest_bars
from barlytics.operators.merge import batch_date_predicate
from barlytics.plans.backtest import strategy_positions
from barlytics.settings import FULL_HISTORY
from barlytics.sources.schemas import BAR_KEY

_BY_SYMBOL_AND_FETCH = BY_SYMBOL.split_by("fetched_at")


def signal_history(history: DataFrame, downloads: DataFrame) -> DataFrame:
    """Compute signals per download and symbol, starting at the earliest bar the download wrote.

    ``downloads`` holds each download's staged bars with its ``fetched_at``, and should be
    materialized. Each row has the ``signal`` as of that download, the ``final_signal`` after all
    downloads, and an ``outcome`` comparing the two. ``traded`` is true if the signal fired on the
    latest bar available at the time.
    """
    download_snapshots = downloads.groupBy("symbol", "fetched_at").agg(
        F.min("trade_date").alias("since")
    )
    # The final snapshot has a null fetched_at and covers the bars written by all downloads.
    final_snapshot = download_snapshots.groupBy("symbol").agg(
        F.min("since").alias("since")
    )
    snapshots = download_snapshots.unionByName(final_snapshot, allowMissingColumns=True)

    visible_versions = F.filter(
        "versions", lambda v: ~(v["at"] > col("fetched_at")).eqNullSafe(True)
    )
    bars = (
        _close_versions(history, downloads)
        .repartition("symbol")
        .join(snapshots, "symbol")
        .withColumn("version", array_max(visible_versions))
        .filter(isnotnull("version"))
        .select(*BAR_KEY, "fetched_at", "since", "version.close")
    )
    signal = col("signal")
    final_signal = col("final_signal")
    final_snapshot_signal = F.max(when(isnull("fetched_at"), signal)).over(
        Window.partitionBy(*BAR_KEY)
    )
    outcome = (
        when(signal.isNull() & final_signal.isNull(), "none")
        .when(signal == final_signal, "kept")
        .when(final_signal.isNull(), "withdrawn")
        .when(signal.isNull(), "added")
        .otherwise("reversed")
    )
    return (
        strategy_positions(bars, FULL_HISTORY, series=_BY_SYMBOL_AND_FETCH)
        .withColumn(
            "traded",
            signal.isNotNull() & _BY_SYMBOL_AND_FETCH.following("trade_date").isNull(),
        )
        .filter(col("trade_date") >= col("since"))
        .withColumn("final_signal", final_snapshot_signal)
        .filter(isnotnull("fetched_at"))
        .select(
            "fetched_at", *BAR_KEY, "close", "ma", "signal", "final_signal", "traded"
        )
        .withColumn("outcome", outcome)
    )


def revision_summary(signals: DataFrame) -> DataFrame:
    """Count the ``traded`` signals and how many of them were later withdrawn or reversed."""
    invalidated_count = count_if(col("outcome").isin("withdrawn", "reversed"))
    return signals.filter("traded").select(
        count("*").alias("traded"),
        invalidated_count.alias("undone"),
        try_divide(invalidated_count, count("*")).alias("undone_share"),
    )


def _close_versions(history: DataFrame, downloads: DataFrame) -> DataFrame:
    """Collect all versions of each bar's close with their fetch times.

    The stored version has a null fetch time, so it sorts first. Of the history before the feed's
    first date, only the moving average's lookback window is shuffled.
    """
    closes = history.select(*BAR_KEY, "close")
    is_recent = batch_date_predicate(downloads)
    warm_up_bars = latest_bars(closes.filter(~is_recent), FULL_HISTORY.n).drop(
        "recency"
    )
    revisions = downloads.select(*BAR_KEY, "close", col("fetched_at").alias("at"))
    versions = warm_up_bars.unionByName(closes.filter(is_recent)).unionByName(
        revisions, True
    )
    return versions.groupBy(*BAR_KEY).agg(
        collect_list(struct("at", "close")).alias("versions")
    )
