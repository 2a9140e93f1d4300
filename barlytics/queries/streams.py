"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barlytics.functions.temporal import epoch_micros
from barlytics.jobs import store as store_jobs
from barlytics.operators.stops import get_trade_intervals
from barlytics.queries.feed import read_flat_catalog
from barlytics.queries.store import create_seeded_store
from barlytics.session import new_work_folder
from barlytics.sources.bar_store import BarStore
from barlytics.sources.dataset import Dataset
from barlytics.sources.parquet import MAX_FILES_PER_TRIGGER
from barlytics.sources.schemas import BAR_COLUMNS
from barlytics.streaming.archive import TickArchive
from barlytics.streaming.cross_check import RangeBreaches
from barlytics.streaming.feed import CrossoverSignals, FeedUpsert
from barlytics.streaming.final_bars import FinalBars
from barlytics.streaming.live_bias import LiveBias
from barlytics.streaming.risk import DrawdownMonitor, LiquidationAlerts
from barlytics.streaming.stops import TrailingStops
from barlytics.streaming.ticks import FeedHealth, MinuteBars, TradingSessions


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all available rows from the feed stream and return the resulting store."""
    dataset = Dataset(spark, data_dir)
    catalog = read_flat_catalog(dataset)
    stream = FeedUpsert(
        create_seeded_store(dataset), catalog, new_work_folder(spark, "feed-stream")
    )
    return stream.catch_up(dataset.stream("feed_bars"))


def stream_and_batch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, streaming upsert, import, restore and late-data upsert on the same store."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "shared-store")
    folders = store_jobs.StoreFolders.under(output_dir)
    store = BarStore(spark, folders.store)
    catalog = read_flat_catalog(dataset)
    feed_df = dataset.read("feed_bars")
    feed_stream = dataset.stream("feed_bars")
    fetched_us = epoch_micros("fetched_at")
    latest_us = lit(feed_df.select(F.max(fetched_us)).first()[0])
    previous_us = lit(
        feed_df.filter(fetched_us < latest_us).select(F.max(fetched_us)).first()[0]
    )

    store.publish(dataset.bars())
    store_jobs.refresh_store(feed_df.filter(fetched_us == latest_us), catalog, folders)
    FeedUpsert(store, catalog, f"{output_dir}/stream").catch_up(
        feed_stream.filter(fetched_us == previous_us)
    )
    store_jobs.merge_imports(
        dataset.read("imported_bars"), store, f"{output_dir}/quarantine"
    )
    store_jobs.snapshot_bars(store.read(), folders.snapshots)
    store_jobs.restore_snapshot(store, folders.snapshots)
    FeedUpsert(store, catalog, f"{output_dir}/late-stream").catch_up(
        feed_stream.filter(fetched_us < previous_us)
    )
    return (
        store.read()
        .select(*BAR_COLUMNS, "feed_seq", "origin")
        .fillna({"origin": "store"})
    )


def stream_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crossover signal for each streamed bar, using stored history for warm-up."""
    dataset = Dataset(spark, data_dir)
    catalog = read_flat_catalog(dataset)
    stream = CrossoverSignals(
        create_seeded_store(dataset), catalog, new_work_folder(spark, "signal-stream")
    )
    return stream.catch_up(dataset.stream("feed_bars"))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-minute bars, including late ticks."""
    stream = MinuteBars(spark, new_work_folder(spark, "minute-bars"))
    return stream.catch_up(Dataset(spark, data_dir).stream("trade_ticks"))


def stream_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit five-minute bars from the tick stream, finalized one minute after each window ends."""
    stream = FinalBars(spark, new_work_folder(spark, "final-bars"))
    # The files are not ordered by event time, so a second micro-batch would be behind the watermark.
    return stream.catch_up(
        Dataset(spark, data_dir).stream("trade_ticks", MAX_FILES_PER_TRIGGER)
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per trading session, splitting sessions on gaps of more than 30 minutes."""
    stream = TradingSessions(spark, new_work_folder(spark, "sessions"))
    return stream.catch_up(Dataset(spark, data_dir).stream("trade_ticks")).drop(
        "volume"
    )


def stream_tick_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid ticks and latency in the tick stream per arrival minute."""
    stream = FeedHealth(spark, new_work_folder(spark, "tick-health"))
    return stream.catch_up(Dataset(spark, data_dir).stream("trade_ticks"))


def stream_live_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's latest traded price with its stored 60-bar moving average."""
    dataset = Dataset(spark, data_dir)
    stream = LiveBias(
        spark, dataset.path("daily_bars"), new_work_folder(spark, "live-bias")
    )
    return stream.catch_up(dataset.stream("trade_ticks"))


def stream_liquidation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per liquidated trade from the stream of daily book positions."""
    dataset = Dataset(spark, data_dir)
    stream = LiquidationAlerts(
        dataset.read("trading_books"), new_work_folder(spark, "alerts")
    )
    return stream.catch_up(dataset.stream("book_positions"))


def stream_drawdown_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's current and maximum drawdown, and when it first reached 10 percent."""
    stream = DrawdownMonitor(spark, new_work_folder(spark, "drawdown-monitor"))
    return stream.catch_up(Dataset(spark, data_dir).stream("account_equity"))


def stream_trailing_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick that hit each trade's 2 percent trailing stop, or its last tick if none did."""
    dataset = Dataset(spark, data_dir)
    trades = get_trade_intervals(
        dataset.read("book_positions"), dataset.read("trading_books")
    )
    stream = TrailingStops(trades, new_work_folder(spark, "trailing-stops"))
    return stream.catch_up(dataset.stream("trade_ticks"))


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticks with their validation results from the archive and quarantine."""
    dataset = Dataset(spark, data_dir)
    stream = TickArchive(dataset.bars(), new_work_folder(spark, "tick-archive"))
    return stream.catch_up(dataset.stream("trade_ticks"))


def stream_range_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with ticks outside their low-high range, using a stream-stream join."""
    dataset = Dataset(spark, data_dir)
    stream = RangeBreaches(
        dataset.stream("feed_bars"), new_work_folder(spark, "range-breaches")
    )
    return stream.catch_up(dataset.stream("trade_ticks"))
