"""Queries that build, refresh, read and audit the daily bar store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from barlytics.jobs import store as store_jobs
from barlytics.jobs.repair import repair_store
from barlytics.jobs.replay import DownloadJournal, replay_downloads
from barlytics.jobs.store import StoreFolders
from barlytics.jobs.upkeep import retain_latest_versions
from barlytics.operators import feed as feed_ops
from barlytics.operators import merge, quality, resample, rolls, sketches, turnover
from barlytics.plans.refresh import refresh_bars, stage_batch
from barlytics.queries.feed import read_feed_and_catalog
from barlytics.session import materialize, new_work_folder
from barlytics.settings import DEFAULT_SETTINGS, REFRESH_BARS
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.sources.dataset import Dataset
from barlytics.sources.exports import read_exports, write_exports
from barlytics.sources.schemas import BAR_COLUMNS
from barlytics.sources.versioned import publish


def refresh_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest 20 feed bars and return the published store."""
    dataset = Dataset(spark, data_dir)
    folders = StoreFolders.under(new_work_folder(spark, "refresh"))
    store_jobs.refresh_store(
        *read_feed_and_catalog(dataset), folders, history=dataset.bars()
    )
    return BarStore(spark, folders.store).bars()


def incremental_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``refresh_bar_store``, writing only the fetched bars."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    store_jobs.update_store(*read_feed_and_catalog(dataset), store)
    return store.bars()


def stage_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned, catalog-enriched bars a refresh would upsert and read them back."""
    feed_df, catalog_df = read_feed_and_catalog(Dataset(spark, data_dir))
    staged_df = store_jobs.stage_feed(
        feed_df, catalog_df, new_work_folder(spark, "staging")
    )
    return staged_df.select(*BAR_COLUMNS)


def replay_refreshes_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one refresh per download, stopping and resuming once, and return the store."""
    dataset = Dataset(spark, data_dir)
    feed_df, catalog_df = read_feed_and_catalog(dataset)
    store = create_seeded_store(dataset)
    journal = DownloadJournal(spark, new_work_folder(spark, "applied-downloads"))
    replay_downloads(feed_df, catalog_df, store, journal, stop_after=1)
    replay_downloads(feed_df, catalog_df, store, journal)
    return store.read().select(*BAR_COLUMNS, "fetched_at")


def compact_and_expire_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return the two remaining versions: before and after the last download."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    journal = DownloadJournal(spark, new_work_folder(spark, "applied-downloads"))
    replay_downloads(*read_feed_and_catalog(dataset), store, journal)
    retained_versions = retain_latest_versions(store, 2).kept
    current_df, previous_df = (
        store.read(version.number).select(
            lit(state).alias("state"), *BAR_COLUMNS, "fetched_at"
        )
        for state, version in (
            ("current", retained_versions[0]),
            ("previous", retained_versions[-1]),
        )
    )
    return current_df.unionByName(previous_df)


def initial_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new store from the full feed, excluding incomplete and zero-volume bars."""
    store = BarStore(spark, new_work_folder(spark, "store"))
    store_jobs.load_initial_store(
        *read_feed_and_catalog(Dataset(spark, data_dir)), store
    )
    return store.bars()


def publish_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars to a new store and summarize its contents per product and symbol."""
    return (
        create_seeded_store(Dataset(spark, data_dir))
        .bars()
        .groupBy("product", "symbol")
        .agg(
            count("*").alias("bars"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count_if(~feed_ops.is_incomplete()).alias("complete_bars"),
            *_checksums(),
        )
    )


def snapshot_and_restore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store, roll it back, and return per-symbol totals for each state."""
    dataset = Dataset(spark, data_dir)
    folders = StoreFolders.under(new_work_folder(spark, "rollback"))
    store = BarStore(spark, folders.store)
    store.publish(dataset.bars())
    store_jobs.refresh_store(*read_feed_and_catalog(dataset), folders)
    bars_by_state = {
        "snapshot": BarStore(spark, folders.snapshots).bars(),
        "refreshed": store.bars(),
        "restored": store_jobs.restore_snapshot(store, folders.snapshots).select(
            *BAR_COLUMNS
        ),
    }
    labeled_dfs = [
        bars_df.withColumn("state", lit(state))
        for state, bars_df in bars_by_state.items()
    ]
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("state", "symbol")
        .agg(
            count("*").alias("bars"),
            F.max("trade_date").alias("last_date"),
            *_checksums(),
        )
    )


def scan_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bars in the default date range for the products listed in ``run_configs``."""
    dataset = Dataset(spark, data_dir)
    return scan_bars(
        spark,
        dataset.path("daily_bars"),
        products=dataset.read("run_configs").select("commodity"),
        start=DEFAULT_SETTINGS.date_start,
        end=DEFAULT_SETTINGS.date_end,
    )


def merge_imported_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from old exports, adding each bar's origin and row number by date."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "import")
    store = BarStore(spark, f"{output_dir}/store")
    imported_df = dataset.read("imported_bars")
    merged_df = store_jobs.merge_imports(
        imported_df, store, f"{output_dir}/quarantine", history=dataset.bars()
    )
    return merge.sort_bars(
        merged_df.select(*BAR_COLUMNS, "origin").fillna({"origin": "store"})
    )


def repair_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store, then repair invalid and missing bars from other downloads and exports."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_folder(spark, "repair")
    feed_df, catalog_df = read_feed_and_catalog(dataset)
    store = BarStore(spark, f"{output_dir}/store")
    store.publish(refresh_bars(dataset.bars(), feed_df, catalog_df))
    return repair_store(store, feed_df, dataset.read("imported_bars"), output_dir)


def restore_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that rolling back a refresh would remove from or add to the store."""
    dataset = Dataset(spark, data_dir)
    folders = StoreFolders.under(new_work_folder(spark, "preview"))
    store_jobs.refresh_store(
        *read_feed_and_catalog(dataset), folders, history=dataset.bars()
    )
    return store_jobs.preview_restore(BarStore(spark, folders.store), folders.snapshots)


def csv_export_and_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored bars to CSV and import the files into a new store."""
    output_dir = new_work_folder(spark, "exports")
    write_exports(Dataset(spark, data_dir).bars(), f"{output_dir}/csv")
    imported_df = read_exports(spark, f"{output_dir}/csv", multi_line=True)
    loaded_df = store_jobs.merge_imports(
        imported_df, BarStore(spark, f"{output_dir}/store"), f"{output_dir}/quarantine"
    )
    return loaded_df.select(*BAR_COLUMNS)


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, turnover and share per product, exchange and market.

    Each level is reported by month, by year and overall.
    """
    return turnover.build_turnover_rollup(Dataset(spark, data_dir).bars())


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars for symbols not yet in the store."""
    dataset = Dataset(spark, data_dir)
    return merge.filter_new_listings(
        stage_batch(*read_feed_and_catalog(dataset)), dataset.bars()
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent stored bars for each symbol."""
    return feed_ops.latest_bars(Dataset(spark, data_dir).bars(), REFRESH_BARS)


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the refresh, classifying each staged bar as an insert, an update or unchanged."""
    dataset = Dataset(spark, data_dir)
    changes_df = merge.change_log(staged_batch(dataset), dataset.bars()).drop("product")
    return publish(changes_df, new_work_folder(spark, "change-log"))


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each symbol for incomplete or invalid bars, stale prices and price jumps."""
    return quality.audit_bars(Dataset(spark, data_dir).bars())


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history that the refresh lookback is too short to fill."""
    dataset = Dataset(spark, data_dir)
    return quality.find_gaps(
        refresh_bars(dataset.bars(), *read_feed_and_catalog(dataset))
    )


def roll_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the stored bars, scaling earlier prices to remove jumps at contract rolls."""
    return rolls.back_adjust(Dataset(spark, data_dir).bars())


def resample_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored bars into weekly and monthly bars."""
    return resample.build_calendar_bars(Dataset(spark, data_dir).bars())


def approx_traded_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded contracts by month, year and overall from saved monthly sketches."""
    monthly_sketches_df = sketches.build_monthly_activity_sketches(
        Dataset(spark, data_dir).bars()
    )
    return sketches.estimate_activity_by_period(
        publish(monthly_sketches_df, new_work_folder(spark, "activity"))
    )


def create_seeded_store(dataset: Dataset) -> BarStore:
    """Create a store seeded with the dataset's bars."""
    store = BarStore(dataset.spark, new_work_folder(dataset.spark, "store"))
    store.publish(dataset.bars())
    return store


def staged_batch(dataset: Dataset) -> DataFrame:
    """Return the bars a refresh would upsert, materialized to avoid recomputation."""
    return materialize(stage_batch(*read_feed_and_catalog(dataset)))


def _checksums() -> list[Column]:
    return [F.sum("close").alias("close_sum"), F.sum("volume").alias("volume_sum")]
