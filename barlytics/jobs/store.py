"""Jobs that load, refresh, snapshot and restore the bar store."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from barlytics.operators import feed as feed_ops
from barlytics.operators import merge
from barlytics.operators.catalog import enrich_with_catalog
from barlytics.plans.refresh import stage_batch
from barlytics.session import materialize
from barlytics.settings import REFRESH_BARS
from barlytics.sources.bar_store import BarStore, SnapshotStore, with_origin
from barlytics.sources.schemas import BARS, ddl
from barlytics.sources.versioned import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreFolders:
    """Paths of the store, its staged batches and its snapshots."""

    store: str
    staging: str
    snapshots: str

    @classmethod
    def under(cls, root: str) -> StoreFolders:
        """Build the three paths as subdirectories of ``root``."""
        return cls(f"{root}/store", f"{root}/staging", f"{root}/snapshots")


@dataclass(frozen=True)
class RefreshReport:
    """Refresh metrics. A product counts as updated if any of its bars was inserted or corrected."""

    products_staged: int
    products_updated: int
    bars_inserted: int
    bars_corrected: int


@dataclass(frozen=True)
class LoadReport:
    """Initial load metrics. A bar that is both untraded and incomplete counts as untraded."""

    bars_stored: int
    dropped_untraded: int
    dropped_incomplete: int


def refresh_store(
    feed: DataFrame,
    catalog: DataFrame,
    folders: StoreFolders,
    bars_per_symbol: int = REFRESH_BARS,
    history: DataFrame | None = None,
    label: str = "",
) -> RefreshReport:
    """Snapshot the store, stage the feed's latest bars, merge them in and publish the result.

    The refresh is atomic: a failure raises and leaves the store either unchanged or fully
    refreshed. If the snapshot fails, no later step runs.

    Args:
        history: Initial bars to use if the store has no version yet.
        label: Tag for the published version, so a later run can detect that this one completed.
    """
    store = BarStore(feed.sparkSession, folders.store)
    current = _history_or_empty(store, history)
    snapshot_bars(current, folders.snapshots)
    batch = stage_feed(feed, catalog, folders.staging, bars_per_symbol)
    # The counts read only the previous version, so they can run concurrently with the write.
    with ThreadPoolExecutor(1) as executor:
        counts_future = executor.submit(_count_changes(batch, store, current).first)
        _republish(store, current, batch, label)
    report = RefreshReport(*counts_future.result())
    log.info("refreshed %s: %s", folders.store, report)
    return report


def update_store(
    feed: DataFrame,
    catalog: DataFrame,
    store: BarStore,
    bars_per_symbol: int = REFRESH_BARS,
) -> RefreshReport:
    """Refresh the store incrementally by upserting only the fetched bars.

    Readers see the same rows as after `refresh_store`, but the history is not read, copied or
    rewritten. No snapshot is needed because the previous version remains readable. Unchanged bars
    are written too, since their newer ``feed_seq`` stops late-arriving rows from overwriting them.
    """
    batch = materialize(_build_refresh_batch(feed, catalog, bars_per_symbol))
    report = RefreshReport(
        *_count_changes(batch, store, _history_or_empty(store, None)).first()
    )
    store.upsert(batch)
    log.info("updated %s: %s", store.root, report)
    return report


def stage_feed(
    feed: DataFrame,
    catalog: DataFrame,
    staging_dir: str,
    bars_per_symbol: int = REFRESH_BARS,
) -> DataFrame:
    """Stage the feed's latest cleaned bars, replacing any previously staged batch."""
    return publish(_build_refresh_batch(feed, catalog, bars_per_symbol), staging_dir)


def snapshot_bars(bars: DataFrame, snapshot_dir: str) -> DataFrame:
    """Write the bars to a new snapshot and return it. Earlier snapshots are retained."""
    return SnapshotStore(bars.sparkSession, snapshot_dir).publish(bars)


def restore_snapshot(
    store: BarStore, snapshot_dir: str, number: int | None = None
) -> DataFrame:
    """Restore the store from a snapshot (the latest by default). The snapshot is retained."""
    return store.publish(_read_snapshot(store, snapshot_dir, number))


def preview_restore(
    store: BarStore, snapshot_dir: str, number: int | None = None
) -> DataFrame:
    """Dry-run `restore_snapshot`: return its changes, as given by `diff_bars`, without writing."""
    return merge.diff_bars(store.read(), _read_snapshot(store, snapshot_dir, number))


def load_initial_store(
    feed: DataFrame, catalog: DataFrame, store: BarStore
) -> LoadReport:
    """Load a new store from the full feed, dropping untraded and incomplete bars."""
    if store.exists():
        raise FileExistsError(f"{store.root} already holds bars, refresh it instead")
    enriched = enrich_with_catalog(feed_ops.newest_versions(feed), catalog, "inner")
    bars = materialize(
        with_origin("refresh", feed_ops.to_canonical_bars(enriched, "feed_seq"))
    )
    store.publish(feed_ops.drop_incomplete_bars(feed_ops.drop_zero_volume(bars)))

    untraded = feed_ops.is_untraded()
    incomplete = feed_ops.is_incomplete()
    count_conditions = (~untraded & ~incomplete, untraded, ~untraded & incomplete)
    report = LoadReport(*bars.select(*map(count_if, count_conditions)).first())
    log.info("loaded %s: %s", store.root, report)
    return report


def merge_imports(
    lines: DataFrame,
    store: BarStore,
    quarantine_dir: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Backfill the store from export lines and return it, with ``import_seq`` on imported bars.

    Lines with no symbol or an invalid date are written to ``quarantine_dir``, as are those that
    `read_exports` left ``unparsed``. Duplicate lines for a bar are deduplicated, keeping the last.
    ``history`` provides the initial bars if the store has no version yet.
    """
    reject_reason = (
        when(
            isnotnull("unparsed") if "unparsed" in lines.columns else lit(False),
            "unparsed",
        )
        .when(isnull("symbol"), "no_symbol")
        .when(isnull("trade_date"), "bad_date")
    )
    validated = merge.coerce_trade_date(lines).withColumn("reason", reject_reason)
    publish(
        validated.dropna(subset="reason").select(*lines.columns, "reason"),
        quarantine_dir,
    )

    valid_bars = feed_ops.to_canonical_bars(
        validated.filter(isnull("reason")), "import_seq"
    )
    batch = materialize(
        with_origin("import", merge.dedup_keep_last(valid_bars, "import_seq"))
    )
    return _republish(store, _history_or_empty(store, history), batch)


def _read_snapshot(store: BarStore, snapshot_dir: str, number: int | None) -> DataFrame:
    snapshots = SnapshotStore(store.spark, snapshot_dir)
    if number is not None and number not in {
        version.number for version in snapshots.versions()
    }:
        raise LookupError(f"{snapshot_dir} has no finished snapshot {number}")
    return snapshots.read(as_of=number)


def _build_refresh_batch(
    feed: DataFrame, catalog: DataFrame, bars_per_symbol: int
) -> DataFrame:
    return with_origin(
        "refresh", stage_batch(feed, catalog, bars_per_symbol, keep=["feed_seq"])
    )


def _history_or_empty(store: BarStore, history: DataFrame | None) -> DataFrame:
    if store.exists():
        return store.read()
    return store.spark.createDataFrame([], ddl(BARS)) if history is None else history


def _republish(
    store: BarStore, current: DataFrame, batch: DataFrame, label: str = ""
) -> DataFrame:
    """Merge the batch and publish a new version. Only bars not yet stored need to be bucketed."""
    if store.exists():
        return store.merge(batch, label)
    return store.publish(merge.upsert_bars(current, batch), label)


def _count_changes(batch: DataFrame, store: BarStore, current: DataFrame) -> DataFrame:
    """Return a single row with the fields of a `RefreshReport`."""
    action = col("action")
    product = col("product")
    return merge.change_log(
        batch, store.rivals_of(batch) if store.exists() else current
    ).select(
        count_distinct(product),
        count_distinct(when(action != "same", product)),
        count_if(action == "insert"),
        count_if(action == "update"),
    )
