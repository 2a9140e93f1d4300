"""Job that replays a backlog of downloads into the bar store."""

from __future__ import annotations

import logging
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from barlytics.operators.merge import filter_newer_than_stored
from barlytics.plans.refresh import stage_batch
from barlytics.session import materialize, new_work_folder
from barlytics.settings import REFRESH_BARS
from barlytics.sources import files
from barlytics.sources.bar_store import BarStore, with_origin
from barlytics.sources.versioned import MAX_PENDING_CHANGES, VersionedTable

log = logging.getLogger(__name__)


class DownloadJournal(VersionedTable):
    """Persistent log of the downloads that have been applied to a store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["fetched_at"])

    def lacking(self, downloads: DataFrame) -> DataFrame:
        """Return unapplied downloads, flagged ``overtaken`` if a newer one was already applied."""
        if not self.exists():
            return downloads.withColumn("overtaken", lit(False))
        applied = self.read()
        is_late = col("fetched_at") < applied.select(F.max("fetched_at")).scalar()
        return downloads.join(applied, self.keys, "left_anti").withColumn(
            "overtaken", is_late
        )


def replay_downloads(
    feed: DataFrame,
    catalog: DataFrame,
    store: BarStore,
    journal: DownloadJournal,
    bars_per_symbol: int = REFRESH_BARS,
    stop_after: int | None = None,
) -> int:
    """Apply each download missing from ``journal`` as a separate refresh, oldest first.

    The feed is staged once, partitioned by download. Each download then commits one store version
    and one journal version without reading the history. A run interrupted between the two writes
    performs only the journal write on resume. A late-arriving download does not overwrite bars
    from newer downloads. The store is compacted once the backlog is cleared.

    Returns the number of pending downloads, which is 0 unless ``stop_after`` limited the run.
    """
    id_col = md5(col("fetched_at").cast("string")).alias("download")
    backlog = materialize(
        journal.lacking(feed.select("fetched_at").distinct()).select("*", id_col)
    )
    num_pending = backlog.count()
    pending_rows = feed.join(backlog, "fetched_at", "left_semi")
    staged = stage_batch(
        pending_rows, catalog, bars_per_symbol, per=["fetched_at"], keep=["feed_seq"]
    )
    staging_dir = new_work_folder(store.spark, "downloads")
    staged.select("*", id_col).write.partitionBy("download").parquet(staging_dir)

    sorted_backlog = backlog.orderBy("fetched_at").select("download", "overtaken")
    for download_id, is_late in islice(sorted_backlog.toLocalIterator(), stop_after):
        paths = files.glob(
            store.spark, f"{files.escape_glob(staging_dir)}/download={download_id}"
        )
        batch = store.spark.read.schema(staged.schema).parquet(*paths)
        if is_late:
            batch = filter_newer_than_stored(
                batch, store.rivals_of(batch), "fetched_at"
            )
        latest_version = store.latest()
        if latest_version is None or latest_version.label != download_id:
            store.upsert(with_origin("refresh", batch), download_id)
        journal.upsert(
            backlog.filter(col("download") == download_id).select("fetched_at")
        )
        for table in (store, journal):
            table.tidy(MAX_PENDING_CHANGES)
        num_pending -= 1
        log.info("%d downloads left to apply to %s", num_pending, store.root)
    if not num_pending and store.exists():
        store.compact()
    return num_pending
