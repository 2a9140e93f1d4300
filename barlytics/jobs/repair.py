"""Job that repairs invalid and missing bars in a store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barlytics.operators.repair import (
    KEPT,
    QUARANTINED,
    repair_bars,
    find_replacement_bars,
)
from barlytics.session import new_work_folder, write_pass
from barlytics.sources.bar_store import BarStore
from barlytics.sources.schemas import BAR_COLUMNS
from barlytics.sources.versioned import publish

log = logging.getLogger(__name__)


def repair_store(
    store: BarStore, feed: DataFrame, export_lines: DataFrame, out: str
) -> DataFrame:
    """Repair the store from feed rows and export lines, and return the action taken for each bar.

    Unrepairable bars are written to ``quarantine`` under ``out``, and row counts per action and
    source to ``counts``. The store is published last, so no bar is removed before it has been
    quarantined. The pre-repair version remains readable.
    """
    repaired = repair_bars(store.read(), find_replacement_bars(feed, export_lines))
    results = write_pass(repaired, new_work_folder(store.spark, "repair"))
    action = col("action")
    publish(
        results.filter(action == QUARANTINED).drop("action", "source"),
        f"{out}/quarantine",
    )
    counts = publish(results.groupBy("action", "source").count(), f"{out}/counts")

    origin = when(action == KEPT, col("origin")).otherwise("repair")
    valid_bars = results.filter(action != QUARANTINED).withColumn("origin", origin)
    store.publish(valid_bars.drop("action", "source"))
    log.info("repaired %s: %s", store.root, sorted(map(tuple, counts.collect())))
    return results.select(*BAR_COLUMNS, "action", "source")
