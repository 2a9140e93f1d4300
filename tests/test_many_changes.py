"""Tests that reads with many pending changes neither collect their keys nor shuffle history."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, rand

from barlytics.sources.bar_store import BarStore
from barlytics.sources.schemas import PRICE_COLUMNS
from tests.event_log import collect_task_metrics

CONTRACTS, DAYS, REVISED_DAYS = 40, 5_000, 1_000


def random_bars(spark, start_day: int, end_day: int, volume: float):
    """Generate bars for all contracts, with random prices that do not compress."""
    symbol = (col("id") % CONTRACTS).cast("string")
    return spark.range(
        start_day * CONTRACTS, end_day * CONTRACTS, numPartitions=1
    ).select(
        date_from_unix_date(floor(col("id") / CONTRACTS).cast("int")).alias(
            "trade_date"
        ),
        *(symbol.alias(name) for name in ("exchange", "product", "symbol")),
        *(rand(seed).alias(name) for seed, name in enumerate(PRICE_COLUMNS)),
        lit(volume).alias("volume"),
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> BarStore:
    """Build a store, then update its last days, delete the preceding day and insert a new one."""
    bar_store = BarStore(spark, str(tmp_path_factory.mktemp("store")))
    start_day = DAYS - REVISED_DAYS
    bar_store.publish(random_bars(spark, 0, DAYS, 1.0))
    deleted_bars = random_bars(spark, start_day - 1, start_day, 1.0)
    bar_store.upsert(
        random_bars(spark, start_day, DAYS + 1, 2.0), replacing=deleted_bars
    )
    return bar_store


def assert_revised(bars) -> None:
    days_by_volume = {1.0: DAYS - REVISED_DAYS - 1, 2.0: REVISED_DAYS + 1}
    actual = dict(bars.groupBy("volume").count().collect())
    assert actual == {
        volume: count * CONTRACTS for volume, count in days_by_volume.items()
    }


def test_large_change_set_keys_are_not_collected_to_driver(spark, store, tmp_path):
    start_dates = random_bars(spark, 0, 1, 1.0).select(
        "symbol", col("trade_date").alias("since")
    )
    tasks = collect_task_metrics(
        lambda: assert_revised(store.bars_since(start_dates, 60)),
        spark,
        tmp_path / "log",
    )
    assert max(task["Result Size"] for task in tasks) < 30_000


def test_bars_before_large_change_set_are_not_shuffled(
    spark, store, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = collect_task_metrics(
        lambda: assert_revised(store.read()), spark, tmp_path / "log"
    )
    shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled_rows < 4 * REVISED_DAYS * CONTRACTS
