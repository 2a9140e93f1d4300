"""Test that streams commit a backlog in a single write, regardless of its file count."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore
from barlytics.sources.parquet import stream_parquet
from barlytics.streaming.feed import CrossoverSignals, FeedUpsert
from barlytics.streaming.live_bias import LiveBias
from barlytics.streaming.ticks import FeedHealth, MinuteBars, TradingSessions
from tests.rows import make_arrow_table, make_bars_df, column, to_epoch_nanos

BASE_TIME = datetime(2024, 6, 3, 2)


def landed(spark, landing_dir, rows, schema):
    """Write one Parquet file per row to a new directory and read it as a stream."""
    landing_dir.mkdir()
    for i, row in enumerate(rows):
        pq.write_table(make_arrow_table([row], schema), landing_dir / f"{i}.parquet")
    return stream_parquet(spark, str(landing_dir), schema)


@pytest.fixture
def many(spark) -> int:
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def ticks(spark, tmp_path, many):
    """Stream ticks with one timestamp and prices 1 to ``many``, plus a duplicate of the first."""
    base_row = {"symbol": "A", "traded_at": BASE_TIME, "received_at": BASE_TIME}
    rows = [base_row | {"tick_id": n, "price": n} for n in (*range(1, many + 1), 1)]
    return landed(spark, tmp_path / "ticks", rows, schemas.TICKS)


@pytest.fixture
def feed(spark, tmp_path, many):
    """Stream revisions of a single bar with close prices from 1 to ``many``."""
    base_row = {"symbol": "A", "datetime": to_epoch_nanos(BASE_TIME)}
    rows = [base_row | {"feed_seq": n, "close": n} for n in range(1, many + 1)]
    return landed(spark, tmp_path / "feed", rows, schemas.FEED)


@pytest.fixture
def store(spark, tmp_path) -> BarStore:
    bar_store = BarStore(spark, f"{tmp_path}/store")
    bar_store.publish(make_bars_df(spark, range(10_001, 10_061)))
    return bar_store


@pytest.fixture
def catalog(spark):
    return make_bars_df(spark, [1]).select("symbol", "exchange", "product")


def test_minute_bars_commits_backlog_once(spark, ticks, many, tmp_path):
    stream = MinuteBars(spark, f"{tmp_path}/stream")
    assert stream.catch_up(ticks).select("open", "close", "ticks").collect() == [
        (1, many, many)
    ]
    assert len(stream.table.versions()) == 1


def test_crossover_signals_commits_backlog_once(store, catalog, feed, many, tmp_path):
    stream = CrossoverSignals(store, catalog, f"{tmp_path}/stream")
    assert stream.catch_up(feed).select("close", "signal").collect() == [(many, -1)]
    assert len(stream.signals.versions()) == 1


def test_trading_sessions_commits_backlog_once(spark, ticks, many, tmp_path):
    stream = TradingSessions(spark, f"{tmp_path}/stream")
    assert stream.catch_up(ticks).select("open", "close", "ticks").collect() == [
        (1, many, many)
    ]
    assert len(stream.table.versions()) == 1


def test_live_bias_commits_backlog_once(spark, store, ticks, many, tmp_path):
    stream = LiveBias(spark, store.root, f"{tmp_path}/stream")
    assert stream.catch_up(ticks).select("price", "ma").collect() == [(many, 10_030.5)]
    assert len(stream.board.versions()) == 1


def test_feed_upsert_commits_backlog_once(store, catalog, feed, many, tmp_path):
    stream = FeedUpsert(store, catalog, f"{tmp_path}/stream")
    assert column(stream.catch_up(feed), "close")[-2:] == [10_060, many]
    assert len(store.versions()) == 2


def test_feed_health_commits_backlog_once(spark, ticks, many, tmp_path):
    stream = FeedHealth(spark, f"{tmp_path}/stream")
    assert stream.catch_up(ticks).select("deliveries", "ticks").collect() == [
        (many + 1, many)
    ]
    assert len(stream.table.versions()) == 1
