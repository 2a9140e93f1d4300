"""Test that streams produce the same table regardless of batching, arrival order or restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from barlytics.operators.stops import get_trade_intervals
from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore
from barlytics.sources.dataset import Dataset
from barlytics.sources.parquet import stream_parquet
from barlytics.streaming.feed import CrossoverSignals
from barlytics.streaming.live_bias import LiveBias
from barlytics.streaming.risk import LiquidationAlerts
from barlytics.streaming.ticks import FeedHealth, TradingSessions
from tests.event_log import count_rows_read
from tests.odd_tables import DEFAULT_MONEY
from tests.rows import (
    make_arrow_table,
    make_bar_rows,
    make_bars_df,
    make_df,
    to_epoch_nanos,
    records,
)

EVENT_ORDER_COLUMNS = {"feed_bars": "feed_seq", "trade_ticks": "traded_at"}


def deliveries(table):
    """Split a table into four batches: two in-order halves, late rows, then duplicates."""
    indices = range(table.num_rows)
    on_time = [i for i in indices if i % 7]
    midpoint = len(on_time) // 2
    batches = on_time[:midpoint], on_time[midpoint:], indices[::7], indices[:midpoint:5]
    return [table.take(list(batch)) for batch in batches]


def land_tick(landing_dir, name: str, tick_id: int, symbol: str = "A") -> None:
    event_time = datetime(2024, 2, 1, 1, 0, tick_id)
    row = {
        "tick_id": tick_id,
        "symbol": symbol,
        "traded_at": event_time,
        "received_at": event_time,
        "price": 1,
    }
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table([row], schemas.TICKS), landing_dir / f".{name}")
    (landing_dir / f".{name}").rename(landing_dir / f"{name}.parquet")


def test_backlog_uses_bounded_batches_and_counts_duplicates_across_batches(
    spark, tmp_path
):
    for name, tick_id in (("first", 1), ("second", 2), ("first-again", 1)):
        land_tick(tmp_path / "trade_ticks.parquet", name, tick_id)
    stream = FeedHealth(spark, f"{tmp_path}/stream")
    health = stream.catch_up(
        Dataset(spark, str(tmp_path)).stream("trade_ticks", 1)
    ).first()
    assert (len(stream.table.versions()), health.deliveries, health.ticks) == (3, 3, 2)


def test_live_bias_picks_up_store_updates_while_running(spark, tmp_path):
    store = BarStore(spark, f"{tmp_path}/store")
    landing_dir = tmp_path / "landed"
    store.publish(make_bars_df(spark, [100, 100]))
    land_tick(landing_dir, "first", 1)
    stream = LiveBias(spark, store.root, f"{tmp_path}/stream", length=2)
    query = stream.start(
        stream_parquet(spark, str(landing_dir), schemas.TICKS), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert stream.result().first().ma == 100
        store.upsert(make_bars_df(spark, [100, 100, 200]))
        land_tick(landing_dir, "second", 2, symbol="B")
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(stream.result().select("symbol", "ma").collect()) == {
        "A": 150,
        "B": None,
    }


def test_live_bias_detects_modified_parquet_file_with_same_size(spark, tmp_path):
    path = tmp_path / "bars.parquet"
    landing_dir = tmp_path / "landed"
    stream = LiveBias(spark, str(path), f"{tmp_path}/stream", length=2)
    file_sizes = set()
    for revision, close in enumerate([100, 300], start=1):
        pq.write_table(
            make_arrow_table(make_bar_rows([close] * 2), schemas.BARS),
            path,
            compression="none",
        )
        os.utime(path, (revision, revision))
        file_sizes.add(path.stat().st_size)
        land_tick(landing_dir, str(revision), revision)
        result = stream.catch_up(stream_parquet(spark, str(landing_dir), schemas.TICKS))
        assert result.first().ma == close
    assert len(file_sizes) == 1


def test_late_tick_merges_two_sessions(spark, tmp_path):
    def make_ticks_df(*minutes):
        event_times = {
            n: datetime(2025, 3, 18, 15) + timedelta(minutes=n) for n in minutes
        }
        rows = [
            {
                "tick_id": n,
                "symbol": "A",
                "traded_at": ts,
                "received_at": ts,
                "price": n + 1,
            }
            for n, ts in event_times.items()
        ]
        return make_df(spark, rows, schemas.TICKS)

    stream = TradingSessions(spark, str(tmp_path))
    stream.apply_batch(make_ticks_df(0, 60, 91), 0)
    assert stream.result().count() == 3
    stream.apply_batch(make_ticks_df(30, 60), 1)
    sessions = stream.result().select("open", "close", "ticks").collect()
    assert sorted(sessions) == [(1, 61, 3), (92, 92, 1)]


def test_signals_resume_from_last_row_and_revised_bar_retracts_signal(spark, tmp_path):
    store = BarStore(spark, f"{tmp_path}/store")
    store.publish(make_bars_df(spark, [*range(200, 130, -1), *range(300, 400)]))
    catalog = spark.createDataFrame(
        [("A", "EX", "product A")], ["symbol", "exchange", "product"]
    )
    stream = CrossoverSignals(store, catalog, str(tmp_path))

    def process_bar(feed_seq, day_number, close):
        start_ns = to_epoch_nanos(datetime(2023, 12, 31) + timedelta(days=day_number))
        row = {
            "feed_seq": feed_seq,
            "datetime": start_ns,
            "symbol": "A",
            "close": close,
        }
        stream.apply_batch(make_df(spark, [row], schemas.FEED), feed_seq)
        return [
            (row["signal"], row["next_side"])
            for row in records(stream.result(), "trade_date")
        ]

    assert process_bar(0, 171, 400) == [(None, 1)]
    assert process_bar(1, 172, 100) == [(None, 1), (-1, -1)]
    assert process_bar(2, 172, 401) == [(None, 1), (None, 1)]


def test_late_position_retracts_alert(spark, tmp_path):
    books = make_df(
        spark, [DEFAULT_MONEY | {"book_id": 1, "invest_ratio": 0.5}], schemas.BOOKS
    )
    entry_bar, late_bar, crash_bar = make_bar_rows(
        [100, 100, 50], book_id=1, position_side=1
    )
    stream = LiquidationAlerts(books, str(tmp_path))
    stream.apply_batch(make_df(spark, [entry_bar, crash_bar], schemas.POSITIONS), 0)
    assert stream.result().first().cause == "margin"
    stream.apply_batch(
        make_df(spark, [late_bar | {"position_side": 0}], schemas.POSITIONS), 1
    )
    assert stream.result().count() == 0


def test_rows_read_per_position_batch_do_not_scale_with_trade_history(spark, tmp_path):
    books = [
        DEFAULT_MONEY | {"book_id": book_id, "invest_ratio": 0.5}
        for book_id in range(4)
    ]
    rows_read = []
    for num_days in (1_000, 10_000):
        rows = [
            bar | {"book_id": book["book_id"], "position_side": (-1) ** (i // 2)}
            for i, bar in enumerate(make_bar_rows([100] * (num_days + 1) + [50]))
            for book in books
        ]
        history_df = make_df(spark, rows[:-4], schemas.POSITIONS).coalesce(1)
        batch_df = make_df(spark, rows[-4:], schemas.POSITIONS)
        stream = LiquidationAlerts(
            make_df(spark, books, schemas.BOOKS), f"{tmp_path}/{num_days}"
        )
        stream.apply_batch(history_df, 0)
        log_path = tmp_path / f"log-{num_days}"
        rows_read.append(
            count_rows_read(partial(stream.apply_batch, batch_df, 1), spark, log_path)
        )
        assert stream.result().count() == len(books)
    assert rows_read[1] <= 1.2 * rows_read[0]
