"""Tests for late data handling and watermark-based state eviction in stateful streams."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlytics.operators.stops import get_trade_intervals
from barlytics.queries import streams_sql
from barlytics.sources import schemas
from barlytics.sources.dataset import Dataset
from barlytics.sources.parquet import stream_parquet
from barlytics.streaming.cross_check import RangeBreaches
from barlytics.streaming.final_bars import EARLY, LATE, FinalBars
from barlytics.streaming.stops import TrailingStops
from tests.comparison import assert_same_rows, run_sql
from tests.event_log import collect_task_metrics
from tests.odd_tables import DEFAULT_MONEY
from tests.rows import (
    make_arrow_table,
    make_bar_rows,
    day,
    make_df,
    to_epoch_nanos,
    write_dataset,
)

# Local midnight at the start of day 1.
MIDNIGHT = datetime(2023, 12, 31, 16)
MINUTES_PER_DAY = 24 * 60


def tick(minute: float, price: float | None, **overrides) -> dict:
    event_time = MIDNIGHT + timedelta(minutes=minute)
    defaults = {
        "tick_id": int(minute),
        "symbol": "A",
        "traded_at": event_time,
        "received_at": event_time,
    }
    return defaults | {"price": price, "volume": 1.0} | overrides


class LandingZone:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema=schemas.TICKS) -> None:
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.rows = stream_parquet(spark, str(folder), schema, files_per_batch=1)

    def land(self, *rows: dict) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / filename)

    def feed(self, stream, *rows: dict) -> int:
        """Write the rows, process all available input and return the number of state rows."""
        self.land(*rows)
        query = stream.start(self.rows)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def ticks(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "ticks")


def make_long_trade(spark, num_days: int):
    positions = make_bar_rows([100] * num_days, book_id=1, position_side=1)
    books = make_df(spark, [{"book_id": 1, "symbol": "A"}], schemas.BOOKS)
    return get_trade_intervals(make_df(spark, positions, schemas.POSITIONS), books)


def test_late_ticks_trigger_earlier_stop(spark, ticks, tmp_path):
    stream = TrailingStops(make_long_trade(spark, 1), f"{tmp_path}/stream")

    def process_ticks(*rows: dict) -> tuple:
        ticks.feed(stream, *rows)
        (stop,) = stream.result().collect()
        return stop.stopped, stop.tick_id, stop.best_price

    assert process_ticks(tick(-1, 500), tick(30, 98), tick(31, 99), tick(60, 98.5)) == (
        False,
        60,
        99,
    )
    assert process_ticks(tick(45, 101), tick(31, 99), tick(MINUTES_PER_DAY, 1)) == (
        True,
        60,
        101,
    )
    assert process_ticks(tick(5, 100)) == (True, 30, 100)


def test_trailing_stops_match_sql_on_out_of_order_random_walks(spark, ticks, tmp_path):
    rng, rows = random.Random(0), []
    for symbol, sigma in (("calm", 0.05), ("wild", 0.9)):
        price = 100.0
        for minute in sorted(
            rng.randrange(6 * MINUTES_PER_DAY) // 3 * 3 for _ in range(1_500)
        ):
            price = round(price + rng.gauss(0, sigma), 1)
            rows.append(tick(minute, price, symbol=symbol, tick_id=len(rows)))
    books = [
        DEFAULT_MONEY | {"book_id": n, "symbol": ("calm", "wild")[n % 3 == 0]}
        for n in range(60)
    ]
    positions = [
        bar | {"position_side": rng.choice([(-1) ** (n // 2)] * 4 + [0, 1])}
        for n in range(60)
        for bar in make_bar_rows([100] * 8, book_id=n)
    ]
    tables = {"trade_ticks": rows, "trading_books": books, "book_positions": positions}
    dataset_dir = write_dataset(tmp_path, **tables)
    dataset = Dataset(spark, dataset_dir)
    for offset in range(3):
        ticks.land(*rows[offset::3], *rng.sample(rows, 50))
    trades = get_trade_intervals(
        dataset.read("book_positions"), dataset.read("trading_books")
    )
    actual = TrailingStops(trades, f"{tmp_path}/stream", slice_seconds=3600).catch_up(
        ticks.rows
    )
    assert_same_rows(actual, run_sql(streams_sql.TRAILING_STOPS, dataset_dir))
    assert actual.select("side", "stopped").distinct().count() == 4


def test_idle_slices_are_evicted_but_still_merge_late_ticks(spark, ticks, tmp_path):
    stream = TrailingStops(
        make_long_trade(spark, 1), f"{tmp_path}/stream", idle_for="0 seconds"
    )
    ticks.land(tick(1, 100), tick(4, 99), tick(5, 99.5), tick(6, 99.8), tick(15, 99.7))
    assert ticks.feed(stream, tick(25, 99.9)) == 1
    assert not stream.result().first().stopped
    assert ticks.feed(stream, tick(3, 101.2), tick(1, 100)) == 1
    (stop,) = stream.result().collect()
    assert (stop.stopped, stop.tick_id, stop.best_price) == (True, 4, 101.2)


def test_watermark_evicts_old_slices_and_keeps_their_summaries(spark, ticks, tmp_path):
    stream = TrailingStops(
        make_long_trade(spark, 9), f"{tmp_path}/stream", max_lateness="2 days"
    )
    future_tick = tick(8 * MINUTES_PER_DAY, 99.5, received_at=MIDNIGHT)
    assert ticks.feed(stream, tick(0, 100), tick(60, 99), future_tick) == 3
    assert ticks.feed(stream, tick(4 * MINUTES_PER_DAY, 99)) == 2
    ticks.feed(stream, tick(1, 150), tick(3 * MINUTES_PER_DAY, 98, tick_id=2**62 + 1))
    (stop,) = stream.result().collect()
    assert (stop.stopped, stop.tick_id, stop.best_price) == (True, 2**62 + 1, 100)


def make_feed_row(
    feed_seq: int, day_number: int, low: float | None, high: float | None
) -> dict:
    start_ns = to_epoch_nanos(MIDNIGHT + timedelta(days=day_number - 1))
    return {
        "feed_seq": feed_seq,
        "datetime": start_ns,
        "symbol": "A",
        "low": low,
        "high": high,
    }


def test_bars_and_ticks_join_in_any_arrival_order_until_watermark_passes(
    spark, ticks, tmp_path
):
    bars = LandingZone(spark, tmp_path / "feed", schemas.FEED)
    stream = RangeBreaches(bars.rows, f"{tmp_path}/stream", max_lateness="3 days")

    def collect_breaches() -> list:
        return sorted(stream.result().select("feed_seq", "below", "above").collect())

    bars.land(make_feed_row(1, 1, 95, 105))
    initial_state_rows = ticks.feed(
        stream, tick(-1, 1), tick(0, 94), tick(9, 105), tick(MINUTES_PER_DAY, 200)
    )
    assert collect_breaches() == [(1, 94, None)]
    bars.land(make_feed_row(2, 2, None, 150), make_feed_row(3, 1, 90, 110))
    ticks.feed(stream, tick(MINUTES_PER_DAY - 0.01, 106))
    assert collect_breaches() == [(1, 94, 106), (2, None, 200)]
    bars.land(make_feed_row(4, 30, 1, 999))
    assert ticks.feed(stream, tick(29 * MINUTES_PER_DAY, 100)) == 3 < initial_state_rows
    assert collect_breaches() == [(1, 94, 106), (2, None, 200)]


def test_finalized_bar_is_evicted_from_state_and_never_updated(spark, ticks, tmp_path):
    stream = FinalBars(spark, f"{tmp_path}/stream")
    future_tick = tick(MINUTES_PER_DAY, 500, received_at=MIDNIGHT)
    initial_ticks = (
        tick(1, 100),
        tick(1, 100),
        tick(4, 102),
        tick(5, 90),
        tick(10, 91),
        tick(2, None),
    )
    # The state holds two open bars and one tick for each.
    assert ticks.feed(stream, *initial_ticks, future_tick) == 4
    assert ticks.feed(stream, tick(3, 1), tick(5, 90), tick(9, 95), tick(30, 80)) == 2
    bars = stream.result().orderBy("bar_start").select("open", "low", "close", "ticks")
    assert bars.collect() == [(100, 100, 102, 2), (90, 90, 95, 2), (91, 91, 91, 1)]
    assert dict(stream.set_aside().select("tick_id", "reason").collect()) == {
        3: LATE,
        MINUTES_PER_DAY: EARLY,
    }


def test_out_of_order_ticks_are_aggregated_once_or_quarantined_after_crash(
    spark, ticks, tmp_path
):
    rng = random.Random(0)
    minutes = sorted(range(200), key=lambda minute: minute + rng.expovariate(1 / 40))
    rows = [tick(minute, 100 + rng.random()) for minute in minutes]
    for start in range(0, 150, 50):
        ticks.land(*rows[start : start + 50])
    ticks.land(*rows[150:], tick(MINUTES_PER_DAY, 100))
    failing_stream, stream = (
        FinalBars(spark, f"{tmp_path}/stream", wait_seconds=300) for _ in range(2)
    )

    def apply_and_crash(batch, batch_id):
        FinalBars.apply_batch(failing_stream, batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("lost before the batch was committed")

    failing_stream.apply_batch = apply_and_crash
    with pytest.raises(StreamingQueryException, match="lost before"):
        failing_stream.catch_up(ticks.rows)
    bars = stream.catch_up(ticks.rows)
    late_tick_ids = {row.tick_id for row in stream.set_aside().collect()}
    assert 0 < len(late_tick_ids) < 100
    accepted_ticks = [row for row in rows if row["tick_id"] not in late_tick_ids]
    dataset_dir = write_dataset(
        tmp_path, trade_ticks=[*accepted_ticks, tick(MINUTES_PER_DAY, 100)]
    )
    assert_same_rows(bars, run_sql(streams_sql.FINAL_BARS, dataset_dir))


def test_bars_and_price_extremes_persist_indefinitely_without_state(
    spark, ticks, tmp_path
):
    bars = LandingZone(spark, tmp_path / "feed", schemas.FEED)
    stream = RangeBreaches(bars.rows, f"{tmp_path}/stream")
    bars.land(make_feed_row(1, 1, 95, 105))
    in_range_ticks = [tick(minute, 100) for minute in range(100, 300)]
    assert (
        ticks.feed(stream, tick(10, 100), tick(20, 94), tick(30, 90), *in_range_ticks)
        == 0
    )
    assert stream.records.read().count() == 3
    bars.land(make_feed_row(2, 1, 92, None), make_feed_row(3, 1, 90, 106))
    assert ticks.feed(stream, tick(15, 106)) == 0
    breaches = stream.result().select("feed_seq", "below", "above", "first_minute")
    assert sorted(breaches.collect()) == [
        (1, 90, 106, MIDNIGHT + timedelta(minutes=15)),
        (2, 90, None, MIDNIGHT + timedelta(minutes=30)),
    ]


def test_late_tick_merges_with_persisted_slice_without_state(spark, ticks, tmp_path):
    stream = TrailingStops(make_long_trade(spark, 1), f"{tmp_path}/stream")
    assert (
        ticks.feed(stream, tick(1, 99), tick(4, 99.1), tick(5, 99.5), tick(15, 99.7))
        == 0
    )
    assert ticks.feed(stream, tick(3, 101.2), tick(1, 99)) == 0
    (stop,) = stream.result().collect()
    assert (stop.stopped, stop.tick_id, stop.best_price) == (True, 4, 101.2)


def test_final_bars_tasks_have_bounded_read_amplification(spark, ticks, tmp_path):
    ticks.land(*(tick(n % 20, 100, tick_id=n) for n in range(20_000)))
    stream = FinalBars(spark, f"{tmp_path}/stream")
    tasks = collect_task_metrics(
        lambda: stream.catch_up(ticks.rows), spark, tmp_path / "log"
    )
    input_bytes = (ticks.folder / "0.parquet").stat().st_size
    assert max(task["Input Metrics"]["Bytes Read"] for task in tasks) <= 2 * input_bytes
    assert [bar.ticks for bar in stream.result().collect()] == [5_000, 5_000]
