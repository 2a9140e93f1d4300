"""Test that incremental reads scale with batch size and that all writers reject stale rows."""

from __future__ import annotations

from datetime import datetime, time, timedelta

import pytest

from barlytics.jobs import store as store_jobs
from barlytics.jobs.replay import DownloadJournal, replay_downloads
from barlytics.jobs.store import StoreFolders
from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore
from barlytics.streaming.feed import CrossoverSignals, FeedUpsert
from barlytics.streaming.ticks import TradingSessions
from tests.event_log import count_rows_read
from tests.rows import make_bar_rows, day, make_df, to_epoch_nanos

SYMBOLS = "ABCD"


@pytest.fixture
def catalog(spark):
    rows = [
        {"symbol": name, "exchange": "EX", "product": f"product {name}"}
        for name in SYMBOLS
    ]
    return make_df(spark, rows, dict.fromkeys(rows[0], "string"))


def make_feed_batch(
    spark, feed_seq: int, day_number: int, close: float, symbols: str = SYMBOLS
):
    """Build a single feed download with one bar per symbol."""
    row = {
        "fetched_at": datetime(2025, 1, 1) + timedelta(hours=feed_seq),
        "datetime": to_epoch_nanos(datetime.combine(day(day_number), time())),
        "close": close,
    }
    rows = [
        row | {"symbol": s, "feed_seq": 10 * feed_seq + n}
        for n, s in enumerate(symbols)
    ]
    return make_df(spark, rows, schemas.FEED)


def make_store(spark, folder, days: int) -> BarStore:
    store = BarStore(spark, f"{folder}/store")
    rows = [bar for symbol in SYMBOLS for bar in make_bar_rows([100.0] * days, symbol)]
    store.publish(make_df(spark, rows, schemas.BARS))
    return store


def get_close_on_day(store: BarStore, day_number: int) -> float:
    (bar,) = (
        store.bars()
        .filter(f"symbol = 'A' AND trade_date = '{day(day_number)}'")
        .collect()
    )
    return bar.close


def make_batch_writer(kind: str, store: BarStore, catalog, folder):
    """Return a function that applies one feed batch to the store."""
    if kind == "update":
        return lambda feed: store_jobs.update_store(feed, catalog, store)
    stream = {"upsert": FeedUpsert, "signals": CrossoverSignals}[kind](
        store, catalog, str(folder)
    )
    return lambda feed: stream.apply_batch(feed, 0)


@pytest.mark.parametrize("kind", ["update", "signals"])
def test_rows_read_per_feed_batch_do_not_grow_with_history(
    kind, spark, catalog, tmp_path
):
    rows_read = []
    for days in (300, 3_000):
        folder = tmp_path / str(days)
        store = make_store(spark, folder, days)
        write_batch = make_batch_writer(kind, store, catalog, folder)
        if kind == "signals":
            write_batch(make_feed_batch(spark, 1, days - 1, 101))
        batch = make_feed_batch(spark, 2, days, 102)
        rows_read.append(
            count_rows_read(lambda: write_batch(batch), spark, folder / "log")
        )
    assert 0 < rows_read[1] <= 1.1 * rows_read[0]

    write_batch(make_feed_batch(spark, 3, 1, 77))
    assert (get_close_on_day(store, 1), get_close_on_day(store, 3_000)) == (77, 102)


def test_replay_commits_each_download_without_scanning_history(
    spark, catalog, tmp_path
):
    store = make_store(spark, tmp_path, 3_000)
    journal = DownloadJournal(spark, f"{tmp_path}/journal")
    first, second, third = (make_feed_batch(spark, n, 1, 100 + n) for n in (1, 2, 4))
    replay_args = (first.union(second).union(third), catalog, store, journal)

    def replay_first_download():
        assert replay_downloads(*replay_args, stop_after=1) == 2

    assert count_rows_read(replay_first_download, spark, tmp_path / "log") == len(
        SYMBOLS
    )
    assert (get_close_on_day(store, 1), len(journal.versions())) == (101, 1)
    assert replay_downloads(*replay_args) == 0
    assert (get_close_on_day(store, 1), len(journal.versions())) == (104, 3)

    assert (
        replay_downloads(make_feed_batch(spark, 3, 1, 103), catalog, store, journal)
        == 0
    )
    assert (get_close_on_day(store, 1), len(journal.versions())) == (104, 4)


def test_rows_read_per_tick_batch_do_not_grow_with_session_count(spark, tmp_path):
    def make_ticks(first_hour: int, hours: int, first_id: int):
        traded_at_sql = (
            f"TIMESTAMP_NTZ '2000-01-01' + (id + {first_hour}) * INTERVAL 1 HOUR"
        )
        return spark.range(0, hours, 1, 1).selectExpr(
            f"id + {first_id} AS tick_id",
            "'A' AS symbol",
            f"{traded_at_sql} AS traded_at",
            "1D AS price",
            "1D AS volume",
            f"TIMESTAMP_NTZ '2025-01-01' + {first_id} * INTERVAL 1 SECOND AS received_at",
        )

    rows_read = []
    for hours in (4_000, 40_000):
        stream = TradingSessions(spark, f"{tmp_path}/{hours}")
        stream.apply_batch(make_ticks(0, hours, 0), 0)
        batch, log_dir = make_ticks(hours, 1, 100_000), tmp_path / f"log-{hours}"
        rows_read.append(
            count_rows_read(lambda: stream.apply_batch(batch, 1), spark, log_dir)
        )
    assert 0 < rows_read[1] <= 1.1 * rows_read[0]

    stream.apply_batch(make_ticks(0, 1, 200_000), 2)
    assert stream.result().orderBy("first_tick").first().ticks == 2


def test_stale_row_does_not_overwrite_streamed_bar_after_batch_jobs(
    spark, catalog, tmp_path
):
    store = make_store(spark, tmp_path, 200)
    folders = StoreFolders.under(str(tmp_path))
    upsert_batch = make_batch_writer("upsert", store, catalog, tmp_path)
    unrelated_batch = make_feed_batch(spark, 20, 200, 1, "B")
    import_line = {"import_seq": 1, "symbol": "B", "date_text": "2020-01-01"}
    import_lines = make_df(spark, [import_line], schemas.IMPORTED_BARS)
    jobs = (
        lambda: store_jobs.refresh_store(unrelated_batch, catalog, folders),
        lambda: store_jobs.update_store(unrelated_batch, catalog, store),
        lambda: store_jobs.merge_imports(import_lines, store, f"{tmp_path}/quarantine"),
        lambda: store_jobs.restore_snapshot(store, folders.snapshots),
    )
    upsert_batch(make_feed_batch(spark, 10, 1, 200, "A"))
    for job in jobs:
        job()
        upsert_batch(make_feed_batch(spark, 5, 1, 50, "A"))
        assert get_close_on_day(store, 1) == 200


def test_stale_row_does_not_overwrite_bar_updated_with_same_values(
    spark, catalog, tmp_path
):
    store = make_store(spark, tmp_path, 2)
    for feed_seq in (1, 10):
        store_jobs.update_store(
            make_feed_batch(spark, feed_seq, 2, 200), catalog, store
        )
    make_batch_writer("upsert", store, catalog, tmp_path)(
        make_feed_batch(spark, 5, 2, 50)
    )
    assert get_close_on_day(store, 2) == 200
