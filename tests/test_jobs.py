"""Tests for job outputs, idempotency and recovery after a failure."""

from __future__ import annotations

from datetime import datetime, time

import pytest
from pyspark.sql.functions import col, when

from barlytics.jobs import backtests, intake, nightly
from barlytics.jobs import store as store_jobs
from barlytics.jobs.indicators import IndicatorTable
from barlytics.jobs.replay import DownloadJournal, replay_downloads
from barlytics.jobs.store import LoadReport, RefreshReport, StoreFolders
from barlytics.operators.merge import upsert_bars
from barlytics.operators.strategies import Strategy, dual_average
from barlytics.plans import backtest, sweep
from barlytics.plans.refresh import refresh_bars
from barlytics.queries import backtests_sql, signals_sql, store_sql
from barlytics.queries.feed import read_feed_and_catalog
from barlytics.queries.store import create_seeded_store, staged_batch
from barlytics.settings import BacktestSettings, MoneySettings
from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore
from barlytics.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_bar_rows, make_bars_df, column, day, make_df, to_epoch_nanos


class SimulatedCrash(Exception):
    """Simulates a node failure or a killed job."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def closes(bars) -> list[tuple]:
    return sorted((row.symbol, row.trade_date.day, row.close) for row in bars.collect())


def read_published(spark, root):
    return VersionedTable(spark, str(root)).read()


@pytest.fixture
def history(spark):
    return make_df(
        spark, make_bar_rows([10, 11], "A") + make_bar_rows([20], "B"), schemas.BARS
    )


@pytest.fixture
def catalog(spark):
    rows = [(symbol, "EX", f"product {symbol}") for symbol in "ABC"]
    return spark.createDataFrame(rows, ["symbol", "exchange", "product"])


@pytest.fixture
def feed(spark):
    bars = [
        *make_bar_rows([10, 99, 12], "A"),
        *make_bar_rows([10, None, 13], "A"),
        *make_bar_rows([20], "B"),
        *make_bar_rows([30], "C"),
        *make_bar_rows([30, 31], "C", volume=0)[1:],
        *make_bar_rows([40], "uncatalogued"),
    ]
    rows = [
        bar
        | {
            "feed_seq": seq,
            "datetime": to_epoch_nanos(datetime.combine(bar["trade_date"], time())),
        }
        for seq, bar in enumerate(bars)
    ]
    return make_df(spark, rows, schemas.FEED)


@pytest.fixture
def folders(tmp_path) -> StoreFolders:
    return StoreFolders.under(str(tmp_path))


EXPECTED_REFRESHED_BARS = [
    ("A", 1, 10),
    ("A", 2, None),
    ("A", 3, 13),
    ("B", 1, 20),
    ("C", 1, 30),
]


def test_refresh_is_idempotent_and_can_be_rolled_back(
    spark, history, feed, catalog, folders
):
    store = BarStore(spark, folders.store)
    first_report = store_jobs.refresh_store(feed, catalog, folders, history=history)
    assert (first_report, closes(store.bars())) == (
        RefreshReport(3, 2, 2, 1),
        EXPECTED_REFRESHED_BARS,
    )
    second_report = store_jobs.refresh_store(feed, catalog, folders)
    assert (second_report, closes(store.bars())) == (
        RefreshReport(3, 0, 0, 0),
        EXPECTED_REFRESHED_BARS,
    )

    store_jobs.restore_snapshot(store, folders.snapshots, number=1)
    assert closes(store.bars()) == closes(history)
    assert len(BarStore(spark, folders.snapshots).versions()) == 2
    with pytest.raises(LookupError):
        store_jobs.restore_snapshot(store, folders.snapshots, number=3)


def test_update_writes_only_fetched_bars(spark, history, feed, catalog, folders):
    store = BarStore(spark, folders.store)
    store.publish(history)
    report = store_jobs.update_store(feed, catalog, store)
    assert (report, closes(store.bars())) == (
        RefreshReport(3, 2, 2, 1),
        EXPECTED_REFRESHED_BARS,
    )
    written_df = spark.read.parquet(store.latest().path)
    assert sorted(row.feed_seq for row in written_df.collect()) == [3, 4, 5, 6, 7]
    assert closes(store.bars(as_of=1)) == closes(history)


def test_complete_only_prevents_overwrite_by_incomplete_bar(history, feed, catalog):
    assert ("A", 2, 11) in closes(
        refresh_bars(history, feed, catalog, complete_only=True)
    )


def test_empty_feed_leaves_store_unchanged(spark, history, feed, catalog, folders):
    report = store_jobs.refresh_store(feed.limit(0), catalog, folders, history=history)
    assert report == RefreshReport(0, 0, 0, 0)
    assert closes(BarStore(spark, folders.store).bars()) == closes(history)


def test_snapshot_failure_aborts_refresh(
    spark, history, feed, catalog, folders, tmp_path
):
    store = BarStore(spark, folders.store)
    store.publish(history)
    (tmp_path / "snapshots").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="snapshots"):
        store_jobs.refresh_store(feed, catalog, folders)
    assert closes(store.bars()) == closes(history)


def test_staging_keeps_latest_dates_and_replaces_previous_batch(
    spark, feed, catalog, folders
):
    store_jobs.stage_feed(feed, catalog, folders.staging)
    store_jobs.stage_feed(feed, catalog, folders.staging, bars_per_symbol=1)
    assert closes(read_published(spark, folders.staging)) == [
        ("A", 3, 13),
        ("B", 1, 20),
    ]


def test_initial_load_reports_dropped_rows_and_fails_if_store_exists(
    spark, feed, catalog, folders
):
    store = BarStore(spark, folders.store)
    assert store_jobs.load_initial_store(feed, catalog, store) == LoadReport(4, 1, 1)
    assert closes(store.bars()) == [
        bar for bar in EXPECTED_REFRESHED_BARS if None not in bar
    ]
    with pytest.raises(FileExistsError):
        store_jobs.load_initial_store(feed, catalog, store)


def test_import_quarantines_invalid_rows_and_retains_previous_version(
    spark, history, tmp_path
):
    raw_keys = [
        ("A", "2024/01/02"),
        ("A", "20240102"),
        ("A", "2024-02-30"),
        (None, "2024-01-01"),
    ]
    rows = [
        {"import_seq": seq, "symbol": symbol, "date_text": date_text, "close": seq}
        for seq, (symbol, date_text) in enumerate(raw_keys)
    ]
    store = BarStore(spark, f"{tmp_path}/store")
    quarantine_path = f"{tmp_path}/quarantine"
    store.publish(history)
    for _ in range(2):
        store_jobs.merge_imports(
            make_df(spark, rows, schemas.IMPORTED_BARS), store, quarantine_path
        )
        assert closes(store.bars()) == [("A", 1, 10), ("A", 2, 1), ("B", 1, 20)]
    reasons = (
        read_published(spark, quarantine_path).select("import_seq", "reason").collect()
    )
    assert sorted(map(tuple, reasons)) == [(2, "bad_date"), (3, "no_symbol")]
    assert closes(store.bars(as_of=1)) == closes(history)


def test_replay_resumes_after_interruption(spark, odd, odd_dir, tmp_path, monkeypatch):
    store = create_seeded_store(odd)
    journal = DownloadJournal(spark, str(tmp_path))
    replay_args = (*read_feed_and_catalog(odd), store, journal)
    assert replay_downloads(*replay_args, stop_after=5) == 8
    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(journal, "upsert", stop)
        replay_downloads(*replay_args)
    assert replay_downloads(*replay_args) == 0
    assert_same_rows(
        store.read().select(*schemas.BAR_COLUMNS, "fetched_at"),
        run_sql(store_sql.REPLAYED_STORE, odd_dir),
    )
    versions = store.versions()
    assert versions[-1].number == 1 + 13
    assert replay_downloads(*replay_args) == 0
    assert (store.versions(), journal.read().count(), len(journal.versions())) == (
        versions,
        13,
        13,
    )


def test_nightly_pipeline_resumes_without_repeating_refresh(
    spark, history, feed, catalog, folders, tmp_path, monkeypatch
):
    def run_pipeline():
        return nightly.run_nightly(
            feed, catalog, folders, str(tmp_path), "monday", history=history
        )

    for stage in ("refresh_store", "publish"):
        with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
            patcher.setattr(nightly, stage, stop)
            run_pipeline()
        assert not (tmp_path / "report").exists()
    assert {row.symbol: row.last_date for row in run_pipeline().collect()} == {
        "A": day(3),
        "B": day(1),
        "C": day(1),
    }
    assert len(BarStore(spark, folders.store).versions()) == 1


def test_repeated_indicator_update_matches_full_recompute(
    spark, odd, odd_dir, tmp_path
):
    table = IndicatorTable(spark, str(tmp_path))
    batch = staged_batch(odd)
    table.rebuild(odd.bars())
    for _ in range(2):
        table.update(upsert_bars(odd.bars(), batch), batch)
    assert_same_rows(table.read(), run_sql(signals_sql.REFRESHED_INDICATORS, odd_dir))


def test_indicator_table_supports_custom_window_lengths(spark, history, tmp_path):
    table = IndicatorTable(spark, str(tmp_path), [2])
    batch = make_bars_df(spark, [10, 20, 40])
    table.rebuild(history)
    table.update(upsert_bars(history, batch), batch)
    assert column(table.read().filter("symbol = 'A'"), "ma2") == [None, 15, 30]
    with pytest.raises(ValueError, match="other average lengths"):
        IndicatorTable(spark, str(tmp_path)).update(history, batch)


def test_every_feed_row_is_either_accepted_or_quarantined(spark, odd, tmp_path):
    feed, catalog = read_feed_and_catalog(odd)
    quarantined_df = intake.validate_feed(feed, catalog, str(tmp_path))
    accepted_df = read_published(spark, tmp_path / "accepted")
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("reason")), feed.distinct()
    )
    reason_counts = dict(read_published(spark, tmp_path / "reasons").collect())
    assert (len(reason_counts), sum(reason_counts.values())) == (
        7,
        quarantined_df.count(),
    )


def test_rejected_catalog_documents_are_reported(spark, odd, tmp_path):
    intake.publish_catalog(odd.read("catalog_docs"), str(tmp_path))
    assert read_published(spark, tmp_path / "rejected_documents").count() == 11


def test_single_product_backtest_publishes_drawdowns(spark, odd, tmp_path):
    settings = BacktestSettings(commodity="product 0")
    report = backtests.run_backtest(odd.bars(), str(tmp_path), settings)
    assert {row.symbol for row in report.collect()} == {"X.a", "X.A"}
    assert_same_rows(
        read_published(spark, tmp_path / "drawdowns").select(
            "symbol", "days", "lowest"
        ),
        report.selectExpr("symbol", "bars AS days", "max_drawdown AS lowest"),
    )


def test_rerunning_requests_does_not_duplicate_reports_or_rejections(
    spark, odd, odd_dir, tmp_path
):
    for _ in range(2):
        backtests.run_requests(odd.bars(), odd.read("run_configs"), str(tmp_path))
    reports = read_published(spark, tmp_path / "report")
    assert_same_rows(reports, run_sql(backtests_sql.REQUEST_REPORTS, odd_dir))
    assert_same_rows(
        read_published(spark, tmp_path / "rejected").select(
            "run_id", "verdict", "missing_key"
        ),
        run_sql(
            f"{backtests_sql.REQUEST_VALIDATION_RESULTS} WHERE verdict <> 'ok'", odd_dir
        ),
    )


def test_requests_run_with_aqe_disabled(configure, odd, odd_dir, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    reports = backtests.run_requests(odd.bars(), odd.read("run_configs"), str(tmp_path))
    assert_same_rows(reports, run_sql(backtests_sql.REQUEST_REPORTS, odd_dir))


def test_sweep_supports_custom_strategy_and_parameters(odd, tmp_path):
    def buy_dips(bars, _series):
        return bars.withColumn("signal", when(col("bias3") < col("dip"), 1))

    dip_threshold = when(col("grid_id") == 9, -0.001).otherwise(-1000.0)
    grid = odd.read("param_grid").filter("n = 5").withColumn("dip", dip_threshold)
    report = backtests.run_sweep(
        odd.bars(), grid, str(tmp_path), Strategy(buy_dips, (3,))
    )
    assert dict(report.groupBy("grid_id").max("trades").collect()) == {9: 1, 8: 0}


def test_sweep_run_matches_standalone_backtest(odd):
    grid = odd.read("param_grid").filter("n = 21")
    params = grid.first()
    money = MoneySettings(invest_ratio=params.invest_ratio)
    settings = BacktestSettings(params.date_start, params.date_end, money=money)
    strategy = dual_average(5, 30)
    sweep_df = sweep.evaluate_strategies(odd.bars(), grid, strategy, bases=["auto"])
    standalone_df = backtest.report(
        backtest.equity_curves(odd.bars(), settings, strategy)
    )
    assert_same_rows(
        sweep_df.drop("grid_id", "basis"),
        standalone_df.drop("compounded_equity"),
        tolerance=0,
    )


def test_sweep_exceeding_max_shared_lengths_matches_sql(odd, odd_dir, monkeypatch):
    monkeypatch.setattr(sweep, "MAX_SHARED_LENGTHS", 1)
    reports = sweep.evaluate_strategies(odd.bars(), odd.read("param_grid"))
    assert_same_rows(reports, run_sql(backtests_sql.SWEEP_REPORTS, odd_dir))


def test_invalid_supplied_signals_are_reported(spark, history, tmp_path):
    signals = [("A", 1, 1), ("A", 2, 99), ("A", 3, 1), ("a", 1, 1), ("B", 1, None)]
    rows = [
        {
            "signal_id": i,
            "strategy": "s",
            "symbol": symbol,
            "trade_date": day(n),
            "signal": signal,
        }
        for i, (symbol, n, signal) in enumerate(signals)
    ]
    backtests.run_supplied_signals(
        history, make_df(spark, rows * 2, schemas.SIGNALS), str(tmp_path)
    )
    problems = read_published(spark, tmp_path / "doubtful_signals").select(
        "signal_id", "problem"
    )
    assert sorted(problems.collect()) == [
        (1, "unknown_value"),
        (2, "no_bar"),
        (3, "no_bar"),
    ]
