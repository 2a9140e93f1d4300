"""Task count scales with row count, so that task size stays bounded."""

from __future__ import annotations

from datetime import datetime

import pytest

from barlytics.operators.indicators import with_ema
from barlytics.operators.volume_bars import volume_bars
from barlytics.plans import selection, studies
from barlytics.sources import schemas
from barlytics.sources.bar_store import choose_bucket_count
from barlytics.sources.exports import read_exports, write_exports
from tests.event_log import collect_task_metrics
from tests.rows import make_bar_rows, make_bars_df, column, make_df

CONTRACTS, DAYS = 800, 8
BAR_COUNT = CONTRACTS * DAYS


@pytest.fixture
def bars(spark, monkeypatch):
    """Return enough bars for 32 tasks, more than the session's shuffle partition count."""
    monkeypatch.setattr(
        "barlytics.operators.partitioning.ROWS_PER_TASK", BAR_COUNT // 32
    )
    rows = [
        bar for n in range(CONTRACTS) for bar in make_bar_rows([100] * DAYS, f"S{n}")
    ]
    return make_df(spark, rows, schemas.BARS)


def max_task_shuffle_rows(df, base_dir) -> int:
    """Collect ``df`` and return the maximum number of shuffle records read by any task."""
    tasks = collect_task_metrics(df.collect, df.sparkSession, base_dir / "log")
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_overfit_rate_partitions_scale_with_row_count(bars, tmp_path):
    rates = selection.overfit_rate(selection.curves_per_length(bars, (2, 3)))
    assert max_task_shuffle_rows(rates, tmp_path) <= BAR_COUNT / 28


def test_walk_forward_partitions_scale_with_row_count(bars, tmp_path):
    yearly_df = selection.walk_forward(selection.curves_per_length(bars, (2, 3)))
    assert max_task_shuffle_rows(yearly_df, tmp_path) <= BAR_COUNT / 28


def test_ema_partitions_scale_with_row_count(bars, tmp_path):
    assert max_task_shuffle_rows(with_ema(bars, 3), tmp_path) <= BAR_COUNT / 16


def test_exports_are_written_and_numbered_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barlytics.sources.exports.LINES_PER_FILE", 500)
    monkeypatch.setattr("barlytics.sources.exports.BYTES_PER_RANGE", 4_000)
    export_dir = tmp_path / "csv"
    closes = list(range(2_000))
    write_exports(make_bars_df(spark, closes).coalesce(1), str(export_dir))
    assert len(list(export_dir.glob("*.csv"))) == 4

    def assert_round_trip():
        lines = read_exports(spark, str(export_dir), multi_line=True).select(
            "import_seq", "close"
        )
        assert sorted(lines.collect()) == list(enumerate(closes, start=1))

    tasks = collect_task_metrics(assert_round_trip, spark, tmp_path / "log")
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) <= 125
    )


@pytest.mark.parametrize("count", [3_000_000, 30_000_000, 200_000_000])
def test_new_store_bucket_holds_at_most_one_million_bars(count):
    assert 250_000 < count / choose_bucket_count(count) <= 1_000_000


def test_volume_bars_handle_multiple_periods_per_arrow_batch(spark, configure, capsys):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        {
            "tick_id": n,
            "symbol": symbol,
            "traded_at": datetime(2024, 1, 1, n // 3),
            "price": n + 1,
        }
        for symbol in "AB"
        for n in range(30)
    ]
    bars_df = volume_bars(
        make_df(spark, [row | {"volume": 1} for row in rows], schemas.TICKS), 2
    )
    bars_df.explain()
    assert "MapInArrow" in capsys.readouterr().out
    actual = bars_df.orderBy("symbol", "open").select("bar", "ticks").collect()
    assert actual == [(0, 2), (1, 1)] * 20


def test_breadth_partitions_scale_with_row_count(bars, tmp_path):
    breadth_df = studies.breadth(bars)
    assert max_task_shuffle_rows(breadth_df, tmp_path) <= BAR_COUNT / 12
    assert column(breadth_df, "symbols") == [CONTRACTS] * DAYS
