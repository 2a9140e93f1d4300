"""Tests for the CLI commands, run in typical operational sequences."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from pkgutil import resolve_name
from unittest.mock import create_autospec

import pytest

from barlytics import cli
from barlytics.queries import (
    backtests_sql,
    shared_sql,
    store_sql,
    streams_sql,
    ticks_sql,
)
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.sources.versioned import VersionedTable
from barlytics.streaming.risk import DrawdownMonitor
from tests.comparison import assert_same_rows, run_sql


def run(command: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([command, *flags])


def test_refresh_backtest_and_restore(spark, odd, tmp_path, capsys):
    store = f"{tmp_path}/store"
    snapshots = f"{tmp_path}/snapshots"
    inputs = {"feed": odd.path("feed_bars"), "catalog": odd.path("catalog_docs")}
    folders = {"store": store, "snapshots": snapshots, "staging": tmp_path / "staging"}
    run("refresh", **inputs, **folders, history=odd.path("daily_bars"))
    assert_same_rows(
        scan_bars(spark, store), run_sql(store_sql.REFRESHED_STORE, odd.folder)
    )

    run(
        "backtest",
        store=store,
        out=tmp_path,
        product="product 0",
        strategy="dual-average",
    )
    assert VersionedTable(spark, f"{tmp_path}/report").read().count() == 2
    assert "annual_return_text" in capsys.readouterr().out

    run("restore", store=store, snapshots=snapshots)
    assert_same_rows(
        scan_bars(spark, store), run_sql(shared_sql.STORED_BARS, odd.folder)
    )


def test_batch_jobs_and_stream_share_one_store(spark, odd, tmp_path):
    store = {"store": f"{tmp_path}/store"}
    inputs = {
        "feed": odd.path("feed_bars"),
        "catalog": odd.path("catalog_docs"),
        **store,
    }
    run("load", **inputs)
    run("update", **inputs)
    run(
        "import",
        **store,
        lines=odd.path("imported_bars"),
        quarantine=tmp_path / "quarantine",
    )
    run("stream-feed", **inputs, out=tmp_path / "stream")
    run("compact", **store)
    feed_bars = BarStore(spark, store["store"]).read().dropna(subset="feed_seq")
    expected = run_sql(
        f"FROM ({streams_sql.STREAMED_STORE}) WHERE feed_seq NOTNULL", odd.folder
    )
    assert_same_rows(feed_bars.select(expected.column_names), expected)


# Command -> the function it dispatches to. Each target is tested separately.
COMMAND_TARGETS = {
    "audit-fills": "jobs.audits.audit_fills",
    "audit-risk": "jobs.audits.audit_value_at_risk",
    "audit-signals": "jobs.audits.audit_signals",
    "backtest-shared": "jobs.backtests.run_shared_accounts",
    "check-feed": "jobs.intake.validate_feed",
    "fit-factors": "jobs.training.learn_factors",
    "fit-margins": "jobs.training.learn_margin_rates",
    "nightly": "jobs.nightly.run_nightly",
    "preview-restore": "jobs.store.preview_restore",
    "repair": "jobs.repair.repair_store",
    "replay": "jobs.replay.replay_downloads",
    "run-requests": "jobs.backtests.run_requests",
    "score-positions": "jobs.backtests.score_positions",
    "score-signals": "jobs.backtests.run_supplied_signals",
    "stream-final-bars": "streaming.base.TableStream.start",
    "sweep": "jobs.backtests.run_sweep",
    **dict.fromkeys(
        (
            f"stream-{name}"
            for name in "alerts archive bias breaches signals stops ticks".split()
        ),
        "streaming.base.TableStream.start",
    ),
}
INPUT_TABLES = {
    "books": "trading_books",
    "catalog": "catalog_docs",
    "feed": "feed_bars",
    "grid": "param_grid",
    "lines": "imported_bars",
    "positions": "book_positions",
    "requests": "run_configs",
    "signals": "strategy_signals",
    "store": "daily_bars",
    "ticks": "trade_ticks",
}


@pytest.mark.parametrize("command", COMMAND_TARGETS)
def test_command_reads_inputs_and_dispatches_to_job(
    command, odd, tmp_path, monkeypatch
):
    target = f"barlytics.{COMMAND_TARGETS[command]}"
    mock_job = create_autospec(resolve_name(target), side_effect=SystemExit("reached"))
    monkeypatch.setattr(target, mock_job)
    values = {name: odd.path(table) for name, table in INPUT_TABLES.items()} | {
        "summary": "health"
    }
    (options,) = (options for name, _, options in cli._COMMANDS if name == command)
    required = [name for name in options if "default" not in cli.OPTIONS[name]]
    with pytest.raises(SystemExit, match="reached"):
        run(command, **{name: values.get(name, tmp_path / name) for name in required})


def test_backtest_supports_signal_close_fills(spark, odd, tmp_path):
    run("backtest", store=odd.path("daily_bars"), out=tmp_path, fill="signal-close")
    report = VersionedTable(spark, f"{tmp_path}/report").read()
    assert_same_rows(report, run_sql(backtests_sql.INSTANT_REPORT, odd.folder))


def test_resample_uses_selected_rule(spark, odd, tmp_path):
    run("resample", ticks=odd.path("trade_ticks"), by="range", size=0.002, out=tmp_path)
    bars = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(bars, run_sql(ticks_sql.RANGE_BARS, odd.folder))


def test_stream_processes_all_available_input(spark, odd, tmp_path):
    run("stream-drawdowns", equity=odd.path("account_equity"), out=tmp_path)
    status = DrawdownMonitor(spark, str(tmp_path)).result()
    assert_same_rows(status, run_sql(streams_sql.DRAWDOWN_STATUS, odd.folder))


def test_queries_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    run("list-queries")
    assert "validate_run_configs: The verdict" in capsys.readouterr().out
    run("query", name="validate_run_configs", data=odd_dir, out=tmp_path)
    results = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(
        results, run_sql(backtests_sql.REQUEST_VALIDATION_RESULTS, odd_dir)
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query", name="nonsense", data=odd_dir, out=tmp_path)


def test_command_runs_locally_without_spark_config(odd_dir, tmp_path):
    arguments = [
        "query",
        "--name=load_contract_catalog",
        f"--data={odd_dir}",
        f"--out={tmp_path}",
    ]
    subprocess.run(
        [sys.executable, "-m", "barlytics", *arguments],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "SPARK_CONF_DIR": str(tmp_path)},
        check=True,
        timeout=300,
    )
    assert len(list(tmp_path.glob("full/table_version=1/*/_SUCCESS"))) == 1
