"""Command-line interface. Set the Spark master and cluster options through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barlytics import queries
from barlytics.jobs import (
    audits,
    backtests,
    intake,
    nightly,
    repair,
    replay,
    training,
    upkeep,
)
from barlytics.jobs import store as store_jobs
from barlytics.models.factors import NUM_FACTORS
from barlytics.models.volatility import COVERAGE
from barlytics.operators import stops, strategies, volume_bars
from barlytics.operators.catalog import load_catalog
from barlytics.operators.metrics import format_report
from barlytics.operators.ticks import LATE_THRESHOLD_SECONDS, clean_ticks
from barlytics.plans.shared_account import MAX_POSITIONS
from barlytics.session import build_session
from barlytics.settings import REFRESH_BARS, BacktestSettings, InstantSettings
from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.sources.catalog_files import read_catalog_documents
from barlytics.sources.exports import read_exports, write_exports
from barlytics.sources.parquet import read_parquet, stream_parquet
from barlytics.sources.versioned import VersionedTable, publish
from barlytics.streaming.archive import TickArchive
from barlytics.streaming.base import TableStream
from barlytics.streaming.cross_check import RangeBreaches
from barlytics.streaming.feed import CrossoverSignals, FeedUpsert
from barlytics.streaming.final_bars import BAR_SECONDS, FinalBars
from barlytics.streaming.live_bias import LiveBias
from barlytics.streaming.risk import DrawdownMonitor, LiquidationAlerts
from barlytics.streaming.stops import TrailingStops
from barlytics.streaming.ticks import FeedHealth, MinuteBars, TradingSessions

STRATEGIES = {
    "crossover": strategies.CROSSOVER_STRATEGY,
    "dual-average": strategies.dual_average(),
    "bias-reversion": strategies.bias_reversion(),
}

FILLS = {"next-open": BacktestSettings, "signal-close": InstantSettings}

BAR_RULES = {
    "volume": volume_bars.volume_bars,
    "turnover": volume_bars.turnover_bars,
    "range": volume_bars.range_bars,
}

TICK_STREAMS = {
    "minute-bars": MinuteBars,
    "sessions": TradingSessions,
    "health": FeedHealth,
}

# An option without a default is required by every command that takes it.
OPTIONS: dict[str, dict] = {
    "store": {
        "help": "the bar store; commands that only read it also take plain Parquet"
    },
    "staging": {"help": "folder for staged batches"},
    "snapshots": {"help": "folder for snapshots of the store"},
    "history": {
        "help": "Parquet bars to start from if the store is empty",
        "default": None,
    },
    "feed": {"help": "landed feed rows"},
    "catalog": {"help": "catalog documents: *.json files or a Parquet table of them"},
    "bars": {"help": "bars per contract to take", "type": int, "default": REFRESH_BARS},
    "number": {
        "help": "which snapshot, by default the latest",
        "type": int,
        "default": None,
    },
    "keep": {
        "help": "how many states to keep",
        "type": int,
        "default": upkeep.RETAINED_VERSIONS,
    },
    "journal": {"help": "folder that records the downloads applied"},
    "lines": {"help": "lines of old exports"},
    "csv": {"help": "CSV files with the nine bar columns"},
    "encoding": {"help": "character set of the CSV files", "default": "UTF-8"},
    "quarantine": {"help": "folder for unusable lines"},
    "settings": {"help": "TOML file of back-test settings", "default": None},
    "product": {"help": "only this product", "default": None},
    "fill": {
        "help": "the price that trades get",
        "choices": FILLS,
        "default": "next-open",
    },
    "strategy": {
        "help": "the trading rule",
        "choices": STRATEGIES,
        "default": "crossover",
    },
    "max-positions": {
        "help": "trades that an account may hold",
        "type": int,
        "default": MAX_POSITIONS,
    },
    "factors": {
        "help": "how many factors to find",
        "type": int,
        "default": NUM_FACTORS,
    },
    "coverage": {
        "help": "share of moves that a margin covers",
        "type": float,
        "default": COVERAGE,
    },
    "grid": {"help": "parameter sets"},
    "requests": {"help": "submitted back-test requests"},
    "signals": {"help": "signals of outside strategies"},
    "positions": {"help": "books' daily prices and positions"},
    "books": {"help": "books' money settings"},
    "ticks": {"help": "landed ticks"},
    "by": {"help": "what ends a bar", "choices": BAR_RULES},
    "size": {
        "help": "the lots, money or share of the price that make one bar",
        "type": float,
    },
    "equity": {"help": "accounts' reported daily values"},
    "run-name": {"help": "names this run, so that a restart can resume it"},
    "summary": {"help": "what to keep current", "choices": TICK_STREAMS},
    "every": {"help": "keep running, one batch every e.g. '1 minute'", "default": None},
    "give-back": {
        "help": "retreat that fires a stop",
        "type": float,
        "default": stops.TRAILING_STOP_FRACTION,
    },
    "max-lateness": {
        "help": "forget what is older than e.g. '3 days'",
        "default": None,
    },
    "bar-seconds": {"help": "length of a bar", "type": int, "default": BAR_SECONDS},
    "wait-seconds": {
        "help": "a bar's wait for slow ticks",
        "type": int,
        "default": LATE_THRESHOLD_SECONDS,
    },
    "files-per-batch": {
        "help": "most files in one micro-batch",
        "type": int,
        "default": None,
    },
    "name": {"help": "which query; see the command list-queries"},
    "data": {"help": "folder that holds the tables under their standard names"},
    "out": {"help": "folder for the results"},
}

Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: list[tuple[str, Handler, Sequence[str]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="barlytics", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            spec = OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    subparsers.add_parser("list-queries", help="List the queries.").set_defaults(
        handler=None
    )
    args = parser.parse_args(argv)

    if args.handler is None:
        for name, query in sorted(queries.discover_queries().items()):
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barlytics").setLevel(logging.INFO)
    args.handler(build_session(), args)


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((name, handler, options))
        return handler

    return register


_REFRESH_OPTIONS = (
    "feed",
    "catalog",
    "store",
    "staging",
    "snapshots",
    "bars",
    "history",
)
_STREAM_OPTIONS = ("out", "every", "files-per-batch")
_WATERMARK_OPTIONS = (*_STREAM_OPTIONS, "max-lateness")


@_command("load", "feed", "catalog", "store")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Run the initial load of the store from the full feed."""
    store = BarStore(spark, args.store)
    store_jobs.load_initial_store(
        _read_feed(spark, args), _read_catalog(spark, args), store
    )


@_command("refresh", *_REFRESH_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge each contract's latest bars from the feed into the store."""
    feed = _read_feed(spark, args)
    catalog = _read_catalog(spark, args)
    store_jobs.refresh_store(
        feed, catalog, _store_folders(args), args.bars, _read_history(spark, args)
    )


@_command("update", "feed", "catalog", "store", "bars")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Refresh the store incrementally, writing only the fetched bars."""
    store = BarStore(spark, args.store)
    store_jobs.update_store(
        _read_feed(spark, args), _read_catalog(spark, args), store, args.bars
    )


@_command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the deltas from updates and streams into a new full version of the store."""
    BarStore(spark, args.store).compact()


@_command("upkeep", "store", "keep")
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's latest versions and print the expired directories they no longer need."""
    for expired_path in upkeep.retain_latest_versions(
        BarStore(spark, args.store), args.keep
    ).expired:
        print(expired_path)


@_command("restore", "store", "snapshots", "number")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Roll the store back to a snapshot."""
    store_jobs.restore_snapshot(
        BarStore(spark, args.store), args.snapshots, args.number
    )


@_command("preview-restore", "store", "snapshots", "number", "out")
def _preview_restore(spark: SparkSession, args: Namespace) -> None:
    """List the bars that a restore would remove and add, without modifying the store."""
    changes = store_jobs.preview_restore(
        BarStore(spark, args.store), args.snapshots, args.number
    )
    publish(changes, args.out).groupBy("change").count().show()


@_command("replay", "feed", "catalog", "store", "journal", "bars")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a backlog of downloads, applying each as a separate refresh."""
    store = BarStore(spark, args.store)
    journal = replay.DownloadJournal(spark, args.journal)
    replay.replay_downloads(
        _read_feed(spark, args), _read_catalog(spark, args), store, journal, args.bars
    )


@_command("import", "lines", "store", "quarantine", "history")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Backfill the store from legacy exports."""
    export_rows = read_parquet(spark, args.lines, schemas.IMPORTED_BARS)
    store = BarStore(spark, args.store)
    store_jobs.merge_imports(
        export_rows, store, args.quarantine, _read_history(spark, args)
    )


@_command("import-csv", "csv", "encoding", "store", "quarantine", "history")
def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Backfill the store from CSV files and quarantine malformed rows."""
    export_rows = read_exports(spark, args.csv, args.encoding)
    store = BarStore(spark, args.store)
    store_jobs.merge_imports(
        export_rows, store, args.quarantine, _read_history(spark, args)
    )


@_command("export-csv", "store", "product", "out")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the stored bars to CSV, optionally filtered to one product."""
    write_exports(_read_stored_bars(spark, args, args.product), args.out)


@_command("repair", "store", "feed", "lines", "out")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair invalid and missing bars in the store using the feed and legacy exports."""
    export_rows = read_parquet(spark, args.lines, schemas.IMPORTED_BARS)
    repair.repair_store(
        BarStore(spark, args.store), _read_feed(spark, args), export_rows, args.out
    )


@_command("check-feed", "feed", "catalog", "out")
def _check_feed(spark: SparkSession, args: Namespace) -> None:
    """Split the feed into accepted and quarantined rows."""
    intake.validate_feed(_read_feed(spark, args), _read_catalog(spark, args), args.out)
    VersionedTable(spark, f"{args.out}/reasons").read().show()


@_command("resample", "ticks", "by", "size", "out")
def _resample(spark: SparkSession, args: Namespace) -> None:
    """Resample ticks into bars of approximately equal volume, turnover or price range."""
    ticks = clean_ticks(read_parquet(spark, args.ticks, schemas.TICKS))
    publish(BAR_RULES[args.by](ticks, args.size), args.out)


@_command("backtest", "store", "out", "settings", "product", "strategy", "fill")
def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest a strategy on every contract, or on one product."""
    settings = _load_settings(args, FILLS[args.fill])
    if args.product:
        settings = replace(settings, commodity=args.product)
    bars = _read_stored_bars(spark, args, settings.commodity)
    _show_report(
        backtests.run_backtest(bars, args.out, settings, STRATEGIES[args.strategy])
    )
    VersionedTable(spark, f"{args.out}/drawdowns").read().show(truncate=False)


@_command("backtest-shared", "store", "out", "settings", "max-positions", "strategy")
def _backtest_shared(spark: SparkSession, args: Namespace) -> None:
    """Backtest with one account per exchange and a position limit shared across its contracts."""
    bars = scan_bars(spark, args.store)
    account_args = (_load_settings(args), args.max_positions)
    _show_report(
        backtests.run_shared_accounts(
            bars, args.out, *account_args, STRATEGIES[args.strategy]
        )
    )


@_command("fit-factors", "store", "factors", "out")
def _fit_factors(spark: SparkSession, args: Namespace) -> None:
    """Fit the common factors across all contracts and each contract's factor loadings."""
    training.learn_factors(scan_bars(spark, args.store), args.out, args.factors)


@_command("fit-margins", "store", "coverage", "out")
def _fit_margins(spark: SparkSession, args: Namespace) -> None:
    """Forecast each contract's volatility and margin rate."""
    training.learn_margin_rates(
        scan_bars(spark, args.store), args.out, args.coverage
    ).show()


@_command("sweep", "store", "grid", "out", "strategy")
def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a strategy on every contract for each parameter set in the grid."""
    bars = scan_bars(spark, args.store)
    grid = read_parquet(spark, args.grid, schemas.PARAMETER_GRID)
    _show_report(backtests.run_sweep(bars, grid, args.out, STRATEGIES[args.strategy]))


@_command("run-requests", "store", "requests", "out", "strategy")
def _run_requests(spark: SparkSession, args: Namespace) -> None:
    """Validate and run submitted backtest requests."""
    bars = scan_bars(spark, args.store)
    submitted_requests = read_parquet(
        spark, args.requests, schemas.RUN_REQUESTS, keep_non_finite=True
    )
    _show_report(
        backtests.run_requests(
            bars, submitted_requests, args.out, STRATEGIES[args.strategy]
        )
    )


@_command("score-signals", "store", "signals", "out", "settings")
def _score_signals(spark: SparkSession, args: Namespace) -> None:
    """Backtest external strategies from their signals."""
    bars = scan_bars(spark, args.store)
    signals = read_parquet(spark, args.signals, schemas.SIGNALS)
    _show_report(
        backtests.run_supplied_signals(
            bars, signals, args.out, _load_settings(args).money
        )
    )


@_command("score-positions", "positions", "books", "out")
def _score_positions(spark: SparkSession, args: Namespace) -> None:
    """Compute performance metrics for a table of prices and positions."""
    _show_report(
        backtests.score_positions(*_read_positions_and_books(spark, args), args.out)
    )


@_command("audit-signals", "store", "feed", "catalog", "bars", "out")
def _audit_signals(spark: SparkSession, args: Namespace) -> None:
    """Report how applying the feed's downloads to the store in order would revise its signals."""
    feed = _read_feed(spark, args)
    catalog = _read_catalog(spark, args)
    audits.audit_signals(
        scan_bars(spark, args.store), feed, catalog, args.out, args.bars
    )


@_command("audit-risk", "positions", "books", "store", "out")
def _audit_risk(spark: SparkSession, args: Namespace) -> None:
    """Compute the books' daily value at risk and how often it was breached."""
    bars = scan_bars(spark, args.store)
    audits.audit_value_at_risk(*_read_positions_and_books(spark, args), bars, args.out)


@_command("audit-fills", "positions", "books", "ticks", "out")
def _audit_fills(spark: SparkSession, args: Namespace) -> None:
    """Simulate fills for the books' orders against historical ticks."""
    ticks = read_parquet(spark, args.ticks, schemas.TICKS)
    audits.audit_fills(*_read_positions_and_books(spark, args), ticks, args.out)


@_command("nightly", *_REFRESH_OPTIONS, "run-name", "out", "settings")
def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Refresh the store, then backtest through its latest bars."""
    report = nightly.run_nightly(
        _read_feed(spark, args),
        _read_catalog(spark, args),
        _store_folders(args),
        args.out,
        args.run_name,
        replace(_load_settings(args), date_end=None),
        args.bars,
        _read_history(spark, args),
    )
    _show_report(report)


@_command("stream-feed", "feed", "catalog", "store", *_STREAM_OPTIONS)
def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert feed rows into the store as they arrive."""
    stream = FeedUpsert(
        BarStore(spark, args.store), _read_catalog(spark, args), args.out
    )
    _run_stream(stream, args.feed, schemas.FEED, args)


@_command("stream-signals", "feed", "catalog", "store", *_STREAM_OPTIONS)
def _stream_signals(spark: SparkSession, args: Namespace) -> None:
    """Upsert feed rows into the store as they arrive and update the crossover signals."""
    stream = CrossoverSignals(
        BarStore(spark, args.store), _read_catalog(spark, args), args.out
    )
    _run_stream(stream, args.feed, schemas.FEED, args)


@_command("stream-ticks", "ticks", "summary", *_STREAM_OPTIONS)
def _stream_ticks(spark: SparkSession, args: Namespace) -> None:
    """Update minute bars, session bars or feed health metrics as ticks arrive."""
    _run_stream(
        TICK_STREAMS[args.summary](spark, args.out), args.ticks, schemas.TICKS, args
    )


@_command("stream-final-bars", "ticks", "bar-seconds", "wait-seconds", *_STREAM_OPTIONS)
def _stream_final_bars(spark: SparkSession, args: Namespace) -> None:
    """Publish each bar once, after the watermark passes it, and record late ticks separately."""
    stream = FinalBars(spark, args.out, args.bar_seconds, args.wait_seconds)
    _run_stream(stream, args.ticks, schemas.TICKS, args)


@_command("stream-bias", "ticks", "store", *_STREAM_OPTIONS)
def _stream_bias(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table comparing the latest prices with their stored moving averages."""
    _run_stream(LiveBias(spark, args.store, args.out), args.ticks, schemas.TICKS, args)


@_command(
    "stream-stops", "ticks", "positions", "books", "give-back", *_WATERMARK_OPTIONS
)
def _stream_stops(spark: SparkSession, args: Namespace) -> None:
    """Trigger trailing stops for the books' trades as ticks arrive."""
    trades = stops.get_trade_intervals(*_read_positions_and_books(spark, args))
    stream = TrailingStops(trades, args.out, args.give_back, args.max_lateness)
    _run_stream(stream, args.ticks, schemas.TICKS, args)


@_command("stream-archive", "ticks", "store", *_STREAM_OPTIONS)
def _stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate valid ticks and archive them by day. Quarantine invalid ticks."""
    _run_stream(
        TickArchive(scan_bars(spark, args.store), args.out),
        args.ticks,
        schemas.TICKS,
        args,
    )


@_command("stream-breaches", "ticks", "feed", *_WATERMARK_OPTIONS)
def _stream_breaches(spark: SparkSession, args: Namespace) -> None:
    """Join the feed and tick streams to find bars whose price range is breached by ticks."""
    feed = stream_parquet(spark, args.feed, schemas.FEED, args.files_per_batch)
    _run_stream(
        RangeBreaches(feed, args.out, args.max_lateness),
        args.ticks,
        schemas.TICKS,
        args,
    )


@_command("stream-alerts", "positions", "books", *_STREAM_OPTIONS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each liquidated trade as positions arrive."""
    stream = LiquidationAlerts(read_parquet(spark, args.books, schemas.BOOKS), args.out)
    _run_stream(stream, args.positions, schemas.POSITIONS, args)


@_command("stream-drawdowns", "equity", *_STREAM_OPTIONS)
def _stream_drawdowns(spark: SparkSession, args: Namespace) -> None:
    """Monitor account drawdowns as equity values arrive."""
    _run_stream(
        DrawdownMonitor(spark, args.out), args.equity, schemas.ACCOUNT_EQUITY, args
    )


@_command("query", "name", "data", "out")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and publish its result."""
    query = queries.discover_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name!r}; see barlytics list-queries")
    publish(query(spark, args.data), args.out).show(truncate=False)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.feed, schemas.FEED)


def _read_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_catalog(read_catalog_documents(spark, args.catalog))


def _read_positions_and_books(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    positions = read_parquet(spark, args.positions, schemas.POSITIONS)
    return positions, read_parquet(spark, args.books, schemas.BOOKS)


def _read_stored_bars(
    spark: SparkSession, args: Namespace, product: str | None
) -> DataFrame:
    return scan_bars(spark, args.store, products=None if product is None else [product])


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return scan_bars(spark, args.history) if args.history else None


def _store_folders(args: Namespace) -> store_jobs.StoreFolders:
    return store_jobs.StoreFolders(args.store, args.staging, args.snapshots)


def _load_settings(
    args: Namespace, settings_cls: type[BacktestSettings] = BacktestSettings
) -> BacktestSettings:
    return settings_cls.from_toml(args.settings) if args.settings else settings_cls()


def _show_report(report: DataFrame) -> None:
    format_report(report).show(truncate=False)


def _run_stream(
    stream: TableStream, path: str, schema: schemas.Schema, args: Namespace
) -> None:
    source_df = stream_parquet(stream.spark, path, schema, args.files_per_batch)
    stream.start(source_df, args.every).awaitTermination()
