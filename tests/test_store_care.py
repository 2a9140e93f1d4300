"""Tests for bar store file pruning, repair, snapshot diffs, and CSV import and export."""

from __future__ import annotations

import shutil
from datetime import datetime, time

import pytest

from barlytics import cli
from barlytics.jobs.repair import repair_store
from barlytics.operators.merge import diff_bars
from barlytics.operators.turnover import build_turnover_rollup
from barlytics.sources import schemas
from barlytics.sources.bar_store import BarStore, scan_bars
from barlytics.sources.exports import read_exports
from barlytics.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.rows import make_bar_rows, column, day, make_df, to_epoch_nanos


def make_store(spark, base_dir, rows) -> BarStore:
    store = BarStore(spark, f"{base_dir}/store")
    store.publish(make_df(spark, rows, schemas.BARS))
    return store


@pytest.mark.parametrize("as_table", [False, True], ids=["list", "table"])
def test_reading_one_product_opens_one_file(spark, tmp_path, as_table):
    store = make_store(
        spark, tmp_path, [b for n in range(40) for b in make_bar_rows([1, 2], f"螺{n}")]
    )

    def scan(*names):
        products_df = make_df(
            spark, [{"name": name} for name in names], {"name": "string"}
        )
        return scan_bars(spark, store.root, products=products_df if as_table else names)

    assert len(store.bars().inputFiles()) == 8
    for i in range(0, 40, 7):
        bars = scan(f"product 螺{i}")
        assert (len(bars.inputFiles()), column(bars, "symbol")) == (1, [f"螺{i}"] * 2)
    assert scan().count() == scan("unknown", None).count() == 0

    store.upsert(
        make_df(spark, make_bar_rows([5], "螺0", product="product 螺1"), schemas.BARS)
    )
    assert column(scan("product 螺0"), "close") == [2]
    assert sorted(column(scan("product 螺1"), "close")) == [1, 2, 5]


def test_bucket_count_scales_with_row_count(spark, tmp_path, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr("barlytics.sources.bar_store.BARS_PER_BUCKET", 20)
    store = make_store(
        spark, tmp_path, [b for n in range(300) for b in make_bar_rows([1], f"S{n}")]
    )
    assert len(store.bars().inputFiles()) == 16


# The days on which each contract has a bar.
TRADING_DAYS_BY_SYMBOL = {
    "old": range(1, 601),
    "young": range(595, 601),
    "ended": range(1, 101),
    "resumed": [*range(1, 101), 599, 600],
    "monthly": range(1, 601, 30),
}


def make_start_dates_df(spark, **days: int):
    rows = [
        {"symbol": symbol, "since": day(day_number)}
        for symbol, day_number in days.items()
    ]
    return make_df(spark, rows, {"symbol": "string", "since": "date"})


def make_contract_history_rows() -> list[dict]:
    """Build bars for `TRADING_DAYS_BY_SYMBOL`. Each contract's product name changes on day 50."""
    return [
        {
            "symbol": symbol,
            "product": f"{symbol} {n < 50}",
            "trade_date": day(n),
            "close": 1.0 * n,
        }
        for symbol, days in TRADING_DAYS_BY_SYMBOL.items()
        for n in days
    ]


@pytest.mark.parametrize("unwritten", [(), ("recent",), ("recent", "listings")])
def test_bars_since_is_complete_for_any_contract_history(spark, tmp_path, unwritten):
    source_store = make_store(spark, tmp_path, make_contract_history_rows())
    shutil.copytree(
        source_store.root, tmp_path / "copy", ignore=shutil.ignore_patterns(*unwritten)
    )
    store = BarStore(spark, f"{tmp_path}/copy")
    for since, warm_up in ((40, 0), (598, 0), (598, 60), (380, 60)):
        start_dates = make_start_dates_df(
            spark, unknown=since, **dict.fromkeys(TRADING_DAYS_BY_SYMBOL, since)
        )
        actual = (
            store.bars_since(start_dates, warm_up).select("symbol", "close").collect()
        )
        assert len(actual) == len(set(actual))
        for symbol, days in TRADING_DAYS_BY_SYMBOL.items():
            start_index = max(0, sum(n < since for n in days) - warm_up)
            assert {(symbol, n) for n in days[start_index:]} <= set(actual)


def test_full_history_is_scanned_only_for_contracts_that_need_it(spark, tmp_path):
    store = make_store(spark, tmp_path, make_contract_history_rows())

    def count_history_files(warm_up: int, **days: int) -> int:
        bars = store.bars_since(make_start_dates_df(spark, **days), warm_up)
        return sum("/full/" in path for path in bars.inputFiles())

    assert count_history_files(0, old=590, young=1, ended=200, unknown=1) == 0
    assert count_history_files(60, old=590, young=598, unknown=1) == 0
    assert count_history_files(0, old=590, ended=90) == 1


def test_repair_replaces_backfills_and_quarantines_bars(spark, tmp_path):
    rows = make_bar_rows([10, 0, None, 40, 50, -1, 70], product="old")
    rows[6]["product"] = "new"
    store = make_store(spark, tmp_path, rows[:3] + rows[5:])
    before = store.bars().toArrow()

    def make_candidates(*cases) -> list[dict]:
        return [
            make_bar_rows([close])[0]
            | {"feed_seq": seq, "import_seq": seq, "date_text": str(day(day_number))}
            | {"datetime": to_epoch_nanos(datetime.combine(day(day_number), time()))}
            for seq, (day_number, close) in enumerate(cases)
        ]

    feed = make_df(
        spark,
        make_candidates((1, 11), (2, 21), (2, 22), (2, 0), (5, 51), (8, 81)),
        schemas.FEED,
    )
    imported = make_df(
        spark,
        make_candidates((2, 23), (3, 33), (0, 3), (4, None)),
        schemas.IMPORTED_BARS,
    )
    result = repair_store(store, feed, imported, str(tmp_path)).orderBy("trade_date")
    assert result.select("close", "product", "action", "source").collect() == [
        (10, "old", "kept", "store"),
        (22, "old", "replaced", "feed"),
        (33, "old", "replaced", "import"),
        (51, "old", "filled", "feed"),
        (-1, "old", "quarantined", "store"),
        (70, "new", "kept", "store"),
    ]
    assert column(store.read(), "close") == [10, 22, 33, 51, 70]
    assert column(store.read(), "origin") == [None, "repair", "repair", "repair", None]
    assert_same_rows(store.bars(as_of=1), before)
    assert column(VersionedTable(spark, f"{tmp_path}/quarantine").read(), "close") == [
        -1
    ]
    assert ("kept", "store", 2) in VersionedTable(
        spark, f"{tmp_path}/counts"
    ).read().collect()


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    first_bar, null_bar, third_bar = make_bar_rows([1, None, 3])
    before = make_df(
        spark, [first_bar, first_bar, first_bar, null_bar, third_bar], schemas.BARS
    )
    after = make_df(
        spark, [first_bar, null_bar, third_bar | {"volume": None}], schemas.BARS
    )
    changes = diff_bars(before, after)
    assert_same_rows(
        changes.filter("change = 'removed'").drop("change"), before.exceptAll(after)
    )
    assert_same_rows(
        changes.filter("change = 'added'").drop("change"), after.exceptAll(before)
    )
    assert changes.count() == 4


def test_turnover_counts_distinct_days_and_separates_empty_names_from_subtotals(spark):
    rows = [
        *make_bar_rows([1] * 32, "A", product=""),
        *make_bar_rows([3, 3, 0, None], "B"),
        *make_bar_rows([2], "C", exchange="", volume=31.0),
    ]
    rollup = build_turnover_rollup(make_df(spark, rows, schemas.BARS))
    metrics_by_group = {row[:4]: row[4:] for row in rollup.collect()}
    assert metrics_by_group["product", "EX", "", "2024-01"] == (1, 31, 31, 31, 31 / 37)
    assert metrics_by_group["exchange", "EX", "", "2024"] == (2, 32, 34, 38, 0.38)
    assert metrics_by_group["exchange", "", "", "all"] == (1, 1, 31, 62, 0.62)
    assert metrics_by_group["market", "", "", "all"] == (3, 32, 65, 100, 1)
    assert build_turnover_rollup(make_df(spark, [], schemas.BARS)).count() == 0


# Synthetic test data, including the malformed lines.
EXPORT_CSV = """\
交易日期,交易所,主连名称,合约代码,开盘价,最高价,最低价,收盘价,成交量
2024-01-01,EX,"steel, ""rebar"" ",A,1,1,1,1,10

2024/01/02,EX,螺纹钢,A,2,2,2,2,
20240103,EX,steel,A,3,3,3,three,10
2024-01-04,EX,steel,A,4,4
2024-01-05,EX,steel,A,5,5,5,5,10,surplus
some day,EX,steel,A,6,6,6,6,10
trade_date,exchange,product,symbol,open,high,low,close,volume
2024-01-02,EX,螺纹钢,A,2,2,2,NaN,10
"""


def test_csv_import_preserves_order_and_quarantines_malformed_lines(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "2023.csv").write_text("2024-01-01,EX,outdated,A,9,9,9,9,9\r\n")
    (tmp_path / "csv" / "2024.csv").write_text(EXPORT_CSV, "utf-8")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("csv", "store", "quarantine")
    ]
    cli.main(["import-csv", *path_args])

    stored = (
        BarStore(spark, f"{tmp_path}/store")
        .read()
        .select("import_seq", "product", "close")
    )
    assert sorted(stored.collect()) == [(2, 'steel, "rebar" ', 1), (8, "螺纹钢", None)]
    quarantined = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert column(quarantined, "reason", "import_seq") == ["unparsed"] * 3 + [
        "bad_date"
    ]
    assert column(quarantined, "unparsed", "import_seq") == [
        *EXPORT_CSV.splitlines()[4:7],
        None,
    ]
    assert quarantined.first().file.endswith("/2024.csv")

    cli.main(
        ["export-csv", path_args[1], "--product=螺纹钢", f"--out={tmp_path}/again"]
    )
    (exported,) = read_exports(spark, f"{tmp_path}/again").collect()
    assert (exported.date_text, exported.close, exported.unparsed) == (
        "2024-01-02",
        None,
        None,
    )
