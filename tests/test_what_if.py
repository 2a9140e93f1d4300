"""Compare the what-if searches with a brute-force, bar-by-bar run of each candidate setting."""

from __future__ import annotations

from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import coalesce, col
from pytest import approx

from barlytics.functions.folds import scan_left
from barlytics.queries import books as queries
from barlytics.sources.dataset import Dataset
from tests.brute_force import settle_trade, split_into_trades
from tests.rows import records


@pytest.fixture
def books(spark, data_dir) -> list[tuple[dict, list[dict]]]:
    """Return the settings and bars of each book that has a trade, ordered by book ID."""
    data = Dataset(spark, data_dir)
    settings = {
        row["book_id"]: row for row in records(data.read("trading_books"), "book_id")
    }
    positions = records(data.read("book_positions"), "book_id", "trade_date")
    by_book = [
        (key, list(bars))
        for key, bars in groupby(positions, lambda bar: bar["book_id"])
    ]
    return [
        (settings[key], bars)
        for key, bars in by_book
        if key in settings and split_into_trades(bars)
    ]


def test_reinvested_capital_compounds_across_trades(spark, data_dir, books):
    expected = []
    for settings, bars in books:
        capital = settings["initial_cash"]
        for trade in split_into_trades(bars):
            result = settle_trade(trade, settings, initial_cash=capital)
            end_capital = (
                capital if result["net_value"] is None else result["net_value"]
            )
            key = settings["book_id"], trade[0]["trade_date"]
            expected.append(
                [*key, capital, result["lots"], result["liquidated"], end_capital]
            )
            capital = end_capital
    actual = records(
        queries.reinvested_trade_capital(spark, data_dir), "book_id", "start_time"
    )
    assert [list(row.values()) for row in actual] == expected


def test_scan_left_carries_accumulator_across_chunks(spark):
    arrays = spark.createDataFrame(
        [([*range(size)],) for size in (1, 64, 65, 300)], ["values"]
    )
    sums = scan_left(col("values"), lambda acc, x: coalesce(acc + x, x), "bigint")
    for values, actual in arrays.select("values", sums).collect():
        assert actual == list(accumulate(values))


def test_max_safe_invest_ratio_matches_exhaustive_search(spark, data_dir, books):
    def scan_ratios(settings, trades):
        for step in range(1, 1001):
            for trade in trades:
                if settle_trade(trade, settings, invest_ratio=step / 1000)[
                    "liquidated"
                ]:
                    return [(step - 1) / 1000, step / 1000, trade[0]["trade_date"]]
        return [1.0, None, None]

    expected = [
        [settings["book_id"], *scan_ratios(settings, split_into_trades(bars))]
        for settings, bars in books
    ]
    actual = records(queries.max_safe_invest_ratio(spark, data_dir), "book_id")
    assert [list(row.values()) for row in actual] == expected


def test_breakeven_slippage_bounds_bracket_zero_profit(spark, data_dir, books):
    def compute_profit(settings, bars, slippage):
        net_values = [
            settle_trade(t, settings, slippage=slippage)["net_value"]
            for t in split_into_trades(bars)
        ]
        return round(
            sum(v - settings["initial_cash"] for v in net_values if v is not None), 4
        )

    actual = records(queries.breakeven_slippage(spark, data_dir), "book_id")
    assert "found" in {row["status"] for row in actual}
    for row, (settings, bars) in zip(actual, books, strict=True):
        max_slippage = min(bar["open"] for bar in bars if (bar["open"] or 0) > 0) / 10
        low = row["slippage_low"]
        high = row["slippage_high"]
        assert row["profit_without_slippage"] == approx(
            compute_profit(settings, bars, 0), abs=1e-9
        )
        if compute_profit(settings, bars, 0) <= 0:
            assert (row["status"], low, high) == ("unprofitable", None, None)
        elif compute_profit(settings, bars, max_slippage) > 0:
            assert (row["status"], low, high) == ("robust", None, None)
        else:
            assert row["status"] == "found"
            assert 0 <= low < high <= min(max_slippage, low + 0.001)
            assert (
                compute_profit(settings, bars, low)
                > 0
                >= compute_profit(settings, bars, high)
            )
