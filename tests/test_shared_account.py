"""Compare shared-account backtests with a day-by-day Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from barlytics.jobs.backtests import run_shared_accounts
from barlytics.operators.metrics import REPORT_METRICS
from barlytics.plans import backtest, shared_account
from barlytics.queries.backtests import shared_account_backtest
from barlytics.settings import DEFAULT_SETTINGS, FULL_HISTORY, MoneySettings
from barlytics.sources import schemas
from barlytics.sources.dataset import Dataset
from barlytics.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.rows import make_bar_rows, day, make_df, records


def group_bars_by_exchange_and_day(bars, settings) -> dict:
    exchange_by_symbol = {
        bar["symbol"]: bar["exchange"] for bar in records(bars, "trade_date")
    }
    bars_by_symbol = defaultdict(list)
    bars_by_exchange = defaultdict(lambda: defaultdict(dict))
    for bar in records(backtest.strategy_positions(bars, settings), "trade_date"):
        if all((bar[name] or 0) > 0 for name in schemas.PRICE_COLUMNS):
            bars_by_symbol[bar["symbol"]].append(bar)
    for symbol, symbol_bars in bars_by_symbol.items():
        sides = [bar["position_side"] for bar in symbol_bars[:-1]] + [0]
        for bar, prev_side, side in zip(symbol_bars, [0, *sides], sides):
            transition = {"side": side, "turns": side != prev_side}
            bars_by_exchange[exchange_by_symbol[symbol]][bar["trade_date"]][symbol] = (
                bar | transition
            )
    return bars_by_exchange


def reference_equity_curves(bars, settings, positions: int) -> pa.Table:
    money, rows = settings.money, []
    for exchange, bars_by_date in group_bars_by_exchange_and_day(
        bars, settings
    ).items():
        cash = equity = money.initial_cash
        holdings, closes, liquidated = {}, {}, False
        for date, day_bars in sorted(bars_by_date.items()):
            closes |= {symbol: bar["close"] for symbol, bar in day_bars.items()}
            changed_symbols = sorted(
                symbol for symbol, bar in day_bars.items() if bar["turns"]
            )
            for symbol in holdings.keys() & changed_symbols:
                side, units, entry_price = holdings.pop(symbol)
                price = day_bars[symbol]["open"] - money.slippage * side
                cash += (
                    side * units * (price - entry_price) - price * units * money.c_rate
                )
            entry_bars = [
                day_bars[symbol]
                for symbol in changed_symbols
                if day_bars[symbol]["side"]
            ]
            num_held_before = len(holdings)
            for bar in entry_bars:
                price = bar["open"] + money.slippage * bar["side"]
                margin = money.volume_per_lot * price * money.invest_margin_ratio
                lots = math.floor(equity * money.invest_ratio / margin) if margin else 0
                if lots > 0 and len(holdings) < positions:
                    holdings[bar["symbol"]] = (
                        bar["side"],
                        money.volume_per_lot * lots,
                        price,
                    )
                    cash -= price * money.volume_per_lot * lots * money.c_rate
            num_opened = len(holdings) - num_held_before

            equity, worst_equity, exposure = cash, cash, 0
            for symbol, (side, units, entry_price) in holdings.items():
                worst_price = day_bars.get(symbol, {}).get(
                    "low" if side > 0 else "high", closes[symbol]
                )
                equity += side * units * (closes[symbol] - entry_price)
                worst_equity += side * units * (worst_price - entry_price)
                exposure += units * worst_price
            if (
                liquidated
                or worst_equity <= (money.min_margin_ratio + money.c_rate) * exposure
            ):
                holdings, equity, liquidated = {}, 0.0, True
            num_refused = len(entry_bars) - num_opened
            rows.append(
                (
                    exchange,
                    date,
                    num_opened,
                    num_refused,
                    len(holdings),
                    equity,
                    liquidated,
                )
            )
    column_names = "exchange trade_date opened refused held equity liquidated".split()
    return pa.table(list(map(list, zip(*rows))), column_names)


def test_query_matches_reference_implementation(spark, data_dir):
    expected = reference_equity_curves(
        Dataset(spark, data_dir).bars(), DEFAULT_SETTINGS, 5
    )
    assert_same_rows(shared_account_backtest(spark, data_dir), expected)


def test_matches_reference_with_many_symbols_and_unaffordable_prices(
    spark, tmp_path, monkeypatch
):
    rng, rows = random.Random(0), []
    for i in range(150):
        base_price, sigma = 10 ** rng.uniform(-0.5, 6), 0.3 if i % 5 == 0 else 0.01
        closes = [
            round(base_price * (1 + rng.gauss(0, sigma)), 2)
            for _ in range(rng.randint(1, 60))
        ]
        symbol_bars = make_bar_rows(
            closes, f"S{i}", exchange="wild" if sigma > 0.1 else "calm"
        )
        rows += [bar for bar in symbol_bars if rng.random() < 0.9]
    bars = make_df(spark, rows, schemas.BARS)
    settings = replace(
        FULL_HISTORY, n=2, money=MoneySettings(2_000, invest_ratio=0.15, slippage=0.01)
    )
    monkeypatch.setattr(shared_account, "_HEATS", 3)

    report = run_shared_accounts(bars, str(tmp_path), settings, positions=3)
    curves = VersionedTable(spark, f"{tmp_path}/curves").read()
    assert_same_rows(curves, reference_equity_curves(bars, settings, 3))
    assert report.columns == ["exchange", *REPORT_METRICS]
    assert {row.exchange: row.final_equity > 0 for row in report.collect()} == {
        "calm": True,
        "wild": False,
    }


def test_candidate_filter_prunes_most_same_day_entries(spark):
    prices = random.Random(1).sample(range(1, 5_001), 5_000)
    rows = [
        {
            "exchange": "EX",
            "trade_date": day(1),
            "symbol": f"{i:04}",
            "entry_price": price,
        }
        for i, price in enumerate(prices)
    ]
    actual = shared_account._filter_candidate_trades(
        spark.createDataFrame(pa.Table.from_pylist(rows)), 5
    )
    expected = [
        p
        for i, p in enumerate(prices)
        if sum(earlier <= p for earlier in prices[:i]) < 5
    ]
    assert [row["entry_price"] for row in records(actual, "symbol")] == expected
    assert len(expected) < 60


def test_rejects_zero_position_limit(spark):
    with pytest.raises(ValueError, match="at least one"):
        shared_account.account_curves(make_df(spark, [], schemas.BARS), positions=0)
