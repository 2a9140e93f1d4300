"""Test registered queries on small tables against hand-calculated results."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime, time, timedelta
from random import Random

from pytest import approx

from barlytics.jobs import audits
from barlytics.operators import merge, ordering
from barlytics.queries import backtests, books, books_sql, steps, store, ticks
from barlytics.queries.feed import read_feed_and_catalog
from barlytics.settings import MoneySettings
from barlytics.sources.dataset import Dataset
from barlytics.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    make_bar_rows,
    column,
    day,
    to_epoch_nanos,
    records,
    write_dataset,
)

# A trade entered at 100 has 50 lots of 10 units, and pays 50 in fees.
BOOK = {
    "book_id": 1,
    "symbol": "A",
    **asdict(MoneySettings(10_000, 0.5, 1, 0.001, 0.1, 0.1, 10)),
}
CATALOG = [{"catalog_id": 1, "body": '{"EX": {"product A": "A"}}'}]


def positions(closes, sides) -> list[dict]:
    return [
        bar | {"position_side": s}
        for bar, s in zip(make_bar_rows(closes, book_id=1), sides)
    ]


def make_feed_row(feed_seq: int, day_number: int, close: float) -> dict:
    (bar,) = make_bar_rows(
        [close], feed_seq=feed_seq, fetched_at=datetime(2025, 1, feed_seq)
    )
    return bar | {"datetime": to_epoch_nanos(datetime.combine(day(day_number), time()))}


def tick(tick_id: int, traded_at: datetime, price: float, volume: float = 1) -> dict:
    times = dict.fromkeys(("traded_at", "received_at"), traded_at)
    return {
        "tick_id": tick_id,
        "symbol": "A",
        "price": price,
        "volume": volume,
        **times,
    }


def test_mark_to_market_precedes_liquidation(spark, tmp_path):
    position_rows = positions([99, 85, 90, 91], [1, 1, 1, 0])
    input_dir = write_dataset(
        tmp_path, trading_books=[BOOK], book_positions=position_rows
    )
    marked_df = steps.mark_to_market(spark, input_dir)
    assert column(marked_df, "profit") == approx([-500, -7_500, -5_000, None])
    assert column(marked_df, "net_value") == approx([9_450, 2_450, 4_905, None])
    liquidated_df = steps.apply_liquidation(spark, input_dir)
    assert column(liquidated_df, "net_value") == approx([9_450, 0, 0, None])


def test_drops_bars_with_missing_keys_or_values(spark, tmp_path):
    overrides = [
        {},
        {"symbol": None},
        {"datetime": None},
        {"low": None},
        {"volume": float("nan")},
    ]
    rows = [
        make_feed_row(n, 1, 10) | override
        for n, override in enumerate(overrides, start=1)
    ]
    valid_df = steps.drop_incomplete_bars(
        spark, write_dataset(tmp_path, feed_bars=rows)
    )
    assert column(valid_df, "feed_seq", "feed_seq") == [1]


def test_union_ranks_history_first_so_dedup_keeps_batch_row(spark, tmp_path):
    tables = {
        "daily_bars": make_bar_rows([10, 11]),
        "feed_bars": [make_feed_row(1, 2, 99)],
    }
    union_df = steps.union_bars(
        spark, write_dataset(tmp_path, catalog_docs=CATALOG, **tables)
    )
    assert sorted(union_df.select("source_rank", "close").collect()) == [
        (0, 10),
        (0, 11),
        (1, 99),
    ]
    assert column(merge.dedup_keep_last(union_df, "source_rank"), "close") == [10, 99]


def test_roll_is_detected_across_null_close_and_flagged_across_date_gap(
    spark, tmp_path
):
    bars = make_bar_rows([100, 100, 120, 240])
    bars[1]["close"], bars[3]["trade_date"] = None, day(40)
    adjusted_df = store.roll_adjusted_bars(
        spark, write_dataset(tmp_path, daily_bars=bars)
    )
    assert column(adjusted_df, "close") == approx([240, None, 240, 240])
    assert column(adjusted_df, "doubtful_roll") == [False, False, False, True]


def test_friday_night_session_belongs_to_monday(spark, tmp_path):
    # In market time: Friday 10:00 and 21:00, Saturday 01:00 and Monday 09:00.
    hours = [2, 13, 17, 73]
    rows = [tick(n, datetime(2025, 3, 21) + timedelta(hours=n), n) for n in hours]
    bars = ticks.resample_ticks_trading_day(
        spark, write_dataset(tmp_path, trade_ticks=rows)
    )
    assert sorted(bars.select("trade_date", "open", "close", "ticks").collect()) == [
        (date(2025, 3, 21), 2, 2, 1),
        (date(2025, 3, 24), 13, 73, 3),
    ]


def test_cost_attribution_reconciles_with_net_profit(spark, tmp_path):
    position_rows = positions([99, 111, 99, 60, 60], [1, 0, 1, 1, 0])
    input_dir = write_dataset(
        tmp_path, trading_books=[BOOK], book_positions=position_rows
    )
    assert books.trade_cost_attribution(spark, input_dir).first().asDict() == approx(
        {
            "book_id": 1,
            "trades": 2,
            "gross_profit": 12 * 500,
            "slippage_cost": 2 * 500,
            "fees": 50 + 55,
            "liquidation_loss": 10_000,
            "net_profit": 6_000 - 1_000 - 105 - 10_000,
        }
    )


def test_instant_mode_trade_fills_at_signal_close_and_exits_on_last_bar(
    spark, tmp_path
):
    bars = make_bar_rows([100] * 59 + [90, 109, 130, 81])
    bars[60]["low"] = 0.01
    input_dir = write_dataset(tmp_path, daily_bars=bars)
    report = backtests.instant_mode_backtest(spark, input_dir).first()
    # Long 606 lots from 110 to 80. The short opened on the last bar has no row yet.
    final_equity = 1_000_000 + 6_060 * (80 - 110) - 6_060 * (110 + 80) * 0.0001027
    assert (report.bars, report.trades, report.liquidations) == (63, 2, 0)
    assert report.compounded_equity == approx(final_equity / 1_000_000)


def test_bar_revision_withdraws_traded_signal(spark, tmp_path):
    feed = [
        make_feed_row(1, 61, 110),
        make_feed_row(2, 61, 80),
        make_feed_row(3, 62, 120),
    ]
    tables = {
        "daily_bars": make_bar_rows([100] * 59 + [90]),
        "feed_bars": feed,
        "catalog_docs": CATALOG,
    }
    data = Dataset(spark, write_dataset(tmp_path, **tables))
    history = audits.audit_signals(
        data.bars(), *read_feed_and_catalog(data), f"{tmp_path}/out"
    )
    assert [
        (r["signal"], r["traded"], r["outcome"]) for r in records(history, "fetched_at")
    ] == [
        (1, True, "withdrawn"),
        (None, False, "none"),
        (1, True, "kept"),
    ]
    assert tuple(VersionedTable(spark, f"{tmp_path}/out/summary").read().first()) == (
        2,
        1,
        0.5,
    )


def test_value_at_risk_is_third_worst_of_last_250_days(spark, tmp_path):
    closes = [1_000, 100] + [100] * 246 + [90, 72, 50.4, 50.4, 25.2]
    position_rows = positions([99] * 253, [0] * 251 + [1, 1])
    tables = {
        "daily_bars": make_bar_rows(closes),
        "trading_books": [BOOK],
        "book_positions": position_rows,
    }
    risk_df = books.portfolio_value_at_risk(spark, write_dataset(tmp_path, **tables))
    exposure = 500 * 99
    assert [list(row.values())[1:] for row in records(risk_df, "trade_date")] == [
        approx([1, 0.1 * exposure, 0.2 * exposure, 0.5 * exposure, True]),
        approx([1, 0.2 * exposure, exposure / 3, None, None]),
    ]


def test_orders_consume_ticks_until_filled_or_end_of_day(spark, tmp_path):
    day1 = datetime(2024, 1, 1)
    day2 = datetime(2024, 1, 2)
    tick_rows = [
        tick(2, day1, 104, 99),
        tick(1, day1, 100, 25),
        *[tick(3, day2, 108, 10)] * 2,
    ]
    tables = {
        "trading_books": [BOOK],
        "book_positions": positions([99, 111, 99], [1, 0, 1]),
    }
    input_dir = write_dataset(tmp_path, trade_ticks=tick_rows, **tables)
    fills = books.fill_orders_from_ticks(spark, input_dir)
    columns = ("leg", "filled_lots", "fill_price", "extra_cost")
    assert [tuple(map(row.get, columns)) for row in records(fills, "order_date")] == [
        ("entry", 50, 102, 2 * 500),
        ("exit", 10, 108, 2 * 100),
        ("entry", 0, None, None),
    ]


def test_order_fills_match_sql_when_day_exceeds_max_window_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 7)
    rng = Random(1)
    times = [datetime(2024, 1, 1, 1, rng.randrange(9)) for _ in range(60)]
    input_dir = write_dataset(
        tmp_path,
        trade_ticks=[tick(n, ts, 90 + n % 17, n % 3 + 1) for n, ts in enumerate(times)],
        trading_books=[
            BOOK | {"book_id": n, "initial_cash": 200.0 * n + 1} for n in range(140)
        ],
        book_positions=[positions([99], [1])[0] | {"book_id": n} for n in range(140)],
    )
    fills = books.fill_orders_from_ticks(spark, input_dir)
    assert_same_rows(fills, run_sql(books_sql.ORDER_FILLS, input_dir))
