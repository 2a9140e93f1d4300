"""Example-based and property-based tests for the ledger, equity curve and report."""

from __future__ import annotations

from dataclasses import asdict, replace

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from barlytics.functions.series import BY_BOOK, BY_SYMBOL
from barlytics.operators import accounting, metrics
from barlytics.plans import backtest
from barlytics.settings import BacktestSettings, MoneySettings
from barlytics.sources import schemas
from tests.brute_force import split_into_trades, simulate_trade
from tests.rows import column, day, make_df, records

MONEY = MoneySettings(100_000, 0.1, 1, 0.001, 0.1, 0.18, 10)
SETTINGS = BacktestSettings(None, None, n=3, money=MONEY)

# Day of January 2024 -> OHLC. Covers a long trade, a reversal and a trade still open at the end.
PRICES = {
    1: (100, 101, 99, 100),
    2: (100, 100, 97, 98),
    3: (98, 99, 95, 96),
    4: (97, 103, 96, 102),
    5: (103, 107, 102, 106),
    8: (106, 113, 105, 112),
    9: (112, 119, 111, 118),
    10: (117, 118, 112, 113),
    11: (112, 113, 108, 109),
    12: (109, 110, 104, 105),
    15: (105, 106, 102, 103),
}


def make_price_rows(overrides: dict[int, dict] | None = None) -> list[dict]:
    return [
        {"symbol": "A", "book_id": 1, "trade_date": day(day_number)}
        | dict(zip(schemas.PRICE_COLUMNS, prices))
        | (overrides or {}).get(day_number, {})
        for day_number, prices in PRICES.items()
    ]


def compute_equity_curves(spark, rows, **money):
    run_settings = replace(SETTINGS, money=replace(MONEY, **money))
    return backtest.equity_curves(make_df(spark, rows, schemas.BARS), run_settings)


def collect_columns(curves) -> dict[str, list]:
    return curves.toArrow().sort_by("trade_date").to_pydict()


def test_reversal_discards_closed_trade_pnl_on_auto_basis_only(spark):
    actual = collect_columns(compute_equity_curves(spark, make_price_rows()))
    assert actual["position_side"] == [0] * 4 + [1] * 4 + [-1] * 3
    assert actual["lots"] == [None] * 4 + [96] * 4 + [90] * 3
    assert actual["entry_price"][4:] == [104] * 4 + [111] * 3
    assert actual["exit_fee"][7] == approx(106.56)
    assert actual["net_value"][4:] == approx(
        [101820.16, 107580.16, 113340.16, 106513.60, 101700.10, 105300.10, None]
    )
    assert actual["equity_auto"] == approx(
        [1] * 5 + [1.056570, 1.113141, 1.046095, 0.998821, 1.034177, 1.034177]
    )
    assert actual["equity_initial"] == approx(
        [1] * 4 + [1.018202, 1.075802, 1.133402, 1.065136, 1.083244, 1.121589, 1.121589]
    )


def test_report_computes_metrics_for_both_bases(spark):
    reports = backtest.report_per_basis(
        compute_equity_curves(spark, make_price_rows()), BY_SYMBOL
    )
    dates = reports.select("basis", "drawdown_start", "drawdown_end").collect()
    assert sorted(dates) == [("auto", day(9), day(11)), ("initial", day(9), day(10))]
    metric_rows = records(
        reports.drop("symbol", "drawdown_start", "drawdown_end"), "basis"
    )
    auto, initial = (list(row.values())[1:] for row in metric_rows)
    assert auto == approx([11, 2, 0, 1.034177, 1.401667, -0.1027, 13.648136], abs=1e-6)
    assert initial == approx(
        [11, 2, 0, 1.121589, 18.917718, -0.060231, 314.087507], abs=1e-6
    )


def test_liquidation_persists_until_trade_ends_and_equity_stays_zero(spark):
    actual = collect_columns(
        compute_equity_curves(
            spark, make_price_rows({8: {"low": 97}}), invest_ratio=0.45
        )
    )
    assert actual["margin_ratio"][4:6] == approx([0.206315, 0.165404], abs=1e-6)
    assert actual["liquidated"] == [False] * 5 + [True] * 3 + [False] * 3
    assert actual["net_value"][5:9] == approx([0, 0, 0, 107650.45])
    assert actual["equity_auto"][5:] == actual["equity_initial"][5:] == [0] * 6


def test_price_gap_at_exit_liquidates_despite_safe_margin_ratio(spark):
    actual = collect_columns(
        compute_equity_curves(
            spark, make_price_rows({11: {"open": 80, "low": 79}}), invest_ratio=0.45
        )
    )
    assert actual["margin_ratio"][7] == approx(0.277180, abs=1e-6)
    assert actual["liquidated"] == [False] * 7 + [True] * 4
    assert actual["net_value"][-1] == 0


def test_account_too_small_for_one_lot_has_flat_equity_and_no_liquidations(spark):
    curves = compute_equity_curves(spark, make_price_rows(), invest_ratio=0.0001)
    actual = collect_columns(curves)
    assert set(actual["lots"]) == {None, 0}
    assert set(actual["margin_ratio"]) == {None}
    report = backtest.report(curves).first()
    assert (report.final_equity, report.liquidations, report.return_drawdown_ratio) == (
        1,
        0,
        None,
    )


def test_annual_return_is_null_for_single_bar(spark):
    report = backtest.report(
        compute_equity_curves(spark, make_price_rows()[:1])
    ).first()
    assert (report.final_equity, report.annual_return) == (1, None)


def test_book_starting_with_open_position_has_same_equity_on_both_bases(spark):
    rows = [
        row | {"position_side": side} for row, side in zip(make_price_rows(), (1, 0, 0))
    ]
    positions = accounting.with_money(make_df(spark, rows, schemas.POSITIONS), MONEY)
    actual = collect_columns(accounting.build_equity_ledger(positions, BY_BOOK))
    assert actual["equity_auto"] == actual["equity_initial"] == approx([0.97822] * 3)


def test_missing_entry_price_is_not_forward_filled_from_previous_trade(spark):
    curves = compute_equity_curves(spark, make_price_rows({11: {"open": None}}))
    assert column(curves, "lots")[4:] == [96] * 4 + [None] * 3


def test_format_report_rounds_half_to_even_and_preserves_negative_zero(spark):
    report = spark.createDataFrame(
        [
            (1, 1.125, 0.125, -0.125, day(9), day(11), 0.375),
            (2, 1.0, -1e-7, -1e-7, day(1), day(1), None),
            (3, 1.0, 12.0, 0.0, None, None, None),
            (4, 1.0, None, None, None, None, None),
        ],
        ["id", *metrics.REPORT_METRICS],
    )
    assert [
        tuple(row) for row in metrics.format_report(report).orderBy("id").collect()
    ] == [
        (
            1,
            1.12,
            "12.5%",
            "-12.50%",
            "2024-01-09 00:00:00",
            "2024-01-11 00:00:00",
            0.38,
        ),
        (2, 1.0, "-0.0%", "-0.00%", "2024-01-01 00:00:00", "2024-01-01 00:00:00", None),
        (3, 1.0, "1200.0%", "0.00%", None, None, None),
        (4, 1.0, None, None, None, None, None),
    ]


PRICE_STRATEGY = st.one_of(
    st.integers(90, 110).map(float), st.sampled_from([None, 0.0, -1.0, 1.0, 300.0])
)
BAR_STRATEGY = st.fixed_dictionaries(
    {
        "position_side": st.integers(-2, 2),
        **dict.fromkeys(schemas.PRICE_COLUMNS, PRICE_STRATEGY),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    books=st.lists(
        st.lists(BAR_STRATEGY, min_size=2, max_size=12), min_size=8, max_size=12
    )
)
def test_ledger_matches_brute_force_simulation(spark, books):
    money = replace(MONEY, invest_ratio=0.4)
    books = [
        [bar | {"book_id": book_id, "trade_date": day(i)} for i, bar in enumerate(bars)]
        for book_id, bars in enumerate(books)
    ]
    positions = make_df(
        spark, (bar for bars in books for bar in bars), schemas.POSITIONS
    )
    ledger = accounting.build_ledger(accounting.with_money(positions, money), BY_BOOK)
    actual = records(ledger.filter("side != 0"), "book_id", "trade_date")
    trades = [trade for bars in books for trade in split_into_trades(bars)]
    expected = [row for trade in trades for row in simulate_trade(trade, asdict(money))]
    for row, expected_row in zip(actual, expected, strict=True):
        assert {name: row[name] for name in expected_row} == approx(expected_row)
