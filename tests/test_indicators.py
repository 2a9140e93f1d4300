"""Edge case tests for moving averages, signals and positions."""

from __future__ import annotations

import math
import sys
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit
from pytest import approx

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators import indicators
from barlytics.operators.positions import position_instant
from barlytics.plans.backtest import strategy_positions
from barlytics.settings import BacktestSettings
from barlytics.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_bar_rows, make_bars_df, column, day, make_df


def random_closes(count: int) -> list[float]:
    rng = Random(count)
    return [round(rng.uniform(3000, 4000), 2) for _ in range(count)]


@pytest.mark.parametrize("missing", [None, math.nan, math.inf])
def test_missing_close_yields_null_indicators_without_forward_fill(spark, missing):
    result = indicators.add_indicators(make_bars_df(spark, [10, missing, 12, 15]), [2])
    assert column(result, "ma2") == [None, None, None, 13.5]
    assert column(result, "pct_change") == [None, None, None, 0.25]


@pytest.mark.parametrize("absurd", [1e15, 1e30, sys.float_info.max])
def test_outlier_price_does_not_affect_averages_outside_its_window(spark, absurd):
    closes = [0.07, absurd, absurd, 0.01, 0.02, 0.06, 0.0, 0.0, 0.0]
    actual = column(indicators.moving_averages(make_bars_df(spark, closes), [3]), "ma3")
    assert actual[2] == approx(absurd / 3 * 2)
    assert actual[5] == approx(0.03, rel=1e-14, abs=0)
    assert actual[-1] == 0


def test_moving_averages_do_not_drift_over_long_history(spark):
    closes = random_closes(20_000)
    actual = column(indicators.moving_averages(make_bars_df(spark, closes), [5]), "ma5")
    expected = [
        math.fsum(closes[end - 5 : end]) / 5 for end in range(5, len(closes) + 1)
    ]
    assert actual[4:] == approx(expected, rel=1e-15, abs=0)


def test_moving_average_supports_per_series_window_length(spark):
    closes = random_closes(400)
    lengths = [1, 3, 7, 399, 401]
    running_totals = indicators.running_totals(make_bars_df(spark, closes))
    runs = running_totals.withColumn("n", explode(lit(lengths)))
    actual = indicators.with_variable_length_average(
        runs, BY_SYMBOL.split_by("n")
    ).toPandas()
    for length, run in actual.sort_values("trade_date").groupby("n"):
        expected = pd.Series(closes).rolling(length).mean()
        assert run["ma"].tolist() == approx(expected.tolist(), rel=1e-12, nan_ok=True)


@pytest.mark.parametrize("span", [2, 60])
def test_ema_matches_recursive_definition_across_blocks(spark, span):
    closes = [1e120, *random_closes(9_000)]
    actual = column(
        indicators.with_ema(make_bars_df(spark, [None, *closes]), span), "ema"
    )
    assert actual == approx(
        pd.Series(closes).ewm(span=span, adjust=False).mean().tolist(), rel=1e-11
    )


def test_crossover_triggers_on_touching_average_but_not_on_leaving_it(spark):
    bars = make_bars_df(spark, [10, 8, 8, 6, 9])
    positions = strategy_positions(bars, BacktestSettings(None, None, n=2))
    assert column(positions, "signal") == [None, None, 1, None, 1]
    assert column(positions, "position_side") == [0, 0, 0, 1, 1]
    assert column(position_instant(positions), "position_side") == [0, 0, 1, 1, 1]


def test_averages_warm_up_before_date_range_but_signals_do_not(spark):
    bars = make_bars_df(spark, [100, 98, 96, 102, 106, 90])
    positions = strategy_positions(bars, BacktestSettings(day(4), None, n=3))
    assert column(positions, "ma")[0] == approx(98.666667)
    assert column(positions, "signal") == [None, None, -1]


def test_positions_are_independent_of_future_bars_and_other_symbols(spark):
    settings = BacktestSettings(None, None, n=4)
    closes = random_closes(60)
    all_bars = make_df(
        spark, make_bar_rows(closes) + make_bar_rows(closes[::-1], "B"), schemas.BARS
    )
    positions = strategy_positions(all_bars.repartition(5), settings)
    actual = positions.where((col("symbol") == "A") & (col("trade_date") <= day(40)))
    assert_same_rows(
        actual,
        strategy_positions(make_bars_df(spark, closes[:40]), settings),
        tolerance=0,
    )


def test_date_filter_keeps_null_dates_only_when_unbounded(spark):
    bars = make_bars_df(spark, [1.0], trade_date=None)
    assert indicators.filter_date_range(bars).count() == 1
    assert indicators.filter_date_range(bars, end=day(9)).count() == 0
