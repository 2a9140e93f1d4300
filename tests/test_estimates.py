"""Test that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import month
from pytest import approx

from barlytics.operators import sketches
from barlytics.queries import (
    backtests,
    backtests_sql,
    shared_sql,
    signals,
    signals_sql,
    store,
    ticks,
    ticks_sql,
)
from tests.comparison import run_sql


@pytest.mark.parametrize(
    ("query", "points_sql", "rank_error"),
    [
        (signals.approx_bias_bands, signals_sql.BIASES_BY_LENGTH, 0.001),
        (ticks.approx_slippage_from_ticks, ticks_sql.TICK_MOVES, 0.005),
        (
            backtests.approx_sweep_drawdown_quantiles,
            backtests_sql.SWEEP_DRAWDOWNS,
            0.001,
        ),
    ],
    ids=["bias", "tick moves", "drawdown"],
)
def test_approx_quantiles_are_within_rank_error(
    spark, data_dir, query, points_sql, rank_error
):
    points = run_sql(points_sql, data_dir).to_pandas().dropna()
    *keys, value_column = points.columns
    groups = {
        key: group[value_column].to_numpy() for key, group in points.groupby(keys)
    }
    rows = query(spark, data_dir).collect()
    assert sorted(row[: len(keys)] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[: len(keys)]]
        estimates = {
            int(k[1:]) / 100: v for k, v in row.asDict().items() if k.startswith("q")
        }
        assert row[len(keys)] == len(values)
        assert list(estimates.values()) == sorted(estimates.values())
        for quantile, estimate in estimates.items():
            assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(
                values
            ) + 1
            assert (values <= estimate + 1e-9).sum() >= (quantile - rank_error) * len(
                values
            ) - 1


def test_approx_contract_counts_are_within_tolerance_for_every_period(spark, data_dir):
    bars = run_sql(shared_sql.STORED_BARS, data_dir).to_pandas().query("volume > 0")
    dates = bars["trade_date"].astype(str)
    periods = {
        "all": bars,
        **dict([*bars.groupby(dates.str[:4]), *bars.groupby(dates.str[:7])]),
    }
    rows = store.approx_traded_contract_counts(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(periods)
    for row in rows:
        assert row.bars == len(periods[row.period])
        assert row.symbols == approx(
            periods[row.period]["symbol"].nunique(), rel=0.05, abs=2
        )


def test_monthly_sketches_merge_across_month_range(spark):
    bars = spark.range(120_000).selectExpr(
        "add_months(date'2024-01-15', int(id div 30000)) AS trade_date",
        "string(id % 30000 + id div 30000 * 10000) AS symbol",
        "1.0d AS volume",
    )
    selected_sketches = sketches.build_monthly_activity_sketches(bars).where(
        month("month_start") >= 3
    )
    estimate = sketches.estimate_activity(selected_sketches).first()
    assert (estimate.bars, estimate.symbols) == (60_000, approx(40_000, rel=0.03))
