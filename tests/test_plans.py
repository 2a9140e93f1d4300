"""Regression tests for the physical plan properties that queries need to scale."""

from __future__ import annotations

import re

import pytest

from barlytics.operators import requests, resample, ticks
from barlytics.plans import backtest, sweep
from barlytics.queries import backtests, books, signals, store
from barlytics.queries.store import create_seeded_store
from barlytics.session import materialize
from barlytics.sources.bar_store import scan_bars
from tests.rows import make_bars_df, day


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "999")
    return explain


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"[+:]- {node} ", plan))


def test_backtest_uses_one_shuffle_one_sort_and_no_python_udfs(odd, plan_of):
    plan = plan_of(backtest.report(backtest.equity_curves(odd.bars())))
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert "Python" not in plan
    assert "LessThanOrEqual(trade_date,2025-03-24)" in plan
    assert (
        "struct<trade_date:date,symbol:string,open:double,high:double,low:double,close:"
        in plan
    )


def test_sweep_shuffles_bars_only_before_grid_join(odd, plan_of):
    plan = plan_of(sweep.evaluate_strategies(odd.bars(), odd.read("param_grid")))
    post_join_plan = plan[: plan.index("BroadcastHashJoin")]
    assert (count("Exchange", plan), count("Exchange", post_join_plan)) == (1, 0)
    assert (count("Sort", post_join_plan), count("Window", post_join_plan)) == (1, 8)


def test_request_validation_and_evaluation_each_scan_bars_once(odd, plan_of):
    validated_df = requests.validate_requests(odd.read("run_configs"), odd.bars())
    reports = sweep.evaluate_requests(
        odd.bars(), requests.get_accepted_requests(materialize(validated_df))
    )
    assert [
        plan_of(df).count("daily_bars.parquet") for df in (validated_df, reports)
    ] == [1, 1]


def test_tick_bars_are_aggregated_without_a_sort(odd, plan_of):
    assert "Sort" not in plan_of(
        resample.daily_bars(ticks.clean_ticks(odd.read("trade_ticks")))
    )


def test_merge_shuffles_batch_but_not_history(odd, plan_of):
    merged_df, _ = create_seeded_store(odd).merged_buckets(make_bars_df(odd.spark, [1]))
    post_scan_plan, _ = plan_of(merged_df).split("Bucketed: true")
    assert "Exchange" not in post_scan_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (signals.indicator_table, 1),
        (signals.exponential_average_signals, 1),
        (backtests.strategy_vs_buy_and_hold, 1),
        (backtests.walk_forward_selection, 1),
        (backtests.sweep_overfit_rate, 1),
        (store.store_quality_audit, 1),
        (books.trade_statistics, 2),
        (books.reinvested_trade_capital, 2),
        (books.max_safe_invest_ratio, 2),
    ],
)
def test_each_input_is_shuffled_once(spark, odd_dir, plan_of, query, shuffles):
    plan = plan_of(query(spark, odd_dir))
    assert count("Exchange", plan) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_latest_bars_applies_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(store.latest_bars(spark, odd_dir))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_filters_are_pushed_down_to_store_scan(spark, odd, plan_of):
    plan = plan_of(
        scan_bars(
            spark, create_seeded_store(odd).root, products=["product 0"], start=day(1)
        )
    )
    assert "EqualTo(`主连名称`,product 0)" in plan
    assert "GreaterThanOrEqual(`交易日期`,2024-01-01)" in plan
