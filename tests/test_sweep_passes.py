"""Test that a parameter sweep's window passes copy little data per bar without changing results."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, md5, size

from barlytics.functions.series import BY_ACCOUNT, BY_SYMBOL
from barlytics.operators import accounting, joins, metrics
from barlytics.plans import sweep
from barlytics.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_bar_rows, day, make_df


@pytest.fixture
def sweep_plan(odd, capsys) -> str:
    """Return the part of the sweep's physical plan that processes the replicated bars."""
    sweep.evaluate_strategies(odd.bars(), odd.read("param_grid")).explain()
    return capsys.readouterr().out.split("BroadcastHashJoin")[0]


def test_runs_are_sorted_by_numeric_keys_only(sweep_plan):
    assert "symbol" not in re.search(r"\+- Sort .*", sweep_plan)[0]


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_symbol_hash_collision_does_not_merge_contracts(
    spark, odd, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    names = spark.range(300_000).select(md5(col("id").cast("string")).alias("name"))
    names_by_hash = names.groupBy(F.hash("name")).agg(
        collect_list("name").alias("names")
    )
    first, second = names_by_hash.filter(size("names") == 2).first().names
    closes = [100 + 3 * (n % 11) for n in range(40)]
    closes_by_symbol = {first: closes, "A": closes, second: closes[7:], "B": closes[7:]}
    rows = [
        bar
        for symbol, prices in closes_by_symbol.items()
        for bar in make_bar_rows(prices, symbol)
    ]
    null_date = lit(None).cast("date")
    grid = odd.read("param_grid").withColumns(
        {"date_start": null_date, "date_end": null_date}
    )

    reports = sweep.evaluate_strategies(make_df(spark, rows, schemas.BARS), grid)
    results = {symbol: {} for symbol in closes_by_symbol}
    for grid_id, symbol, basis, *metric_values in reports.collect():
        results[symbol][grid_id, basis] = metric_values
    assert results[first] == results["A"] != results["B"] == results[second]


def test_report_row_pruning_does_not_change_metrics(spark, capsys):
    rng = random.Random(7)

    def sample_equity() -> float | None:
        """Return one of a few levels plus noise around the tolerance, or sometimes null or NaN."""
        noise = rng.randrange(5) * 0.6 * metrics.LEVEL_TOLERANCE
        value = rng.choice([-1, 0, 1, 1, 2, 2, 3]) + noise
        return value if rng.random() < 0.95 else rng.choice([None, float("nan")])

    rows = [
        (account_id, day(n) if n > 2 or account_id % 10 else None, sample_equity())
        for account_id in range(600)
        for n in range(2, 3 + account_id % 23)
    ]
    curves = spark.createDataFrame(
        rows, "account_id long, trade_date date, equity double"
    )
    report = metrics.build_strategy_report(curves, BY_ACCOUNT)
    report.explain()
    assert "Filter" in capsys.readouterr().out.split("+- Window ")[2]
    unpruned_report = metrics.build_strategy_report(
        curves, BY_ACCOUNT, extras=[count("*").alias("rows")]
    )
    assert_same_rows(report, unpruned_report.drop("rows"), tolerance=0)


def test_trade_state_forward_fills_values_and_nulls_without_struct(spark, capsys):
    bars = [
        (1, True, 5.0),
        (1, False, 6.0),
        (-1, True, None),
        (-1, False, 7.0),
        (0, False, 8.0),
    ]
    rows = [("A", day(n), *bar) for n, bar in enumerate(bars, start=1)]
    schema = "symbol string, trade_date date, side int, is_open boolean, price double"
    filled = accounting.forward_fill_trade_state(
        spark.createDataFrame(rows, schema), BY_SYMBOL, "price"
    )
    filled.explain()
    assert "struct(" not in capsys.readouterr().out
    assert [row.price for row in sorted(filled.collect())] == [5, 5, None, None, None]


def test_symbol_column_is_pruned_after_two_window_passes(sweep_plan):
    symbol_attr = re.findall(r"\bsymbol#\d+", sweep_plan)[-1]
    later_passes = sweep_plan.rsplit("+- Window ", 3)[0]
    assert not re.search(rf"\b{symbol_attr}\b", later_passes)
