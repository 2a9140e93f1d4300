"""Tests that splitting large or skewed groups across tasks does not change results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, median, row_number, spark_partition_id

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators import correlation, fanout, joins, ordering
from barlytics.operators.components import connected_components
from barlytics.operators.ordering import (
    exact_median,
    deduplicate_keep_last,
    with_row_numbers,
)
from barlytics.operators.revisions import build_revision_history
from barlytics.operators.ticks import compute_tick_moves
from barlytics.queries import (
    backtests,
    backtests_sql,
    feed_sql,
    signals,
    signals_sql,
    store,
    store_sql,
    ticks_sql,
)
from tests.comparison import assert_same_rows, run_sql


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_rows_are_numbered_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(9000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS day", "id % 3 AS level", "id"
    )
    window = Window.partitionBy("day").orderBy("level", "id")
    expected = df.withColumns(
        {
            "place": row_number().over(window).cast("long"),
            "places": count("*").over(Window.partitionBy("day")),
        }
    )
    assert_same_rows(with_row_numbers(df, ["level", "id"], ["day"]), expected)


@pytest.mark.parametrize(
    "value", ["sin(id)", "double(id % 2)", "if(id % 5 = 0, null, cos(id % 90))"]
)
def test_median_is_exact_for_any_group_size(spark, value):
    df = spark.range(1, 150_000).selectExpr(
        "int(log(id) * 2) AS size", f"{value} AS value"
    )
    expected = df.dropna().groupBy("size").agg(median("value").alias("median"))
    assert_same_rows(exact_median(df, ["size"], "value"), expected, tolerance=1e-15)


def test_deduplicate_keeps_entire_last_row_and_groups_null_keys(spark):
    rows = [("a", 1, 5), ("a", 2, None), (None, 3, 6), (None, 4, 7)]
    df = spark.createDataFrame(rows, ["key", "line", "value"])
    deduplicated_df = deduplicate_keep_last(
        df, ["key"], "line", count_as="lines"
    ).orderBy("line")
    assert [tuple(row) for row in deduplicated_df.collect()] == [
        ("a", 2, None, 2),
        (None, 4, 7, 2),
    ]


def test_connected_components_handles_long_randomly_ordered_chains(spark):
    nodes = Random(1).sample(range(1000), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (5000, 5000)
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    assert roots == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


@pytest.mark.parametrize("window_rows", [1, 4])
def test_revision_history_is_independent_of_block_size(
    odd, odd_dir, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    versions = build_revision_history(odd.read("feed_bars"))
    assert_same_rows(versions, run_sql(feed_sql.REVISION_HISTORY, odd_dir))


@pytest.mark.parametrize("window_rows", [7, 552])
def test_tick_moves_span_blocks_of_skewed_symbols(
    odd, odd_dir, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    moves = compute_tick_moves(odd.read("trade_ticks"))
    assert_same_rows(moves, run_sql(ticks_sql.TICK_MOVES, odd_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (store.refresh_bar_store, store_sql.REFRESHED_STORE),
        (store.scan_bar_store, store_sql.REQUESTED_BARS),
        (signals.bias_quintile_returns, signals_sql.BIAS_QUINTILE_RETURNS),
        (backtests.sweep_leaderboard, backtests_sql.LEADERBOARD),
    ],
    ids=["refresh", "scan", "ranking", "sweep"],
)
def test_results_match_sql_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_large_exchange_pairs_are_spread_across_partitions(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    vectors = spark.range(100).selectExpr(
        "'EX' AS exchange",
        "string(id) AS symbol",
        "sequence(1, 60) AS days",
        "transform(sequence(1, 60), day -> sin(day * id)) AS returns",
    )
    pairs = correlation.compute_correlations(vectors, block_symbols=10)
    assert largest_task_share(pairs) < 1 / 3
    assert pairs.count() == 100 * 99 / 2


def test_runs_for_skewed_symbol_are_spread_across_partitions(spark):
    bars = spark.range(40).selectExpr("id % 4 AS symbol", "id AS bar")
    runs = spark.range(600).selectExpr("if(id < 590, 0, id % 5) AS symbol", "id AS run")
    joined_df = fanout.attach_runs(bars, runs, BY_SYMBOL, "run")
    assert largest_task_share(joined_df) < 1 / 3
    assert_same_rows(joined_df.drop(fanout.SLICE_COLUMN), bars.join(runs, "symbol"))


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_large_grid_is_cross_joined_without_duplicates(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    bars = spark.range(20).selectExpr("string(id % 2) AS symbol", "id AS bar")
    grid = spark.range(500).toDF("grid_id")
    joined_df = fanout.attach_grid(bars, grid)
    assert largest_task_share(joined_df) < 1 / 3
    assert (
        joined_df.count()
        == joined_df.select("bar", "grid_id").distinct().count()
        == 20 * 500
    )
