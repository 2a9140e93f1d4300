"""Tests for volume bars, checked against a tick-by-tick reference, and custom report metrics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators.custom_metrics import (
    expected_shortfall,
    compute_custom_metrics,
    median_slope,
)
from barlytics.operators.volume_bars import range_bars, turnover_bars, volume_bars
from barlytics.queries.ticks import clean_ticks, resample_ticks_by_volume
from barlytics.sources import schemas
from barlytics.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.rows import make_bar_rows, column, make_df, records


def reference_volume_bars(ticks, bar_volume: float) -> pa.Table:
    def get_market_time(tick: dict):
        return tick["traded_at"] + timedelta(hours=8)

    def get_period_key(tick: dict) -> tuple:
        return tick["symbol"], get_market_time(tick).replace(
            minute=0, second=0, microsecond=0
        )

    rows = []
    for key, group in groupby(
        records(ticks, "symbol", "traded_at", "tick_id"), get_period_key
    ):
        bars = [[]]
        for tick in group:
            bars[-1].append(tick)
            if round(sum(bar_tick["volume"] for bar_tick in bars[-1]), 6) >= bar_volume:
                bars.append([])
        for index, bar in enumerate(filter(None, bars)):
            prices = [tick["price"] for tick in bar]
            volume = sum(tick["volume"] for tick in bar)
            values = prices[0], max(prices), min(prices), prices[-1], volume, len(bar)
            rows.append(
                (
                    *key,
                    index,
                    get_market_time(bar[0]),
                    get_market_time(bar[-1]),
                    *values,
                )
            )
    names = (
        "symbol period_start bar first_tick last_tick open high low close volume ticks"
    )
    return pa.table(list(map(list, zip(*rows))), names.split())


def test_volume_bar_query_matches_reference(spark, data_dir):
    expected = reference_volume_bars(clean_ticks(Dataset(spark, data_dir)), 200)
    assert_same_rows(resample_ticks_by_volume(spark, data_dir), expected)


def test_volume_bars_span_arrow_batches(odd, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    ticks = clean_ticks(odd)
    expected = reference_volume_bars(ticks, 12.5)
    assert max(expected["bar"].to_pylist()) > 1 < max(expected["ticks"].to_pylist())
    assert_same_rows(volume_bars(ticks, 12.5), expected)
    assert volume_bars(ticks.filter("price < 0")).count() == 0
    with pytest.raises(ValueError, match="above zero"):
        volume_bars(ticks, 0)


@pytest.mark.parametrize(
    ("cut", "size", "lengths"),
    [(turnover_bars, 201, [2, 2, 2, 1]), (range_bars, 0.02, [4, 2, 1])],
)
def test_turnover_and_range_bars_span_arrow_batches(
    spark, configure, cut, size, lengths
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    trade = {"symbol": "A", "traded_at": datetime(2024, 1, 2), "volume": 1.0}
    prices = enumerate([100, 101, 100.5, 102.5, 102, 99.5, 99])
    ticks = make_df(
        spark, [trade | {"tick_id": n, "price": p} for n, p in prices], schemas.TICKS
    )
    assert column(cut(ticks, size), "ticks", order="bar") == lengths
    with pytest.raises(ValueError, match="finite"):
        cut(ticks, math.inf)


def test_custom_metrics_receive_ordered_curves_without_nulls(spark):
    rows = [
        *make_bar_rows([1, 2, None, 1, 100]),
        *make_bar_rows([5], "single"),
        *make_bar_rows([None], "blank"),
    ]
    curves = make_df(spark, rows[::-1], schemas.BARS)
    metrics = {
        "last": lambda curve: curve[-1],
        "endless": lambda _: math.inf,
        "shortfall": expected_shortfall,
        "slope": median_slope,
    }
    assert sorted(
        compute_custom_metrics(curves, BY_SYMBOL, metrics, "close").collect()
    ) == [
        ("A", 100, None, -0.5, 17),
        ("single", 5, None, None, None),
    ]
