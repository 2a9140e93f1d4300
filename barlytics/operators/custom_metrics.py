"""User-defined report metrics, written as NumPy functions of a full equity curve."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from barlytics.functions.numeric import finite
from barlytics.functions.series import SeriesSpec

# Receives a curve's values in time order. The array is non-empty and has no missing values.
Metric = Callable[[np.ndarray], float]


def compute_custom_metrics(
    curves: DataFrame,
    series: SeriesSpec,
    metrics: Mapping[str, Metric],
    equity_col: str = "equity",
) -> DataFrame:
    """Return one row per series with non-null equity, with a column per metric.

    NaN and infinite results become null. All metrics share one shuffle. A task holds one series in
    memory at a time, bounded by the number of trading days. Metrics expressible with built-in
    aggregates are cheaper to pass as ``extras`` to `build_strategy_report`.
    """
    aggregated = (
        curves.dropna(subset=equity_col)
        .groupBy(*series.keys)
        .agg(
            *(
                _apply_metric_udf(metric, series.time, equity_col).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
    return aggregated.withColumns({name: finite(name) for name in metrics})


def expected_shortfall(curve: np.ndarray, one_in: int = 20) -> float:
    """Return the mean of the worst ``1 / one_in`` of the returns, rounding the count up."""
    returns = np.diff(curve)[curve[:-1] > 0] / curve[:-1][curve[:-1] > 0]
    tail_returns = np.sort(returns)[: math.ceil(len(returns) / one_in)]
    return tail_returns.mean() if len(tail_returns) else math.nan


def median_slope(curve: np.ndarray) -> float:
    """Return the Theil-Sen estimate of the gain per step, which is robust to outliers."""
    slopes = [(curve[lag:] - curve[:-lag]) / lag for lag in range(1, len(curve))]
    return np.median(np.concatenate(slopes)) if slopes else math.nan


def _apply_metric_udf(metric: Metric, time_col: str, equity_col: str) -> Column:
    def evaluate_metric(times: pa.Array, values: pa.Array) -> float:
        return float(metric(values.take(pc.sort_indices(times)).to_numpy()))

    return arrow_udf(evaluate_metric, "double")(time_col, equity_col)
