"""Trading strategies that derive a sparse ``signal`` column from indicators.

A signal of 1 goes long, -1 goes short, 0 goes flat and null keeps the current position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barlytics.functions.numeric import round_half_even, compare_to_level
from barlytics.functions.series import BY_SYMBOL, SeriesSpec


@dataclass(frozen=True)
class Strategy:
    """A trading rule that can be used in any backtest or parameter sweep.

    Attributes:
        rule: Adds ``signal`` to the bars in the date range and preserves their other columns. The
            input includes ``ma``, the moving average for the run's configured length, warmed up
            on bars before the range.
        lengths: Additional moving average lengths the rule needs, provided as ``ma<n>`` and
            ``bias<n>``.
    """

    rule: Callable[[DataFrame, SeriesSpec], DataFrame]
    lengths: tuple[int, ...] = ()


def ma_cross_signal(
    bars: DataFrame,
    series: SeriesSpec = BY_SYMBOL,
    price: str = "close",
    level: str = "ma",
) -> DataFrame:
    """Go long when the price crosses the level from below, and short when it crosses from above.

    Touching the level counts as a crossover. Moving away from it after a touch does not.
    """
    current = col("_side_now")
    previous = col("_side_before")
    signal = when((current >= 0) & (previous < 0), 1).when(
        (current <= 0) & (previous > 0), -1
    )
    return (
        bars.withColumn("_side_now", compare_to_level(price, level))
        .withColumn("_side_before", series.previous(current))
        .withColumn("signal", signal)
        .drop("_side_now", "_side_before")
    )


CROSSOVER_STRATEGY = Strategy(ma_cross_signal)


def dual_average(fast: int = 20, slow: int = 60) -> Strategy:
    """Build a trend-following strategy that trades fast/slow moving average crossovers."""
    return Strategy(
        partial(ma_cross_signal, price=f"ma{fast}", level=f"ma{slow}"), (fast, slow)
    )


def bias_reversion(
    length: int = 20, entry_threshold: float = 0.05, exit_threshold: float = 0.01
) -> Strategy:
    """Build a mean-reversion strategy that trades against the bias.

    It enters when the absolute bias is at least ``entry_threshold`` and goes flat when it is at
    most ``exit_threshold``.
    """

    def add_reversion_signal(bars: DataFrame, _series: SeriesSpec) -> DataFrame:
        bias = round_half_even(f"bias{length}")
        signal = (
            when(bias <= -entry_threshold, 1)
            .when(bias >= entry_threshold, -1)
            .when(F.abs(bias) <= exit_threshold, 0)
        )
        return bars.withColumn("signal", signal)

    return Strategy(add_reversion_signal, (length,))
