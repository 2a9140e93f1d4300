"""Convert sparse signals into a position side for every bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, last, lit

from barlytics.functions.series import BY_SYMBOL, SeriesSpec


def forward_fill_signal(
    signals: DataFrame, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``next_side``: the target side after this bar's close, or 0 before the first signal."""
    return signals.withColumn("next_side", _last_signal(series.so_far))


def position_next(
    signals: DataFrame, series: SeriesSpec = BY_SYMBOL, name: str = "position_side"
) -> DataFrame:
    """Add the position side, assuming signals are executed at the next bar's open."""
    return signals.withColumn(name, _last_signal(series.before))


def position_instant(
    signals: DataFrame, series: SeriesSpec = BY_SYMBOL, name: str = "position_side"
) -> DataFrame:
    """Add the position side, assuming signals are executed within the same bar."""
    return signals.withColumn(name, _last_signal(series.so_far))


def adjacent_side_columns(series: SeriesSpec) -> dict[str, Column]:
    """Return the `position_next` side columns for the previous, current and next bar."""
    lag2_frame = series.ordered.rowsBetween(Window.unboundedPreceding, -2)
    frames = {
        "previous_side": lag2_frame,
        "position_side": series.before,
        "next_side": series.so_far,
    }
    return {name: _last_signal(frame) for name, frame in frames.items()}


def _last_signal(frame: WindowSpec) -> Column:
    return coalesce(last("signal", ignorenulls=True).over(frame), lit(0))
