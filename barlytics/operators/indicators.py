"""Close price indicators: percent change, moving averages, bias and the EMA."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lag,
    lit,
    rint,
    struct,
    when,
)

from barlytics.functions.numeric import (
    sum_columns,
    floor_div,
    growth,
    positive_or_null,
    safe_divide,
)
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.functions.temporal import in_date_range
from barlytics.operators.partitioning import repartition_by_row_count
from barlytics.settings import AVERAGE_LENGTHS

# Scale factors for the running totals. They are powers of two, so scaling by them is exact.
_COARSE_UNIT = 2.0**24
_FINE_PER_COARSE = 2.0**36
_RUNNING_TOTAL_COLUMNS = ("_closes", "_coarse", "_fine", "_dust")

# One moving average length spans `_STRIDE` on the range axis. The stride exceeds any int length.
RANGE_AXIS_COLUMN = "_stretched_place"
_STRIDE = 2**31

# Within one EMA block, weights grow from about this value to 1.
_MIN_EMA_WEIGHT = 1e-40


def filter_date_range(
    bars: DataFrame,
    start: Column | date | None = None,
    end: Column | date | None = None,
) -> DataFrame:
    """Filter bars to an inclusive date range. Null dates are kept only if neither bound is set."""
    if start is None and end is None:
        return bars
    return bars.filter(in_date_range("trade_date", start, end))


def pct_change(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add ``pct_change``, the relative change from the previous close. Gaps are not filled."""
    return bars.withColumn("pct_change", _pct_change(series))


def _pct_change(series: SeriesSpec) -> Column:
    return growth("close", series.previous("close"))


def with_daily_returns(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add ``daily_return``: like ``pct_change``, but null unless both closes are positive."""
    lagged_df = bars.withColumn("daily_return", series.previous("close"))
    return lagged_df.withColumn(
        "daily_return",
        growth(positive_or_null("close"), positive_or_null("daily_return")),
    )


def running_totals(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add prefix sum columns that reduce a moving average of any length to one subtraction.

    A sliding window frame would cost O(length) additions per row. A plain running sum is cheap,
    but its rounding error grows with the history, and one extreme outlier corrupts every later
    average. Each close is therefore split into whole coarse units, whole fine units and a residual
    (``_dust``). Whole units sum exactly, and the residual's rounding error is negligible.
    """
    scaled_close = coalesce(col("close") * (1 / _COARSE_UNIT), lit(0.0))
    coarse = rint(scaled_close)
    fine = rint((scaled_close - coarse) * _FINE_PER_COARSE) * (1 / _FINE_PER_COARSE)
    cumulative_window = series.so_far
    return bars.withColumns(
        {
            "_bars": count("*").over(cumulative_window),
            "_closes": count("close").over(cumulative_window),
            "_coarse": F.sum(coarse).over(cumulative_window),
            "_fine": F.sum(fine).over(cumulative_window),
            "_dust": F.sum(scaled_close - coarse - fine).over(cumulative_window),
        }
    )


def moving_averages(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``ma<n>`` per length: the mean of the last n closes, null unless all n exist."""
    if not lengths:
        return bars
    averages = _moving_average_columns(lengths, series)
    return (
        running_totals(bars, series)
        .withColumns(averages)
        .drop("_bars", *_RUNNING_TOTAL_COLUMNS)
    )


def _moving_average_columns(
    lengths: Sequence[int], series: SeriesSpec
) -> dict[str, Column]:
    return {
        f"ma{n}": _mean_from_totals(
            [lag(total, n, 0).over(series.ordered) for total in _RUNNING_TOTAL_COLUMNS],
            n,
        )
        for n in lengths
    }


def with_variable_length_average(totals_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute ``ma`` from `running_totals`, using the per-series length in column ``n``.

    Spark requires constant frame bounds. Row positions are therefore rescaled so that ``n`` bars
    always span the same stride, and the totals to subtract lie exactly one stride back.
    The result keeps the rescaled position as `RANGE_AXIS_COLUMN` and is sorted by it.
    """
    range_window = Window.partitionBy(*series.keys).orderBy(RANGE_AXIS_COLUMN)
    lag_window = range_window.rangeBetween(-_STRIDE, -_STRIDE)
    lagged_totals = [
        coalesce(first(total).over(lag_window), lit(0))
        for total in _RUNNING_TOTAL_COLUMNS
    ]
    return (
        totals_df.withColumn(
            RANGE_AXIS_COLUMN, floor_div(col("_bars") * _STRIDE, col("n"))
        )
        .withColumn("ma", _mean_from_totals(lagged_totals, col("n")))
        .drop("_bars", *_RUNNING_TOTAL_COLUMNS)
    )


def with_lagged_totals(
    totals_df: DataFrame, lengths: Sequence[int], series: SeriesSpec
) -> DataFrame:
    """Add a struct of the `running_totals` columns lagged by each of ``lengths``."""
    packed_df = totals_df.withColumn("_totals", struct(*_RUNNING_TOTAL_COLUMNS))
    lagged_totals = {f"_totals{n}": series.previous("_totals", n) for n in lengths}
    return packed_df.withColumns(lagged_totals).drop("_totals")


def with_average_from_lagged_totals(
    lagged_df: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute ``ma`` from the output of `with_lagged_totals`.

    Equivalent to `with_variable_length_average`, but needs no additional window.
    """
    totals_struct = coalesce(
        *(when(col("n") == n, col(f"_totals{n}")) for n in lengths)
    )
    lagged_totals = [
        coalesce(col("_earlier")[total], lit(0)) for total in _RUNNING_TOTAL_COLUMNS
    ]
    return (
        lagged_df.withColumn("_earlier", totals_struct)
        .withColumns(
            {
                "ma": _mean_from_totals(lagged_totals, col("n")),
                RANGE_AXIS_COLUMN: col("_bars"),
            }
        )
        .drop(
            "_earlier",
            "_bars",
            *_RUNNING_TOTAL_COLUMNS,
            *(f"_totals{n}" for n in lengths),
        )
    )


def _mean_from_totals(lagged_totals: Sequence[Column], length: Column | int) -> Column:
    close_count, *partial_sums = (
        col(total) - lagged
        for total, lagged in zip(_RUNNING_TOTAL_COLUMNS, lagged_totals)
    )
    return when(
        close_count == length, sum_columns(partial_sums) / length * _COARSE_UNIT
    )


def price_bias(price: str, average: str) -> Column:
    """Return the deviation of a price from an average, as a fraction of the average."""
    return safe_divide(col(price) - col(average), average)


def bias(averaged: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS) -> DataFrame:
    """Add ``bias<n>`` for each ``ma<n>``."""
    return averaged.withColumns(
        {f"bias{n}": price_bias("close", f"ma{n}") for n in lengths}
    )


def add_indicators(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``pct_change``, and the moving average and bias for each length."""
    single_pass_columns = {
        "pct_change": _pct_change(series),
        **_moving_average_columns(lengths, series),
    }
    averaged = (
        running_totals(bars, series)
        .withColumns(single_pass_columns)
        .drop("_bars", *_RUNNING_TOTAL_COLUMNS)
    )
    return bias(averaged, lengths)


def indicator_columns(lengths: Sequence[int] = AVERAGE_LENGTHS) -> list[str]:
    """Return the column names of an indicator table, in order."""
    per_length_columns = [f"{prefix}{n}" for n in lengths for prefix in ("ma", "bias")]
    return ["symbol", "trade_date", "close", "pct_change", *per_length_columns]


def with_ema(bars: DataFrame, span: int, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add ``ema``, seeded with the first close and using a smoothing factor of 2/(span+1).

    Bars without a close are dropped. The recurrence is unrolled into a running sum of closes with
    growing weights. On a long history the weights would exceed the floating-point range, so the
    sum restarts in blocks. The decayed results of all earlier blocks are carried forward, so the
    history is never truncated.
    """
    if span < 2:
        raise ValueError(f"span must be at least 2, got {span}")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(math.log(_MIN_EMA_WEIGHT, decay))

    row_index = col("_place")
    weight = col("_weight")
    block_ema = col("_in_block")
    offset = row_index % block_size
    block_columns = {
        "_block": floor_div(row_index, block_size),
        "_weight": F.pow(decay, block_size - offset),
    }
    weighted_close = when(row_index == 0, 1.0).otherwise(alpha) * col("close") * weight
    block_results = collect_list(when(offset == block_size - 1, block_ema))
    prior_ema = aggregate(
        "_finished", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return (
        repartition_by_row_count(bars, series.keys)
        .dropna(subset="close")
        .withColumn("_place", series.place())
        .withColumns(block_columns)
        .withColumn(
            "_in_block",
            F.sum(weighted_close).over(series.split_by("_block").so_far) / weight,
        )
        .withColumn("_finished", block_results.over(series.before))
        .select(
            *bars.columns,
            (block_ema + prior_ema * F.pow(decay, offset + 1)).alias("ema"),
        )
    )
