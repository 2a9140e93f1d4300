"""Performance metrics of equity curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    first,
    format_string,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile,
    regexp_replace,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barlytics.functions.numeric import finite, safe_divide, round_half_even
from barlytics.functions.series import SeriesSpec

REPORT_METRICS = (
    "final_equity",
    "annual_return",
    "max_drawdown",
    "drawdown_start",
    "drawdown_end",
    "return_drawdown_ratio",
)
DRAWDOWN_STATS = (
    "days",
    "mean_drawdown",
    "std_drawdown",
    "lowest",
    "q25",
    "q50",
    "q75",
    "highest",
)

DAYS_PER_YEAR = 365

# A curve that returns to an earlier level differs from it by floating-point error. Levels within
# this tolerance are treated as equal, and the earliest of them is reported.
LEVEL_TOLERANCE = 1e-10


def drawdown_from_peak(equity: Column, peak: Column) -> Column:
    """Return ``equity / peak - 1``, or null if the peak is not positive."""
    return when(peak > 0, try_divide(equity, peak) - 1)


def annual_return(final_equity: Column, days: Column) -> Column:
    """Return the annualized rate that compounds to ``final_equity`` over ``days`` calendar days."""
    growth_factor = F.pow(final_equity, try_divide(lit(DAYS_PER_YEAR), days))
    return when(final_equity >= 0, finite(growth_factor - 1))


def return_drawdown_ratio(annualized_return: Column, max_drawdown: Column) -> Column:
    """Return the annual return per unit of maximum drawdown, or null if there was no drawdown."""
    return when(
        max_drawdown < -LEVEL_TOLERANCE, safe_divide(annualized_return, -max_drawdown)
    )


def drawdown(
    curves: DataFrame, series: SeriesSpec, equity: str = "equity"
) -> DataFrame:
    """Add the running ``peak``, the ``peak_date`` on which it was set, and the ``drawdown``."""
    value = col(equity)
    previous_peak = col("peak")
    is_new_peak = previous_peak.isNull() | (value > previous_peak)
    return (
        curves.withColumn("peak", F.max(value).over(series.before))
        .withColumn("peak_date", series.carried(when(is_new_peak, col(series.time))))
        .withColumn("peak", greatest(previous_peak, value))
        .withColumn("drawdown", drawdown_from_peak(value, col("peak")))
    )


def build_strategy_report(
    curves: DataFrame,
    series: SeriesSpec,
    equity: str = "equity",
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per series with its keys, the ``extras`` aggregates and the six report metrics.

    ``extras`` may reference ``<equity>_drawdown`` in addition to the input columns.
    """
    return compare_curves(curves, series, {equity: equity}, extras).drop("basis")


def compare_curves(
    curves: DataFrame,
    series: SeriesSpec,
    bases: Mapping[str, str],
    extras: Sequence[Column] = (),
    **totals: Column,
) -> DataFrame:
    """Compute the report metrics for several equity columns, sharing the same window passes.

    ``bases`` maps a label to an equity column. The result has one row per series and ``basis``.

    ``totals`` are single aggregate functions, evaluated over all rows in the first pass. Unless
    ``extras`` is given, later passes process only the rows that can affect a metric.
    """
    equity_columns = list(bases.values())
    first_pass_columns = {
        name: total.over(series.whole) for name, total in totals.items()
    }
    first_pass_columns["_first_time"] = first(series.time).over(series.whole)
    for equity in equity_columns:
        first_pass_columns |= _peak_and_neighbour_columns(equity, series)
    curves = curves.withColumns(
        {name: finite(name) for name in equity_columns}
    ).withColumns(first_pass_columns)
    if not extras:
        # Don't prune a series with null dates: they sort first, so any later row may supply a date.
        curves = curves.filter(
            reduce(
                or_, map(_is_report_candidate, equity_columns), isnull("_first_time")
            )
        )
    for step_columns in zip(
        *(_drawdown_helper_columns(equity, series) for equity in equity_columns)
    ):
        curves = curves.withColumns(dict(step_columns))
    curve_summaries = array(
        *(
            _aggregate_curve_summary(label, equity, series)
            for label, equity in bases.items()
        )
    )
    summary = curves.groupBy(*series.keys, *totals).agg(
        *extras, curve_summaries.alias("_outcomes")
    )
    annualized_return = annual_return(col("final_equity"), col("_days"))
    derived_metrics = {
        "annual_return": annualized_return,
        "return_drawdown_ratio": return_drawdown_ratio(
            annualized_return, col("max_drawdown")
        ),
    }
    return (
        summary.select("*", inline_outer("_outcomes"))
        .withColumns(derived_metrics)
        .select(*summary.columns[:-1], "basis", *REPORT_METRICS)
    )


def _peak_and_neighbour_columns(equity: str, series: SeriesSpec) -> dict[str, Column]:
    return {
        f"{equity}_peak": F.max(equity).over(series.so_far),
        f"{equity}_before": series.previous(equity),
        f"{equity}_after": series.following(equity),
    }


def _is_report_candidate(equity: str) -> Column:
    """Return a predicate that keeps at least a curve's endpoints, new peaks and first trough."""
    value = col(equity)
    peak = col(f"{equity}_peak")
    previous_value = col(f"{equity}_before")
    next_value = col(f"{equity}_after")
    next_decline = drawdown_from_peak(value, peak) - drawdown_from_peak(
        next_value, peak
    )
    is_recovering = (value > previous_value) & (value < peak)
    is_declining = (
        (value < previous_value)
        & (next_value < value)
        & (next_decline > LEVEL_TOLERANCE)
    )
    is_prunable = next_value.isNotNull() & (
        (value == previous_value) | is_recovering | is_declining
    )
    return ~coalesce(is_prunable, lit(False))


def _drawdown_helper_columns(
    equity: str, series: SeriesSpec
) -> list[tuple[str, Column]]:
    """Return the helper columns that locate a curve's maximum drawdown, in dependency order."""
    value = col(equity)
    peak = col(f"{equity}_peak")
    current_drawdown = col(f"{equity}_drawdown")
    # The running peak never decreases, so the lowest peak among tied troughs belongs to the first.
    peak_at_trough = F.min(when(col(f"{equity}_at_trough"), peak)).over(series.whole)
    return [
        (f"{equity}_drawdown", drawdown_from_peak(value, peak)),
        (
            f"{equity}_at_trough",
            current_drawdown - F.min(current_drawdown).over(series.whole)
            <= LEVEL_TOLERANCE,
        ),
        (f"{equity}_at_top", F.abs(value / peak_at_trough - 1) <= LEVEL_TOLERANCE),
    ]


def _aggregate_curve_summary(label: str, equity: str, series: SeriesSpec) -> Column:
    """Return a struct of the aggregates that the report needs for one curve."""
    row_date = col(series.time)
    valuation_date = when(isnotnull(equity), row_date)
    return struct(
        lit(label).alias("basis"),
        max_by(equity, valuation_date).alias("final_equity"),
        datediff(F.max(valuation_date), F.min(valuation_date)).alias("_days"),
        finite(F.min(f"{equity}_drawdown")).alias("max_drawdown"),
        F.min(when(col(f"{equity}_at_top"), row_date)).alias("drawdown_start"),
        F.min(when(col(f"{equity}_at_trough"), row_date)).alias("drawdown_end"),
    )


def format_report(report: DataFrame) -> DataFrame:
    """Round the report metrics to two decimals, and format rates and dates as strings."""

    def format_percent(name: str) -> Column:
        percent_text = format_string("%.2f%%", round_half_even(col(name) * 100, 2))
        return when(col(name).isNotNull(), percent_text)

    def format_timestamp(name: str) -> Column:
        return concat(col(name).cast("string"), lit(" 00:00:00"))

    return report.select(
        *(name for name in report.columns if name not in REPORT_METRICS),
        round_half_even("final_equity", 2).alias("final_equity"),
        regexp_replace(format_percent("annual_return"), "0%$", "%").alias(
            "annual_return_text"
        ),
        format_percent("max_drawdown").alias("max_drawdown_text"),
        format_timestamp("drawdown_start").alias("drawdown_start_text"),
        format_timestamp("drawdown_end").alias("drawdown_end_text"),
        round_half_even("return_drawdown_ratio", 2).alias("return_drawdown_ratio"),
    )


def compute_drawdown_stats(
    curves: DataFrame, series: SeriesSpec, equity: str = "equity"
) -> DataFrame:
    """Compute summary statistics of each series' daily drawdowns."""
    drawdowns = drawdown(curves, series, equity).dropna(subset="drawdown")
    return drawdowns.groupBy(*series.keys).agg(*drawdown_aggregates("drawdown"))


def drawdown_aggregates(column: str) -> list[Column]:
    """Return the `DRAWDOWN_STATS` aggregates: count, mean, stddev, min, exact quartiles and max."""
    quartiles = percentile(column, [0.25, 0.5, 0.75])
    aggregates = (
        count(column),
        avg(column),
        stddev_samp(column),
        F.min(column),
        *(quartiles[i] for i in range(3)),
        F.max(column),
    )
    return [
        aggregate.alias(name) for name, aggregate in zip(DRAWDOWN_STATS, aggregates)
    ]
