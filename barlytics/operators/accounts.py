"""Analytics on the unit values reported by external accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    trunc,
    when,
)

from barlytics.functions.numeric import growth, positive_or_null, round_half_even
from barlytics.functions.series import BY_ACCOUNT, SeriesSpec
from barlytics.operators.metrics import drawdown_from_peak

TRADING_DAYS_PER_YEAR = 250
RISK_WINDOW_SIZE = 60

# Below this volatility a curve is flat, and a risk-adjusted return would only magnify noise.
MIN_VOLATILITY = 1e-6

# The drawdown at which an account is flagged.
DRAWDOWN_BREACH_THRESHOLD = -0.1


def clean_curves(raw_curves: DataFrame) -> DataFrame:
    """Drop rows with missing equity and deduplicate repeated reports."""
    return raw_curves.dropna(subset="equity").distinct()


def find_drawdown_episodes(
    curves: DataFrame, series: SeriesSpec = BY_ACCOUNT
) -> DataFrame:
    """Return one row per drawdown from a positive peak, with its trough, depth and recovery."""
    day = col(series.time)
    equity = col("equity")
    peak = col("peak")
    in_drawdown = (equity < peak) & (peak > 0)
    window_columns = {
        "peak": F.max(equity).over(series.so_far),
        "next_date": series.following(day),
    }
    return (
        curves.withColumns(window_columns)
        .withColumn("last_at_peak", series.carried(when(~in_drawdown, day)))
        .filter(in_drawdown)
        .groupBy(*series.keys, "last_at_peak")
        .agg(
            F.min(day).alias("start_date"),
            min_by(day, struct(equity, day)).alias("trough_date"),
            max_by("next_date", day).alias("recovery_date"),
            count("*").alias("days"),
            drawdown_from_peak(F.min(equity), F.max(peak)).alias("depth"),
        )
        .drop("last_at_peak")
    )


def compute_monthly_returns(
    curves: DataFrame, series: SeriesSpec = BY_ACCOUNT
) -> DataFrame:
    """Compute each month's closing equity, monthly return and year-to-date return."""
    by_month = SeriesSpec(series.keys, "month_start")
    months = curves.groupBy(
        *series.keys, trunc(series.time, "month").alias("month_start")
    ).agg(
        count("*").alias("days"),
        min_by("equity", series.time).alias("first_equity"),
        max_by("equity", series.time).alias("end_equity"),
    )
    year = F.year("month_start")
    window_columns = {
        "month_base": coalesce(by_month.previous("end_equity"), "first_equity"),
        "opens_year": ~year.eqNullSafe(by_month.previous(year)),
    }
    return (
        months.withColumns(window_columns)
        .withColumn(
            "year_base", by_month.carried(when(col("opens_year"), col("month_base")))
        )
        .select(
            *series.keys,
            "month_start",
            "days",
            "end_equity",
            growth("end_equity", positive_or_null("month_base")).alias("month_return"),
            growth("end_equity", positive_or_null("year_base")).alias("year_to_date"),
        )
    )


def compute_rolling_risk(
    curves: DataFrame,
    window_size: int = RISK_WINDOW_SIZE,
    series: SeriesSpec = BY_ACCOUNT,
) -> DataFrame:
    """Compute annualized volatility, Sharpe ratio and max drawdown over ``window_size`` returns.

    Only positive equity values are used, and rows without a full trailing window are dropped. A
    sliding frame would cost ``window_size`` steps per row. Instead, each row holds statistics for
    the segment ending at that row, and extends it by merging with an earlier row's segment, in
    about 2 * log2(window_size) steps.
    """
    equity = col("equity")
    previous_equity = col("before")
    single_return_stats = _segment_stats(
        mean=equity / previous_equity - 1,
        scatter=lit(0.0),
        high=greatest(previous_equity, equity),
        low=least(previous_equity, equity),
        worst=least(equity / previous_equity, lit(1.0)),
    )
    segments = (
        curves.filter(equity > 0)
        .withColumn("before", series.previous(equity))
        .withColumn("step", single_return_stats)
        .withColumn("stretch", col("step"))
    )
    length = 1
    for bit in f"{window_size:b}"[1:]:
        segments = _merge_segment_stats(segments, series, length, "stretch", length)
        length = 2 * length
        if bit == "1":
            segments = _merge_segment_stats(segments, series, length, "step", 1)
            length = length + 1

    volatility = sqrt(
        col("stretch.scatter") * (TRADING_DAYS_PER_YEAR / (window_size - 1))
    )
    annualized_return = col("stretch.mean") * TRADING_DAYS_PER_YEAR
    return segments.filter(annualized_return.isNotNull()).select(
        *series.keys,
        series.time,
        volatility.alias("volatility"),
        when(volatility >= MIN_VOLATILITY, annualized_return / volatility).alias(
            "sharpe"
        ),
        (col("stretch.worst") - 1).alias("span_drawdown"),
    )


def _segment_stats(**fields: Column) -> Column:
    """Build a struct of segment statistics.

    It holds the mean and sum of squared deviations of the returns, the equity high and low, and the
    lowest equity-to-peak ratio.
    """
    return struct(*(value.alias(name) for name, value in fields.items()))


def _merge_segment_stats(
    segments: DataFrame,
    series: SeriesSpec,
    length: int,
    prefix_col: str,
    prefix_length: int,
) -> DataFrame:
    """Merge each row's ``stretch`` with the ``prefix_col`` segment immediately preceding it."""
    earlier = col("earlier")
    later = col("stretch")
    delta = earlier["mean"] - later["mean"]
    weight = prefix_length / (length + prefix_length)
    merged = _segment_stats(
        mean=later["mean"] + delta * weight,
        scatter=earlier["scatter"]
        + later["scatter"]
        + delta * delta * (length * weight),
        high=greatest(earlier["high"], later["high"]),
        low=least(earlier["low"], later["low"]),
        worst=least(earlier["worst"], later["worst"], later["low"] / earlier["high"]),
    )
    return segments.withColumn(
        "earlier", series.previous(prefix_col, length)
    ).withColumn("stretch", merged)


def compute_drawdown_status(
    curves: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute each account's current drawdown, max drawdown and first breach date.

    To update incrementally without rereading history, pass this function's previous result as
    ``earlier``. For each account, it must cover only rows that precede all those in ``curves``.
    """
    status_rows = curves.withColumns(
        {
            "days": lit(1).cast("long"),
            "peak": col("equity"),
            "max_drawdown": lit(None).cast("double"),
            "breach_date": lit(None).cast("date"),
        }
    )
    if earlier is not None:
        previous_status = earlier.withColumnRenamed("last_date", "trade_date").drop(
            "drawdown"
        )
        status_rows = status_rows.unionByName(previous_status)
    breached_on = when(
        round_half_even("drawdown") <= DRAWDOWN_BREACH_THRESHOLD, col("trade_date")
    )
    return (
        status_rows.withColumn("peak", F.max("peak").over(BY_ACCOUNT.so_far))
        .withColumn("drawdown", drawdown_from_peak(col("equity"), col("peak")))
        .groupBy("account_id")
        .agg(
            F.sum("days").alias("days"),
            F.max("trade_date").alias("last_date"),
            max_by("equity", "trade_date").alias("equity"),
            F.max("peak").alias("peak"),
            max_by("drawdown", "trade_date").alias("drawdown"),
            F.min(least("drawdown", "max_drawdown")).alias("max_drawdown"),
            F.min(coalesce("breach_date", breached_on)).alias("breach_date"),
        )
    )
