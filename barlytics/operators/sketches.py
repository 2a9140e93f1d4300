"""Approximate aggregates from mergeable sketches, for groups too large to sort or fit in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

# HyperLogLog sketches use 2**14 registers, giving a standard error below one percent.
_HLL_PRECISION = 14


def approx_quantile_aggregates(
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
    count_as: str = "points",
) -> list[Column]:
    """Return aggregates for the exact non-null count and one ``q<percent>`` per percentile.

    Each estimate's rank error is at most ``rank_error`` times the count. The sketch targets half
    of that to allow for the error added by merging many partial sketches.
    """
    probabilities = [percent / 100 for percent in percentiles]
    estimates = percentile_approx(value_col, probabilities, math.ceil(2 / rank_error))
    quantiles = [
        estimates[i].alias(f"q{percent:02d}") for i, percent in enumerate(percentiles)
    ]
    return [count(value_col).alias(count_as), *quantiles]


def build_monthly_activity_sketches(bars: DataFrame) -> DataFrame:
    """Count bars with positive volume per month and build an HLL sketch of their symbols."""
    return (
        bars.filter(col("volume") > 0)
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("bars"),
            hll_sketch_agg(xxhash64("symbol"), _HLL_PRECISION).alias("symbol_sketch"),
        )
    )


def estimate_activity(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge monthly sketches by key into total ``bars`` and approximate distinct ``symbols``."""
    return sketches.groupBy(*keys).agg(
        F.sum("bars").alias("bars"),
        hll_sketch_estimate(hll_union_agg("symbol_sketch")).alias("symbols"),
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate activity per month (yyyy-MM), per year (yyyy) and overall (``all``)."""
    year = F.year("month_start")
    month = F.month("month_start")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return estimate_activity(sketches.withColumn("period", explode(periods)), "period")
