"""Detect and back-adjust price jumps where a continuous contract rolls to the next month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, last, product, struct, when

from barlytics.functions.numeric import positive_or_null, safe_divide, round_half_even
from barlytics.functions.series import BY_SYMBOL
from barlytics.sources.schemas import PRICE_COLUMNS

# A relative change from the previous close to the open above this is a jump, usually a roll.
JUMP_THRESHOLD = 0.05

# After more calendar days than this without a close, a jump may be a real market move.
SUSPECT_GAP_DAYS = 14


def is_jump(opening_ratio: Column, threshold: float = JUMP_THRESHOLD) -> Column:
    """Check whether the ratio of open to previous close differs from 1 by over ``threshold``."""
    return round_half_even(F.abs(opening_ratio - 1)) > threshold


def back_adjust(bars: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Remove each jump by scaling earlier prices, and add the factor as ``adjustment``.

    A backtest on unadjusted bars records a roll as profit or loss that could never be realized.
    The latest prices are unchanged. Bars carry no roll dates, so real price gaps above the
    threshold are removed too. Each open is compared with the last positive close before it, and
    ``doubtful_roll`` flags jumps for which that close is more than two weeks old.
    """
    valid_close = when(
        positive_or_null("close").isNotNull(), struct("close", "trade_date")
    )
    opening_ratio = safe_divide(positive_or_null("open"), "_last.close")
    has_jump = is_jump(opening_ratio, threshold).eqNullSafe(True)
    follows_long_gap = datediff("trade_date", "_last.trade_date") > SUSPECT_GAP_DAYS
    ratio_product = product("_step")
    adjustment = safe_divide(
        ratio_product.over(BY_SYMBOL.whole), ratio_product.over(BY_SYMBOL.so_far)
    )
    return (
        bars.withColumn(
            "_last", last(valid_close, ignorenulls=True).over(BY_SYMBOL.before)
        )
        .withColumn("_step", when(has_jump, opening_ratio).otherwise(1.0))
        .withColumn("adjustment", adjustment)
        .withColumn("doubtful_roll", has_jump & follows_long_gap)
        .withColumns({name: col(name) * col("adjustment") for name in PRICE_COLUMNS})
        .drop("_last", "_step")
    )
