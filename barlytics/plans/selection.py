"""Out-of-sample validation of moving average length selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    median,
    min_by,
    product,
    struct,
    when,
    year,
)

from barlytics.functions.numeric import sum_columns, floor_div
from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators import accounting
from barlytics.operators.partitioning import repartition_by_row_count
from barlytics.operators.strategies import ma_cross_signal
from barlytics.plans import backtest
from barlytics.settings import AVERAGE_LENGTHS, DEFAULT_SETTINGS, BacktestSettings
from barlytics.sources.schemas import BAR_KEY, PRICE_COLUMNS

BY_LENGTH = BY_SYMBOL.split_by("n")

# Scores within this tolerance are tied, and ties are broken in favor of the shorter length.
SCORE_TOLERANCE = 1e-9

# Number of blocks per history. Every combination of half the blocks is used as a training set.
NUM_SPLIT_BLOCKS = 8


def curves_per_length(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    settings: BacktestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the crossover backtest for each moving average length ``n``, returning per-bar results.

    Rows are exploded by length after the only shuffle, so partitions are sized for that fan-out.
    """
    partitioned_bars = repartition_by_row_count(
        bars, BY_SYMBOL.keys, weight=len(lengths)
    )
    ma_structs = [struct(lit(n).alias("n"), col(f"ma{n}").alias("ma")) for n in lengths]
    return (
        backtest.indicators_in_range(partitioned_bars, lengths, settings)
        .select(*BAR_KEY, *PRICE_COLUMNS, inline(array(*ma_structs)))
        .transform(ma_cross_signal, BY_LENGTH)
        .transform(accounting.with_money, settings.money)
        .transform(accounting.trade_signals, BY_LENGTH)
    )


def walk_forward(curves: DataFrame) -> DataFrame:
    """Run a walk-forward test per symbol, trading the previous year's best length in each year."""
    by_symbol_length = SeriesSpec(BY_LENGTH.keys, "test_year")
    by_symbol_year = SeriesSpec(("symbol", "test_year"), "n")
    train_columns = {
        "train_year": by_symbol_length.previous("test_year"),
        "train_return": by_symbol_length.previous("test_return"),
    }
    shortfall = F.max("train_return").over(by_symbol_year.whole) - col("train_return")
    equity = product(1 + col("test_return")).over(
        SeriesSpec(("symbol",), "test_year").so_far
    )
    return (
        curves.groupBy(*BY_LENGTH.keys, year("trade_date").alias("test_year"))
        .agg(accounting.compounded_return("change_initial").alias("test_return"))
        .withColumns(train_columns)
        .filter(col("train_year") == col("test_year") - 1)
        .withColumn("shortfall", shortfall)
        .filter(col("shortfall") <= SCORE_TOLERANCE)
        .groupBy("symbol", "test_year")
        .agg(
            F.min("n").alias("chosen_n"),
            min_by("train_return", "n").alias("train_return"),
            min_by("test_return", "n").alias("test_return"),
        )
        .withColumn("equity", equity)
    )


def overfit_rate(curves: DataFrame, num_blocks: int = NUM_SPLIT_BLOCKS) -> DataFrame:
    """Compute, per symbol, how often the best in-sample length is below the out-of-sample median.

    This is the combinatorially symmetric cross-validation of Bailey et al., "The Probability of
    Backtest Overfitting" (2017). Each split trains on half the blocks and tests on the rest.
    Splits are scored from pre-aggregated block sums to avoid rescanning the bars.
    """
    split_masks = [
        sum(1 << b for b in train_blocks)
        for train_blocks in combinations(range(num_blocks), num_blocks // 2)
    ]
    block_sums = [
        F.sum(when(col("block") == b, col("change_initial"))).alias(f"block{b}")
        for b in range(num_blocks)
    ]

    def score_blocks(mask_bit: int) -> Column:
        return sum_columns(
            when(getbit("half", lit(b)) == mask_bit, col(f"block{b}")).otherwise(0.0)
            for b in range(num_blocks)
        )

    by_symbol_split = SeriesSpec(("symbol", "bars", "half"), "n")
    shortfall = F.max("train").over(by_symbol_split.whole) - col("train")
    selected_test_score = min_by(
        "test", when(col("shortfall") <= SCORE_TOLERANCE, col("n"))
    )
    overfit_splits = count_if("overfit").cast("int")
    return (
        curves.withColumns(
            {"place": BY_LENGTH.place(), "bars": count("*").over(BY_LENGTH.whole)}
        )
        .filter(col("bars") >= num_blocks)
        .withColumn("block", floor_div(col("place") * num_blocks, col("bars")))
        .groupBy(*BY_LENGTH.keys, "bars")
        .agg(*block_sums)
        .withColumn("half", explode(lit(split_masks)))
        .withColumns(
            {"train": score_blocks(mask_bit=1), "test": score_blocks(mask_bit=0)}
        )
        .withColumn("shortfall", shortfall)
        .groupBy(*by_symbol_split.keys)
        .agg((median("test") - selected_test_score > SCORE_TOLERANCE).alias("overfit"))
        .groupBy("symbol", "bars")
        .agg(
            overfit_splits.alias("overfit_splits"),
            (overfit_splits / len(split_masks)).alias("overfit_rate"),
        )
    )
