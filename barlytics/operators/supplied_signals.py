"""Align and validate sparse signals supplied by external strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from barlytics.functions.series import BY_SYMBOL
from barlytics.operators import fanout
from barlytics.operators.ordering import deduplicate_keep_last
from barlytics.sources.schemas import BAR_KEY

BY_STRATEGY = BY_SYMBOL.split_by(fanout.SLICE_COLUMN, "strategy")

# Short, flat, long.
SIGNAL_VALUES = (-1, 0, 1)


def align_signals_to_bars(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each strategy's signals to the full bar history of every symbol it has signals for.

    Signals without a matching bar are ignored. The latest signal per day is kept, and unknown
    values become null. The signals for each strategy and symbol are collected into a single map
    keyed by date, so the dense result needs no shuffle. Use `BY_STRATEGY` to window the result.
    """
    valid_signal = when(col("signal").isin(*SIGNAL_VALUES), col("signal"))
    map_entry = struct("trade_date", struct(valid_signal.alias("signal")))
    runs = (
        deduplicate_keep_last(
            signals.dropna(subset=list(BAR_KEY)), ["strategy", *BAR_KEY], "signal_id"
        )
        .groupBy("symbol", "strategy")
        .agg(map_from_entries(collect_list(map_entry)).alias("_by_date"))
    )
    return (
        fanout.attach_runs(bars, runs, BY_SYMBOL, "strategy")
        .withColumn("_given", try_element_at("_by_date", col("trade_date")))
        .withColumn("_matches", count("_given").over(BY_STRATEGY.whole))
        .filter(col("_matches") > 0)
        .select(*bars.columns, fanout.SLICE_COLUMN, "strategy", "_given.signal")
    )


def doubtful_signals(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Return distinct signals with no matching bar or an unknown value, labeled by ``problem``."""
    bar_keys = bars.select(*BAR_KEY, lit(True).alias("_has_bar"))
    problem = when(isnull("_has_bar"), "no_bar").when(
        ~col("signal").isin(*SIGNAL_VALUES), "unknown_value"
    )
    return (
        signals.distinct()
        .join(bar_keys, list(BAR_KEY), "left")
        .select(*signals.columns, problem.alias("problem"))
        .dropna(subset="problem")
    )
