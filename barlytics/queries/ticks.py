"""Resampling, reconciliation and approximate statistics for trade ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.temporal import trading_date
from barlytics.operators import resample
from barlytics.operators import ticks as tick_ops
from barlytics.operators.sketches import approx_quantile_aggregates
from barlytics.operators.volume_bars import range_bars, turnover_bars, volume_bars
from barlytics.session import new_work_folder
from barlytics.sources.dataset import Dataset
from barlytics.sources.versioned import publish


def resample_ticks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks into one bar per contract and market day."""
    bars = resample.daily_bars(clean_ticks(Dataset(spark, data_dir)))
    return publish(bars, new_work_folder(spark, "tick-bars"))


def resample_ticks_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks by exchange trading day, which starts with the preceding night session."""
    return resample.daily_bars(clean_ticks(Dataset(spark, data_dir)), trading_date)


def resample_ticks_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks into one-minute, five-minute and hourly bars."""
    return resample.build_intraday_bar_sets(
        clean_ticks(Dataset(spark, data_dir)), (60, 300, 3600)
    )


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticks with the stored bar's price range and volume for each contract and day."""
    dataset = Dataset(spark, data_dir)
    return tick_ops.reconcile_with_bars(dataset.read("trade_ticks"), dataset.bars())


def approx_slippage_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of tick-to-tick price moves per contract to guide its slippage setting."""
    moves = tick_ops.compute_tick_moves(Dataset(spark, data_dir).read("trade_ticks"))
    quantile_aggs = approx_quantile_aggregates(
        "move", (50, 90, 99), rank_error=0.005, count_as="moves"
    )
    return moves.groupBy("symbol").agg(*quantile_aggs)


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contracts that each account for at least 0.2 percent of received ticks."""
    return tick_ops.find_hot_symbols(
        Dataset(spark, data_dir).read("trade_ticks"), min_share=0.002
    )


def resample_ticks_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when volume reaches 200 lots or the hour ends."""
    return volume_bars(clean_ticks(Dataset(spark, data_dir)))


def resample_ticks_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when turnover (price times volume) reaches 250,000 or the hour ends."""
    return turnover_bars(clean_ticks(Dataset(spark, data_dir)))


def resample_ticks_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when the high is 0.2 percent above the low or the hour ends."""
    return range_bars(clean_ticks(Dataset(spark, data_dir)))


def clean_ticks(dataset: Dataset) -> DataFrame:
    """Return the dataset's valid, deduplicated ticks."""
    return tick_ops.clean_ticks(dataset.read("trade_ticks"))
