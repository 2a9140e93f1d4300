"""Queries for indicators, signals, positions and market-wide studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlytics.jobs.audits import audit_signals
from barlytics.jobs.indicators import IndicatorTable
from barlytics.operators.indicators import with_ema, indicator_columns
from barlytics.operators.merge import upsert_bars
from barlytics.operators.positions import position_instant, position_next
from barlytics.operators.strategies import ma_cross_signal
from barlytics.operators.supplied_signals import BY_STRATEGY, align_signals_to_bars
from barlytics.plans import backtest, studies
from barlytics.plans.refresh import first_affected_dates
from barlytics.queries.feed import read_feed_and_catalog
from barlytics.queries.store import staged_batch
from barlytics.session import new_work_folder
from barlytics.settings import CROSSOVER_LENGTH
from barlytics.sources.dataset import Dataset
from barlytics.sources.schemas import BAR_KEY


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily change, seven moving averages and their biases over the default date range."""
    return backtest.indicators_in_range(Dataset(spark, data_dir).bars()).select(
        indicator_columns()
    )


def incremental_indicator_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored indicator table after a refresh and return the affected rows."""
    dataset = Dataset(spark, data_dir)
    history = dataset.bars()
    batch = staged_batch(dataset)
    table = IndicatorTable(spark, new_work_folder(spark, "indicators"))
    table.rebuild(history)
    table.update(upsert_bars(history, batch), batch)
    affected_symbol_rows = table.read().join(first_affected_dates(batch), "symbol")
    return affected_symbol_rows.filter(col("trade_date") >= col("touched_on")).select(
        indicator_columns()
    )


def crossover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60-bar moving average crossover signals and the positions held from the next bar."""
    positions = backtest.strategy_positions(Dataset(spark, data_dir).bars())
    return positions.select(*BAR_KEY, "close", "ma", "signal", "position_side")


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the crossover signal as of each download with the final signal."""
    dataset = Dataset(spark, data_dir)
    return audit_signals(
        dataset.bars(),
        *read_feed_and_catalog(dataset),
        new_work_folder(spark, "revisions"),
    )


def positions_from_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert external strategy signals to daily positions with same-bar and next-bar execution."""
    dataset = Dataset(spark, data_dir)
    return (
        align_signals_to_bars(dataset.read("strategy_signals"), dataset.bars())
        .transform(position_instant, BY_STRATEGY, "position_instant")
        .transform(position_next, BY_STRATEGY, "position_next")
        .select("strategy", *BAR_KEY, "signal", "position_instant", "position_next")
    )


def exponential_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers of the close and its EMA over each contract's full history."""
    closes = Dataset(spark, data_dir).bars().select(*BAR_KEY, "close")
    return ma_cross_signal(with_ema(closes, CROSSOVER_LENGTH), level="ema")


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns after a crossover, by exchange and direction."""
    return studies.forward_returns(Dataset(spark, data_dir).bars())


def bias_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-bar returns per quintile, ranking contracts daily by their 20-bar bias."""
    return studies.bias_quintiles(Dataset(spark, data_dir).bars())


def latest_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's bias, target position and last signal's age as of its latest bar."""
    return studies.signal_screen(Dataset(spark, data_dir).bars())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and contracts above their long-term averages by exchange and day."""
    return studies.breadth(Dataset(spark, data_dir).bars())


def approx_bias_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bias quantiles by exchange and moving average length, for strategy thresholds."""
    return studies.bias_bands(Dataset(spark, data_dir).bars())
