"""Queries for correlations, risk weights and predictive models on the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs import training
from barlytics.models import direction, regression, risk_parity, significance
from barlytics.models.examples import BIAS_LENGTHS
from barlytics.operators import correlation
from barlytics.plans import backtest
from barlytics.session import materialize, new_work_folder
from barlytics.sources.dataset import Dataset


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each exchange."""
    return correlation.compute_correlations(
        correlation.build_return_vectors(Dataset(spark, data_dir).bars())
    )


def correlated_contract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into connected components of the return correlation graph."""
    vectors = correlation.build_return_vectors(Dataset(spark, data_dir).bars())
    return correlation.find_correlated_groups(vectors)


def equal_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity weights so that each contract in an exchange contributes equal risk."""
    vectors = correlation.build_return_vectors(Dataset(spark, data_dir).bars())
    return risk_parity.compute_risk_parity_weights(vectors)


def crossover_significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test of the crossover strategy for each contract.

    Measures how often the strategy performs at least as well on shuffled prices as on real ones.
    """
    return significance.compute_crossover_significance(Dataset(spark, data_dir).bars())


def bias_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each contract's next-bar return on three bias features, testing from 2023 onward."""
    indicators = backtest.indicators_in_range(
        Dataset(spark, data_dir).bars(), BIAS_LENGTHS
    )
    return regression.fit_bias_regressions(indicators)


def next_bar_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from 2023 onward, training on prior years."""
    bars = Dataset(spark, data_dir).bars()
    return training.train_direction_model(bars, new_work_folder(spark, "direction"))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contract-months into four regimes by trend and volatility."""
    bars = Dataset(spark, data_dir).bars()
    return training.train_regime_model(bars, new_work_folder(spark, "regimes"))


def learned_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a direction model that is retrained each year on all prior years."""
    bars = Dataset(spark, data_dir).bars()
    examples = direction.build_direction_examples(
        backtest.indicators_in_range(bars, BIAS_LENGTHS)
    )
    strategy = direction.build_model_strategy(
        direction.fit_yearly_models(materialize(examples))
    )
    return backtest.report(backtest.equity_curves(bars, strategy=strategy))


def market_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's loadings on the top five principal components of daily returns."""
    bars = Dataset(spark, data_dir).bars()
    return training.learn_factors(bars, new_work_folder(spark, "factors"))


def forecast_margin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the margin rate that covers each contract's next-bar move with 99% confidence."""
    bars = Dataset(spark, data_dir).bars()
    return training.learn_margin_rates(bars, new_work_folder(spark, "margin-rates"))
