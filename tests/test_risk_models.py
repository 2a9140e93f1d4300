"""Tests for market factors against a dense eigensolver and GARCH fits against a grid search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barlytics.jobs import training
from barlytics.models import factors, volatility
from barlytics.queries import models, models_sql
from barlytics.sources import schemas
from barlytics.sources.dataset import Dataset
from barlytics.sources.versioned import VersionedTable
from tests.comparison import run_sql
from tests.rows import make_bar_rows, make_df, write_dataset


def load_daily_returns(data_dir: str) -> pd.DataFrame:
    pdf = run_sql(models_sql.DAILY_RETURNS, data_dir).to_pandas()
    return pdf.pivot(index="trade_date", columns="symbol", values="change").sort_index()


def assert_leading_factors(spark, data_dir: str, output_dir: str) -> None:
    returns = load_daily_returns(data_dir)
    returns = returns.loc[:, (returns.count() >= 60) & (returns.std() >= 1e-9)].dropna(
        how="all"
    )
    normalized = (returns - returns.mean()).fillna(0)
    normalized /= np.linalg.norm(normalized, axis=0)
    gram_matrix = (normalized.T @ normalized).to_numpy()
    eigenvalues = np.linalg.eigvalsh(gram_matrix)[::-1][:5]

    actual = training.learn_factors(
        Dataset(spark, data_dir).bars(), output_dir
    ).toPandas()
    weights = actual.pivot(index="symbol", columns="factor", values="weight").to_numpy()
    assert dict(zip(actual.symbol, actual.returns)) == returns.count().to_dict()
    assert actual.groupby("factor").strength.max().to_numpy() == pytest.approx(
        eigenvalues, abs=1e-6
    )
    assert weights.T @ weights == pytest.approx(np.eye(len(eigenvalues)), abs=1e-6)
    assert all(weights.sum(axis=0) >= -1e-9)
    residuals = np.linalg.norm(gram_matrix @ weights - weights * eigenvalues, axis=0)
    assert all(residuals < eigenvalues / 1e3 + 1e-9)

    factor_scores, explained_variance = (
        VersionedTable(spark, f"{output_dir}/{name}").read().toPandas()
        for name in ("movements", "shares")
    )
    daily_scores = factor_scores.pivot(
        index="trade_date", columns="factor", values="movement"
    )
    assert daily_scores.to_numpy() == pytest.approx(
        normalized.to_numpy() @ weights, abs=1e-7
    )
    assert explained_variance.share.sum() == pytest.approx(
        eigenvalues.sum() / len(gram_matrix)
    )


def test_factors_are_the_leading_eigenvectors(spark, data_dir, tmp_path):
    assert_leading_factors(spark, data_dir, str(tmp_path))


def test_collinear_contracts_produce_zero_eigenvalues(spark, tmp_path):
    walks = 100 + np.random.default_rng(0).normal(size=(2, 80)).cumsum(axis=1)
    closes = {
        "A": walks[0],
        "B": walks[0],
        "C": 2 * walks[0],
        "D": walks[1],
        "still": [5.0] * 80,
    }
    rows = [
        bar
        for symbol, prices in closes.items()
        for bar in make_bar_rows(prices, symbol)
    ]
    assert_leading_factors(
        spark, write_dataset(tmp_path, daily_bars=rows), f"{tmp_path}/out"
    )


def test_eigensolver_converges_quickly_on_clustered_eigenvalues():
    noise = np.random.default_rng(1).normal(size=(3_000, 1_500))
    matrix, multiply_calls = noise.T @ noise, []

    def multiply(block: np.ndarray) -> np.ndarray:
        multiply_calls.append(block)
        return matrix @ block

    eigenvalues, _ = factors.compute_top_eigenpairs(multiply, 1_500, 5)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:5], rel=1e-4)
    assert len(multiply_calls) <= 20


@pytest.mark.parametrize("job", [training.learn_factors, training.learn_margin_rates])
def test_model_is_not_fitted_with_insufficient_returns(spark, tmp_path, job):
    assert (
        job(
            make_df(spark, make_bar_rows([1, 2, 3]), schemas.BARS), str(tmp_path)
        ).count()
        == 0
    )


def compute_garch_variances(returns: np.ndarray, alpha, beta) -> tuple:
    """Return the loss, conditional variances and next variance, vectorized over alpha and beta."""
    long_run_var, loss = np.mean(returns**2), 0
    variances = [long_run_var + 0 * alpha]
    for value in returns:
        loss += np.log(variances[-1]) + value**2 / variances[-1]
        variances.append(
            (1 - alpha - beta) * long_run_var + alpha * value**2 + beta * variances[-1]
        )
    return loss / len(returns), variances[:-1], variances[-1]


def grid_search_min_loss(returns: np.ndarray) -> float:
    boundary_offsets = np.geomspace(1e-4, 0.05, 14)
    grid_points = np.unique(
        [*np.linspace(0, 1, 41), *boundary_offsets, *(1 - boundary_offsets)]
    )
    beta, alpha_fraction = np.meshgrid(0.999 * grid_points, grid_points)
    return compute_garch_variances(returns, (0.999 - beta) * alpha_fraction, beta)[
        0
    ].min()


def test_margin_rates_use_minimum_loss_garch_parameters(spark, data_dir):
    returns_by_symbol = {
        symbol: series.dropna()
        for symbol, series in load_daily_returns(data_dir).items()
    }
    eligible = {
        s: series
        for s, series in returns_by_symbol.items()
        if len(series) >= 250 and (series**2).mean() >= 1e-12
    }
    actual = models.forecast_margin_rates(spark, data_dir).collect()
    assert actual and sorted(row.symbol for row in actual) == sorted(eligible)
    for row in actual:
        returns = eligible[row.symbol].to_numpy()
        loss, variances, next_variance = compute_garch_variances(
            returns, row.alpha, row.beta
        )
        margin_rate = next_variance**0.5 * np.quantile(
            abs(returns) / np.sqrt(variances), 0.99
        )
        assert (row.returns, row.last_date) == (
            len(returns),
            eligible[row.symbol].index[-1],
        )
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999 + 1e-9
        assert row[-3:] == pytest.approx((loss, next_variance**0.5, margin_rate))
        assert row.loss <= grid_search_min_loss(returns) + 1e-4


@pytest.mark.parametrize("seed", range(12))
def test_garch_fit_avoids_local_minima_with_jumps_and_flat_prices(seed):
    rng = np.random.default_rng(seed)
    returns = rng.standard_t(4, 600) * np.exp(
        rng.normal(0, 0.02 * (seed % 4), 600).cumsum()
    )
    returns[rng.integers(600, size=seed % 3)] *= 10 ** rng.uniform(1, 3)
    returns[300 : 300 + 40 * (seed // 3)] = 0
    alpha, beta = volatility.fit_garch_parameters(returns**2 / np.mean(returns**2))
    assert (
        compute_garch_variances(returns, alpha, beta)[0]
        <= grid_search_min_loss(returns) + 1e-4
    )
