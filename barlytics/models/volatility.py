"""GARCH(1,1) volatility forecasts per contract, and the margin rate that covers the next return.

The model follows Bollerslev, "Generalized autoregressive conditional heteroskedasticity" (1986),
with the long-run variance fixed at the mean squared return ``V``. Given a return ``r`` with
variance ``h``, the next variance is ``(1 - alpha - beta) * V + alpha * r^2 + beta * h``.

Jumps and stale prices make the likelihood multimodal, so a local solver is not enough. A grid
search covers each contract's full parameter range, and the best local minima of the loss are then
refined. Contracts are independent, and the number of trading days bounds the work for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, size

from barlytics.operators.partitioning import spread
from barlytics.session import materialize

COVERAGE = 0.99
MIN_RETURNS = 250
MIN_MEAN_SQUARE = 1e-12
MAX_PERSISTENCE = 0.999
CONTRACTS_PER_TASK = 2_000

_GRID_POINTS = 25
_NUM_STARTING_POINTS = 3
_MIN_STEP_SIZE = 1e-3
# How strongly grid points concentrate at the ends of each range, where the loss changes fastest.
_GRID_CONCENTRATION = 4.0

_FORECAST_SCHEMA = (
    "symbol string, returns long, last_day int, alpha double, beta double, loss double,"
    " next_volatility double, margin_rate double"
)


def forecast_margin_rates(vectors: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Fit each contract from `build_return_vectors` that has enough returns and a non-flat price.

    ``loss`` is the mean of ``ln(h) + r^2 / h``. ``margin_rate`` is ``next_volatility`` times the
    ``coverage`` quantile of past absolute returns, each standardized by its forecast volatility.
    """
    eligible = materialize(vectors.filter(size("returns") >= MIN_RETURNS))
    repartitioned = spread(eligible, ["symbol"], eligible.count() / CONTRACTS_PER_TASK)
    fitted = repartitioned.mapInArrow(
        partial(_forecast_batches, coverage=coverage), _FORECAST_SCHEMA
    )
    forecasts = fitted.withColumn("last_day", date_from_unix_date("last_day"))
    return forecasts.withColumnRenamed("last_day", "last_date")


def fit_garch_parameters(squared_returns: np.ndarray) -> tuple[float, float]:
    """Return the loss-minimizing ``alpha`` and ``beta`` for squared returns scaled to a mean of 1."""
    grid = np.linspace(0, 1, _GRID_POINTS)
    losses = _compute_losses(squared_returns, grid, grid)
    neighbourhood_min = sliding_window_view(np.pad(losses, 1, "edge"), (3, 3)).min(
        axis=(2, 3)
    )
    minima, indices = np.unique(
        np.where(losses <= neighbourhood_min, losses, np.inf), return_index=True
    )
    starts = np.column_stack(
        np.divmod(indices[np.isfinite(minima)][:_NUM_STARTING_POINTS], _GRID_POINTS)
    )
    _, best_point = min(
        _pattern_search(squared_returns, tuple(start), grid[1] / 2)
        for start in grid[starts]
    )
    alpha, beta = _parameters(*np.array(best_point)[:, None])
    return alpha.item(), beta.item()


def _pattern_search(
    squared_returns: np.ndarray, point: tuple, step: float
) -> tuple[float, tuple]:
    """Move to the best neighbouring point, halving the step whenever the loss stops improving."""
    best_loss = np.inf
    while step > _MIN_STEP_SIZE:
        beta_coords, alpha_coords = (
            np.clip(coord + step * np.array([0, -1, 1]), 0, 1) for coord in point
        )
        losses = _compute_losses(squared_returns, beta_coords, alpha_coords)
        row, column = np.unravel_index(losses.argmin(), losses.shape)
        point, best_loss = (beta_coords[row], alpha_coords[column]), losses.min()
        if best_loss > losses[0, 0] - 1e-7:
            step /= 2
    return best_loss, point


def _parameters(
    beta_coords: np.ndarray, alpha_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map unit-square coordinates to an alpha per coordinate pair and a beta per beta coordinate."""

    def warp_grid(coords: np.ndarray) -> np.ndarray:
        return np.clip(
            0.5
            + 0.5
            * np.tanh(_GRID_CONCENTRATION * (2 * coords - 1))
            / np.tanh(_GRID_CONCENTRATION),
            0,
            1,
        )

    betas = MAX_PERSISTENCE * warp_grid(beta_coords)
    return np.outer(MAX_PERSISTENCE - betas, warp_grid(alpha_coords)), betas


def _compute_losses(
    squared_returns: np.ndarray, beta_coords: np.ndarray, alpha_coords: np.ndarray
) -> np.ndarray:
    alphas, betas = _parameters(beta_coords, alpha_coords)
    losses = []
    for alpha_row, shock_sums in zip(
        alphas, _decayed_shock_sums(squared_returns, betas)
    ):
        variances = 1 + np.outer(alpha_row, shock_sums[:-1])
        losses.append(np.mean(np.log(variances) + squared_returns / variances, axis=1))
    return np.array(losses)


def _decayed_shock_sums(squared_returns: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Return, per beta, the decayed sum of ``r^2 - 1`` before each return and after the last.

    The conditional variance is 1 plus alpha times this sum. Each iteration doubles the lookback.
    """
    sums = np.tile(np.append(0, squared_returns - 1), (len(betas), 1))
    for lag in 1 << np.arange(len(squared_returns).bit_length()):
        sums[:, lag:] += betas[:, None] ** lag * sums[:, :-lag]
    return sums


def _forecast_batches(
    batches: Iterator[pa.RecordBatch], coverage: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forecasts = []
        for symbol, days, returns in zip(
            batch["symbol"], batch["days"], batch["returns"]
        ):
            days = days.values.to_numpy()
            squared_returns = returns.values.to_numpy()[np.argsort(days)] ** 2
            if MIN_MEAN_SQUARE <= squared_returns.mean() < np.inf:
                metadata = {
                    "symbol": symbol.as_py(),
                    "returns": len(days),
                    "last_day": days.max(),
                }
                forecasts.append(
                    metadata | _forecast_contract(squared_returns, coverage)
                )
        if forecasts:
            yield pa.RecordBatch.from_pylist(forecasts)


def _forecast_contract(
    squared_returns: np.ndarray, coverage: float
) -> dict[str, float]:
    mean_square = squared_returns.mean()
    alpha, beta = fit_garch_parameters(squared_returns / mean_square)
    variances = mean_square * (
        1
        + alpha
        * _decayed_shock_sums(squared_returns / mean_square, np.array([beta]))[0]
    )
    squared_residuals = squared_returns / variances[:-1]
    volatility = np.sqrt(variances[-1])
    return {
        "alpha": alpha,
        "beta": beta,
        "loss": np.mean(np.log(variances[:-1]) + squared_residuals),
        "next_volatility": volatility,
        "margin_rate": volatility * np.quantile(np.sqrt(squared_residuals), coverage),
    }
