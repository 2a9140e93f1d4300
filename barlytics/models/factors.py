"""Principal component analysis (PCA) of all contracts' daily returns.

The factors are the leading eigenvectors of the contracts' correlation matrix, which is never built.
With ``X`` the contract-by-day matrix of standardised returns, ``X X'`` has the same non-zero
eigenvalues as the day-by-day Gram matrix ``X' X``. The method of Golub and Underwood, "The block
Lanczos method for computing eigenvalues" (1977), needs only its products with a few vectors. Each
product is one pass over the contracts, and each task emits only one partial sum per day and vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    stddev,
    struct,
    unix_date,
    when,
)

from barlytics.operators.indicators import with_daily_returns
from barlytics.session import materialize

NUM_FACTORS = 5
MIN_RETURNS = 60
MIN_STDDEV = 1e-9

_OVERSAMPLING_VECTORS = 27
_TOLERANCE = 1e-4
# Eigenvalues below this are rounding noise: the matrix rank is less than the number of factors.
_ZERO_STRENGTH_TOLERANCE = 1e-10
_CONTRACTS_PER_CHUNK = 512


@dataclass(frozen=True)
class FactorModel:
    """A market's factors, numbered from 1 by descending ``strength`` (eigenvalue).

    Attributes:
        weights: Loadings: each ``symbol``'s ``weight`` in each ``factor``. A factor's weights have
            unit norm and a non-negative sum, and are orthogonal to every other factor's.
        movements: Factor scores: each factor's ``movement`` on each ``trade_date``, the weighted
            sum of the contracts' standardised returns.
        shares: Each factor's ``strength`` and its explained variance ratio, ``share``.
    """

    weights: DataFrame
    movements: DataFrame
    shares: DataFrame


def fit_factors(bars: DataFrame, num_factors: int = NUM_FACTORS) -> FactorModel:
    """Fit the factor model on contracts with enough returns and non-zero variance.

    ``num_factors`` is capped at the number of such contracts. Each contract's returns are centred
    and scaled to unit norm, and missing days are filled with 0.
    """
    series = materialize(_standardize_returns(bars))
    num_contracts = series.count()
    num_factors = min(num_factors, num_contracts)
    calendar = np.sort(
        series.select(explode("days")).distinct().toArrow()[0].to_numpy()
    )

    eigenvalues, eigenvectors = compute_top_eigenpairs(
        partial(_multiply_gram_matrix, series, calendar), len(calendar), num_factors
    )
    eigenvalues[eigenvalues < _ZERO_STRENGTH_TOLERANCE] = 0
    scales = np.divide(
        1, np.sqrt(eigenvalues), out=np.zeros(num_factors), where=eigenvalues > 0
    )
    weights = _fill_null_space_factors(
        _project(series, calendar, eigenvectors * scales), eigenvalues
    )
    weights = materialize(
        weights.select("*", posexplode("weights").alias("place", "weight"))
    )
    weight_sums = dict(weights.groupBy("place").sum("weight").collect())
    signs = np.array([-1.0 if weight_sums[i] < 0 else 1.0 for i in range(num_factors)])

    spark = bars.sparkSession
    factor_ids = np.arange(1, num_factors + 1, dtype=np.int32)
    factor_scores = {
        "trade_date": pa.array(calendar.repeat(num_factors)).cast(pa.date32()),
        "factor": np.tile(factor_ids, len(calendar)),
        "movement": _multiply_gram_matrix(
            series, calendar, eigenvectors * scales * signs
        ).ravel(),
    }
    explained_variance = {
        "factor": factor_ids,
        "strength": eigenvalues,
        "share": eigenvalues / max(num_contracts, 1),
    }
    return FactorModel(
        weights.select(
            "symbol",
            (col("place") + 1).alias("factor"),
            "returns",
            _lookup_by_factor(eigenvalues).alias("strength"),
            (col("weight") * _lookup_by_factor(signs)).alias("weight"),
        ),
        spark.createDataFrame(pa.table(factor_scores)),
        spark.createDataFrame(pa.table(explained_variance)),
    )


def compute_top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues and column eigenvectors of a positive semi-definite matrix.

    The Krylov subspace grows by one block per product, until the residuals are within tolerance or
    it spans the whole space.
    """
    basis = products = np.zeros((size, 0))
    block = np.random.default_rng(0).standard_normal((size, k + _OVERSAMPLING_VECTORS))
    while k:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = matmul(block)
        products = np.hstack([products, block])
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:k]
        coefficients = coefficients[:, ::-1][:, :k]
        residuals = np.linalg.norm(
            products @ coefficients - basis @ coefficients * eigenvalues, axis=0
        )
        if basis.shape[1] == size or all(
            residuals <= _TOLERANCE * eigenvalues + _ZERO_STRENGTH_TOLERANCE / 100
        ):
            return eigenvalues, basis @ coefficients
    return np.zeros(0), basis


def _standardize_returns(bars: DataFrame) -> DataFrame:
    observations = collect_list(
        struct(unix_date("trade_date").alias("day"), "daily_return")
    )
    symbol_stats = (
        with_daily_returns(bars)
        .dropna(subset="daily_return")
        .groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            avg("daily_return").alias("mean"),
            stddev("daily_return").alias("spread"),
            observations["day"].alias("days"),
            observations["daily_return"].alias("values"),
        )
    )
    has_valid_stddev = col("spread").between(MIN_STDDEV, np.finfo(float).max.item())
    return symbol_stats.filter((col("returns") >= MIN_RETURNS) & has_valid_stddev)


def _iter_matrix_chunks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of contracts together with their rows of ``X``."""
    for batch in batches:
        for start in range(0, len(batch), _CONTRACTS_PER_CHUNK):
            chunk = batch[start : start + _CONTRACTS_PER_CHUNK]
            counts, means, stddevs = map(
                np.asarray, chunk.select(["returns", "mean", "spread"])
            )
            row_indices = np.repeat(np.arange(len(chunk)), counts)
            matrix = np.zeros((len(chunk), len(calendar)))
            day_indices = calendar.searchsorted(chunk["days"].flatten().to_numpy())
            matrix[row_indices, day_indices] = (
                chunk["values"].flatten().to_numpy() - means[row_indices]
            )
            yield chunk, matrix / (stddevs * np.sqrt(counts - 1))[:, None]


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply ``X' X`` by a block of vectors."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_products = (
            matrix.T @ (matrix @ block)
            for _, matrix in _iter_matrix_chunks(batches, calendar)
        )
        product = sum(chunk_products, np.zeros(block.shape)).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(product), "part": product[product != 0]}
        )

    partial_sums = series.mapInArrow(multiply_partition, "place long, part double")
    indices, sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("place").sum("part").toArrow()
    )
    return (
        np.bincount(indices, sums, minlength=block.size)
        .astype(float)
        .reshape(block.shape)
    )


def _project(
    series: DataFrame, calendar: np.ndarray, directions: np.ndarray
) -> DataFrame:
    """Multiply ``X`` by ``directions`` and return each contract's row as ``weights``."""

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_matrix_chunks(batches, calendar):
            weights = pa.array(list(matrix @ directions))
            yield chunk.select(["symbol", "returns"]).append_column("weights", weights)

    return series.mapInArrow(
        project_partition, "symbol string, returns long, weights array<double>"
    )


def _fill_null_space_factors(weights: DataFrame, eigenvalues: np.ndarray) -> DataFrame:
    """Give zero-eigenvalue factors arbitrary weights that are orthogonal to all other factors.

    Finding such weights only requires collecting as many contracts as there are factors.
    """
    rank = np.count_nonzero(eigenvalues)
    if rank == len(eigenvalues):
        return weights
    head_rows = weights.orderBy("symbol").head(len(eigenvalues))
    loadings = np.array([row.weights for row in head_rows])
    loadings[:, rank:] = np.linalg.svd(loadings[:, :rank])[0][:, rank:]
    overrides = (
        when(col("symbol") == row.symbol, lit(values))
        for row, values in zip(head_rows, loadings.tolist())
    )
    return weights.withColumn("weights", coalesce(*overrides, "weights"))


def _lookup_by_factor(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<double>")[col("place")]
