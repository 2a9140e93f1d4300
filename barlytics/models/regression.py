"""Per-contract ridge regression of the next bar's return on three bias indicators.

Fitting and evaluation need only means and covariances. These come from one aggregation, and each
contract's normal equations are then solved with column expressions.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from barlytics.functions.numeric import sum_columns, growth, positive_or_null
from barlytics.models.examples import (
    BIAS_COLUMNS,
    BIAS_LENGTHS,
    TEST_START,
    with_next_bar,
)

RIDGE_PENALTY = 1e-6
MIN_TRAIN_ROWS = 100

_VARIABLES = (*BIAS_COLUMNS, "target")
_TARGET_INDEX = len(BIAS_COLUMNS)
_COVARIANCE_PAIRS = tuple(combinations_with_replacement(range(len(_VARIABLES)), 2))
_BETA_COLUMNS = tuple(f"beta{n}" for n in BIAS_LENGTHS)


def fit_bias_regressions(
    indicators: DataFrame, test_start: date = TEST_START
) -> DataFrame:
    """Return each symbol's coefficients, test RMSE and the RMSE of a training-mean baseline."""
    moments = _compute_moments(indicators, test_start).filter(
        col("train.rows") >= MIN_TRAIN_ROWS
    )
    betas = [col(name) for name in _BETA_COLUMNS]

    def mean_residual(split: str) -> Column:
        explained = sum_columns(
            beta * col(f"{split}.mean{i}") for i, beta in enumerate(betas)
        )
        return col(f"{split}.mean{_TARGET_INDEX}") - explained

    loadings = [*(-beta for beta in betas), lit(1.0)]
    error_variance = sum_columns(
        loadings[i] * loadings[j] * col(f"test.cov{i}{j}") * (1 if i == j else 2)
        for i, j in _COVARIANCE_PAIRS
    )
    intercept = mean_residual("train")
    mean_shift = col(f"test.mean{_TARGET_INDEX}") - col(f"train.mean{_TARGET_INDEX}")
    return _solve_for_betas(moments).select(
        "symbol",
        col("train.rows").alias("train_rows"),
        coalesce("test.rows", lit(0)).alias("test_rows"),
        intercept.alias("intercept"),
        *betas,
        _root_mean_square(mean_residual("test") - intercept, error_variance).alias(
            "test_rmse"
        ),
        _root_mean_square(
            mean_shift, col(f"test.cov{_TARGET_INDEX}{_TARGET_INDEX}")
        ).alias("baseline_rmse"),
    )


def _compute_moments(indicators: DataFrame, test_start: date) -> DataFrame:
    """Return per-symbol ``train`` and ``test`` structs of row count, means and covariances."""
    moments = struct(
        count("*").alias("rows"),
        *(avg(name).alias(f"mean{i}") for i, name in enumerate(_VARIABLES)),
        *(
            covar_pop(_VARIABLES[i], _VARIABLES[j]).alias(f"cov{i}{j}")
            for i, j in _COVARIANCE_PAIRS
        ),
    )
    is_train = col("trains")
    return (
        with_next_bar(indicators)
        .withColumn(
            "target", growth(positive_or_null("next_close"), positive_or_null("close"))
        )
        .dropna(subset=list(_VARIABLES))
        .groupBy("symbol", (col("known_on") < test_start).alias("trains"))
        .agg(moments.alias("moments"))
        .groupBy("symbol")
        .agg(
            F.max(when(is_train, col("moments"))).alias("train"),
            F.max(when(~is_train, col("moments"))).alias("test"),
        )
    )


def _solve_for_betas(moments: DataFrame) -> DataFrame:
    """Solve the normal equations by Gaussian elimination.

    The ridge penalty makes the system positive definite, so no pivot is 0.
    """

    def cell(i: int, j: int) -> Column:
        return col(f"_cell{i}{j}")

    cells = [(i, j) for i, j in _COVARIANCE_PAIRS if i < _TARGET_INDEX]
    system = moments.withColumns(
        {
            f"_cell{i}{j}": col(f"train.cov{i}{j}") + RIDGE_PENALTY * (i == j)
            for i, j in cells
        }
    )
    for pivot in range(_TARGET_INDEX - 1):
        system = system.withColumns(
            {
                f"_cell{i}{j}": cell(i, j)
                - try_divide(cell(pivot, i) * cell(pivot, j), cell(pivot, pivot))
                for i, j in cells
                if i > pivot
            }
        )
    for i in reversed(range(_TARGET_INDEX)):
        solved_terms = [
            -cell(i, j) * col(_BETA_COLUMNS[j]) for j in range(i + 1, _TARGET_INDEX)
        ]
        beta = try_divide(
            sum_columns([cell(i, _TARGET_INDEX), *solved_terms]), cell(i, i)
        )
        system = system.withColumn(_BETA_COLUMNS[i], beta)
    return system


def _root_mean_square(mean: Column, variance: Column) -> Column:
    """Return the RMS. Uses ``abs`` because a perfect fit can round to a negative variance."""
    return sqrt(mean * mean + F.abs(variance))
