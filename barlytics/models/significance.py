"""Permutation test of the crossover strategy per contract, with multiple-testing correction.

The observed score uses the same window functions as any backtest. The permuted histories contain
a thousand times as many bars, so they are never expanded into rows: each task generates and scores
them as matrices, from one array of closes per contract.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    crc32,
    desc,
    log,
    sort_array,
    struct,
)

from barlytics.functions.numeric import TOUCH_TOLERANCE
from barlytics.functions.series import BY_SYMBOL
from barlytics.operators.partitioning import spread
from barlytics.plans.backtest import strategy_positions
from barlytics.session import materialize
from barlytics.settings import CROSSOVER_LENGTH, FULL_HISTORY

# With this many permutations, the standard error of a p-value is at most 0.016.
NUM_PERMUTATIONS = 999
SCORE_TOLERANCE = 1e-9

_PERMUTATIONS_PER_BATCH = 27
_SYMBOLS_PER_TASK = 200


def compute_crossover_significance(
    bars: DataFrame, num_permutations: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return ``bars``, ``score``, ``p_value`` and ``q_value`` per contract.

    Contracts with too few positive closes are excluded. The score is the log return of the
    crossover's positions, before costs. The p-value estimates how often a random permutation of the
    daily returns scores at least as high. Permutations are seeded by symbol, so results are
    reproducible.
    """
    closes = bars.filter(col("close") > 0).select("symbol", "trade_date", "close")
    log_return = log("close") - log(BY_SYMBOL.previous("close"))
    scored = materialize(
        strategy_positions(closes, FULL_HISTORY)
        .withColumn("gain", col("position_side") * log_return)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            F.sum("gain").alias("score"),
            sort_array(collect_list(struct("trade_date", "close")))["close"].alias(
                "closes"
            ),
        )
        .filter(col("bars") > CROSSOVER_LENGTH + 1)
    )

    def compute_p_values(
        histories: pa.Array, scores: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        rows = zip(histories, scores.to_pylist(), seeds.to_pylist())
        p_values = [
            _permutation_p_value(closes.values.to_numpy(), *args, num_permutations)
            for closes, *args in rows
        ]
        return pa.array(p_values, pa.float64())

    p_value = arrow_udf(compute_p_values, "double")("closes", "score", crc32("symbol"))
    repartitioned = spread(scored, ["symbol"], scored.count() / _SYMBOLS_PER_TASK)
    return with_q_values(
        materialize(repartitioned.withColumn("p_value", p_value).drop("closes"))
    )


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for permutation-test p-values.

    The permutation count bounds the number of distinct p-values, and only those distinct values
    go through the single-partition windows.
    """
    ascending = Window.orderBy("p_value")
    descending = Window.orderBy(desc("p_value"))
    all_rows = ascending.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_p_value = (
        col("p_value") * F.sum("count").over(all_rows) / F.sum("count").over(ascending)
    )
    distinct_p_values = (
        test_results.groupBy("p_value").count().withColumn("raised", scaled_p_value)
    )
    q_values = distinct_p_values.select(
        "p_value", F.min("raised").over(descending).alias("q_value")
    )
    return test_results.join(broadcast(q_values), "p_value").select(
        *test_results.columns, "q_value"
    )


def compute_crossover_scores(
    log_returns: np.ndarray, window_size: int = CROSSOVER_LENGTH
) -> np.ndarray:
    """Return the crossover score for each row of log returns.

    The score is scale-invariant, so each price history is normalized to a maximum of 1.
    """
    log_prices = np.cumsum(np.pad(log_returns, ((0, 0), (1, 0))), axis=1)
    closes = np.exp(log_prices - log_prices.max(axis=1, keepdims=True))
    moving_averages = _rolling_sums(closes, window_size) / window_size
    closes = closes[:, window_size - 1 :]
    above = closes > moving_averages * (1 + TOUCH_TOLERANCE)
    below = closes < moving_averages * (1 - TOUCH_TOLERANCE)
    crosses_up = below[:, :-1] & ~below[:, 1:]
    crosses_down = above[:, :-1] & ~above[:, 1:]
    # Encode each signal's index and side in one integer, so the running maximum is the latest signal.
    index_codes = np.arange(2, 2 * crosses_up.shape[1] + 1, 2, dtype=np.int32)
    last_signal = np.maximum.accumulate(
        (crosses_up | crosses_down) * index_codes + crosses_up, axis=1
    )[:, :-1]
    return np.einsum(
        "ij,ij->i",
        2 * (last_signal & 1) - (last_signal > 0),
        log_returns[:, window_size:],
    )


def _rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each rolling sum as one block's suffix sum plus the next block's prefix sum.

    This keeps the rounding error from a very large value out of later windows.
    """
    num_rows, num_cols = values.shape
    blocks = np.pad(
        values, ((0, 0), (0, window_size - num_cols % window_size))
    ).reshape(num_rows, -1, window_size)
    sums = np.cumsum(blocks[:, :-1, ::-1], axis=2)[:, :, ::-1]
    sums[:, :, 1:] += np.cumsum(blocks[:, 1:, :-1], axis=2)
    return sums.reshape(num_rows, -1)[:, : num_cols - window_size + 1]


def _permutation_p_value(
    closes: np.ndarray, observed_score: float, seed: int, num_permutations: int
) -> float:
    log_returns = np.diff(np.log(closes))
    rng = np.random.default_rng(seed)
    num_extreme = 0
    for offset in range(0, num_permutations, _PERMUTATIONS_PER_BATCH):
        batch = np.tile(
            log_returns, (min(_PERMUTATIONS_PER_BATCH, num_permutations - offset), 1)
        )
        num_extreme += np.sum(
            compute_crossover_scores(rng.permuted(batch, axis=1))
            >= observed_score - SCORE_TOLERANCE
        )
    return (num_extreme + 1) / (num_permutations + 1)
