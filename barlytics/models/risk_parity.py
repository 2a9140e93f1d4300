"""Risk parity weights, at which every contract of an exchange contributes equal risk.

The covariance matrix is never built. A contract's risk depends on the others only through the
portfolio's daily returns, and given those its optimal exposure is the root of a quadratic. The
problem therefore has one unknown per day regardless of the number of contracts, and evaluating a
trial point is a sum over contracts.

All exchanges are solved together. In each iteration, blocks of contracts are evaluated at their
exchange's trial point, Spark sums the results per day, and each exchange takes one L-BFGS step.
Optimizer states are DataFrame rows, and the driver only checks whether all have converged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    exists,
    flatten,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from barlytics.models.minimize import LbfgsState
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.partitioning import hash_bucket, explode_buckets, spread
from barlytics.session import materialize, new_work_folder, write_pass

# Off-diagonal covariances are shrunk by this factor, which makes the solution unique.
SHRINKAGE = 0.9

SYMBOLS_PER_BLOCK = 128

_SYMBOLS_PER_TASK = 4096
_TOLERANCE = 1e-11
_MAX_PASSES = 2000
_WEIGHTS_SCHEMA = "exchange string, symbol string, weight double"
_OPTIMIZER_STATE_SCHEMA = (
    "exchange string, blocks bigint, trial array<double>, point array<double>, value double,"
    " gradient array<double>, steps array<double>, turns array<double>, settled boolean"
)


def compute_risk_parity_weights(
    vectors: DataFrame, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return the ``weight`` of each symbol from `build_return_vectors` with a non-zero return."""
    vectors = materialize(vectors.where(exists("returns", lambda value: value != 0)))
    exchanges = materialize(
        vectors.groupBy("exchange").agg(
            ceil(count("*") / block_symbols).alias("blocks"),
            F.min(array_min("days")).alias("first_day"),
            F.max(array_max("days")).alias("last_day"),
        )
    )
    num_tasks = vectors.count() / _SYMBOLS_PER_TASK
    # Cached blocks keep their partitioning, so each iteration's join shuffles only the trial points.
    blocks = _pack_into_blocks(
        vectors.join(broadcast_if_small(exchanges), "exchange"), num_tasks
    ).persist()
    try:
        solved_blocks = _join_trial_points(blocks, _run_optimizer(blocks, exchanges))
        weights = materialize(
            solved_blocks.mapInPandas(_compute_block_weights, _WEIGHTS_SCHEMA)
        )
    finally:
        blocks.unpersist()
    totals = broadcast_if_small(
        weights.groupBy("exchange").agg(F.sum("weight").alias("total"))
    )
    normalized_weight = (col("weight") / col("total")).alias("weight")
    return weights.join(totals, "exchange").select(
        "exchange", "symbol", normalized_weight
    )


def _pack_into_blocks(vectors: DataFrame, num_tasks: float) -> DataFrame:
    """Return one row per block, with its contracts' days and returns concatenated."""
    day_offsets = transform("days", lambda day: day - col("first_day")).alias("days")
    members = collect_list(
        struct("symbol", size("days").alias("size"), day_offsets, "returns")
    )
    return (
        vectors.withColumn("block", hash_bucket("symbol", col("blocks")))
        .transform(spread, ["exchange", "block"], num_tasks)
        .groupBy("exchange", "block")
        .agg(members.alias("members"))
        .select(
            "exchange",
            "block",
            col("members.symbol").alias("symbols"),
            col("members.size").alias("sizes"),
            flatten("members.days").alias("days"),
            flatten("members.returns").alias("returns"),
        )
    )


def _run_optimizer(blocks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Minimize each exchange's convex objective and return the converged optimizer states.

    The minimizer is a fixed point: portfolio daily returns that the implied exposures reproduce.
    """
    zeros = array_repeat(lit(0.0), col("last_day") - col("first_day") + 1)
    states = exchanges.select("exchange", "blocks", zeros.alias("trial"))
    states = states.withColumn("settled", lit(False))
    work_dir = new_work_folder(blocks.sparkSession, "risk-search")
    for iteration in range(_MAX_PASSES):
        unconverged = states.where(~col("settled"))
        if unconverged.isEmpty():
            return states
        totals = (
            _join_trial_points(blocks, unconverged)
            .mapInPandas(_evaluate_blocks, "exchange string, parts array<double>")
            .select("exchange", posexplode("parts").alias("slot", "part"))
            .groupBy("exchange", "slot")
            .agg(F.sum("part").alias("total"))
        )
        cogrouped = states.groupBy("exchange").cogroup(totals.groupBy("exchange"))
        states = write_pass(
            cogrouped.applyInPandas(_step_optimizer, _OPTIMIZER_STATE_SCHEMA),
            f"{work_dir}/{iteration}",
        )
    raise ArithmeticError(f"the risks are not equal after {_MAX_PASSES} passes")


def _join_trial_points(blocks: DataFrame, states: DataFrame) -> DataFrame:
    trial_points = states.select(
        "exchange", explode_buckets(col("blocks")).alias("block"), "trial"
    )
    return blocks.join(trial_points.hint("shuffle_hash"), ["exchange", "block"])


class _ContractBlock:
    """A block of one exchange's contracts, evaluated at a trial point using unit-norm returns."""

    def __init__(self, row: tuple) -> None:
        contract_indices = np.repeat(np.arange(len(row.sizes)), row.sizes)
        norms = np.hypot.reduceat(np.abs(row.returns), np.cumsum(row.sizes) - row.sizes)
        returns = row.returns / norms[contract_indices]
        # Each exposure is the positive root e of e * (specific_var * e + portfolio_cov) == 1.
        specific_var = 1 - SHRINKAGE
        portfolio_cov = SHRINKAGE * np.bincount(
            contract_indices, returns * row.trial[row.days]
        )
        larger_root = (
            np.abs(portfolio_cov) + np.sqrt(portfolio_cov**2 + 4 * specific_var)
        ) / 2
        exposures = np.where(
            portfolio_cov > 0, 1 / larger_root, larger_root / specific_var
        )

        self.added_returns = np.bincount(
            row.days, returns * exposures[contract_indices], len(row.trial)
        )
        self.objective_term = (
            np.sum(np.log(exposures) + specific_var / 2 * exposures**2) / SHRINKAGE
        )
        self.weights = exposures * np.sqrt(row.sizes) / norms


def _evaluate_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = map(_ContractBlock, batch.itertuples())
        partial_sums = [
            np.append(block.added_returns, block.objective_term) for block in blocks
        ]
        yield pd.DataFrame({"exchange": batch["exchange"], "parts": partial_sums})


def _compute_block_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            weights = _ContractBlock(row).weights
            yield pd.DataFrame(
                {"exchange": row.exchange, "symbol": row.symbols, "weight": weights}
            )


def _step_optimizer(state: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    (row,) = state.itertuples()
    if row.settled:
        return state
    optimizer = LbfgsState.starting_at(row.trial)
    if "point" in state:
        steps, grad_diffs = (
            flat.reshape(-1, len(row.trial)) for flat in (row.steps, row.turns)
        )
        optimizer = LbfgsState(
            row.trial, row.point, row.value, row.gradient, steps, grad_diffs
        )
    sums = totals.sort_values("slot")["total"].to_numpy()
    value = row.trial @ row.trial / 2 + sums[-1]
    gradient = row.trial - sums[:-1]
    optimizer = optimizer.advanced(value, gradient, _TOLERANCE)
    state_fields = asdict(optimizer) | {
        "steps": optimizer.steps.ravel(),
        "turns": optimizer.turns.ravel(),
    }
    return pd.DataFrame(
        [{"exchange": row.exchange, "blocks": row.blocks, **state_fields}]
    )
