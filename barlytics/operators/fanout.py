"""Fan-out joins that replicate a price history for every run that trades on it.

The output of such a join is far larger than its input. Spark sizes tasks and detects skew by
input, so all runs on a popular contract would end up in one task. Here runs are hashed into
slices, the history is shuffled once per slice, and tasks are sized by their output. Per-run
replication happens after that shuffle and needs no further shuffle, provided that downstream
window partition keys include `SLICE_COLUMN` or, for a grid, `GRID_RUN_KEYS`.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    lit,
    shiftleft,
)

from barlytics.functions.series import BY_SYMBOL, SeriesSpec
from barlytics.operators.joins import broadcast_if_small, fits_broadcast
from barlytics.operators.partitioning import hash_bucket, explode_buckets, spread
from barlytics.session import materialize

SLICE_COLUMN = "_slice"
RUNS_PER_SLICE = 16

# Numeric surrogate keys for the runs of a grid. Spark copies and compares the keys of every row in
# every window pass, which is far more expensive for strings.
_RUN, _LANE = "_run", "_lane"
GRID_RUN_KEYS = (_RUN, _LANE, "grid_id")
_TURNS = 2**16

# Target output size per task, in rows or, where only the run count is known, in runs.
ROWS_PER_TASK = 1_000_000
RUNS_PER_TASK = 500

# A transform shared by all runs on a history. It is applied once per slice, before the fan-out.
SharedWork = Callable[[DataFrame, SeriesSpec], DataFrame]


def attach_runs(
    histories: DataFrame,
    runs: DataFrame,
    series: SeriesSpec,
    run_id_column: str,
    shared_transform: SharedWork | None = None,
) -> DataFrame:
    """Join each run to its history on the series keys."""
    join_keys = list(series.keys)
    sliced_series = series.split_by(SLICE_COLUMN)
    runs = materialize(runs)
    num_slices = col("_slices")
    slice_counts = runs.groupBy(*join_keys).agg(
        ceil(count("*") / RUNS_PER_SLICE).alias("_slices")
    )
    slice_counts = broadcast_if_small(slice_counts)
    salted_runs = (
        runs.join(slice_counts, join_keys)
        .withColumn(SLICE_COLUMN, hash_bucket(run_id_column, num_slices))
        .drop("_slices")
    )
    replicas = (
        histories.join(slice_counts, join_keys)
        .withColumn(SLICE_COLUMN, explode_buckets(num_slices))
        .drop("_slices")
    )
    replicas = _repartition_and_apply(
        replicas, sliced_series, runs.count() / RUNS_PER_TASK, shared_transform
    )
    return replicas.join(salted_runs.hint("shuffle_hash"), list(sliced_series.keys))


def attach_grid(
    bars: DataFrame, grid: DataFrame, shared_transform: SharedWork | None = None
) -> DataFrame:
    """Create one run per contract and parameter set, identified by ``grid_id``.

    The partition key ``_lane`` combines the symbol hash with the slice, so a lane nearly always
    holds a single contract. A grid too large to broadcast is first replicated for each lane.
    """
    grid_size = grid.count()
    num_slices = lit(max(1, math.ceil(grid_size / RUNS_PER_SLICE))).cast("long")
    salted_grid = grid.withColumns(
        {
            SLICE_COLUMN: hash_bucket("grid_id", num_slices),
            "_turn": hash_bucket("grid_id", lit(_TURNS)),
        }
    )
    replicas = bars.withColumn(SLICE_COLUMN, explode_buckets(num_slices))
    replicas = replicas.withColumn(
        _LANE, F.hash("symbol") * num_slices + col(SLICE_COLUMN)
    )
    num_tasks = bars.count() * grid_size / ROWS_PER_TASK
    histories = _with_contract_index(spread(replicas, [_LANE], num_tasks))
    if shared_transform:
        histories = shared_transform(histories, SeriesSpec((_LANE, "symbol")))
    if fits_broadcast(grid):
        runs = histories.join(broadcast(salted_grid), SLICE_COLUMN)
    else:
        grid_by_lane = (
            replicas.select(_LANE, SLICE_COLUMN)
            .distinct()
            .join(salted_grid, SLICE_COLUMN)
            .drop(SLICE_COLUMN)
        )
        runs = histories.join(grid_by_lane.hint("shuffle_hash"), _LANE)
    return runs.withColumn(_RUN, col("_contract") + col("_turn")).drop(
        "_contract", "_turn"
    )


def _with_contract_index(df: DataFrame) -> DataFrame:
    """Add ``_contract``, an index that is unique within a lane and increases in task row order.

    Sorting the runs by it only reorders replicated rows within their own contract.
    """
    symbol_rank = (
        dense_rank().over(Window.partitionBy(_LANE).orderBy("symbol")).cast("long")
    )
    contract_index = shiftleft(F.hash("symbol").cast("long"), 31) + symbol_rank * _TURNS
    return df.withColumn("_contract", contract_index)


def _repartition_and_apply(
    df: DataFrame, series: SeriesSpec, num_tasks: float, transform: SharedWork | None
) -> DataFrame:
    repartitioned_df = spread(df, series.keys, num_tasks)
    return transform(repartitioned_df, series) if transform else repartitioned_df
