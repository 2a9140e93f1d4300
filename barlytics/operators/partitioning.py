"""Repartitioning and salting for workloads whose cost Spark cannot infer from input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

# Sorting or grouping this many rows takes a few hundred megabytes of task memory.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, keys: Sequence[str], tasks: float) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, rounded up to a multiple of the cores.

    Otherwise Spark would reuse an existing partitioning on a subset of the keys, and coalesce
    small input partitions regardless of how much output they produce.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(1, math.ceil(tasks / cores)) * cores, *keys)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], weight: float = 1
) -> DataFrame:
    """Repartition with `spread`, targeting `ROWS_PER_TASK` / ``weight`` rows per partition.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partition count, so task memory would otherwise grow with the table. Triggers one count job.
    """
    return spread(rows, keys, rows.count() * weight / ROWS_PER_TASK)


def hash_bucket(key: str, num_buckets: Column) -> Column:
    """Return the key's 0-based bucket index. Hashing keeps it deterministic across task retries."""
    return pmod(xxhash64(key), num_buckets)


def explode_buckets(num_buckets: Column) -> Column:
    """Replicate the row once per bucket index, from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0).cast("long"), num_buckets - 1))
