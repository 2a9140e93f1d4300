"""Skew-tolerant joins between rows and per-key statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, coalesce, col, desc, lit

from barlytics.operators.joins import fits_broadcast
from barlytics.operators.partitioning import hash_bucket, explode_buckets
from barlytics.session import materialize

ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    key_stats: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``key_stats``, whose ``count`` column is the number of matching rows per key.

    Rows with a hot key are spread across tasks by hashing their ``salt_by`` column. Only the
    ``MAX_SALTED_KEYS`` most frequent keys are broadcast for salting. All others are joined
    unsalted, and none of them can account for more than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    num_salts = ceil(col("count") / ROWS_PER_SALT)
    hot_keys = key_stats.filter(num_salts > 1).select(*on, "count").distinct()
    hot_keys = hot_keys.orderBy(desc("count"), *on).limit(MAX_SALTED_KEYS)
    with_num_salts = rows.join(
        broadcast(hot_keys.select(*on, num_salts.alias("salts"))), list(on), "left"
    )
    salted_rows = with_num_salts.withColumn(
        "salt", hash_bucket(salt_by, coalesce("salts", lit(1)))
    )
    replicated_stats = key_stats.withColumn("salt", explode_buckets(num_salts))
    return salted_rows.join(replicated_stats, [*on, "salt"], how).drop("salt", "salts")


def broadcast_or_salted_join(
    rows: DataFrame,
    key_stats: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``key_stats`` to avoid a shuffle if it fits, otherwise use :func:`salted_join`."""
    key_stats = materialize(key_stats)
    if fits_broadcast(key_stats):
        return rows.join(broadcast(key_stats), list(on), how)
    return salted_join(rows, key_stats, on, salt_by, how)
