"""Order-dependent operations that scale to groups of any size.

A window function processes each group in a single task. That is fine for a time series, whose
size is bounded by the calendar, but not for unbounded groups such as all contracts on one day or
all deliveries of one bar. These operations avoid sorting such a group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from barlytics.functions.numeric import floor_div
from barlytics.operators.joins import broadcast_if_small
from barlytics.session import materialize

# Maximum number of rows per group to sort in a single task.
MAX_WINDOW_ROWS = 100_000

# Accuracy of the sketch that bounds the median. The relative rank error is at most 1 / accuracy.
_PERCENTILE_APPROX_ACCURACY = 10_000


def deduplicate_keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the entire row with the highest ``order`` per key, including its null values.

    Null keys compare equal. ``order`` must not be null, and rows that tie on it must be exact
    duplicates. Partial aggregation reduces hot keys before the shuffle. ``count_as`` names an
    optional column holding the number of input rows per key.
    """
    latest_values = [
        max_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    deduplicated = rows.groupBy(*keys).agg(
        *latest_values, count("*").alias(count_as or "_rows")
    )
    return deduplicated.select(*rows.columns, *([count_as] if count_as else []))


def with_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    group_keys: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group, and ``places``, the group size.

    Rows are range-partitioned, sorted and offset by the row counts of earlier partitions, so only
    those counts pass through a single task. The ``group_keys`` columns must not be null; if none
    are given, all rows form one group. Range boundaries are sampled, so the sorted rows are
    materialized to keep them consistent with the offsets even if an executor is lost. ``ranges``
    sets the number of partitions, which Spark otherwise derives from the compressed data size.
    """
    partition_args = [ranges, *group_keys, *order] if ranges else [*group_keys, *order]
    sorted_rows = materialize(
        rows.repartitionByRange(*partition_args)
        .sortWithinPartitions(*group_keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*group_keys).orderBy("_range")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_before = F.sum("_rows").over(window) - col("_rows")
    offsets = (
        sorted_rows.groupBy(*group_keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .select(
            *group_keys,
            "_range",
            (rows_before - col("_first_row") + 1).alias("_shift"),
            F.sum("_rows").over(full_window).alias("places"),
        )
    )
    row_number = (col("_row") + col("_shift")).alias("place")
    joined = sorted_rows.join(
        broadcast_if_small(materialize(offsets)), [*group_keys, "_range"]
    )
    return joined.select(*rows.columns, row_number, "places")


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have more than `MAX_WINDOW_ROWS` rows."""
    row_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return materialize(row_counts.filter(col("_rows") > MAX_WINDOW_ROWS).drop("_rows"))


def split_by_skew(
    rows: DataFrame, crowded: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups.

    ``crowded`` is the result of `find_skewed_keys`. If it is empty, the second element is None.
    """
    if crowded.isEmpty():
        return rows, None
    crowded = broadcast_if_small(crowded)
    keys = crowded.columns
    return rows.join(crowded, keys, "left_anti"), rows.join(crowded, keys, "left_semi")


def assign_window_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``place``, the row number per group, and a ``block`` index that limits window size."""
    return with_row_numbers(rows, order, keys).withColumn(
        "block", _block_index(col("place"))
    )


def _block_index(place: Column) -> Column:
    return floor_div(place, MAX_WINDOW_ROWS)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], crowded: DataFrame
) -> DataFrame:
    """Add ``previous``: the non-key columns of the group's preceding row, null for the first row.

    Groups in ``crowded``, the result of `find_skewed_keys`, are split into blocks. The last row of
    each block is copied into the next so that the lag works across block boundaries.
    """
    previous = lag(struct(*(name for name in rows.columns if name not in keys)))
    non_skewed_rows, skewed_rows = split_by_skew(rows, crowded)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    result = non_skewed_rows.withColumn("previous", previous.over(group_window))
    if skewed_rows is None:
        return result
    target_blocks = sequence("block", _block_index(col("place") + 1))
    block_window = Window.partitionBy("served_block", *keys).orderBy("place")
    skewed_result = (
        assign_window_blocks(skewed_rows, keys, order)
        .withColumn("served_block", explode(target_blocks))
        .withColumn("previous", previous.over(block_window))
        .filter(col("served_block") == col("block"))
    )
    return result.unionByName(skewed_result.select(result.columns))


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key. Scans ``rows`` twice.

    ``F.median`` holds all of a group's values in memory. This instead bounds the median with
    approximate percentiles, then collapses the values outside those bounds into one bucket on each
    side. The median is unchanged, and only a small number of distinct values need to be ranked.
    """
    values = rows.select(*keys, col(value).alias("_value")).dropna(subset="_value")
    margin = 4 / _PERCENTILE_APPROX_ACCURACY
    bounds = values.groupBy(*keys).agg(
        percentile_approx(
            "_value", [0.5 - margin, 0.5 + margin], _PERCENTILE_APPROX_ACCURACY
        ).alias("_edges")
    )
    low, high = col("_edges")[0], col("_edges")[1]
    # In a small group, the upper middle value can be the first value above the upper bound, so
    # values above that bound get a separate bucket, represented by their minimum.
    value_counts = (
        values.join(broadcast_if_small(materialize(bounds)), list(keys))
        .groupBy(
            *keys, when(col("_value") <= high, greatest("_value", low)).alias("_slot")
        )
        .agg(count("*").alias("_rows"), F.min(greatest("_value", low)).alias("_value"))
    )
    window = Window.partitionBy(*keys).orderBy("_value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excess = 2 * F.sum("_rows").over(window) - F.sum("_rows").over(full_window)
    lower_median = F.min(when(col("_excess") >= 0, col("_value")))
    upper_median = F.min(when(col("_excess") > 0, col("_value")))
    ranked = value_counts.withColumn("_excess", excess)
    return ranked.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )
