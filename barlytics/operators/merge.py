"""Merge a batch of bars into the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    trim,
    try_to_date,
    when,
)

from barlytics.functions.series import BY_SYMBOL
from barlytics.functions.temporal import parse_export_date
from barlytics.operators.joins import fits_broadcast
from barlytics.operators.ordering import deduplicate_keep_last
from barlytics.sources.schemas import BAR_COLUMNS, BAR_KEY

_COMPARED_COLUMNS = tuple(name for name in BAR_COLUMNS if name not in BAR_KEY)


def coerce_trade_date(lines: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``date_text`` into ``trade_date``. Invalid dates become null instead of raising.

    ``formats`` are Spark date patterns matched against the whole trimmed text, and the first match
    is used. If none are given, the text must start with yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd.
    """
    parsed_dates = [try_to_date(trim("date_text"), pattern) for pattern in formats]
    return lines.withColumn(
        "trade_date", coalesce(*parsed_dates or [parse_export_date("date_text")])
    )


def union_bars(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both tables, with a ``source_rank`` of 0 for the history and 1 for the batch.

    Calling `dedup_keep_last` on that rank gives the batch precedence. Columns missing from either
    table are filled with nulls.
    """
    ranked_history = history.withColumn("source_rank", lit(0))
    return ranked_history.unionByName(
        batch.withColumn("source_rank", lit(1)), allowMissingColumns=True
    )


def dedup_keep_last(
    bars: DataFrame, order: Column | str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on symbol and date, keeping the last row by ``order``. Null dates compare equal."""
    return deduplicate_keep_last(bars, BAR_KEY, order, count_as)


def sort_bars(bars: DataFrame) -> DataFrame:
    """Add ``row_no``, a zero-based row number per symbol, ordered by date with nulls last."""
    date_window = BY_SYMBOL.ordered.orderBy(asc_nulls_last("trade_date"))
    return bars.withColumn("row_no", row_number().over(date_window).cast("long") - 1)


def upsert_bars(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the batch into the history. Both must be unique on symbol and date.

    The batch is read more than once, so it should be staged or materialized. The history is not
    shuffled if the batch's keys can be broadcast. Otherwise only rows on or after the batch's
    earliest date are shuffled, since older rows cannot conflict.
    """
    batch_keys = batch.select(*BAR_KEY)
    if fits_broadcast(batch_keys):
        unmatched_df = history.join(
            broadcast(batch_keys), batch_keys.columns, "left_anti"
        )
    else:
        in_batch_range = batch_date_predicate(batch)
        recent_unmatched_df = history.filter(in_batch_range).join(
            batch_keys, batch_keys.columns, "left_anti"
        )
        unmatched_df = history.filter(~in_batch_range.eqNullSafe(True)).unionByName(
            recent_unmatched_df
        )
    return unmatched_df.select(history.columns).unionByName(
        batch, allowMissingColumns=True
    )


def filter_newer_than_stored(
    batch: DataFrame, stored: DataFrame, order: str
) -> DataFrame:
    """Drop batch rows that are already stored with the same or a higher ``order`` value."""
    candidates = stored.filter(batch_date_predicate(batch) & col(order).isNotNull())
    stored_versions = candidates.select(*BAR_KEY, col(order).alias("_stored"))
    is_newer = isnull("_stored") | (col(order) > col("_stored"))
    return (
        batch.join(stored_versions, list(BAR_KEY), "left")
        .filter(is_newer)
        .select(batch.columns)
    )


def filter_new_listings(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the batch rows whose symbol does not appear in the history."""
    existing_symbols = history.select("symbol").distinct()
    return batch.join(existing_symbols, "symbol", "left_anti").select(batch.columns)


def change_log(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return each batch row's upsert action and the columns that it would change."""
    recent_history = history.filter(batch_date_predicate(batch))
    old_rows = recent_history.select(*BAR_KEY, struct(*_COMPARED_COLUMNS).alias("old"))
    old = col("old")
    column_diffs = [
        when(~col(name).eqNullSafe(old[name]), name) for name in _COMPARED_COLUMNS
    ]
    changed_columns = when(
        old.isNotNull(), nullif(concat_ws(",", *column_diffs), lit(""))
    )
    action = (
        when(old.isNull(), "insert").when(isnull("changed"), "same").otherwise("update")
    )
    return (
        batch.join(old_rows, list(BAR_KEY), "left")
        .withColumn("changed", changed_columns)
        .select(
            *BAR_KEY,
            "product",
            action.alias("action"),
            "changed",
            old["close"].alias("old_close"),
            col("close").alias("new_close"),
        )
    )


def diff_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the multiset difference of two bar tables, labeling rows "removed" or "added".

    A changed bar appears as both. Nulls compare equal, and each extra duplicate yields one row.
    Equivalent to ``exceptAll`` in both directions, but needs only one shuffle.
    """
    before_counts = before.select(*BAR_COLUMNS, lit(-1).alias("copies"))
    after_counts = after.select(*BAR_COLUMNS, lit(1).alias("copies"))
    count_delta = col("surplus")
    change_type = when(count_delta > 0, "added").otherwise("removed")
    changes = explode(array_repeat(change_type, F.abs(count_delta).cast("int"))).alias(
        "change"
    )
    net_counts = (
        before_counts.union(after_counts)
        .groupBy(*BAR_COLUMNS)
        .agg(F.sum("copies").alias("surplus"))
    )
    return net_counts.select(changes, *BAR_COLUMNS)


def batch_date_predicate(batch: DataFrame) -> Column:
    """Return a predicate for bars on or after the batch's earliest date.

    The bound is pushed down to the Parquet scan.
    """
    return col("trade_date") >= batch.select(F.min("trade_date")).scalar()
