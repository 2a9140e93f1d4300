"""Repair stored bars using replacement records from feed downloads and legacy exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    greatest,
    isnull,
    last,
    lead,
    lit,
    when,
)

from barlytics.functions.numeric import positive_or_null
from barlytics.operators.feed import to_dated_rows
from barlytics.operators.merge import coerce_trade_date, dedup_keep_last
from barlytics.sources.schemas import BAR_KEY, VALUE_COLUMNS

KEPT = "kept"
REPLACED = "replaced"
FILLED = "filled"
QUARANTINED = "quarantined"

# Bar sources, highest priority first.
SOURCES = ("store", "feed", "import")


def is_valid_bar() -> Column:
    """Check that all bar values are positive and that open and close lie between low and high."""
    all_positive = ~greatest(
        *(isnull(positive_or_null(name)) for name in VALUE_COLUMNS)
    )
    low, high = col("low"), col("high")
    return (
        all_positive & col("open").between(low, high) & col("close").between(low, high)
    )


def find_replacement_bars(feed: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Return the latest valid row per symbol, date and ``source`` (feed or imported export)."""

    def get_latest_valid(rows: DataFrame, source: str) -> DataFrame:
        seq_col = f"{source}_seq"
        valid_rows = (
            rows.filter(is_valid_bar())
            .select(*BAR_KEY, *VALUE_COLUMNS, seq_col)
            .dropna()
        )
        return dedup_keep_last(valid_rows, seq_col).withColumn("source", lit(source))

    imported = get_latest_valid(coerce_trade_date(export_rows), "import")
    return get_latest_valid(to_dated_rows(feed), "feed").unionByName(
        imported, allowMissingColumns=True
    )


def repair_bars(stored: DataFrame, replacements: DataFrame) -> DataFrame:
    """Repair stored bars and backfill gaps, labeling each row with its ``action`` and ``source``.

    Valid bars are kept. An invalid bar is replaced from the highest-priority source, or quarantined
    if it has no replacement. Missing dates between a contract's first and last bars are backfilled,
    with exchange and product taken from the preceding bar. Other columns come from the row that
    supplied the values. Each date has at most three rows, so this needs one shuffle by symbol and
    a window whose size is bounded by the calendar.
    """
    rows = stored.withColumn("source", lit("store")).unionByName(
        replacements, allowMissingColumns=True
    )
    day = col("trade_date")
    is_stored = col("source") == "store"
    source_rank = array_position(lit(list(SOURCES)), col("source"))
    window = Window.partitionBy("symbol").orderBy(
        day, is_valid_bar(), desc(source_rank)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = rows.withColumns(
        {
            name: last(name, ignorenulls=True).over(running_window)
            for name in ("exchange", "product")
        }
        | {
            "stored_before": F.max(when(is_stored, day)).over(running_window),
            "stored_last": F.max(when(is_stored, day)).over(full_window),
            "is_best": ~day.eqNullSafe(lead(day).over(window)),
        }
    )
    action = (
        when(is_stored, when(is_valid_bar(), KEPT).otherwise(QUARANTINED))
        .when(col("stored_before") == day, REPLACED)
        .otherwise(FILLED)
    )
    in_stored_range = day.between(col("stored_before"), col("stored_last"))
    data_cols = [name for name in rows.columns if name != "source"]
    return candidates.filter(col("is_best") & in_stored_range).select(
        *data_cols, action.alias("action"), "source"
    )
