"""Choosing a join strategy from a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    octet_length,
    unix_date,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from barlytics.functions.numeric import sum_columns

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Up to so many symbols are named in a filter, which lets Parquet skip the pages of all others.
MAX_PUSHDOWN_SYMBOLS = 100

_BYTES_PER_FIELD = 8


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are small enough to send to every executor. Measuring takes one job."""
    size = (
        rows.select(
            F.sum(sum_columns(map(_estimate_field_bytes, rows.schema)))
        ).first()[0]
        or 0
    )
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` for broadcast if they measure small. Otherwise their join is shuffled.

    Adaptive execution would notice a small side too, but only after it has begun to shuffle the
    other. Use this where that other side is a whole history and ``rows`` are cheap to compute.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def get_pushdown_bounds(starts: DataFrame) -> tuple[Column, Column]:
    """What a scan can be narrowed to before it is joined to ``starts`` (``symbol``, ``since``).

    That is a filter that all their symbols pass, and their earliest date as a constant.
    """
    days = starts.select("symbol", unix_date("since").alias("day"))
    earliest = days.orderBy("day").head(MAX_PUSHDOWN_SYMBOLS + 1)
    named = col("symbol").isin([row.symbol for row in earliest])
    first_date = date_from_unix_date(lit(earliest[0].day if earliest else None))
    return named if len(earliest) <= MAX_PUSHDOWN_SYMBOLS else lit(True), first_date


def min_date_literal(rows: DataFrame, column: str) -> Column:
    """The least date of a column as a constant, which a scan can skip by. Null if there is none."""
    return date_from_unix_date(lit(rows.select(unix_date(F.min(column))).first()[0]))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_FIELD)
    else:
        content = col(field.name).cast("string")
    return coalesce(octet_length(content), lit(0)) + _BYTES_PER_FIELD
