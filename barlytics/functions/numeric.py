"""Numeric helpers that represent missing or undefined values as null.

Spark orders NaN above every number and raises on division by zero, so a NaN price would trigger
signals and a zero price would fail the job. These helpers return null in both cases.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# Relative tolerance within which a price is treated as equal to a level.
TOUCH_TOLERANCE = 1e-9

# Decimal places kept before a ratio is ranked or compared with a threshold, to remove
# floating-point noise.
COMPARISON_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is undefined or overflows."""
    return finite(try_divide(numerator, denominator))


def growth(value: Column | str, base: Column | str) -> Column:
    """Return the relative change ``value / base - 1``, or null if it is undefined."""
    return safe_divide(value, base) - 1


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor. The result is exact even beyond 2**53."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def round_half_even(value: Column | str, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round half to even in double arithmetic, which is far cheaper than ``F.round``."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def compare_to_level(value: Column | str, level: Column | str) -> Column:
    """Return 1 above the level, -1 below it, 0 within tolerance, or null if either input is null."""
    diff = as_column(value) - as_column(level)
    within_tolerance = F.abs(diff) <= TOUCH_TOLERANCE * F.abs(level)
    return when(within_tolerance, 0).otherwise(signum(diff).cast("int"))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)
