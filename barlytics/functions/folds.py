"""Scans and binary searches evaluated within a row, with no extra pass over the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

_CHUNK_LENGTH = 64


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def scan_left(
    values: Column, step: Callable[[Column, Column], Column], state_type: str
) -> Column:
    """Return the accumulated state after each element of a non-empty array.

    The first call to ``step`` receives a null state. Appending to an array copies it, so states
    are accumulated in small chunks.
    """

    def last_element(array: Column) -> Column:
        return try_element_at(array, lit(-1))

    def append_chunk(chunks: Column, start: Column) -> Column:
        def append_state(states: Column, value: Column) -> Column:
            prev_state = coalesce(
                last_element(states), last_element(last_element(chunks))
            )
            return array_append(
                states, bind(prev_state, lambda state: step(state, value))
            )

        empty_states = F.array().cast(f"array<{state_type}>")
        chunk = aggregate(
            F.slice(values, start, _CHUNK_LENGTH), empty_states, append_state
        )
        return array_append(chunks, chunk)

    chunk_starts = sequence(lit(1), size(values), lit(_CHUNK_LENGTH))
    return flatten(
        aggregate(
            chunk_starts, F.array().cast(f"array<array<{state_type}>>"), append_chunk
        )
    )


def bisect(
    predicate: Callable[[Column], Column], low: Column, high: Column, iterations: Column
) -> Column:
    """Use bisection to bracket the point where ``predicate`` becomes true.

    The predicate must be false at ``low`` and true at ``high``. Returns a struct of the narrowed
    ``low`` and ``high`` bounds, which satisfy the same invariant.
    """

    def make_bounds(lower: Column, upper: Column) -> Column:
        return struct(
            lower.cast("double").alias("low"), upper.cast("double").alias("high")
        )

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds["low"] + bounds["high"]) / 2
        lower_half = make_bounds(bounds["low"], midpoint)
        upper_half = make_bounds(midpoint, bounds["high"])
        return when(predicate(midpoint), lower_half).otherwise(upper_half)

    return aggregate(
        array_repeat(lit(0), iterations.cast("int")),
        make_bounds(low, high),
        bisect_step,
    )


def find_first_integer(predicate: Callable[[Column], Column], limit: int) -> Column:
    """Binary search for the smallest integer in ``[1, limit]`` satisfying a monotonic predicate.

    Returns a value greater than ``limit`` if there is none.
    """
    iterations = limit.bit_length()
    return bisect(predicate, lit(0), lit(2**iterations), lit(iterations))["high"]
