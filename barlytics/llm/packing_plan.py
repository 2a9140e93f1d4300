"""Build a bin-packing plan from a histogram of piece lengths using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time" (1981),
and Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961).

Sequences with the same layout share one pattern, so runtime and plan size depend on the capacity
rather than the number of pieces.
"""

from __future__ import annotations

import bisect
import logging
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

GROUPS = 256
SMALL_SHARE = 0.25

_PIVOTS_PER_SIZE = 40
_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths`` and the number of ``sequences`` that use it."""

    sequences: int
    lengths: tuple[int, ...]


def plan_sequences(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[PackingPattern]:
    """Return patterns that contain exactly ``counts[length]`` pieces of each length.

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` equal-sized groups
    and rounded up to their group's maximum length. Configurations are optimised over these rounded
    sizes, then filled with the actual lengths. Remaining pieces are packed best-fit decreasing.
    """
    full_patterns = (
        [PackingPattern(counts[capacity], (capacity,))] if capacity in counts else []
    )
    partial_counts = {length: n for length, n in counts.items() if length < capacity}
    large_counts = {
        length: n
        for length, n in partial_counts.items()
        if length > small_share * capacity
    }
    rounded = round_up_in_groups(large_counts, groups)
    demand = {size: sum(n for _, n in runs) for size, runs in rounded.items()}
    patterns, unplaced = fill_configurations(
        optimise_configurations(demand, capacity), partial_counts, capacity
    )
    return full_patterns + best_fit_decreasing(patterns, unplaced, capacity)


def count_sequences(patterns: list[PackingPattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in patterns)


def round_up_in_groups(
    counts: Mapping[int, int], groups: int
) -> dict[int, list[tuple[int, int]]]:
    """Map each rounded size to the ``(length, count)`` runs it represents, longest first."""
    group_size = -(-sum(counts.values()) // groups)
    rounded, free_slots = {}, 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                runs = rounded.setdefault(length, [])
                free_slots = group_size
            n_assigned = min(remaining, free_slots)
            runs.append((length, n_assigned))
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return rounded


def optimise_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Solve the LP relaxation for the fewest sequences that meet ``demand``, and round down.

    Uses the simplex method with column generation, solving a knapsack problem for each entering
    configuration. Every iteration is feasible, and rounding down leaves less than one sequence per
    size unplaced. If the pivot limit is reached first, logs a warning with the optimality gap bound.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb each demand by a different small amount, since equal demands cause degenerate pivots.
    solution = basis_inv @ (
        np.array(list(demand.values())) + np.sqrt(sizes / capacity) * 1e-4
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(solution[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step_size = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution -= direction * step_size
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step_size,
        )
    else:
        dual_prices = basis_inv.sum(axis=0)
        optimality_gap = dual_prices @ _solve_knapsack(sizes, dual_prices, capacity) - 1
        log.warning(
            "packing stopped optimising, at most %.2f%% above its optimum",
            100 * optimality_gap,
        )
    return [
        PackingPattern(
            int(n_sequences), tuple(np.repeat(sizes, configuration).tolist())
        )
        for configuration, n_sequences in zip(basis, solution)
        if n_sequences >= 1
    ]


def fill_configurations(
    configurations: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Fill the rounded-size slots with actual pieces. Return the patterns and unplaced piece counts.

    Slots are filled largest first, each with the longest piece that fits. Unused space carries over
    to the next slot, and a sequence's last slot gets all remaining capacity, so rounding wastes
    very little space.
    """
    remaining = +Counter(counts)
    lengths = sorted(remaining)

    def fill_slot(pattern: PackingPattern, slot_end: int) -> Iterator[PackingPattern]:
        n_unfilled = pattern.sequences
        free_space = slot_end - sum(pattern.lengths)
        while n_unfilled and (n_fitting := bisect.bisect_right(lengths, free_space)):
            length = lengths[n_fitting - 1]
            n_assigned = min(n_unfilled, remaining[length])
            n_unfilled, remaining[length] = (
                n_unfilled - n_assigned,
                remaining[length] - n_assigned,
            )
            if not remaining[length]:
                del lengths[n_fitting - 1]
            yield PackingPattern(n_assigned, (*pattern.lengths, length))
        if n_unfilled:
            yield PackingPattern(n_unfilled, pattern.lengths)

    patterns = []
    for n_sequences, sizes in sorted(
        configurations, key=lambda configuration: -max(configuration.lengths)
    ):
        *slot_ends, _ = accumulate(sorted(sizes, reverse=True))
        filled = [PackingPattern(n_sequences, ())]
        for slot_end in (*slot_ends, capacity):
            filled = [
                extended
                for pattern in filled
                for extended in fill_slot(pattern, slot_end)
            ]
        patterns += [pattern for pattern in filled if pattern.lengths]
    return patterns, +remaining


def best_fit_decreasing(
    patterns: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns = sorted(patterns, key=free_space)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect.bisect_left(patterns, length, key=free_space)
            best_fit = (
                patterns.pop(idx)
                if idx < len(patterns)
                else PackingPattern(remaining, ())
            )
            per_sequence = min(free_space(best_fit) // length, remaining)
            n_filled = min(best_fit.sequences, remaining // per_sequence)
            bisect.insort(
                patterns,
                PackingPattern(n_filled, best_fit.lengths + (length,) * per_sequence),
                key=free_space,
            )
            if best_fit.lengths and n_filled < best_fit.sequences:
                unchanged = PackingPattern(
                    best_fit.sequences - n_filled, best_fit.lengths
                )
                bisect.insort(patterns, unchanged, key=free_space)
            remaining -= n_filled * per_sequence
    return patterns


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count per size that maximises the total price."""
    size_order = np.argsort(sizes)
    max_price_of_smaller = np.maximum.accumulate(np.append(0, prices[size_order]))[:-1]
    non_dominated = size_order[prices[size_order] > max_price_of_smaller + _TOLERANCE]
    best_value = np.zeros(capacity + 1)
    for size, price in zip(
        sizes[non_dominated].tolist(), prices[non_dominated].tolist()
    ):
        while size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > 0:
        candidates = non_dominated[sizes[non_dominated] <= free_space]
        best_idx = candidates[
            np.argmax(best_value[free_space - sizes[candidates]] + prices[candidates])
        ]
        counts[best_idx] += 1
        free_space -= sizes[best_idx]
    return counts
