"""L-BFGS for smooth, strongly convex objectives, advanced one evaluation at a time.

The optimizer state is plain data, so many states can be stored as rows and advanced in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Each evaluation is a Spark job, so a long history is cheap compared with the evaluations it saves.
_LBFGS_HISTORY_SIZE = 60
_OBJECTIVE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LbfgsState:
    """The best ``point`` so far, with its value and gradient, and the ``trial`` to evaluate next.

    Each row of ``steps`` is a recent step, and the same row of ``turns`` is the resulting change in
    gradient. ``settled`` marks convergence, at which point ``trial`` is the minimizer.
    """

    trial: np.ndarray
    point: np.ndarray
    value: float
    gradient: np.ndarray
    steps: np.ndarray
    turns: np.ndarray
    settled: bool = False

    @classmethod
    def starting_at(cls, point: np.ndarray) -> LbfgsState:
        """Return the initial state, before any evaluation."""
        empty_history = np.zeros((0, len(point)))
        return cls(
            point, point, np.inf, np.zeros_like(point), empty_history, empty_history
        )

    def advanced(
        self, value: float, gradient: np.ndarray, tolerance: float
    ) -> LbfgsState:
        """Return the next state, given the objective value and gradient at the trial point.

        Converges when the gradient norm is at most ``tolerance * max(1, norm(trial))``.
        """
        if np.linalg.norm(gradient) <= tolerance * max(1.0, np.linalg.norm(self.trial)):
            return replace(LbfgsState.starting_at(self.trial), settled=True)
        step = self.trial - self.point
        steps = self.steps
        grad_diffs = self.turns
        if np.isfinite(self.value):
            descent_rate = -self.gradient @ step
            trial_slope = gradient @ step
            # Near the minimum, rounding noise dominates the values and only slopes show an overshoot.
            is_non_increasing = value <= self.value + _OBJECTIVE_TOLERANCE * max(
                1.0, abs(self.value)
            )
            if not is_non_increasing or trial_slope > 0.9 * descent_rate:
                backtrack_factor = np.clip(
                    descent_rate / (descent_rate + abs(trial_slope)), 0.02, 0.5
                )
                return replace(self, trial=self.point + backtrack_factor * step)
            steps = np.vstack([steps, step])[-_LBFGS_HISTORY_SIZE:]
            grad_diffs = np.vstack([grad_diffs, gradient - self.gradient])[
                -_LBFGS_HISTORY_SIZE:
            ]
        trial = self.trial + _compute_search_direction(gradient, steps, grad_diffs)
        return LbfgsState(trial, self.trial, value, gradient, steps, grad_diffs)


def _compute_search_direction(
    gradient: np.ndarray, steps: np.ndarray, grad_diffs: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in zip(steps[::-1], grad_diffs[::-1]):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if len(steps):
        direction = (
            direction * (steps[-1] @ grad_diffs[-1]) / (grad_diffs[-1] @ grad_diffs[-1])
        )
    for step, grad_diff in zip(steps, grad_diffs):
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
