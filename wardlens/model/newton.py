"""Damped Newton optimizer for convex problems where each evaluation requires a full table scan.

The Hessian may be approximate: a dense block for the leading weights and a diagonal for the rest.
Once convergence slows, an L-BFGS update corrects the steps using recent gradients. Memory usage is
therefore linear in the number of weights.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from wardlens.errors import InvalidModel

MAX_ITERATIONS = 2000

_HISTORY_SIZE = 20
_FAST_CONVERGENCE_RATIO = 3


class Derivatives(NamedTuple):
    """An objective's value and gradient, its leading Hessian block, and the remaining diagonal."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    diagonal: np.ndarray = np.zeros(0)

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Solve `H @ x = vector` for x, where H is the approximate Hessian."""
        leading, rest = np.split(vector, [len(self.hessian)])
        return np.r_[np.linalg.solve(self.hessian, leading), rest / self.diagonal]


Evaluate = Callable[[Mapping[int, np.ndarray]], Mapping[int, Derivatives]]


def minimise(
    evaluate: Evaluate, starts: Sequence[np.ndarray], tolerance: float
) -> list[np.ndarray]:
    """Minimize one objective per starting point.

    `evaluate` receives the trial points of all unconverged objectives at once, keyed by index. An
    objective converges when the predicted decrease from its next step is at most `tolerance` times
    its value; that final step is still applied. Raises InvalidModel if any fails to converge.
    """
    states = [_SearchState(start) for start in starts]
    active_states = dict(enumerate(states))
    for _ in range(MAX_ITERATIONS):
        trials = {index: state.trial for index, state in active_states.items()}
        for index, derivatives in evaluate(trials).items():
            if states[index].advance(derivatives) <= tolerance:
                del active_states[index]
        if not active_states:
            return [state.trial for state in states]
    raise InvalidModel(f"The fit did not converge in {MAX_ITERATIONS} iterations")


class _SearchState:
    """Optimizer state for one objective: the best point so far and the next `trial` to evaluate."""

    def __init__(self, start: np.ndarray):
        self.trial = self._best = start
        self._lowest = self._promise = np.inf
        self._gradient = np.zeros_like(start)
        self._history = deque(maxlen=_HISTORY_SIZE)

    def advance(self, derivatives: Derivatives) -> float:
        """Set the next trial and return its predicted relative loss decrease (inf if backtracking)."""
        if not derivatives.loss <= self._lowest * (1 + 1e-10):
            self.trial = (self.trial + self._best) / 2
            return np.inf
        weight_delta = self.trial - self._best
        grad_delta = derivatives.gradient - self._gradient
        is_slow = (
            _FAST_CONVERGENCE_RATIO
            * (derivatives.gradient @ derivatives.solve(derivatives.gradient))
            / 2
            > self._promise
        )
        if (is_slow or self._history) and weight_delta @ grad_delta > 0:
            self._history.append((weight_delta, grad_delta))
        step = -self._corrected(derivatives)
        self._best, self._lowest, self._gradient = (
            self.trial,
            derivatives.loss,
            derivatives.gradient,
        )
        self.trial, self._promise = self._best + step, -derivatives.gradient @ step / 2
        return self._promise / derivatives.loss

    def _corrected(self, derivatives: Derivatives) -> np.ndarray:
        direction = derivatives.gradient.copy()
        alphas = []
        for weight_delta, grad_delta in reversed(self._history):
            alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction = derivatives.solve(direction)
        for weight_delta, grad_delta in self._history:
            direction += (
                alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
            ) * weight_delta
        return direction
