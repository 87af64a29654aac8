"""Newton's method for fitting many regularised linear models at once.

Each pass over the data aggregates the loss, gradient and Hessian of every model that has not converged. About ten
passes suffice regardless of feature scaling, and all folds and hyperparameter candidates share them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from acclaim.learning.base import feature_array, row_weight
from acclaim.learning.blocks import Arrays, Blocks, Key, Layout, Vectors
from acclaim.learning.losses import Loss

MAX_PASSES = 200

# Maps a trial and its feature matrix to the design matrix.
Design = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Problem:
    """Minimise a trial's summed loss plus sum(l2 * w^2) / 2 + sum(l1 * |w|) over the given design matrix `columns`."""

    trial: int
    columns: np.ndarray
    l2: np.ndarray
    l1: np.ndarray
    start: np.ndarray


def build_training_blocks(
    df: DataFrame, features: Sequence[str], layout: Layout
) -> Blocks:
    """Pack the training rows into the blocks that `minimise` expects."""
    examples_df = df.select(
        "trial",
        "asin",
        "label",
        row_weight(df),
        feature_array(features).alias("features"),
    )
    return Blocks.of_rows(examples_df, layout)


def minimise(
    blocks: Blocks,
    design: Design,
    loss: Loss,
    problems: Sequence[Problem],
    tolerance: float = 1e-9,
) -> list[np.ndarray]:
    """Solve each problem, stopping when the predicted relative decrease in its objective is below `tolerance`."""
    states = [_SolverState(problem, tolerance) for problem in problems]
    for _ in range(MAX_PASSES):
        requests = {}
        for index, state in enumerate(states):
            if not state.finished:
                requests.setdefault(state.problem.trial, {})[index] = (
                    state.problem.columns,
                    state.proposal,
                )
        if not requests:
            return [state.proposal for state in states]
        for index, derivatives in blocks.sum(
            partial(_compute_derivatives, design=design, loss=loss), requests
        ).items():
            states[index].advance(derivatives)
    raise ArithmeticError(
        f"Newton's method did not converge in {MAX_PASSES} passes; are all features finite?"
    )


def warm_start_problems(
    blocks: Blocks,
    design: Design,
    loss: Loss,
    problems: Sequence[Problem],
    coefs_by_trial: Vectors,
) -> list[Problem]:
    """Warm-start each problem at the minimum of the loss's quadratic approximation around its trial's coefficients.

    `coefs_by_trial` has a coefficient for every design matrix column. Simply dropping those that a problem does not use
    can shift all margins to where the loss has no curvature, so the remaining coefficients are adjusted to compensate.
    This takes a single pass over the data.
    """
    requests = {
        trial: {trial: (np.arange(len(coefs)), coefs)}
        for trial, coefs in coefs_by_trial.items()
    }
    derivatives_by_trial = blocks.sum(
        partial(_compute_derivatives, design=design, loss=loss), requests
    )

    def warm_start(problem: Problem) -> Problem:
        coefs = coefs_by_trial[problem.trial]
        derivatives = derivatives_by_trial[problem.trial]
        columns = problem.columns
        gradient = derivatives[1 : len(coefs) + 1]
        hessian = derivatives[len(coefs) + 1 :].reshape(len(coefs), len(coefs))
        sub_gradient = (gradient - hessian @ coefs)[columns]
        sub_hessian = hessian[np.ix_(columns, columns)] + np.diag(problem.l2 + 1e-12)
        return replace(
            problem,
            start=_minimise_quadratic(
                np.zeros(len(columns)), sub_gradient, sub_hessian, problem.l1
            ),
        )

    return [warm_start(problem) for problem in problems]


def _compute_derivatives(
    key: Key, block: Arrays, requests: dict, design: Design, loss: Loss
) -> Vectors:
    trial_requests = requests.get(key[0])
    if not trial_requests:
        return {}
    signed_design = (
        design(key[0], block["features"]) * (2.0 * block["label"] - 1)[:, None]
    )
    weights = block["weight"]
    sums = {}
    for index, (columns, coefs) in trial_requests.items():
        x = signed_design.take(columns, axis=1)
        losses, first_derivative, second_derivative = loss(x @ coefs)
        gradient = (weights * first_derivative) @ x
        x *= np.sqrt(weights * second_derivative)[:, None]
        sums[index] = np.concatenate([[weights @ losses], gradient, (x.T @ x).ravel()])
    return sums


class _SolverState:
    """Solver state for one problem: the best coefficients so far, and the `proposal` to evaluate next."""

    def __init__(self, problem: Problem, tolerance: float):
        self.problem, self.tolerance = problem, tolerance
        self.best, self.objective = problem.start, np.inf
        self.proposal = problem.start
        self.promise = np.inf
        self.finished = False

    def advance(self, derivatives: np.ndarray) -> None:
        """Take a Newton step from the proposal, or backtrack by halving the last step if the objective increased."""
        l1 = self.problem.l1
        l2 = self.problem.l2
        coefs = self.proposal
        num_coefs = len(coefs)
        objective = derivatives[0] + l2 @ coefs**2 / 2 + l1 @ np.abs(coefs)
        if objective <= self.objective:
            gradient = derivatives[1 : num_coefs + 1] + l2 * coefs
            hessian = derivatives[num_coefs + 1 :].reshape(
                num_coefs, num_coefs
            ) + np.diag(l2 + 1e-12)
            self.best, self.objective = coefs, objective
            self.proposal = _minimise_quadratic(coefs, gradient, hessian, l1)
            self.promise = gradient @ (coefs - self.proposal) + l1 @ (
                np.abs(coefs) - np.abs(self.proposal)
            )
        else:
            self.proposal, self.promise = (self.best + coefs) / 2, self.promise / 2
        self.finished = self.promise < self.tolerance * max(self.objective, 1e-3)


def _minimise_quadratic(
    origin: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model around `origin` plus the L1 penalty, by feature-sign search (Lee et al., 2007).

    With the signs fixed the penalty is linear. Coefficients leave the active set when they would change sign, and
    enter it when the magnitude of their gradient exceeds the penalty.
    """
    coefs, signs = origin.copy(), np.sign(origin)
    for _ in range(20 * len(origin)):
        active = (signs != 0) | (l1 == 0)
        current_gradient = gradient + hessian @ (coefs - origin) + l1 * signs
        step = np.zeros_like(coefs)
        step[active] = -np.linalg.solve(
            hessian[np.ix_(active, active)], current_gradient[active]
        )
        zero_crossings = np.flatnonzero((l1 > 0) & (signs * (coefs + step) < 0))
        if zero_crossings.size:
            step_fractions = -coefs[zero_crossings] / step[zero_crossings]
            coefs += step_fractions.min() * step
            coefs[zero_crossings[step_fractions.argmin()]] = signs[
                zero_crossings[step_fractions.argmin()]
            ] = 0
            continue
        coefs += step
        current_gradient = gradient + hessian @ (coefs - origin)
        violations = np.where(active, 0, np.abs(current_gradient) - l1)
        if violations.max() <= 1e-9:
            break
        signs[violations.argmax()] = -np.sign(current_gradient[violations.argmax()])
    return coefs
