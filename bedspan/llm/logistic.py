"""In-memory logistic regression for small training samples."""

from collections.abc import Sequence

import numpy as np

ALL_ROWS = slice(None)
_INITIAL_WORKING_SET_SIZE = 256


def fit_logistic(
    columns: Sequence[tuple[np.ndarray | slice, np.ndarray | float]],
    targets: np.ndarray,
    weights: np.ndarray,
    l1_penalty: float = 0.0,
    tolerance: float = 1e-7,
    init_params: Sequence[float] | None = None,
) -> tuple[list[float], float]:
    """Fit a logistic regression by Newton coordinate descent and return (coefficients, intercept).

    Each column is a sparse (nonzero rows, values) pair. The objective is the weighted sum of log
    losses plus `l1_penalty` times the L1 norm of the coefficients. The fit converges when a full
    sweep improves the objective by less than the relative `tolerance`; intermediate sweeps skip
    zero coefficients. `init_params` holds the initial intercept followed by the initial
    coefficients, and defaults to zeros.
    """
    columns = [(ALL_ROWS, 1.0), *columns]
    penalties = np.append(0, np.full(len(columns) - 1, l1_penalty))
    coefficients = (
        np.zeros(len(columns)) if init_params is None else np.array(init_params, float)
    )
    logits = _compute_odds(columns, coefficients, len(targets))
    objective = np.inf
    full_sweep = True
    while True:
        for col_idx in np.flatnonzero(
            full_sweep | (coefficients != 0) | (penalties == 0)
        ):
            rows, values = columns[col_idx]
            probs = (1 + np.tanh(logits[rows] / 2)) / 2
            weighted_values = weights[rows] * values
            hessian = weighted_values @ (values * probs * (1 - probs)) + 1e-9
            unpenalized = (
                coefficients[col_idx]
                - weighted_values @ (probs - targets[rows]) / hessian
            )
            thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - penalties[col_idx] / hessian, 0
            )
            # Clip the step: a full Newton step overshoots when probabilities are near 0 or 1.
            step = thresholded - coefficients[col_idx]
            step /= max(1, abs(step) * np.abs(values).max())
            coefficients[col_idx] += step
            logits[rows] += step * values
        prev_objective = objective
        losses = np.logaddexp(0, logits) - targets * logits
        objective = weights @ losses + penalties @ abs(coefficients)
        converged = prev_objective - objective <= tolerance * max(objective, 1)
        if converged and full_sweep:
            return coefficients[1:].tolist(), float(coefficients[0])
        full_sweep = converged


def fit_wide_logistic(
    rows: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l1_penalty: float,
    tolerance: float = 1e-7,
) -> tuple[np.ndarray, float]:
    """Run `fit_logistic` on a wide, sparse binary matrix using a working set of columns.

    Column `i` is 1 in `rows[offsets[i] : offsets[i + 1]]` and must not be empty. A coefficient
    stays at 0 unless its absolute loss gradient exceeds the L1 penalty. Columns that violate this
    optimality condition are added to the working set, strongest first, until none remain.
    """
    column_nnz = np.diff(offsets)
    coefficients, intercept, working_set = (
        np.zeros(len(column_nnz)),
        0.0,
        np.empty(0, int),
    )
    while True:
        columns = [
            (rows[offsets[i] : offsets[i + 1]].astype(np.intp), 1.0)
            for i in working_set
        ]
        init_params = [intercept, *coefficients[working_set]]
        fitted, intercept = fit_logistic(
            columns, targets, weights, l1_penalty, tolerance, init_params
        )
        coefficients[working_set] = fitted
        logits = _compute_odds(columns, fitted, len(targets)) + intercept
        residuals = weights * ((1 + np.tanh(logits / 2)) / 2 - targets)
        violation = abs(np.add.reduceat(residuals[rows], offsets[:-1])) - l1_penalty
        violators = np.setdiff1d(np.flatnonzero(violation > 0), working_set)
        if not len(violators):
            return coefficients, intercept
        violators = violators[
            np.argsort(
                -violation[violators] / np.sqrt(column_nnz[violators]), kind="stable"
            )
        ]
        working_set = np.append(
            working_set, violators[: max(len(working_set), _INITIAL_WORKING_SET_SIZE)]
        )


def _compute_odds(
    columns: Sequence[tuple], coefficients: Sequence[float], n_rows: int
) -> np.ndarray:
    logits = np.zeros(n_rows)
    for (rows, values), coefficient in zip(columns, coefficients, strict=True):
        logits[rows] += coefficient * values
    return logits
