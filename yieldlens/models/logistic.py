"""Ridge logistic regression on aggregated counts, for data small enough to fit within a single task."""

import numpy as np

_TOLERANCE = 1e-8


def fit_logistic(
    design_matrix: np.ndarray,
    total: np.ndarray,
    failures: np.ndarray,
    penalty: np.ndarray,
    prior: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Return the coefficients that minimize the log loss plus ``sum(penalty * (coefficients - prior)^2) / 2``.

    Each row of ``design_matrix`` represents ``total`` runs, of which ``failures`` failed. Uses Newton's method
    with a backtracking line search that halves the step until the loss no longer increases.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = design_matrix @ coefficients
        return (
            total @ np.logaddexp(0, log_odds)
            - failures @ log_odds
            + penalty @ (coefficients - prior) ** 2 / 2
        )

    coefs = np.array(prior, dtype=float)
    for _ in range(max_steps):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
        gradient = design_matrix.T @ (total * probs - failures) + penalty * (
            coefs - prior
        )
        hessian = (
            design_matrix.T * (total * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        current_loss = compute_loss(coefs)
        while (
            compute_loss(coefs - step) > current_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        coefs -= step
        if np.abs(step).max() <= _TOLERANCE:
            return coefs
    raise RuntimeError(f"the logistic fit did not converge in {max_steps} steps")
