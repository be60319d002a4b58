"""L2-regularised logistic regression on an in-memory sample, fitted with L-BFGS.

MLlib's solver standardises features regardless of the penalty. With thousands of rare terms, it
needs hundreds of iterations, each a Spark job, to approach the regularised optimum.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from freightstar.llm.terms import SparseFeatures

_HISTORY_SIZE = 10
_MAX_STEPS = 200
_TOLERANCE = 1e-4


def compute_logits(
    sparse: SparseFeatures, dense: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logit for each row. The dense feature weights come last in ``weights``."""
    sparse_logits = np.bincount(
        sparse.rows, weights.take(sparse.columns) * sparse.values, len(dense)
    )
    return sparse_logits + dense @ weights[-dense.shape[1] :]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    sparse: SparseFeatures, dense: np.ndarray, labels: np.ndarray, prior_std: np.ndarray
) -> np.ndarray:
    """Return the MAP weights under zero-mean Gaussian priors with standard deviation ``prior_std``.

    Rows with a NaN label and features with a ``prior_std`` of 0 are ignored.
    """
    is_labelled = ~np.isnan(labels)
    is_active = is_labelled[sparse.rows] & (prior_std[sparse.columns] > 0)
    sparse, labels = SparseFeatures(
        *(array.compress(is_active) for array in sparse)
    ), np.nan_to_num(labels)

    def compute_loss_and_gradient(
        scaled_weights: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        logits = compute_logits(sparse, dense, scaled_weights * prior_std)
        errors = is_labelled * (sigmoid(logits) - labels)
        grad = np.bincount(
            sparse.columns, errors.take(sparse.rows) * sparse.values, len(prior_std)
        )
        grad[-dense.shape[1] :] = errors @ dense
        loss = is_labelled @ (np.logaddexp(0, logits) - labels * logits)
        return (
            loss + scaled_weights @ scaled_weights / 2,
            grad * prior_std + scaled_weights,
        )

    return (
        _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(prior_std))) * prior_std
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], x: np.ndarray
) -> np.ndarray:
    """Find the minimiser of a strictly convex objective that returns its value and gradient."""
    loss, grad = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(grad, history)
        if -(grad @ step) <= _TOLERANCE * loss:
            break
        while (trial := objective(x + step))[0] > loss + _TOLERANCE * (grad @ step):
            step /= 2
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (alpha - grad_diff @ grad / (step @ grad_diff))
    return grad
