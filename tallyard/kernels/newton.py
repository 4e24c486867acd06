"""Per-batch loss derivatives for linear models, and the Newton step computed from their sums.

A loss function maps scores and labels to each row's loss and its first and second derivatives with
respect to the score. Weight 0 is the intercept, which is not penalised.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Sentinel index in sparse sums: (NO_SLOT, j) is gradient entry j, and (NO_SLOT, NO_SLOT) the loss.
NO_SLOT = -1

# Stop when a step's predicted loss reduction is below this tolerance. Nearly separable classes
# have a flat loss, so for them the tolerance is scaled down with the curvature.
_CONVERGENCE_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12


def log_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the logistic loss and its first and second derivatives."""
    # Using the log-odds of the incorrect class preserves precision for very small losses.
    signs = 1 - 2 * labels
    error_logits = signs * scores
    losses = np.logaddexp(0, error_logits)
    return (
        losses,
        signs * np.exp(error_logits - losses),
        np.exp(error_logits - 2 * losses),
    )


def squared_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return half the squared error and its first and second derivatives."""
    return (scores - labels) ** 2 / 2, scores - labels, np.ones(len(scores))


def compute_dense_sums(
    loss: Loss,
    numeric: np.ndarray,
    onehot_idx: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian as one flat array.

    Each design matrix row starts with its `numeric` features and has a 1 at each `onehot_idx`.
    """
    design = np.zeros((len(labels), len(weights)))
    design[:, : numeric.shape[1]] = numeric
    np.put_along_axis(design, onehot_idx, 1, axis=1)
    losses, gradients, hessians = loss(design @ weights, labels)
    weighted = design * np.sqrt(hessians)[:, None]
    return np.concatenate(
        [[losses.sum()], gradients @ design, (weighted.T @ weighted).ravel()]
    )


def compute_sparse_sums(
    groups: np.ndarray,
    numeric: np.ndarray,
    onehot_idx: np.ndarray,
    derivs: tuple[np.ndarray, ...],
) -> pa.Table:
    """Sum the loss, gradient and Hessian per `_group` as sparse (`i`, `j`, `total`) entries.

    The Hessian is symmetric, so transposed entries are omitted.
    """
    losses, gradients, hessians = derivs
    fixed_indices = np.tile(np.arange(NO_SLOT, numeric.shape[1]), (len(groups), 1))
    indices = np.hstack([fixed_indices, onehot_idx])
    values = np.hstack([np.ones((len(groups), 1)), numeric, np.ones(onehot_idx.shape)])
    left, right = np.triu_indices(indices.shape[1])
    factors = np.column_stack([losses, gradients, hessians])[
        :, np.sign(left) + np.sign(right)
    ]
    entries = {
        "_group": np.repeat(groups, len(left)),
        "i": indices[:, left].ravel(),
        "j": indices[:, right].ravel(),
        "total": (factors * values[:, left] * values[:, right]).ravel(),
    }
    grouped = pa.table(entries).group_by(["_group", "i", "j"], use_threads=False)
    return grouped.aggregate([("total", "sum")]).rename_columns({"total_sum": "total"})


@dataclass
class NewtonState:
    """Optimiser state for one model: the best weights so far, their loss and the trial step."""

    weights: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    is_done: bool = False

    @property
    def trial(self) -> np.ndarray:
        """The candidate weights at which to evaluate the loss and its derivatives next."""
        return self.weights + self.step

    def advance_dense(self, sums: np.ndarray, penalty: float) -> None:
        """Run one Newton iteration using the `compute_dense_sums` result at the trial weights."""
        dim = len(self.weights)
        hessian = sums[1 + dim :].reshape(dim, dim) + np.diag(self._penalties(penalty))
        if (gradient := self._accept(sums[0], sums[1 : 1 + dim], penalty)) is not None:
            self._propose(-np.linalg.solve(hessian, gradient), gradient, hessian[0, 0])

    def advance_sparse(self, sums: pa.Table, penalty: float) -> None:
        """Run one Newton iteration using the `compute_sparse_sums` result at the trial weights."""
        i, j, total = (sums[name].to_numpy() for name in ("i", "j", "total"))
        dim = len(self.weights)
        is_gradient = (i == NO_SLOT) & (j != NO_SLOT)
        loss_gradient = np.bincount(j[is_gradient], total[is_gradient], dim)
        if (
            gradient := self._accept(total[j == NO_SLOT].sum(), loss_gradient, penalty)
        ) is None:
            return
        on_diag = (i != NO_SLOT) & (i == j)
        off_diag = (i != NO_SLOT) & (i != j)
        diagonal = np.bincount(i[on_diag], total[on_diag], dim) + self._penalties(
            penalty
        )
        rows = np.r_[i[off_diag], j[off_diag]]
        cols = np.r_[j[off_diag], i[off_diag]]
        entries = np.tile(total[off_diag], 2)

        def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
            return diagonal * vector + np.bincount(rows, entries * vector[cols], dim)

        step = _conjugate_gradients(hessian_vector_product, diagonal, -gradient)
        self._propose(step, gradient, diagonal[0])

    def _penalties(self, penalty: float) -> np.ndarray:
        return np.r_[0.0, np.full(len(self.weights) - 1, penalty)]

    def _accept(
        self, loss: float, loss_gradient: np.ndarray, penalty: float
    ) -> np.ndarray | None:
        """Accept the trial weights and return their gradient; halve the step if the loss rose."""
        penalty_gradient = self._penalties(penalty) * self.trial
        loss += penalty_gradient @ self.trial / 2
        if loss > self.loss * (1 + _ROUNDING_TOLERANCE):
            self.step = self.step / 2
            return None
        self.weights, self.loss = self.trial, loss
        return loss_gradient + penalty_gradient

    def _propose(
        self, step: np.ndarray, gradient: np.ndarray, curvature: float
    ) -> None:
        tol = max(
            _CONVERGENCE_TOLERANCE * min(1.0, curvature),
            _ROUNDING_TOLERANCE * self.loss,
        )
        self.step, self.is_done = step, bool(-gradient @ step < tol)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(10 * len(rhs)):
        if sq_norm <= initial_sq_norm * _ROUNDING_TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution
