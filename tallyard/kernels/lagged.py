"""Linear algebra for autoregression on one block of a time series.

A block is an array of values whose first `lead` entries overlap the end of the previous block.
A regression is summarised by its R factor: the triangular matrix from the QR decomposition of its
rows `[1, lag 1, ..., lag p, value]`. R factors merge exactly, like sums of squares, but without
squaring the condition number, so long forward-filled gaps still give the minimum-norm solution.
"""

from collections.abc import Sequence

import numpy as np

# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-11
# Refits per batch, and the largest condition number at which a batched solve is accurate enough.
_REFIT_BATCH_SIZE = 64
_MAX_CONDITION_NUMBER = 1e6


def build_regression_rows(values: np.ndarray, lead: int, order: int) -> np.ndarray:
    """Build a regression row for each value from index `lead` onward that has `order` lags."""
    indices = np.arange(max(lead, order), len(values))
    lags = values[indices[:, None] - np.arange(1, order + 1)]
    return np.column_stack([np.ones(len(indices)), lags, values[indices]])


def merge_factors(*matrices: np.ndarray) -> np.ndarray:
    """Merge R factors or regression rows into a single square R factor."""
    r_factor = np.linalg.qr(np.vstack(matrices), mode="r")
    return np.pad(r_factor, ((0, r_factor.shape[1] - len(r_factor)), (0, 0)))


def least_squares(rows: np.ndarray) -> np.ndarray:
    """Regress the last column on the others and return the minimum-norm coefficients."""
    return np.linalg.lstsq(rows[:, :-1], rows[:, -1], rcond=_RANK_TOLERANCE)[0]


def build_rows_for_order(
    r_factor: np.ndarray, head: np.ndarray, order: int
) -> np.ndarray:
    """Build equivalent regression rows for an `order` no higher than that of `r_factor`.

    A lower order can also fit some of the series' initial values (`head`), which `r_factor` omits.
    """
    return np.vstack(
        [r_factor[:, [*range(order + 1), -1]], build_regression_rows(head, 0, order)]
    )


def fit_orders(
    r_factor: np.ndarray, head: np.ndarray, orders: Sequence[int]
) -> list[np.ndarray]:
    """Fit coefficients for each of `orders`, which must not exceed the order of `r_factor`."""
    solve = _solve_full_rank if _is_well_conditioned(r_factor) else least_squares
    return [solve(build_rows_for_order(r_factor, head, order)) for order in orders]


def fitted_values(
    values: np.ndarray, lead: int, coefficients: np.ndarray
) -> np.ndarray:
    """Return one-step-ahead predictions for the block's values that have enough lags."""
    order = len(coefficients) - 1
    start = max(lead, order)
    if start >= len(values):
        return np.empty(0)
    return coefficients[0] + np.convolve(
        values[start - order : -1], coefficients[1:], "valid"
    )


def sum_absolute_errors(
    values: np.ndarray, lead: int, coefficients: np.ndarray
) -> float:
    """Return the sum of absolute errors of `fitted_values`."""
    fitted = fitted_values(values, lead, coefficients)
    return np.abs(values[len(values) - len(fitted) :] - fitted).sum()


def expanding_forecasts(r_factor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Forecast each row with an expanding window, refitting on `r_factor` and all earlier rows."""
    forecasts = np.empty(len(rows))
    for start in range(0, len(rows), _REFIT_BATCH_SIZE):
        batch = slice(start, start + _REFIT_BATCH_SIZE)
        forecasts[batch] = _refit_batch(r_factor, rows[batch])
        r_factor = merge_factors(r_factor, rows[batch])
    return forecasts


def lag_moments(values: np.ndarray, lead: int, max_lag: int) -> list[tuple]:
    """Return (lag, pair count, current mean, lagged mean, centred cross-product sum) per lag."""
    moments = []
    for lag in range(min(max_lag + 1, len(values))):
        start = max(lead, lag)
        y = values[start:]
        y_lag = values[start - lag : len(values) - lag]
        y_mean, y_lag_mean = y.mean(), y_lag.mean()
        moments.append(
            (lag, len(y), y_mean, y_lag_mean, (y - y_mean) @ (y_lag - y_lag_mean))
        )
    return moments


def durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute partial autocorrelations from autocorrelations; both start at lag 0."""
    pacf = np.ones(len(acf))
    coefficients = np.empty(0)
    error_variance = 1.0
    for lag in range(1, len(acf)):
        pacf[lag] = (acf[lag] - coefficients @ acf[lag - 1 : 0 : -1]) / error_variance
        coefficients = np.append(
            coefficients - pacf[lag] * coefficients[::-1], pacf[lag]
        )
        error_variance *= 1 - pacf[lag] ** 2
    return pacf


def _is_well_conditioned(r_factor: np.ndarray) -> bool:
    singular_values = np.linalg.svdvals(r_factor[:-1, :-1])
    return singular_values[0] < singular_values[-1] * _MAX_CONDITION_NUMBER


def _solve_full_rank(rows: np.ndarray) -> np.ndarray:
    r_factor = np.linalg.qr(rows, mode="r")
    return np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])


def _refit_batch(r_factor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if _is_well_conditioned(r_factor):
        design_r = r_factor[:-1, :-1]
        response = r_factor[:-1, -1]
        # The normal equations are stable in a basis where the past design matrix is orthonormal.
        whitened = np.linalg.solve(design_r.T, rows[:, :-1].T).T
        if np.square(whitened).sum() < _MAX_CONDITION_NUMBER:
            train = whitened[:-1]
            xtx = np.concatenate(
                [[np.eye(len(design_r))], train[:, :, None] * train[:, None, :]]
            )
            xty = np.vstack([response, train * rows[:-1, -1:]])
            coefficients = np.linalg.solve(
                xtx.cumsum(axis=0), xty.cumsum(axis=0)[..., None]
            )
            return np.vecdot(whitened, coefficients[..., 0])
    return np.array(
        [
            row[:-1] @ least_squares(np.vstack([r_factor, rows[:i]]))
            for i, row in enumerate(rows)
        ]
    )


def summarise_stretch(
    ticks: np.ndarray, values: np.ndarray, order: int
) -> list[np.ndarray]:
    """Forward-fill a time-ordered segment and return its flattened R factor, head and tail."""
    filled = np.repeat(values, np.diff(ticks, append=ticks[-1] + 1))
    r_factor = merge_factors(build_regression_rows(filled, 0, order))
    return [r_factor.ravel(), filled[:order], filled[-order:]]


def forecast_after_stretches(
    firsts: np.ndarray, lasts: np.ndarray, summaries: np.ndarray, order: int
) -> float:
    """Fit the full series using only its segment summaries, and forecast the next value."""
    r_factor = np.zeros((order + 2, order + 2))
    recent = np.empty(0)
    gaps = [0, *(firsts[1:] - lasts[:-1] - 1)]
    for gap, (segment_factor, head, tail) in zip(gaps, summaries, strict=True):
        filled = np.repeat(recent[-1:], min(gap, order))
        boundary = build_regression_rows(
            np.concatenate([recent, filled, head]), len(recent), order
        )
        r_factor = merge_factors(
            r_factor, boundary, segment_factor.reshape(order + 2, -1)
        )
        if gap > order:
            # The remaining rows of a long gap are identical, so add them as one weighted row.
            constant_row = np.r_[1.0, np.repeat(recent[-1], order + 1)]
            r_factor = merge_factors(
                r_factor, np.sqrt(gap - order) * constant_row[None]
            )
        recent = np.concatenate([recent, filled, tail])[-order:]
    return float(
        least_squares(r_factor)
        @ np.r_[1.0, np.pad(recent[::-1], (0, order - len(recent)))]
    )
