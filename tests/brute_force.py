"""Brute-force NumPy reference implementations that share no code or algorithms with the library."""

import math
from collections import defaultdict

import numpy as np


def group_by_first_column(rows):
    """Group rows by their first column, collecting the remaining columns under each key."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def fit_ar(values, order):
    """Fit an AR model by minimum-norm least squares on the full design matrix.

    Return the weights (intercept, then lags) and the fitted values.
    """
    design = np.array(
        [build_ar_inputs(values[:t], order) for t in range(order, len(values))]
    )
    weights = np.linalg.lstsq(design, values[order:])[0]
    return weights, design @ weights


def build_ar_inputs(history, order):
    return np.concatenate([[1.0], history[: -order - 1 : -1]])


def forecast_ar(history, order):
    return float(fit_ar(history, order)[0] @ build_ar_inputs(history, order))


def backtest_ar(values, order, test_start):
    """Return walk-forward forecasts, refitting from scratch at each test step."""
    design = np.array(
        [build_ar_inputs(values[:t], order) for t in range(order, len(values))]
    )
    return [
        float(
            np.linalg.lstsq(design[: t - order], values[order:t])[0] @ design[t - order]
        )
        for t in range(test_start, len(values))
    ]


def acf(values):
    """Return (lag, autocorrelation, Bartlett confidence half-width) rows."""
    n, centred = len(values), values - values.mean()
    lags = [k for k in range(math.ceil(10 * math.log10(n)) + 1) if k < n / 2]
    r = [float(centred[k:] @ centred[: n - k] / (centred @ centred)) for k in lags]
    half_widths = [
        1.96 * math.sqrt((1 + 2 * sum(x * x for x in r[1:k])) / n) for k in lags
    ]
    return list(zip(lags, r, [0.0, *half_widths[1:]], strict=True))


def pacf(values):
    """Return (lag, partial autocorrelation, half-width) rows by solving each Yule-Walker system."""
    r = np.array([row[1] for row in acf(values)])
    rows = [(0, 1.0, 0.0)]
    for k in range(1, len(r)):
        toeplitz = r[np.abs(np.subtract.outer(range(k), range(k)))]
        rows.append(
            (
                k,
                float(np.linalg.solve(toeplitz, r[1 : k + 1])[-1]),
                1.96 / len(values) ** 0.5,
            )
        )
    return rows


class DesignMatrixEncoder:
    """Build a dense design matrix with mean imputation and one-hot encoding.

    The first `numbers` columns of `rows` are numeric and the rest are categorical.
    """

    def __init__(self, rows, numbers):
        self.numbers = numbers
        columns = list(zip(*rows, strict=True))
        finite_values = [
            [v for v in column if _is_finite(v)] for column in columns[:numbers]
        ]
        self.means = [
            float(np.mean(values)) if values else 0.0 for values in finite_values
        ]
        self.levels = [
            (index, level)
            for index in range(numbers, len(columns))
            for level in dict.fromkeys(columns[index])
        ]

    def imputed(self, row):
        pairs = zip(row[: self.numbers], self.means, strict=True)
        return [value if _is_finite(value) else mean for value, mean in pairs]

    def matrix(self, rows):
        return np.array(
            [
                [1, *self.imputed(row), *(row[i] == level for i, level in self.levels)]
                for row in rows
            ],
            float,
        )

    def terms(self, feature_names):
        """Return the (feature, level) pair for each design matrix column."""
        numeric_terms = [
            (name, None) for name in ("intercept", *feature_names[: self.numbers])
        ]
        return numeric_terms + [
            (feature_names[index], level) for index, level in self.levels
        ]


def ridge(design, targets, penalty=1.0):
    """Fit ridge regression weights by solving an augmented least-squares problem."""
    penalty_rows = math.sqrt(penalty) * np.eye(design.shape[1])[1:]
    padded_targets = np.concatenate([targets, np.zeros(len(penalty_rows))])
    return np.linalg.lstsq(np.vstack([design, penalty_rows]), padded_targets)[0]


def logistic(design, labels):
    """Fit L2-regularised logistic regression by damped iteratively reweighted least squares."""
    penalty_rows = np.eye(design.shape[1])[1:]
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ weights)
        std = np.sqrt(np.maximum(probs * (1 - probs), 1e-12))
        lhs = np.vstack([design * std[:, None], penalty_rows])
        rhs = np.concatenate([(labels - probs) / std, -weights[1:]])
        weights += 0.5 * np.linalg.lstsq(lhs, rhs)[0]
    return weights


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


class ExactTree:
    """A greedy decision tree that evaluates Gini impurity at every split threshold."""

    def __init__(self, inputs, labels, depth):
        self.gains = np.zeros(inputs.shape[1])
        self.root = self._grow(inputs, np.asarray(labels), depth)

    def predict(self, inputs, depth=math.inf):
        predictions = []
        for row in inputs:
            (majority, split), level = self.root, 0
            while split and level < depth:
                feature, threshold, left, right = split
                (majority, split), level = (
                    left if row[feature] <= threshold else right
                ), level + 1
            predictions.append(majority)
        return np.array(predictions)

    def _grow(self, inputs, labels, depth):
        n, n_pos = len(labels), labels.sum()
        best_split = (1e-12, None, None)
        for feature in range(inputs.shape[1] if depth and 0 < n_pos < n else 0):
            order = np.argsort(inputs[:, feature])
            values = inputs[order, feature]
            n_pos_left = labels[order].cumsum()[:-1]
            n_left = np.arange(1, n)
            gains = (
                _gini(n_pos, n)
                - _gini(n_pos_left, n_left)
                - _gini(n_pos - n_pos_left, n - n_left)
            )
            gains[values[:-1] == values[1:]] = 0
            split_idx = gains.argmax()
            if gains[split_idx] > best_split[0]:
                best_split = (
                    gains[split_idx],
                    feature,
                    values[split_idx : split_idx + 2].mean(),
                )
        gain, feature, threshold = best_split
        if feature is None:
            return int(2 * n_pos > n), None
        self.gains[feature] += gain
        left_mask = inputs[:, feature] <= threshold
        children = (
            self._grow(inputs[mask], labels[mask], depth - 1)
            for mask in (left_mask, ~left_mask)
        )
        return int(2 * n_pos > n), (feature, threshold, *children)


def _gini(n_pos, rows):
    return 2 * n_pos * (rows - n_pos) / rows


def _is_finite(value):
    return value is not None and math.isfinite(value)
