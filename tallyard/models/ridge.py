"""Exact ridge regression on numeric features and categorical features of any cardinality.

With one categorical feature, a level's optimal weight is its residual sum / (row count + penalty).
Substituting this leaves one equation per numeric feature, built from per-level means and
covariances, so the fit takes a single aggregation. Multiple categorical features or per-group
models use one Newton step, plus a second to correct rounding error. Levels always remain in a
DataFrame.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyard.kernels.newton import squared_loss
from tallyard.models.encoding import Features, LevelTable, fit_means, imputed
from tallyard.models.linear import TERMS_SCHEMA, GroupModels, LinearModel
from tallyard.models.newton import Objective, fit_terms
from tallyard.runtime import create_local_dataframe, materialize, measure


def fit_ridge(
    training: DataFrame, features: Features, label_col: str, penalty: float = 1.0
) -> LinearModel:
    """Minimise squared error plus `penalty` times the squared weights, on unscaled features.

    The intercept is not penalised, and missing numeric values are imputed with the training mean.
    """
    _require_positive(penalty)
    if len(features.texts) > 1:
        global_model = fit_ridge_per_group(training, features, label_col, (), penalty)
        return LinearModel.from_terms(global_model.terms, features)
    empty_terms = create_local_dataframe(training.sparkSession, [], TERMS_SCHEMA)
    means = fit_means(training, [*features.numbers, label_col])
    size = 1 + len(means)
    # A level's weight is its mean residual multiplied by this shrinkage factor.
    shrinkage = col("_rows") / (col("_rows") + penalty) if features.texts else lit(0.0)
    residual_fraction = (
        penalty / (col("_rows") + penalty) if features.texts else lit(1.0)
    )
    level_stats = measure(
        _level_moments(training, features.texts, means).withColumn(
            "_left", residual_fraction
        ),
        **{
            f"{i}_{j}": expr(
                f"sum(_rows * (_cov{i}_{j} + _left * _mean{i} * _mean{j}))"
            )
            for i, j in _upper_triangle_indices(size)
        },
    )
    if not level_stats.rows:
        return LinearModel.from_terms(empty_terms, features)

    gram_matrix = np.empty((size, size))
    for i, j in _upper_triangle_indices(size):
        gram_matrix[i, j] = gram_matrix[j, i] = level_stats.metrics[f"{i}_{j}"]
    penalty_matrix = np.diag([0.0] + [penalty] * len(features.numbers))
    solution = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
    ).tolist()

    label_mean = means.pop(label_col)
    weights = dict(zip(features.numbers, solution[1:], strict=True))
    intercept = (
        label_mean + solution[0] - sum(means[name] * weights[name] for name in weights)
    )
    level_terms = empty_terms
    if features.texts:
        (categorical_col,) = features.texts
        predicted_mean = sum(
            col(f"_mean{i}") * weight for i, weight in enumerate(solution)
        )
        level_terms = level_stats.frame.select(
            lit(categorical_col).alias("feature"),
            col(categorical_col).alias("level"),
            ((col(f"_mean{size - 1}") - predicted_mean) * shrinkage).alias(
                "coefficient"
            ),
        )
    return LinearModel(
        features, intercept, means, weights, LevelTable(level_terms, "coefficient")
    )


def fit_ridge_per_group(
    training: DataFrame,
    features: Features,
    label_col: str,
    keys: Sequence[str],
    penalty: float = 1.0,
) -> GroupModels:
    """Fit a `fit_ridge` model per group, each with its own means and levels."""
    _require_positive(penalty)
    objective = Objective(squared_loss, lambda mean: mean, penalty)
    terms = fit_terms(training, features, label_col, keys, objective)
    return GroupModels(materialize(terms), keys, features)


def _require_positive(penalty: float) -> None:
    if penalty <= 0:
        raise ValueError("ridge regression needs a positive penalty")


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _level_moments(
    training: DataFrame, categorical_cols: Sequence[str], means: dict[str, float]
) -> DataFrame:
    """Compute the row count, means and covariances for each level.

    Variable 0 is a constant; the remaining variables are the mean-centred columns.
    """
    variables = [
        lit(1.0),
        *(imputed(name, mean) - mean for name, mean in means.items()),
    ]
    centred_df = training.select(
        *categorical_cols, *(v.alias(f"_v{i}") for i, v in enumerate(variables))
    )
    moments = centred_df.groupBy(*categorical_cols).agg(
        expr("double(count(*)) AS _rows"),
        *(expr(f"avg(_v{i}) AS _mean{i}") for i in range(len(variables))),
        *(
            expr(f"covar_pop(_v{i}, _v{j}) AS _cov{i}_{j}")
            for i, j in _upper_triangle_indices(len(variables))
        ),
    )
    return moments.filter("_rows > 0")
