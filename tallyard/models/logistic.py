"""L2-regularised logistic regression, fitted globally or per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, log, log1p, when

from tallyard.kernels.newton import log_loss
from tallyard.models.encoding import Features
from tallyard.models.linear import LinearModel
from tallyard.models.newton import Objective, fit_terms
from tallyard.runtime import materialize


def fit_logistic(
    training: DataFrame,
    features: Features,
    label_col: str,
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> LinearModel:
    """Minimise the summed log loss of a 0/1 label plus `penalty` / 2 times the squared weights.

    The model predicts log-odds, which are infinite if the training data has only one class.
    """
    terms = fit_logistic_per_group(
        training, features, label_col, (), penalty, max_iterations
    )
    return LinearModel.from_terms(materialize(terms), features)


def classify(model: LinearModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the `probability` of class 1 and the predicted class `output_col` (1 if above 0.5)."""
    return (
        model.predict(df, "probability")
        .withColumn("probability", expr("1 / (1 + exp(-probability))"))
        .withColumn(output_col, expr("if(probability > 0.5, 1, 0)"))
    )


def fit_logistic_per_group(
    training: DataFrame,
    features: Features,
    label_col: str,
    keys: Sequence[str],
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit a `fit_logistic` model per group and return the `keys` and `TERMS_SCHEMA` columns.

    Each group has its own means and levels. A single-class group gets only an infinite intercept.
    """
    objective = Objective(log_loss, _log_odds, penalty, max_iterations)
    return fit_terms(training, features, label_col, keys, objective)


def _log_odds(rate: Column) -> Column:
    boundary_cases = when(rate == 0, -math.inf).when(rate == 1, math.inf)
    return boundary_cases.otherwise(log(rate) - log1p(-rate))
