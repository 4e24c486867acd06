"""Error metrics, accuracy and naive baselines for model evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from tallyard.functions import ColumnOrName, as_column
from tallyard.operators.joins import with_group_values


def mean_absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate for the mean absolute error between two columns."""
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def with_mean_prediction(
    df: DataFrame, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `mean_guess`, a baseline prediction equal to the mean label of the row's group."""
    return with_group_values(
        df, df.groupBy(*keys).agg(avg(label_col).alias("mean_guess")), keys
    )


def mean_baseline(df: DataFrame, label_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's label `mean` and `baseline_mae`, the MAE of predicting that mean."""
    return (
        with_mean_prediction(df, label_col, keys)
        .groupBy(*keys)
        .agg(
            F.max("mean_guess").alias("mean"),
            mean_absolute_error(label_col, "mean_guess").alias("baseline_mae"),
        )
    )


def compute_accuracies(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str, ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `row_count`, `correct` and `accuracy` per `model` and group in a single pass."""
    correct_counts = (
        count_if(as_column(prediction) == col(label_col)).alias(name)
        for name, prediction in predictions.items()
    )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *correct_counts)
        .unpivot([*keys, "row_count"], list(predictions), "model", "correct")
        .select("model", *keys, "row_count", "correct")
        .withColumn("accuracy", try_divide("correct", "row_count"))
    )
