"""Severe damage classifiers on a shared split: majority baseline, logistic regression and tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyard.functions.numeric import is_finite
from tallyard.models.encoding import (
    Features,
    LevelTable,
    encode_ordinal,
    fit_ordinal_codes,
)
from tallyard.models.logistic import classify, fit_logistic, fit_logistic_per_group
from tallyard.models.metrics import compute_accuracies
from tallyard.models.tree import RESOLUTION, TreeInput, TreeModel
from tallyard.operators.columns import align_columns, nullify_non_finite
from tallyard.operators.sampling import TRAIN, VALIDATION, random_split
from tallyard.operators.statistics import get_column_mode
from tallyard.plans.buildings.labelling import LABEL, has_valid_grade, label_damage
from tallyard.runtime import create_local_dataframe, run_concurrently
from tallyard.sources.schemas import BUILDING_FEATURES, DOUBLE, INT, LONG, TEXT, struct

FEATURES = Features(
    numbers=tuple(field.name for field in BUILDING_FEATURES if field.dataType != TEXT),
    texts=tuple(field.name for field in BUILDING_FEATURES if field.dataType == TEXT),
)
PREDICTION = "predicted_severe"
SCORING_KEYS = ("row_no", "b_id")

SEED = 42
VALIDATION_FRACTION = 0.2
# The depth of the final tree, and the maximum depth on the validation curve.
FINAL_DEPTH = 10
MAX_DEPTH = 15

_VALIDATION_CURVE_SCHEMA = struct(
    max_depth=INT,
    train_rows=LONG,
    validation_rows=LONG,
    train_accuracy=DOUBLE,
    validation_accuracy=DOUBLE,
)


def split_buildings(joined_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Label one district's buildings and assign each to the training or validation `split`.

    The split runs before labelling, while the columns still uniquely identify each row.
    """
    valid_df = joined_df.filter(has_valid_grade()).drop("district_id")
    labelled_df = label_damage(
        random_split(valid_df, valid_df.columns, VALIDATION_FRACTION, seed)
    )
    return labelled_df.select("b_id", *FEATURES.names, LABEL, "split")


def fit_ordinal_encoding(labelled_df: DataFrame) -> LevelTable:
    """Fit codes for categorical features in order of first appearance by ascending building ID."""
    return fit_ordinal_codes(labelled_df, FEATURES.texts, seen_by="b_id")


def encode_buildings(buildings: DataFrame, codes: LevelTable) -> DataFrame:
    """Select the keys and features in training order, and ordinal-encode categorical features."""
    aligned_df = nullify_non_finite(
        align_columns(buildings, SCORING_KEYS, FEATURES.names)
    )
    return encode_ordinal(aligned_df, FEATURES.texts, codes)


def prepare_tree_input(split: DataFrame, resolution: int = RESOLUTION) -> TreeInput:
    """Prepare the training rows once for reuse across trees."""
    return TreeInput.of(
        _filter_training_rows(split),
        FEATURES,
        LABEL,
        fit_ordinal_encoding(split),
        resolution,
    )


def fit_decision_tree(split: DataFrame) -> TreeModel:
    """Fit a decision tree of depth `FINAL_DEPTH` on the training rows."""
    return prepare_tree_input(split).grow(FINAL_DEPTH)


def predict_damage(model: TreeModel, buildings: DataFrame) -> DataFrame:
    """Predict each building's class, returning no rows if the model has no fitted tree."""
    predictions_df = model.predict(buildings, PREDICTION).select(
        *SCORING_KEYS, PREDICTION
    )
    return predictions_df.filter(lit(model.tree is not None))


def score_with_logistic_model(split: DataFrame) -> DataFrame:
    """Fit logistic regression on the training rows; predict probability and class for all rows."""
    return classify(
        fit_logistic(_filter_training_rows(split), FEATURES, LABEL), split, PREDICTION
    )


def evaluate_baseline_and_logistic(split: DataFrame) -> DataFrame:
    """Compute training and validation accuracy for the majority baseline and logistic model."""
    majority_class, scored_df = run_concurrently(
        split.sparkSession,
        lambda: get_column_mode(_filter_training_rows(split), LABEL),
        lambda: score_with_logistic_model(split),
    )
    predictions = {"baseline": lit(majority_class), "logistic": PREDICTION}
    return compute_accuracies(
        scored_df.filter(lit(majority_class is not None)), LABEL, predictions, ["split"]
    )


def compare_models(split: DataFrame) -> DataFrame:
    """Compute training and validation accuracy for the baseline, logistic model and final tree."""
    accuracies_df, model = run_concurrently(
        split.sparkSession,
        lambda: evaluate_baseline_and_logistic(split),
        lambda: fit_decision_tree(split),
    )
    if model.tree is None:
        return accuracies_df
    scored_df = model.predict(split, PREDICTION)
    return accuracies_df.unionByName(
        compute_accuracies(scored_df, LABEL, {"tree": PREDICTION}, ["split"])
    )


def validation_curve(split: DataFrame, prepared: TreeInput) -> DataFrame:
    """Compute the tree's training and validation accuracy at every depth up to `MAX_DEPTH`."""
    model = prepared.grow(MAX_DEPTH)
    if model.tree is None:
        return create_local_dataframe(split.sparkSession, [], _VALIDATION_CURVE_SCHEMA)
    metrics = (
        F.max(when(col("split") == split_name, col(metric_col))).alias(
            f"{split_name}_{suffix}"
        )
        for suffix, metric_col in (("rows", "row_count"), ("accuracy", "accuracy"))
        for split_name in (TRAIN, VALIDATION)
    )
    return (
        model.accuracy_by_depth(split, LABEL, ["split"])
        .groupBy("max_depth")
        .agg(*metrics)
    )


def evaluate_by_district(model: TreeModel, labelled_df: DataFrame) -> DataFrame:
    """Compare the tree's accuracy with the majority-class baseline in each district."""
    scored_df = model.predict(labelled_df, PREDICTION).filter(
        lit(model.tree is not None)
    )
    counts = scored_df.groupBy("district_id").agg(
        count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("severe_rows"),
        count_if(col(LABEL) == col(PREDICTION)).alias("correct"),
    )
    return counts.selectExpr(
        "district_id",
        "row_count",
        "severe_rows",
        "greatest(severe_rows, row_count - severe_rows) / row_count AS baseline_accuracy",
        "correct",
        "correct / row_count AS accuracy",
    )


def fit_district_coefficients(labelled_df: DataFrame) -> DataFrame:
    """Return logistic regression coefficients for each district that has both classes."""
    coefficients_df = fit_logistic_per_group(
        labelled_df, FEATURES, LABEL, ["district_id"]
    )
    return coefficients_df.filter(is_finite("coefficient")).drop("mean")


def _filter_training_rows(split: DataFrame) -> DataFrame:
    return split.filter(col("split") == TRAIN)
