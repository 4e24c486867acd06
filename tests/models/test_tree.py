import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyard.models import tree
from tallyard.models.encoding import Features, fit_ordinal_codes
from tallyard.models.metrics import compute_accuracies
from tallyard.models.tree import TreeInput, TreeModel
from tests.brute_force import ExactTree
from tests.support import assert_rows_equal, frame, collect_sorted_rows

FEATURES = Features(("x", "z"), ("s",))
SCHEMA = "id int, x double, z double, s string, y int"


def make_noisy_rows(num_rows, num_distinct):
    rng = np.random.default_rng(5)
    x, z = rng.integers(num_distinct, size=(2, num_rows)).astype(float)
    categories = np.arange(num_rows) % 3
    y = rng.random(num_rows) < 0.1 + 0.5 * x / num_distinct + 0.35 * (categories == 1)
    return [(i, x[i], z[i], "abc"[categories[i]], int(y[i])) for i in range(num_rows)]


def grow(df, max_depth, max_bins=tree.RESOLUTION):
    codes = fit_ordinal_codes(df, ["s"], "id")
    return TreeInput.of(df, FEATURES, "y", codes, max_bins).grow(max_depth)


def test_matches_exact_gini_tree_on_low_cardinality_features(spark):
    rows = make_noisy_rows(3000, 12)
    inputs = np.array([(x, z, "abc".index(s)) for _, x, z, s, _ in rows])
    labels = np.array([row[-1] for row in rows])
    exact_tree = ExactTree(inputs, labels, 4)
    df = frame(spark, SCHEMA, rows)
    model = grow(df, 4)

    assert_rows_equal(
        model.predict(df, "p").select("id", "p"),
        enumerate(exact_tree.predict(inputs).tolist()),
    )
    expected_importances = zip(
        FEATURES.names, exact_tree.gains / exact_tree.gains.sum(), strict=True
    )
    assert_rows_equal(model.importances().drop("position"), expected_importances)
    expected_accuracies = [
        (depth, (exact_tree.predict(inputs, depth) == labels).mean())
        for depth in range(1, 5)
    ]
    assert_rows_equal(
        model.accuracy_by_depth(df, "y", []).select("max_depth", "accuracy"),
        expected_accuracies,
    )


def test_isolates_single_category_among_hundreds(spark):
    df = frame(
        spark, SCHEMA, [(i, 0.0, 0.0, f"level {i}", int(i == 201)) for i in range(500)]
    )
    assert collect_sorted_rows(grow(df, 2).predict(df, "p").filter("p = 1"), "id") == [
        (201,)
    ]


@pytest.mark.parametrize(("levels", "positive"), [(6000, 2501), (50_000, 45_999)])
def test_ordinal_codes_are_never_binned_together(spark, levels, positive):
    df = spark.range(levels).selectExpr(
        "id", "0d AS x", "0d AS z", "string(id) AS s", f"int(id = {positive}) AS y"
    )
    model = grow(df, 2)
    assert collect_sorted_rows(model.predict(df, "p").filter("p = 1"), "id") == [
        (positive,)
    ]
    assert collect_sorted_rows(
        model.importances().filter("importance > 0"), "feature"
    ) == [("s",)]


def test_isolates_narrow_range_only_with_enough_bins(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "double(id % 2000) AS x",
        "0d AS z",
        "'a' AS s",
        "int(id % 2000 = 1234) AS y",
    )
    positive_counts = [
        grow(df, 3, bins).predict(df, "p").filter("p = 1").count()
        for bins in (128, 2000)
    ]
    assert positive_counts == [0, 10]


def test_numeric_thresholds_are_independent_of_categorical_cardinality(spark, tmp_path):
    df = frame(spark, SCHEMA, make_noisy_rows(3000, 10**6))
    grow(df.withColumn("s", col("id").cast("string")), 1, 64).save(str(tmp_path))
    thresholds = TreeModel.load(spark, str(tmp_path)).thresholds
    assert thresholds == grow(df, 1, 64).thresholds and len(thresholds["x"]) == 63


def test_predictions_are_unchanged_by_repartitioning_and_reloading(spark, tmp_path):
    df = frame(spark, SCHEMA, make_noisy_rows(30_000, 10**6)).withColumn(
        "z", expr("if(id % 9 > 0, z, NULL)")
    )
    grow(df.orderBy("x").repartition(5), 6).save(f"{tmp_path}/model")
    reloaded_model = TreeModel.load(spark, f"{tmp_path}/model")
    predictions_df = reloaded_model.predict(grow(df, 6).predict(df, "first"), "second")
    assert collect_sorted_rows(
        compute_accuracies(predictions_df, "first", {"same": "second"}), "accuracy"
    ) == [(1.0,)]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([1], 1), ([1, 1], 1), ([0, 1], 0)]
)
def test_tree_without_splits_predicts_majority_class(
    spark, tmp_path, labels, predicted
):
    train_df = frame(
        spark, SCHEMA, [(i, 1.0, None, None, y) for i, y in enumerate(labels)]
    )
    grow(train_df, 3).save(f"{tmp_path}/model")
    model = TreeModel.load(spark, f"{tmp_path}/model")
    edge_case_df = frame(spark, SCHEMA, [(9, float("nan"), float("inf"), "unseen", 0)])
    assert collect_sorted_rows(model.predict(edge_case_df, "p"), "p") == [(predicted,)]
    assert collect_sorted_rows(model.importances()) == [
        ("s", 0.0, 1),
        ("x", 0.0, 2),
        ("z", 0.0, 3),
    ]
