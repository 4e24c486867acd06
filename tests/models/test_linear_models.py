import math
from unittest.mock import patch

import numpy as np
import pytest

from tallyard import limits
from tallyard.models import encoding, metrics, newton
from tallyard.models.linear import GroupModels, LinearModel
from tallyard.models.logistic import classify, fit_logistic, fit_logistic_per_group
from tallyard.models.ridge import fit_ridge, fit_ridge_per_group
from tests import brute_force
from tests.support import assert_rows_equal, frame, collect_sorted_rows

SCHEMA = "x double, z double, town string, roof string, y double"
NUMERIC_COLUMNS = ("x", "z")
UNSEEN_ROWS = [
    (None, math.nan, "elsewhere", "tin", 0.0),
    (math.inf, 19.4, None, None, 1.0),
]


def training_rows(seed, binary=False):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(300):
        x, z = rng.normal(70, 20), rng.normal(19.4, 0.05)
        town = rng.choice(["a", "A", "", None])
        roof = rng.choice(["tin", "slate"])
        signal = (x - 70) / 20 + (town == "a") - (roof == "tin") + rng.normal()
        x = rng.choice([x, None, math.nan], p=[0.9, 0.05, 0.05])
        rows.append(
            (x, z, town, str(roof), float(signal > 0) if binary else 1e4 * signal)
        )
    return rows


@pytest.mark.usefixtures("both_plans")
def test_encoding_uses_first_seen_order_and_handles_unseen_categories(spark):
    train_df = frame(
        spark, "id int, s string", [(1, "b"), (2, None), (2, "a"), (3, "b")]
    )
    codes = encoding.fit_ordinal_codes(train_df, ["s"], "id")
    test_df = frame(spark, "id int, s string", [(1, "a"), (2, "z"), (3, None)])
    assert collect_sorted_rows(encoding.encode_ordinal(test_df, ["s"], codes)) == [
        (1, 2),
        (2, -1),
        (3, 3),
    ]
    one_hot_rows = collect_sorted_rows(
        encoding.encode_one_hot(test_df, "s", codes, "hot"), "id", "hot"
    )
    assert one_hot_rows == [(1, [0, 1, 0]), (2, [0, 0, 0]), (3, [0, 0, 1])]


def test_mean_baseline(spark):
    assert collect_sorted_rows(
        metrics.mean_baseline(frame(spark, "y int", [(1,), (2,), (6,)]), "y")
    ) == [(3, 2)]


def test_ridge_without_categorical_features_shrinks_only_slope(spark):
    train_df = frame(spark, "x int, y int", [(1, 2), (2, 4), (3, 6)])
    model = fit_ridge(train_df, encoding.Features(("x",), ()), "y")
    assert (model.intercept, model.weights["x"]) == pytest.approx((4 / 3, 4 / 3))


@pytest.mark.usefixtures("both_plans")
def test_ridge_matches_dense_reference_after_save_and_load(spark, tmp_path):
    rows = training_rows(1)
    features = encoding.Features(NUMERIC_COLUMNS, ("town",))
    encoder = brute_force.DesignMatrixEncoder([row[:3] for row in rows], 2)
    weights = brute_force.ridge(
        encoder.matrix(rows), [row[-1] for row in rows], penalty=2.5
    )
    fit_ridge(frame(spark, SCHEMA, rows), features, "y", penalty=2.5).save(
        f"{tmp_path}/model"
    )
    model = LinearModel.load(spark, f"{tmp_path}/model")
    terms = zip(encoder.terms(features.names), weights, strict=True)
    assert_rows_equal(
        model.terms().drop("mean"), [(*term, weight) for term, weight in terms]
    )
    predictions_df = model.predict(frame(spark, SCHEMA, UNSEEN_ROWS), "p").select("p")
    assert_rows_equal(predictions_df, encoder.matrix(UNSEEN_ROWS) @ weights[:, None])


def fit_dense_reference(rows, features, solver):
    encoder = brute_force.DesignMatrixEncoder([row[:4] for row in rows], 2)
    weights = solver(encoder.matrix(rows), np.array([row[-1] for row in rows]))
    return (
        encoder,
        weights,
        list(zip(encoder.terms(features.names), weights, strict=True)),
    )


@pytest.mark.parametrize("hessian_cells", [1_000_000, 0], ids=["dense", "sparse"])
def test_ridge_with_two_categorical_features_matches_dense_reference(
    spark, set_conf, hessian_cells
):
    set_conf({limits.HESSIAN_CELLS.key: str(hessian_cells)})
    rows = training_rows(3)
    features = encoding.Features(NUMERIC_COLUMNS, ("town", "roof"))
    *_, terms = fit_dense_reference(rows, features, brute_force.ridge)
    result_df = (
        fit_ridge(frame(spark, SCHEMA, rows), features, "y").terms().drop("mean")
    )
    assert_rows_equal(result_df, [(*term, weight) for term, weight in terms], 1e-7)


def test_saved_group_models_score_each_row_by_group_key(spark, tmp_path):
    features = encoding.Features(NUMERIC_COLUMNS, ("town", "roof"))
    groups = {1: training_rows(1), None: training_rows(2)[:1]}
    expected = [(2, None)] * 2
    for key, rows in groups.items():
        encoder, weights, _ = fit_dense_reference(rows, features, brute_force.ridge)
        expected += [(key, value) for value in encoder.matrix(UNSEEN_ROWS) @ weights]
    train_df = frame(
        spark, f"k int, {SCHEMA}", [(k, *row) for k in groups for row in groups[k]]
    )
    fit_ridge_per_group(train_df, features, "y", ["k"]).save(str(tmp_path))
    test_df = frame(
        spark,
        f"k int, {SCHEMA}",
        [(k, *row) for k in (1, 2, None) for row in UNSEEN_ROWS],
    )
    predictions_df = GroupModels.load(spark, str(tmp_path)).predict(test_df, "p")
    assert_rows_equal(predictions_df.select("k", "p"), expected, 1e-7)


def test_narrow_group_uses_dense_solver_despite_wide_group(spark):
    features = encoding.Features(NUMERIC_COLUMNS, ("town", "roof"))
    base_rows = [row for seed in range(4) for row in training_rows(seed, True)]
    high_cardinality_rows = [
        (x, z, f"town {n % 1100}", roof, y)
        for n, (x, z, _, roof, y) in enumerate(base_rows)
    ]
    groups = {"wide": high_cardinality_rows, "narrow": training_rows(9, True)}
    train_df = frame(
        spark, f"k string, {SCHEMA}", [(k, *r) for k in groups for r in groups[k]]
    )
    with (
        patch.object(
            newton, "_descend_dense", wraps=newton._descend_dense
        ) as dense_spy,
        patch.object(newton, "_sum_sparse", wraps=newton._sum_sparse) as sparse_spy,
    ):
        terms_df = fit_logistic_per_group(train_df, features, "y", ["k"])
    assert [group["_width"] for group in dense_spy.call_args.args[1]] == [
        9
    ] and sparse_spy.call_count < 9
    weight_by_term = {row[:3]: row[3] for row in collect_sorted_rows(terms_df)}
    for key, rows in groups.items():
        encoder = brute_force.DesignMatrixEncoder([row[:4] for row in rows], 2)
        weights = np.array(
            [weight_by_term.pop((key, *term)) for term in encoder.terms(features.names)]
        )
        residuals = brute_force.sigmoid(encoder.matrix(rows) @ weights) - [
            row[-1] for row in rows
        ]
        # The loss is strictly convex, so the gradient is zero only at the dense solution.
        assert (
            abs(residuals @ encoder.matrix(rows) + np.r_[0, weights[1:]]).max() < 1e-4
        )
    assert not weight_by_term


def test_model_trained_on_empty_input_predicts_null(spark, tmp_path):
    features = encoding.Features(NUMERIC_COLUMNS, ("town",))
    fit_ridge(frame(spark, SCHEMA, []), features, "y").save(f"{tmp_path}/model")
    model = LinearModel.load(spark, f"{tmp_path}/model")
    assert collect_sorted_rows(
        model.predict(frame(spark, SCHEMA, UNSEEN_ROWS), "p"), "p"
    ) == [(None,), (None,)]
    assert model.ranked_terms().count() == model.extreme_weights(10).count() == 0
    with pytest.raises(ValueError, match="lacks the columns: town"):
        model.predict(frame(spark, SCHEMA, UNSEEN_ROWS).drop("town"), "p")


@pytest.mark.parametrize(
    "hessian_cells",
    [1_000_000, 200, 100, 0],
    ids=["dense", "summed", "mixed", "sparse"],
)
def test_per_group_logistic_matches_dense_reference(spark, set_conf, hessian_cells):
    set_conf({limits.HESSIAN_CELLS.key: str(hessian_cells)})
    features = encoding.Features(NUMERIC_COLUMNS, ("town", "roof"))
    groups = {
        1: training_rows(1, True),
        None: [r for r in training_rows(2, True) if r[2] != "a"],
    }
    expected = [(2, "intercept", None, math.inf)]
    for key, rows in groups.items():
        encoder = brute_force.DesignMatrixEncoder([row[:4] for row in rows], 2)
        weights = brute_force.logistic(
            encoder.matrix(rows), np.array([row[-1] for row in rows])
        )
        expected += [
            (key, *t, w)
            for t, w in zip(encoder.terms(features.names), weights, strict=True)
        ]
    groups[2] = UNSEEN_ROWS[1:]
    train_df = frame(
        spark, f"k int, {SCHEMA}", [(k, *row) for k in groups for row in groups[k]]
    )
    assert_rows_equal(
        fit_logistic_per_group(train_df, features, "y", ["k"]).drop("mean"),
        expected,
        1e-3,
    )


def test_logistic_converges_on_separable_data_with_outlier(spark):
    rows = [(float(x), int(x > 0)) for x in [*range(-20, 21), 10**6]]
    design_matrix = brute_force.DesignMatrixEncoder(
        [row[:1] for row in rows], 1
    ).matrix(rows)
    probabilities = brute_force.sigmoid(
        design_matrix @ brute_force.logistic(design_matrix, np.array(rows)[:, 1])
    )
    train_df = frame(spark, "x double, y int", rows)
    predictions_df = classify(
        fit_logistic(train_df, encoding.Features(("x",), ()), "y"), train_df, "c"
    )
    assert_rows_equal(
        predictions_df,
        [(*row, p, row[1]) for row, p in zip(rows, probabilities, strict=True)],
        1e-3,
    )


def test_logistic_converges_on_nearly_flat_loss(spark):
    train_df = frame(spark, "x double, y int", [(300.0, 0), (5200.0, 1)])
    model = fit_logistic(train_df, encoding.Features(("x",), ()), "y")
    slope = model.weights["x"]
    # By symmetry the decision boundary is at the midpoint, and the gradient of the L2 penalty
    # cancels the loss gradient from both rows.
    assert model.intercept == pytest.approx(-2750 * slope)
    assert slope == pytest.approx(4900 * brute_force.sigmoid(-2450 * slope), rel=1e-4)


@pytest.mark.parametrize("only_class", [0, 1])
def test_logistic_on_single_class_predicts_it_with_probability_one(spark, only_class):
    train_df = frame(spark, "x double, s string, y int", [(1.0, "a", only_class)] * 2)
    model = fit_logistic(train_df, encoding.Features(("x",), ("s",)), "y")
    assert (
        collect_sorted_rows(classify(model, train_df, "c"), "probability", "c")
        == [(only_class,) * 2] * 2
    )
