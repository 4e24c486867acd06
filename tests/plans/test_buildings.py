import math
import re
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from tallyard.limits import GROUP_ROWS
from tallyard.models.tree import TreeInput, TreeModel
from tallyard.plans.buildings import classifiers, jobs, labelling, queries, sql
from tallyard.plans.buildings.classifiers import FEATURES
from tallyard.sources.schemas import BUILDING_DAMAGE, BUILDING_STRUCTURE, ID_MAP
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    frame,
    get_physical_plan,
    make_records_df,
    collect_sorted_rows,
    write_parquet_input,
)

COLUMNS = ", ".join(FEATURES.names)

# Column indices in a scored row. The building ID is first and the predicted class is last.
INPUTS, LABEL, SPLIT = slice(1, 10), 10, 11


@pytest.fixture(scope="module")
def logistic_rows(spark, data_dir):
    return collect_sorted_rows(queries.damage_logistic(spark, data_dir))


@pytest.fixture(scope="module")
def tree_rows(spark, data_dir):
    return collect_sorted_rows(queries.damage_tree(spark, data_dir))


@pytest.fixture(scope="module")
def exact(duck, tree_rows):
    """Return feature and label arrays, split masks and exact reference trees for the sample."""
    codes = {row[:2]: row[2] for row in duck.sql(sql.ORDINAL_CODES).fetchall()}
    train_mask = np.array([row[SPLIT] == "train" for row in tree_rows])
    encoder = brute_force.DesignMatrixEncoder(
        [row[INPUTS] for row in tree_rows if row[SPLIT] == "train"], 3
    )

    def encode(rows):
        category_codes = (
            [codes.get(pair, -1) for pair in zip(FEATURES.texts, row[3:], strict=True)]
            for row in rows
        )
        return np.array(
            [
                encoder.imputed(row) + encoded
                for row, encoded in zip(rows, category_codes, strict=True)
            ]
        )

    features = encode([row[INPUTS] for row in tree_rows])
    labels = np.array([row[LABEL] for row in tree_rows])
    return SimpleNamespace(
        design=encoder,
        encode=encode,
        inputs=features,
        labels=labels,
        parts={"train": train_mask, "validation": ~train_mask},
        slack=1 / math.sqrt(len(labels)),
        tree=brute_force.ExactTree(features[train_mask], labels[train_mask], 15),
        on_all_rows=brute_force.ExactTree(features, labels, 10),
    )


def test_models_use_same_split_covering_all_rows(
    spark, data_dir, duck, logistic_rows, tree_rows
):
    assert_rows_equal(
        [row[:SPLIT] for row in tree_rows], duck.sql(sql.FOCUS_BUILDINGS).fetchall()
    )
    assert_rows_equal(
        [row[: SPLIT + 1] for row in logistic_rows],
        [row[: SPLIT + 1] for row in tree_rows],
    )
    split_rows = [(row[0], row[LABEL], row[SPLIT]) for row in tree_rows]
    assert_rows_equal(queries.building_random_split(spark, data_dir), split_rows)
    validation_mask = np.array(
        [split == "validation" for _, _, split in sorted(split_rows)]
    )
    assert validation_mask.sum() == math.ceil(len(split_rows) / 5)
    for decile in np.array_split(validation_mask, 10):
        assert abs(decile.sum() - len(decile) / 5) <= 2 * math.sqrt(len(decile)) + 1


def test_logistic_probabilities_match_reference(logistic_rows, exact):
    features = exact.design.matrix([row[INPUTS] for row in logistic_rows])
    labels, splits, probabilities, classes = map(
        np.array, list(zip(*logistic_rows, strict=True))[LABEL:]
    )
    weights = brute_force.logistic(
        features[splits == "train"], labels[splits == "train"]
    )
    assert abs(probabilities - brute_force.sigmoid(features @ weights)).max() < 1e-4
    assert (classes == (probabilities > 0.5)).all()


def test_district_coefficients_match_reference(spark, data_dir, duck):
    labelled = duck.sql(
        f"SELECT district_id, {COLUMNS}, severe_damage FROM ({sql.LABELLED_BUILDINGS})"
    )
    expected = {}
    for district, rows in brute_force.group_by_first_column(
        labelled.fetchall()
    ).items():
        labels = np.array([row.pop() for row in rows])
        if 0 < labels.mean() < 1:
            encoder = brute_force.DesignMatrixEncoder(rows, 3)
            terms = [(district, *term) for term in encoder.terms(FEATURES.names)]
            expected |= zip(
                terms, brute_force.logistic(encoder.matrix(rows), labels), strict=True
            )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            queries.district_logistic_coefficients(spark, data_dir)
        )
    }
    assert actual.keys() == expected.keys()
    for term, weight in actual.items():
        assert abs(weight - expected[term]) < (
            1e-6 if term[1] in FEATURES.numbers else 1e-3
        ), term


def test_tree_accuracy_is_close_to_reference(tree_rows, exact):
    correct = np.array([row[-1] for row in tree_rows]) == exact.labels
    ref_correct = exact.tree.predict(exact.inputs, 10) == exact.labels
    for mask, tol_factor in zip(exact.parts.values(), (1, 3), strict=True):
        assert (
            abs(correct[mask].mean() - ref_correct[mask].mean())
            < 0.02 + tol_factor * exact.slack
        )


def test_validation_curve_is_close_to_reference(spark, data_dir, tree_rows, exact):
    curve = sorted(collect_sorted_rows(queries.damage_depth_sweep(spark, data_dir)))
    split_sizes = [int(mask.sum()) for mask in exact.parts.values()]
    assert [row[:3] for row in curve] == [
        (depth, *split_sizes) for depth in range(1, 16)
    ]
    assert [row[3] for row in curve] == sorted(row[3] for row in curve)
    for depth, _, _, *accuracies in curve:
        ref_correct = exact.tree.predict(exact.inputs, depth) == exact.labels
        for accuracy, mask, tol_factor in zip(
            accuracies, exact.parts.values(), (1, 3), strict=True
        ):
            assert (
                abs(accuracy - ref_correct[mask].mean())
                < 0.02 + tol_factor * exact.slack
            )
    correct = np.array([row[-1] for row in tree_rows]) == exact.labels
    assert curve[9][3:] == pytest.approx(
        [correct[mask].mean() for mask in exact.parts.values()]
    )


def test_feature_importances_are_close_to_reference(spark, data_dir, exact):
    ranked = sorted(
        collect_sorted_rows(queries.damage_tree_importance(spark, data_dir)),
        key=lambda row: row[2],
    )
    assert ranked == sorted(ranked, key=lambda row: (row[1], row[0]))
    gains = exact.on_all_rows.gains
    expected = dict(zip(FEATURES.names, gains / gains.sum(), strict=True))
    assert {row[0]: row[1] for row in ranked} == pytest.approx(
        expected, abs=0.04 + 3 * exact.slack
    )


def test_new_building_predictions_are_close_to_reference(spark, data_dir, duck, exact):
    buildings = duck.sql(
        f"SELECT row_no, b_id, {COLUMNS} FROM building_scoring ORDER BY 1"
    ).fetchall()
    actual = sorted(collect_sorted_rows(queries.damage_model(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in buildings]
    expected = exact.on_all_rows.predict(exact.encode([row[2:] for row in buildings]))
    assert (expected == [row[2] for row in actual]).mean() >= 0.85 - 4 * exact.slack


def test_model_comparison_metrics_match_predictions(
    spark, data_dir, logistic_rows, tree_rows, exact
):
    majority_class = int(exact.labels[exact.parts["train"]].mean() > 0.5)
    rows_by_model = {
        "baseline": [(*row, majority_class) for row in tree_rows],
        "logistic": logistic_rows,
        "tree": tree_rows,
    }
    expected = []
    for model, rows in rows_by_model.items():
        for split in exact.parts:
            correct = [row[-1] == row[LABEL] for row in rows if row[SPLIT] == split]
            expected.append(
                (model, split, len(correct), sum(correct), sum(correct) / len(correct))
            )
    assert_rows_equal(queries.damage_model_comparison(spark, data_dir), expected)


def test_tuned_tree_uses_depth_with_best_validation_accuracy(
    spark, data_dir, duck, exact
):
    curve = sorted(collect_sorted_rows(queries.damage_depth_sweep(spark, data_dir)))
    best_depth, *_, best_accuracy = max(curve, key=lambda row: row[-1])
    actual = sorted(collect_sorted_rows(queries.damage_tuned_model(spark, data_dir)))
    assert {row[3:] for row in actual} == {(best_depth, best_accuracy)}
    buildings = duck.sql(
        f"SELECT {COLUMNS} FROM building_scoring ORDER BY row_no"
    ).fetchall()
    ref_tree = brute_force.ExactTree(exact.inputs, exact.labels, best_depth)
    matches = ref_tree.predict(exact.encode(buildings)) == [row[2] for row in actual]
    assert matches.mean() >= 0.85 - 6 * exact.slack


def test_tree_accuracy_in_other_districts_is_close_to_reference(
    spark, data_dir, duck, exact
):
    other_districts_sql = f"FROM ({sql.LABELLED_BUILDINGS}) WHERE district_id != 3"
    labelled = duck.sql(
        f"SELECT district_id, {COLUMNS}, severe_damage {other_districts_sql}"
    )
    rows_by_district = brute_force.group_by_first_column(labelled.fetchall())
    for district, *actual in collect_sorted_rows(
        queries.damage_model_transfer(spark, data_dir)
    ):
        rows = rows_by_district.pop(district)
        labels = np.array([row.pop() for row in rows])
        label_stats = [len(rows), labels.sum(), max(labels.mean(), 1 - labels.mean())]
        assert actual[:3] == pytest.approx(label_stats) and actual[4] == actual[
            3
        ] / len(rows)
        expected = (exact.on_all_rows.predict(exact.encode(rows)) == labels).mean()
        assert abs(actual[4] - expected) < 0.02 + 3 * exact.slack + 2 / math.sqrt(
            len(rows)
        )
    assert not rows_by_district


def test_survey_sql_shuffles_full_structure_table_once(
    spark, data_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(queries.building_survey_sql(spark, data_dir), capsys)
    assert len(re.findall(r"\) Exchange\nInput.*roof_type", plan)) == 1


def write_input_tables(spark, base_dir, households, structures, grades):
    return (
        write_parquet_input(frame(spark, ID_MAP, households), base_dir / "id_map"),
        write_parquet_input(
            make_records_df(spark, BUILDING_STRUCTURE, {}, *structures),
            base_dir / "structure",
        ),
        write_parquet_input(frame(spark, BUILDING_DAMAGE, grades), base_dir / "damage"),
    )


@pytest.mark.usefixtures("both_plans")
def test_join_fans_out_on_conflicting_rows_but_not_duplicates(spark, tmp_path):
    sources = write_input_tables(
        spark,
        tmp_path,
        households=[
            (1, 1, 3),
            (1, 2, 3),
            (1, 2, 4),
            (2, 3, 3),
            (None, 4, 3),
            (9, 5, 3),
        ],
        structures=[
            {"building_id": 1, "height_ft_pre_eq": math.nan},
            {"building_id": 1, "height_ft_pre_eq": None},
            {"building_id": 2, "condition_post_eq": "rubble"},
            {"building_id": 2, "condition_post_eq": "repaired"},
            {"building_id": None},
        ],
        grades=[
            (1, "Grade 3"),
            (1, "Grade 3"),
            (1, "Grade 4"),
            (1, "Grade 4 "),
            (2, "5"),
            (None, "5"),
        ],
    )
    buildings_df = jobs.run_preparation(spark, *sources, str(tmp_path))
    assert collect_sorted_rows(buildings_df, "b_id", "severe_damage") == [
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/quarantine"), "damage_grade"
    ) == [("Grade 4 ",)]


@pytest.mark.parametrize(("buildings", "tasks_per_core"), [(100, 3), (400, 12)])
def test_join_key_validation_scales_partitions_with_input_size(
    spark, set_conf, capsys, buildings, tasks_per_core
):
    set_conf({GROUP_ROWS.key: "100"})
    cores = spark.sparkContext.defaultParallelism
    row_count = buildings * cores
    tables = labelling.BuildingTables(
        *(
            spark.range(row_count)
            .selectExpr(*(f"id AS {name}" for name in schema.names))
            .to(schema)
            for schema in (ID_MAP, BUILDING_STRUCTURE, BUILDING_DAMAGE)
        )
    )
    report_df = labelling.validate_join_keys(tables)
    # AQE does not coalesce shuffle partitions when the partition count is set explicitly.
    shuffles = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)", get_physical_plan(report_df, capsys)
    )
    assert shuffles == [(str(tasks_per_core * cores), "REPARTITION_BY_NUM")]
    assert_rows_equal(
        report_df, [(name, row_count, 0, row_count, 0, 0, 0) for name in tables._fields]
    )


@pytest.mark.usefixtures("both_plans")
def test_join_key_validation_distinguishes_duplicates_from_conflicts(spark):
    households = [(1, n, 3) for n in range(9)]
    households += [
        (2, 1, 3),
        (2, 1, None),
        (3, 1, None),
        (3, 2, None),
        (None, 1, 3),
        (None, 1, 4),
    ]
    heights = [
        (1, math.nan),
        (1, -math.nan),
        (2, math.nan),
        (2, None),
        (3, 0.0),
        (3, -0.0),
    ]
    heights += [(4, None), (4, None), (None, 1.0)]
    structures = [
        {"building_id": key, "height_ft_pre_eq": height} for key, height in heights
    ]
    grades = [(1, "Grade 4"), (1, "Grade 4 "), (2, None), (5, ""), (5, None)]
    tables = labelling.BuildingTables(
        frame(spark, ID_MAP, households),
        make_records_df(spark, BUILDING_STRUCTURE, {}, *structures),
        frame(spark, BUILDING_DAMAGE, grades),
    )
    assert collect_sorted_rows(labelling.validate_join_keys(tables)) == [
        ("building_damage", 5, 0, 3, 2, 2, 1),
        ("building_structure", 9, 1, 4, 4, 1, 2),
        ("id_map", 15, 2, 3, 3, 1, 1),
    ]
    empty_tables = labelling.BuildingTables(*(table.limit(0) for table in tables))
    assert_rows_equal(
        labelling.validate_join_keys(empty_tables),
        [(name, *[0] * 6) for name in tables._fields],
    )


def test_damage_model_job_scores_csv_with_ids_and_writes_all_outputs(spark, tmp_path):
    ids = range(100)
    sources = write_input_tables(
        spark,
        tmp_path,
        households=[(i, i, 8) for i in ids],
        structures=[
            {
                "building_id": i,
                "age_building": i,
                "plinth_area_sq_ft": 1.0,
                "roof_type": "tin",
            }
            for i in ids
        ],
        grades=[(i, "Grade 5" if i >= 50 else "Grade 1") for i in ids],
    )
    csv_path = tmp_path / "new.csv"
    csv_path.write_text(
        ",".join([*FEATURES.names[::-1], "b_id"]) + "\n,,,,,,,,3,71\nnew,,,,,,,,97,\n"
    )
    with patch.object(TreeInput, "of", wraps=TreeInput.of) as tree_input_spy:
        predictions_df = jobs.run_damage_model(
            spark,
            *sources,
            str(csv_path),
            str(tmp_path),
            district=8,
            depth=4,
            resolution=90,
        )
        rescored_df = jobs.run_scoring(
            spark, f"{tmp_path}/model", str(csv_path), f"{tmp_path}/again"
        )
    assert tree_input_spy.call_count == 1
    assert (
        collect_sorted_rows(predictions_df)
        == collect_sorted_rows(rescored_df)
        == [(1, 71, 0), (2, None, 1)]
    )

    tuned_df = jobs.run_tuning(
        spark, *sources, str(csv_path), f"{tmp_path}/tuned", district=8, depth=3
    )
    best_depth_df = read_table(spark, f"{tmp_path}/tuned/validation_curve").filter(
        "is_chosen"
    )
    assert (
        collect_sorted_rows(tuned_df, "max_depth")
        == collect_sorted_rows(best_depth_df, "max_depth") * 2
        == [(3,), (3,)]
    )

    loaded_model = TreeModel.load(spark, f"{tmp_path}/model")
    assert (
        loaded_model.tree.getMaxDepth(),
        len(loaded_model.thresholds["age_building"]),
    ) == (4, 79)
    assert collect_sorted_rows(loaded_model.importances().filter("importance > 0")) == [
        ("age_building", 1.0, 9)
    ]
    row_counts = {"class_balance": 2, "plinth_boxes": 2, "roof_rates": 1, "accuracy": 4}
    row_counts |= {"validation_curve": classifiers.MAX_DEPTH, "importances": 9}
    assert {
        name: read_table(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts
    assert (
        jobs.run_damage_model(
            spark, *sources, str(csv_path), str(tmp_path), district=1
        ).count()
        == 0
    )
