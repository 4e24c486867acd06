"""Reports on the `id_map`, `building_structure` and `building_damage` input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.buildings import classifiers, exploration, jobs, labelling
from tallyard.plans.buildings.labelling import FOCUS_DISTRICT, LABEL, BuildingTables
from tallyard.runtime import materialize, make_scratch_path
from tallyard.sources.tables import input_path, read_input


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count household rows and distinct buildings per district."""
    return labelling.compute_district_sizes(read_input(spark, data_dir, "id_map"))


def building_join_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the building IDs that would be dropped or fan out when joining the three tables."""
    return labelling.validate_join_keys(_tables(spark, data_dir))


def building_survey_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the focus district's distinct structures and grades through the SQL entry point."""
    return jobs.run_sql(spark, *_get_source_paths(data_dir))


def prepare_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the focus district's training table: features and severe-damage label."""
    return jobs.run_preparation(
        spark, *_get_source_paths(data_dir), make_scratch_path(spark, "buildings")
    )


def prepare_all_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all labelled buildings, partitioned to allow pruning by district."""
    return jobs.run_all_districts(
        spark, *_get_source_paths(data_dir), make_scratch_path(spark, "districts")
    )


def damage_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and majority-class baseline accuracy per district."""
    return exploration.compute_class_balance(_load_labelled_buildings(spark, data_dir))


def plinth_area_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of plinth area by district and damage label."""
    plinth_areas_df = _load_labelled_buildings(spark, data_dir).select(
        "district_id", LABEL, "plinth_area_sq_ft"
    )
    return exploration.plinth_boxes(materialize(plinth_areas_df))


def roof_damage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roof types by severe damage rate within each district."""
    return exploration.roof_rates(_load_labelled_buildings(spark, data_dir))


def building_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal code that the decision trees use for each categorical level."""
    return classifiers.fit_ordinal_encoding(
        _load_labelled_buildings(spark, data_dir, FOCUS_DISTRICT)
    ).table


def encode_scoring_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring data with the training columns and apply the fitted ordinal encoding."""
    scoring_df = read_input(spark, data_dir, "building_scoring")
    encoding = classifiers.fit_ordinal_encoding(
        _load_labelled_buildings(spark, data_dir, FOCUS_DISTRICT)
    )
    return classifiers.encode_buildings(scoring_df, encoding)


def building_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/validation split assignment of each labelled building."""
    return _split(spark, data_dir).select("b_id", LABEL, "split")


def damage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job that writes severe damage predictions for new buildings."""
    scoring = input_path(data_dir, "building_scoring")
    output = make_scratch_path(spark, "damage")
    return jobs.run_damage_model(spark, *_get_source_paths(data_dir), scoring, output)


def damage_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify new buildings using the tree depth with the best validation accuracy."""
    scoring = input_path(data_dir, "building_scoring")
    output = make_scratch_path(spark, "tuned")
    return jobs.run_tuning(spark, *_get_source_paths(data_dir), scoring, output)


def damage_model_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tree on the focus district, then evaluate it on every other district."""
    output = make_scratch_path(spark, "transfer")
    jobs.run_training(spark, *_get_source_paths(data_dir), output)
    return jobs.run_transfer(
        spark, f"{output}/model", *_get_source_paths(data_dir), output
    )


def damage_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and validation sets with the logistic regression model."""
    return classifiers.score_with_logistic_model(_split(spark, data_dir))


def damage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the training and validation sets with the final decision tree."""
    split_df = _split(spark, data_dir)
    return classifiers.fit_decision_tree(split_df).predict(
        split_df, classifiers.PREDICTION
    )


def damage_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation curve: training and validation accuracy for each tree depth."""
    split_df = _split(spark, data_dir)
    return classifiers.validation_curve(
        split_df, classifiers.prepare_tree_input(split_df)
    )


def damage_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their Gini importance in the final decision tree."""
    return classifiers.fit_decision_tree(_split(spark, data_dir)).importances()


def damage_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline, logistic regression and decision tree accuracy on the same split."""
    return classifiers.compare_models(_split(spark, data_dir))


def district_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression coefficients per district to compare predictors of severe damage."""
    return classifiers.fit_district_coefficients(
        materialize(_load_labelled_buildings(spark, data_dir).drop("b_id"))
    )


def _get_source_paths(data_dir: str) -> list[str]:
    return [input_path(data_dir, name) for name in BuildingTables._fields]


def _tables(spark: SparkSession, data_dir: str) -> BuildingTables:
    return jobs.read_building_tables(spark, *_get_source_paths(data_dir))


def _load_labelled_buildings(
    spark: SparkSession, data_dir: str, district: int | None = None
) -> DataFrame:
    return labelling.label_damage(
        labelling.join_tables(_tables(spark, data_dir), district)
    )


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    joined_df = labelling.join_tables(_tables(spark, data_dir), FOCUS_DISTRICT)
    return classifiers.split_buildings(joined_df)
