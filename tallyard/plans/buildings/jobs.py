"""Entry points of the earthquake damage workflow."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.models.tree import RESOLUTION, TreeModel
from tallyard.plans.buildings import classifiers, exploration
from tallyard.plans.buildings.labelling import (
    DISTRICT_BUILDINGS_SQL,
    FOCUS_DISTRICT,
    BuildingTables,
    has_valid_grade,
    join_tables,
    label_damage,
)
from tallyard.runtime import materialize, run_concurrently
from tallyard.sources.schemas import BUILDING_SCORING, INPUT_SCHEMAS
from tallyard.sources.store import write_table, write_tables
from tallyard.sources.tables import read_sql, read_table


def read_building_tables(
    spark: SparkSession, id_map: str, structure: str, damage: str
) -> BuildingTables:
    """Read the three building tables concurrently and validate their columns."""
    sources = zip(BuildingTables._fields, (id_map, structure, damage), strict=True)
    readers = (
        partial(read_table, spark, source, INPUT_SCHEMAS[name])
        for name, source in sources
    )
    return BuildingTables(*run_concurrently(spark, *readers))


def run_sql(
    spark: SparkSession,
    id_map: str,
    structure: str,
    damage: str,
    sql: str = DISTRICT_BUILDINGS_SQL,
    key: str = "b_id",
    district: int = FOCUS_DISTRICT,
) -> DataFrame:
    """Run a SQL query against `id_map`, `building_structure` and `building_damage`.

    The query may reference the named parameter `:district`.
    """
    tables = read_building_tables(spark, id_map, structure, damage)
    return read_sql(spark, tables._asdict(), sql, key, {"district": district})


def run_preparation(
    spark: SparkSession,
    id_map: str,
    structure: str,
    damage: str,
    output: str,
    district: int = FOCUS_DISTRICT,
) -> DataFrame:
    """Write one district's labelled `buildings`; rows without a valid grade go to `quarantine`."""
    tables = read_building_tables(spark, id_map, structure, damage)
    joined_df = materialize(join_tables(tables, district).drop("district_id"))
    outputs = write_tables(
        spark,
        output,
        buildings=lambda: label_damage(joined_df),
        quarantine=lambda: joined_df.filter(~has_valid_grade()),
    )
    return outputs["buildings"]


def run_all_districts(
    spark: SparkSession, id_map: str, structure: str, damage: str, output: str
) -> DataFrame:
    """Write the labelled `buildings` of all districts, partitioned by `district_id`."""
    labelled_df = label_damage(
        join_tables(read_building_tables(spark, id_map, structure, damage))
    )
    return write_table(labelled_df, f"{output}/buildings", partition_by=["district_id"])


def run_training(
    spark: SparkSession,
    id_map: str,
    structure: str,
    damage: str,
    output: str,
    district: int = FOCUS_DISTRICT,
    seed: int = classifiers.SEED,
    depth: int = classifiers.FINAL_DEPTH,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Train the final decision tree, save it as `model` and return its feature importances."""
    tables = read_building_tables(spark, id_map, structure, damage)
    split_df = classifiers.split_buildings(join_tables(tables, district), seed)
    model = classifiers.prepare_tree_input(split_df, resolution).grow(depth)
    model.save(f"{output}/model")
    return model.importances()


def run_scoring(
    spark: SparkSession, model: str, scoring: str, output: str
) -> DataFrame:
    """Score keyed buildings with a saved tree, without refitting, and write `predictions`."""
    scoring_df = read_table(spark, scoring, BUILDING_SCORING)
    predictions_df = classifiers.predict_damage(
        TreeModel.load(spark, model), scoring_df
    )
    return write_table(predictions_df, f"{output}/predictions")


def run_transfer(
    spark: SparkSession,
    model: str,
    id_map: str,
    structure: str,
    damage: str,
    output: str,
    district: int = FOCUS_DISTRICT,
) -> DataFrame:
    """Evaluate a saved tree on every district but its training district and write `scorecard`."""
    tables = read_building_tables(spark, id_map, structure, damage)
    holdout_tables = tables._replace(
        id_map=tables.id_map.filter(col("district_id") != district)
    )
    scorecard_df = classifiers.evaluate_by_district(
        TreeModel.load(spark, model), label_damage(join_tables(holdout_tables))
    )
    return write_table(scorecard_df, f"{output}/scorecard")


def run_damage_model(
    spark: SparkSession,
    id_map: str,
    structure: str,
    damage: str,
    scoring: str,
    output: str,
    district: int = FOCUS_DISTRICT,
    seed: int = classifiers.SEED,
    depth: int = classifiers.FINAL_DEPTH,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Profile one district, compare models, save the final tree and write its `predictions`.

    `resolution` is the maximum number of bins the trees use for a numeric feature.
    """
    scoring_df = read_table(spark, scoring, BUILDING_SCORING)
    tables = read_building_tables(spark, id_map, structure, damage)
    split_df = classifiers.split_buildings(join_tables(tables, district), seed)
    labelled_df = split_df.withColumn("district_id", lit(district).cast("bigint"))

    def train_and_score_trees() -> DataFrame:
        tree_input = classifiers.prepare_tree_input(split_df, resolution)
        compute_curve = partial(classifiers.validation_curve, split_df, tree_input)
        return run_concurrently(
            spark,
            lambda: _save_and_score(tree_input.grow(depth), scoring_df, output),
            lambda: write_tables(spark, output, validation_curve=compute_curve),
        )[0]

    predictions_df, _ = run_concurrently(
        spark,
        train_and_score_trees,
        lambda: write_tables(
            spark,
            output,
            accuracy=lambda: classifiers.evaluate_baseline_and_logistic(split_df),
            plinth_boxes=lambda: exploration.plinth_boxes(labelled_df),
            class_balance=lambda: exploration.compute_class_balance(labelled_df),
            roof_rates=lambda: exploration.roof_rates(labelled_df),
        ),
    )
    return predictions_df


def run_tuning(
    spark: SparkSession,
    id_map: str,
    structure: str,
    damage: str,
    scoring: str,
    output: str,
    district: int = FOCUS_DISTRICT,
    seed: int = classifiers.SEED,
    depth: int | None = None,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Tune the tree depth, save the `model`, and write `validation_curve` and `predictions`.

    Selects the smallest depth with the best validation accuracy, unless `depth` is given.
    Returns the predictions with that depth and its validation accuracy, which is null if the
    depth is outside the curve's range.
    """
    scoring_df = read_table(spark, scoring, BUILDING_SCORING)
    tables = read_building_tables(spark, id_map, structure, damage)
    split_df = classifiers.split_buildings(join_tables(tables, district), seed)
    tree_input = classifiers.prepare_tree_input(split_df, resolution)
    curve_df = materialize(classifiers.validation_curve(split_df, tree_input))
    accuracy_by_depth = dict(
        sorted(curve_df.select("max_depth", "validation_accuracy").collect())
    )
    if depth is None:
        depth = max(accuracy_by_depth, key=accuracy_by_depth.get, default=1)
    flagged_curve_df = curve_df.withColumn("is_chosen", col("max_depth") == depth)
    predictions_df, _ = run_concurrently(
        spark,
        lambda: _save_and_score(tree_input.grow(depth), scoring_df, output),
        lambda: write_table(flagged_curve_df, f"{output}/validation_curve"),
    )
    accuracy = lit(accuracy_by_depth.get(depth)).cast("double")
    return predictions_df.withColumns(
        {"max_depth": lit(depth), "validation_accuracy": accuracy}
    )


def _save_and_score(model: TreeModel, scoring_df: DataFrame, output: str) -> DataFrame:
    spark = scoring_df.sparkSession
    outputs, _ = run_concurrently(
        spark,
        lambda: write_tables(
            spark,
            output,
            predictions=lambda: classifiers.predict_damage(model, scoring_df),
            importances=model.importances,
        ),
        lambda: model.save(f"{output}/model"),
    )
    return outputs["predictions"]
