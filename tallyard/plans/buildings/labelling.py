"""Join the three building tables, derive the damage label and validate the join keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from tallyard.functions.numeric import threshold_label
from tallyard.functions.text import last_digit
from tallyard.operators.columns import (
    drop_matching_columns,
    nullify_non_finite,
    union_all,
)
from tallyard.operators.grouping import aggregate_by_keys
from tallyard.operators.joins import join_ids, join_lookup

FOCUS_DISTRICT = 3

LABEL = "severe_damage"
# Damage grades above this threshold are labelled severe.
HIGHEST_MILD_GRADE = 3
# Columns whose names contain this marker were recorded after the earthquake and leak the label.
POST_QUAKE_MARKER = "post_eq"

# Deduplicate the narrow tables first so that multiple households and duplicate rows cannot cause
# join fan-out. REBALANCE gives the last join its own shuffle, which lets Spark split a skewed key.
DISTRICT_BUILDINGS_SQL = """
WITH members AS (SELECT DISTINCT building_id FROM id_map WHERE district_id = :district),
     grades AS (SELECT DISTINCT building_id, damage_grade FROM building_damage),
     graded AS (SELECT /*+ REBALANCE */ * FROM members JOIN grades USING (building_id))
SELECT DISTINCT structures.building_id AS b_id, structures.*, graded.damage_grade
FROM building_structure structures JOIN graded ON structures.building_id = graded.building_id
"""


class BuildingTables(NamedTuple):
    """The household, structure and damage grade tables for the assessed buildings."""

    id_map: DataFrame
    building_structure: DataFrame
    building_damage: DataFrame


def join_tables(tables: BuildingTables, district: int | None = None) -> DataFrame:
    """Join the tables on `building_id` and deduplicate, optionally filtering to one district."""
    households_df = tables.id_map.filter(
        "building_id IS NOT NULL AND district_id IS NOT NULL"
    )
    if district is not None:
        households_df = households_df.filter(col("district_id") == district)
    building_keys_df = households_df.select("district_id", "building_id").distinct()
    grades_df = building_keys_df.join(tables.building_damage.distinct(), "building_id")
    structures_df = nullify_non_finite(
        tables.building_structure.filter(isnotnull("building_id"))
    )
    joined_df = join_lookup(
        structures_df, grades_df, ["building_id"], join=join_ids
    ).distinct()
    return joined_df.select("district_id", *structures_df.columns, "damage_grade")


def has_valid_grade() -> Column:
    """Return a predicate that is true when `damage_grade` ends in a digit."""
    return isnotnull(last_digit("damage_grade"))


def label_damage(joined_df: DataFrame) -> DataFrame:
    """Filter to rows with a valid grade, add the label and drop the columns that leak it.

    The floor count is also dropped because it is redundant with the height.
    """
    label = threshold_label(last_digit("damage_grade"), HIGHEST_MILD_GRADE)
    labelled_df = joined_df.filter(has_valid_grade()).withColumn(LABEL, label)
    features_df = drop_matching_columns(labelled_df, POST_QUAKE_MARKER).drop(
        "damage_grade", "count_floors_pre_eq"
    )
    return features_df.withColumnRenamed("building_id", "b_id")


def compute_district_sizes(id_map_df: DataFrame) -> DataFrame:
    """Count household rows and distinct buildings per district, including the null district."""
    return id_map_df.groupBy("district_id").agg(
        count("*").alias("row_count"), count_distinct("building_id").alias("buildings")
    )


def validate_join_keys(tables: BuildingTables) -> DataFrame:
    """Count null, duplicate, conflicting and unmatched `building_id` join keys per table."""
    # Pack each table's values into a struct named after it, which is null in other tables' rows.
    union_df = union_all(
        table.select(
            "building_id",
            struct(*table.drop("building_id", "household_id").columns).alias(name),
        )
        for name, table in tables._asdict().items()
    )

    def count_per_id(df: DataFrame) -> DataFrame:
        variants_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return variants_df.groupBy("building_id").agg(
            *(
                expr(f"sum(nvl2({name}, copies, 0)) AS {name}_rows")
                for name in tables._fields
            ),
            *(expr(f"count({name}) AS {name}_variants") for name in tables._fields),
        )

    id_counts_df = aggregate_by_keys(union_df, ["building_id"], count_per_id)
    is_unmatched = " OR ".join(f"{name}_rows = 0" for name in tables._fields)

    def build_key_metrics(name: str) -> Column:
        is_present = f"building_id IS NOT NULL AND {name}_rows > 0"
        return struct(
            lit(name).alias("table_name"),
            expr(f"zeroifnull(sum({name}_rows)) AS row_count"),
            expr(
                f"zeroifnull(sum(if(building_id IS NULL, {name}_rows, 0))) AS null_id_rows"
            ),
            expr(f"count_if({is_present}) AS buildings"),
            expr(f"count_if({is_present} AND {name}_rows > 1) AS repeated_buildings"),
            expr(
                f"count_if({is_present} AND {name}_variants > 1) AS conflicting_buildings"
            ),
            expr(f"count_if({is_present} AND ({is_unmatched})) AS unmatched_buildings"),
        )

    totals_df = id_counts_df.agg(
        array(*map(build_key_metrics, tables._fields)).alias("_tables")
    )
    return totals_df.select(inline("_tables"))
