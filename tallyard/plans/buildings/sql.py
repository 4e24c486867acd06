"""DuckDB SQL equivalents of the building reports, excluding random splits and fitted models."""

from tallyard.plans.buildings.classifiers import FEATURES
from tallyard.plans.sql_parts import box_stats_sql, finite, outlier_bounds_sql

DISTRICT_SIZES = """
SELECT district_id, count(*) AS row_count, count(DISTINCT building_id) AS buildings
FROM id_map GROUP BY district_id"""

_JOIN_KEY_CHECKS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows, count(id) AS buildings,
       count(id) FILTER (copies > 1) AS repeated_buildings,
       count(id) FILTER (variants > 1) AS conflicting_buildings,
       count(id) FILTER (id NOT IN (FROM everywhere)) AS unmatched_buildings
FROM (SELECT building_id AS id, count(*) AS copies, count(DISTINCT compared) AS variants
      FROM (SELECT {columns} FROM {table}) compared GROUP BY building_id)"""
    for table, columns in (
        ("id_map", "building_id, district_id"),
        ("building_structure", "*"),
        ("building_damage", "*"),
    )
)

JOIN_VALIDATION = f"""
WITH everywhere AS (
    SELECT building_id FROM id_map WHERE building_id IS NOT NULL
    INTERSECT SELECT building_id FROM building_structure
    INTERSECT SELECT building_id FROM building_damage)
{_JOIN_KEY_CHECKS}"""

GRADED_STRUCTURES = """
SELECT DISTINCT building_id AS b_id, *
FROM building_structure JOIN building_damage USING (building_id)
WHERE building_id IN (SELECT building_id FROM id_map WHERE district_id = 3)"""

LABELLED_BUILDINGS = f"""
SELECT district_id, building_id AS b_id, {", ".join(FEATURES.names)},
       (damage_grade[-1] > '3')::INT AS severe_damage
FROM (
    SELECT DISTINCT * EXCLUDE (household_id) REPLACE (
        {finite("plinth_area_sq_ft")}, {finite("height_ft_pre_eq")}, {finite("height_ft_post_eq")})
    FROM building_structure
    JOIN building_damage USING (building_id) JOIN id_map USING (building_id))
WHERE district_id IS NOT NULL AND regexp_full_match(damage_grade[-1], '[0-9]')"""

FOCUS_BUILDINGS = f"""
SELECT * EXCLUDE (district_id) FROM ({LABELLED_BUILDINGS}) WHERE district_id = 3"""

CLASS_BALANCE = f"""
SELECT *, row_count / sum(row_count) OVER district AS share,
       max(row_count) OVER district / sum(row_count) OVER district AS baseline_accuracy
FROM (SELECT district_id, severe_damage, count(*) AS row_count
      FROM ({LABELLED_BUILDINGS}) GROUP BY ALL)
WINDOW district AS (PARTITION BY district_id)"""

_PLINTHS_WITH_OUTLIER_BOUNDS = outlier_bounds_sql(
    LABELLED_BUILDINGS, "plinth_area_sq_ft", "PARTITION BY district_id, severe_damage"
)

PLINTH_BOX_STATS = f"""
SELECT district_id, severe_damage, count(*) AS row_count, {box_stats_sql("plinth_area_sq_ft")}
FROM ({_PLINTHS_WITH_OUTLIER_BOUNDS}) GROUP BY ALL"""

ROOF_RATES = f"""
SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY severe_rate, roof_type)::INT
              AS position
FROM (SELECT district_id, roof_type, count(*) AS row_count, avg(severe_damage) AS severe_rate
      FROM ({LABELLED_BUILDINGS}) WHERE roof_type IS NOT NULL GROUP BY ALL)"""

ORDINAL_CODES = f"""
SELECT feature, level,
       row_number() OVER (PARTITION BY feature ORDER BY min(b_id), level NULLS LAST)::INT AS code
FROM ({FOCUS_BUILDINGS}) UNPIVOT INCLUDE NULLS (level FOR feature IN ({", ".join(FEATURES.texts)}))
GROUP BY feature, level"""

_ENCODED_CATEGORICALS = ",\n".join(
    f"""coalesce((SELECT code FROM codes
    WHERE feature = '{name}' AND level IS NOT DISTINCT FROM s.{name}), -1) AS {name}"""
    for name in FEATURES.texts
)

ENCODED_BUILDINGS = f"""
WITH codes AS ({ORDINAL_CODES})
SELECT row_no, b_id, age_building, {finite("plinth_area_sq_ft")}, {finite("height_ft_pre_eq")},
       {_ENCODED_CATEGORICALS}
FROM building_scoring s"""
