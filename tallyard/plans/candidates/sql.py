"""DuckDB SQL equivalents of the applicant reports, excluding randomly sampled results."""

from tallyard.plans.sql_parts import is_missing_sql, rounded_ratio_sql
from tallyard.sources.schemas import CANDIDATES, ROW_NO, TEXT

_COMPLETE_APPLICANTS = """
SELECT * FROM candidates
WHERE gender IS NOT NULL AND enrolled_university IS NOT NULL AND education_level IS NOT NULL
  AND experience IS NOT NULL AND last_new_job IS NOT NULL"""

_TRIM_PATTERN = r"^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$"


def _missing_counts_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{field.name}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({is_missing_sql(field.name, field.dataType.simpleString())}) AS missing_count
    FROM {table}""" for field in CANDIDATES if field.name != ROW_NO
    )


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM complete WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


FIRST_APPLICANTS = "SELECT * FROM candidates ORDER BY row_no LIMIT 10"

MISSING_VALUES_BY_STAGE = f"""
WITH complete AS ({_COMPLETE_APPLICANTS}),
imputed AS (
    SELECT * REPLACE (
        coalesce(company_type, 'Missing') AS company_type,
        coalesce(company_size, {_mode_sql("company_size")}) AS company_size,
        coalesce(major_discipline, {_mode_sql("major_discipline")}) AS major_discipline)
    FROM complete)
SELECT *, {rounded_ratio_sql("missing_count", "row_count")} AS null_share
FROM (SELECT 'raw' AS stage, * FROM ({_missing_counts_sql("candidates")})
      UNION ALL SELECT 'dropped', * FROM ({_missing_counts_sql("complete")})
      UNION ALL SELECT 'imputed', * FROM ({_missing_counts_sql("imputed")}))"""

NULL_AUDIT = """
SELECT row_no, student_id, gender, last_new_job, count(*) OVER () AS flagged_total
FROM candidates WHERE gender IS NULL OR last_new_job IS NULL"""

SIZE_ZERO_WITHOUT_EXPERIENCE = """
SELECT row_no, experience, if(was_filled, '0', company_size) AS company_size, was_filled
FROM (SELECT *, company_size IS NULL AND experience IS NOT DISTINCT FROM '0' AS was_filled
      FROM candidates)"""

VALUE_SHARES = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS position
FROM (
    SELECT column_name, value, count(*) AS row_count
    FROM candidates UNPIVOT (value FOR column_name IN (
        {", ".join(field.name for field in CANDIDATES if field.dataType == TEXT)}))
    GROUP BY ALL)"""

CATEGORY_LEVELS = f"""
WITH complete AS ({_COMPLETE_APPLICANTS}),
cleaned AS (
    SELECT regexp_replace(city, '[^0-9]', '', 'g') AS city, gender,
           coalesce(major_discipline, {_mode_sql("major_discipline")}) AS major_discipline,
           coalesce(company_type, 'Missing') AS company_type,
           education_level, enrolled_university, company_size,
           regexp_replace(experience, '{_TRIM_PATTERN}', '', 'g') AS experience,
           regexp_replace(last_new_job, '{_TRIM_PATTERN}', '', 'g') AS last_new_job
    FROM complete),
counts AS (
    SELECT column_name, level, count(*) AS row_count
    FROM (UNPIVOT cleaned ON * INTO NAME column_name VALUE level) GROUP BY ALL),
declared AS (
    SELECT column_name, unnest(levels) AS level, generate_subscripts(levels, 1) - 1 AS code
    FROM (VALUES
        ('education_level', ['Primary School', 'High School', 'Graduate', 'Masters', 'Phd']),
        ('enrolled_university', ['no_enrollment', 'Part time course', 'Full time course']),
        ('experience', range(1, 21)::VARCHAR[] || ['>20']),
        ('company_size',
            ['<10', '10-49', '50-99', '100-499', '500-999', '1000-4999', '5000-9999', '10000+']),
        ('last_new_job', ['1', '2', '3', '4', '>4'])) orders (column_name, levels))
SELECT column_name, level, false AS is_ordered,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code, row_count
FROM counts WHERE column_name IN ('city', 'gender', 'major_discipline', 'company_type')
UNION ALL
SELECT column_name, level, true, code::INT, coalesce(row_count, 0)
FROM declared LEFT JOIN counts USING (column_name, level)"""
