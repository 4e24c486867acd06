"""Cleaning, imputation, type downcasting and shortlisting of applicant records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tallyard.functions.categories import (
    is_at_least_level,
    map_values,
    ordinal_rank,
    to_ordinal,
)
from tallyard.functions.numeric import is_nonzero, narrow_float, narrow_int
from tallyard.functions.text import keep_digits, strip_text
from tallyard.operators.columns import union_all
from tallyard.operators.missing import (
    any_null,
    fill_mode,
    fill_proportional,
    fill_where,
)
from tallyard.operators.profile import count_missing, with_null_share
from tallyard.operators.ranking import with_position
from tallyard.operators.statistics import (
    index_nominal_levels,
    ordered_levels,
    value_counts,
)
from tallyard.runtime import materialize
from tallyard.sources.schemas import CANDIDATES, ROW_NO

SEED = 81

# Applicants with a null in any of these columns are dropped.
REQUIRED_COLUMNS = [
    "gender",
    "enrolled_university",
    "education_level",
    "experience",
    "last_new_job",
]

NOMINAL_COLUMNS = ["city", "gender", "major_discipline", "company_type"]

# Levels of each ordinal column, in ascending order.
ORDERED_LEVELS = {
    "education_level": ["Primary School", "High School", "Graduate", "Masters", "Phd"],
    "enrolled_university": ["no_enrollment", "Part time course", "Full time course"],
    "experience": [*map(str, range(1, 21)), ">20"],
    "company_size": [
        "<10",
        "10-49",
        "50-99",
        "100-499",
        "500-999",
        "1000-4999",
        "5000-9999",
        "10000+",
    ],
    "last_new_job": ["1", "2", "3", "4", ">4"],
}

# Maps raw `relevant_experience` values to booleans.
HAS_RELEVANT_EXPERIENCE = {
    "Has relevant experience": True,
    "No relevant experience": False,
}

UNKNOWN_COMPANY_TYPE = "Missing"

# Minimum levels required to qualify for the shortlist.
SHORTLIST_MINIMUM = {"experience": "10", "company_size": "1000-4999"}


def impute_company_sizes(
    applicants: DataFrame, seed: int = SEED, counts: DataFrame | None = None
) -> DataFrame:
    """Sample missing company sizes from the observed distribution, flagged by `size_drawn`."""
    return fill_proportional(
        applicants, "company_size", [ROW_NO], seed, "size_drawn", counts
    )


def fill_company_size_for_inexperienced(applicants: DataFrame) -> DataFrame:
    """Fill missing company sizes with '0' where experience is '0', flagged by `was_filled`."""
    return fill_where(
        applicants, "company_size", col("experience") == "0", "0", "was_filled"
    )


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop applicants with a null in any of the `REQUIRED_COLUMNS`."""
    return raw.filter(~any_null(REQUIRED_COLUMNS))


def impute(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Drop incomplete applicants, then impute company type, major discipline and company size."""
    complete_df = drop_incomplete(raw).fillna({"company_type": UNKNOWN_COMPANY_TYPE})
    counts = materialize(
        value_counts(complete_df, ["major_discipline", "company_size"])
    )
    return impute_company_sizes(
        fill_mode(complete_df, "major_discipline", counts), seed, counts
    )


def clean(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Run `impute`, then normalize values, downcast types and attach ordinal level metadata."""
    relevant_experience = strip_text("relevant_experience")
    typed_df = impute(raw, seed).withColumns(
        {
            "city": keep_digits("city"),
            "city_development_index": narrow_float("city_development_index"),
            "relevant_experience": map_values(
                relevant_experience, HAS_RELEVANT_EXPERIENCE
            ),
            "experience": strip_text("experience"),
            "last_new_job": strip_text("last_new_job"),
            "training_hours": narrow_int("training_hours"),
            "job_change": is_nonzero("job_change"),
        }
    )
    ordinal_columns = {
        name: to_ordinal(name, levels) for name, levels in ORDERED_LEVELS.items()
    }
    column_names = CANDIDATES.fieldNames()
    column_names.insert(column_names.index("company_size") + 1, "size_drawn")
    return typed_df.select(*(ordinal_columns.get(name, name) for name in column_names))


def shortlist(cleaned_df: DataFrame) -> DataFrame:
    """Select experienced applicants at large companies, ranked by ordinal columns descending."""
    for name, min_level in SHORTLIST_MINIMUM.items():
        cleaned_df = cleaned_df.filter(is_at_least_level(cleaned_df, name, min_level))
    sort_keys = [
        ordinal_rank(cleaned_df, name).desc_nulls_last() for name in ORDERED_LEVELS
    ]
    # Range partitioning reads its input twice, so materialize it to avoid repeating the cleaning.
    ranked_df = with_position(materialize(cleaned_df), [*sort_keys, ROW_NO])
    return ranked_df.select("position", *cleaned_df.columns)


def cleaning_report(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Count rows and missing values per column at the 'raw', 'dropped' and 'imputed' stages."""
    columns = raw.drop(ROW_NO).columns
    stages = {"raw": raw, "dropped": drop_incomplete(raw), "imputed": impute(raw, seed)}
    counts = union_all(
        count_missing(stage_df.select(*columns)).select(lit(stage).alias("stage"), "*")
        for stage, stage_df in stages.items()
    )
    return with_null_share(counts.drop("position"))


def audit_nulls(raw: DataFrame) -> DataFrame:
    """Return applicants with a null `gender` or `last_new_job`, along with their total count."""
    audit_columns = ["gender", "last_new_job"]
    flagged_df = raw.filter(any_null(audit_columns)).select(
        ROW_NO, "student_id", *audit_columns
    )
    return flagged_df.withColumn(
        "flagged_total", flagged_df.select(count("*")).scalar()
    )


def index_category_levels(cleaned_df: DataFrame) -> DataFrame:
    """Return the code and row count of every nominal and ordinal level.

    Imputed company sizes are excluded from the counts.
    """
    observed_size = when(~col("size_drawn"), col("company_size"))
    observed_df = cleaned_df.withColumn("company_size", observed_size).withMetadata(
        "company_size", cleaned_df.schema["company_size"].metadata
    )
    level_dfs = [
        index_nominal_levels(cleaned_df, NOMINAL_COLUMNS).withColumn(
            "is_ordered", lit(False)
        ),
        ordered_levels(observed_df, list(ORDERED_LEVELS)).withColumn(
            "is_ordered", lit(True)
        ),
    ]
    return union_all(level_dfs).select(
        "column_name", "level", "is_ordered", "code", "row_count"
    )
