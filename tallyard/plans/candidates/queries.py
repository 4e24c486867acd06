"""Reports on the `candidates` input table."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.columns import columns_of_type
from tallyard.operators.ranking import first_rows
from tallyard.operators.statistics import value_proportions
from tallyard.plans.candidates import cleaning, jobs
from tallyard.runtime import make_scratch_path
from tallyard.sources.tables import input_path, read_input

PREVIEW_ROWS = 10


def candidate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `PREVIEW_ROWS` raw applicants in source order."""
    return first_rows(_read_applicants(spark, data_dir), ["row_no"], PREVIEW_ROWS)


def candidate_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranked shortlist of experienced applicants at large companies."""
    applicants_path = input_path(data_dir, "candidates")
    return jobs.run_shortlist(
        spark, applicants_path, make_scratch_path(spark, "shortlist")
    )


def clean_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the applicants after dropping incomplete rows, imputing and casting."""
    applicants_path = input_path(data_dir, "candidates")
    return jobs.run_cleaning(
        spark, applicants_path, make_scratch_path(spark, "candidates")
    )


def candidate_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column at each cleaning stage."""
    return cleaning.cleaning_report(_read_applicants(spark, data_dir))


def candidate_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants with a null `gender` or `last_new_job`."""
    return cleaning.audit_nulls(_read_applicants(spark, data_dir))


def fill_company_size_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's company size, sampled from the observed distribution if missing."""
    imputed_df = cleaning.impute_company_sizes(_read_applicants(spark, data_dir))
    return imputed_df.select("row_no", "company_size", "size_drawn")


def fill_company_size_no_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's company size, filling nulls with '0' where experience is '0'."""
    imputed_df = cleaning.fill_company_size_for_inexperienced(
        _read_applicants(spark, data_dir)
    )
    return imputed_df.select("row_no", "experience", "company_size", "was_filled")


def candidate_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency table of every string column; position 1 is the mode."""
    applicants_df = _read_applicants(spark, data_dir)
    return value_proportions(applicants_df, columns_of_type(applicants_df, "string"))


def candidate_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and row count of each categorical level in the cleaned applicants."""
    return cleaning.index_category_levels(
        cleaning.clean(_read_applicants(spark, data_dir))
    )


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "candidates")
