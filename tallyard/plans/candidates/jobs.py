"""Entry points of the applicant workflow."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.candidates.cleaning import SEED, clean, cleaning_report, shortlist
from tallyard.sources.schemas import CANDIDATES
from tallyard.sources.store import write_table, write_tables
from tallyard.sources.tables import read_table


def run_cleaning(
    spark: SparkSession, applicants: str, output: str, seed: int = SEED
) -> DataFrame:
    """Write the cleaned applicants to `candidates`, including ordinal level metadata."""
    cleaned_df = clean(read_table(spark, applicants, CANDIDATES), seed)
    return write_table(cleaned_df, f"{output}/candidates")


def run_shortlist(
    spark: SparkSession, applicants: str, output: str, seed: int = SEED
) -> DataFrame:
    """Write the ranked `shortlist` and a `cleaning_report` of row counts and null rates."""
    raw_df = read_table(spark, applicants, CANDIDATES)
    outputs = write_tables(
        spark,
        output,
        shortlist=lambda: shortlist(clean(raw_df, seed)),
        cleaning_report=lambda: cleaning_report(raw_df, seed),
    )
    return outputs["shortlist"]
