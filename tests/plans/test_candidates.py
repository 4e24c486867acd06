import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyard.functions.categories import get_ordinal_levels
from tallyard.operators.profile import count_missing
from tallyard.plans.candidates import cleaning, jobs, queries
from tallyard.plans.candidates.cleaning import ORDERED_LEVELS, REQUIRED_COLUMNS
from tallyard.sources.schemas import CANDIDATES
from tallyard.sources.tables import read_input, read_table
from tests.support import make_records_df, collect_sorted_rows

DEFAULT_APPLICANT = {
    "student_id": 2**40,
    "city": "city_103",
    "city_development_index": 0.92,
    "gender": "Female",
    "relevant_experience": "Has relevant experience",
    "enrolled_university": "no_enrollment",
    "education_level": "Masters",
    "major_discipline": "STEM",
    "experience": "10",
    "company_size": "10000+",
    "company_type": "NGO",
    "last_new_job": "1",
    "training_hours": 8,
    "job_change": 1.0,
}


def collect_by_row_no(df):
    return {row["row_no"]: row for row in df.toArrow().to_pylist()}


def compute_expected_clean_row(row, discipline_mode):
    row = {name: None if value != value else value for name, value in row.items()}
    rules = {
        "city": lambda city: re.sub("[^0-9]", "", city),
        "city_development_index": lambda index: float(np.float16(index)),
        "relevant_experience": lambda text: cleaning.HAS_RELEVANT_EXPERIENCE.get(
            text.strip()
        ),
        "experience": str.strip,
        "last_new_job": str.strip,
        "training_hours": lambda hours: hours if -(2**31) <= hours < 2**31 else None,
        "job_change": bool,
    }
    fill_values = {"company_type": "Missing", "major_discipline": discipline_mode}
    row |= {
        name: rule(row[name]) for name, rule in rules.items() if row[name] is not None
    }
    row |= {name: value for name, value in fill_values.items() if row[name] is None}
    row["size_drawn"] = row["company_size"] is None
    return row | {
        name: None for name, levels in ORDERED_LEVELS.items() if row[name] not in levels
    }


def assert_sampled_proportionally(sampled, observed):
    sampled = Counter(sampled)
    observed = Counter(observed)
    assert sampled.keys() <= observed.keys()
    for size, count in observed.items():
        proportion = count / observed.total()
        stddev = math.sqrt(sampled.total() * proportion * (1 - proportion))
        assert abs(sampled[size] - sampled.total() * proportion) <= 5 * stddev + 3


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return collect_by_row_no(read_input(spark, data_dir, "candidates"))


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    return collect_by_row_no(queries.clean_candidates(spark, data_dir))


def test_cleaning_matches_row_by_row_reference(raw, cleaned):
    valid_rows = [
        row
        for row in raw.values()
        if all(row[name] is not None for name in REQUIRED_COLUMNS)
    ]
    disciplines = Counter(
        row["major_discipline"] for row in valid_rows if row["major_discipline"]
    )
    assert len(cleaned) == len(valid_rows)
    sizes_by_imputed_flag = {True: [], False: []}
    for row in valid_rows:
        actual = cleaned[row["row_no"]]
        expected = compute_expected_clean_row(row, disciplines.most_common(1)[0][0])
        sizes_by_imputed_flag[expected["size_drawn"]].append(actual["company_size"])
        if expected["size_drawn"]:
            expected["company_size"] = actual["company_size"]
        assert actual == expected
    assert_sampled_proportionally(
        sizes_by_imputed_flag[True], sizes_by_imputed_flag[False]
    )


def test_shortlist_filters_and_sorts_cleaned_candidates(spark, data_dir, cleaned):
    def get_rank(row, name):
        return [None, *ORDERED_LEVELS[name]].index(row[name])

    shortlist = [
        r
        for r in cleaned.values()
        if get_rank(r, "experience") >= 10 and get_rank(r, "company_size") >= 6
    ]
    shortlist.sort(
        key=lambda row: (
            [-get_rank(row, name) for name in ORDERED_LEVELS],
            row["row_no"],
        )
    )
    expected = {
        row["row_no"]: {"position": pos, **row} for pos, row in enumerate(shortlist, 1)
    }
    assert collect_by_row_no(queries.candidate_shortlist(spark, data_dir)) == expected


def test_only_missing_company_sizes_are_imputed(spark, data_dir, raw):
    filled = collect_sorted_rows(
        queries.fill_company_size_proportional(spark, data_dir)
    )
    observed = {row_no: size for row_no, size, is_imputed in filled if not is_imputed}
    assert len(filled) == len(raw)
    assert observed == {
        n: r["company_size"] for n, r in raw.items() if r["company_size"] is not None
    }
    assert_sampled_proportionally(
        [size for _, size, is_imputed in filled if is_imputed], observed.values()
    )


def test_cleaning_report_matches_missing_counts_after_imputation(spark):
    missing = {"company_size": None, "company_type": None, "job_change": math.nan}
    applicants_df = make_records_df(
        spark,
        CANDIDATES,
        DEFAULT_APPLICANT,
        missing,
        missing | {"major_discipline": None},
        {"gender": None},
    )
    report_df = cleaning.cleaning_report(applicants_df).filter("stage = 'imputed'")
    expected_df = count_missing(
        cleaning.impute(applicants_df).drop("row_no", "size_drawn")
    )
    columns = ("column_name", "row_count", "missing_count")
    assert collect_sorted_rows(report_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_shortlist_job_reads_csv_and_writes_table_with_ordinal_metadata(
    spark, tmp_path
):
    applicants_df = make_records_df(
        spark,
        CANDIDATES,
        DEFAULT_APPLICANT,
        {"last_new_job": "never"},
        {"experience": "9"},
        {"education_level": "PhD"},
        {"experience": "\xa0>20"},
        {"company_size": "500-999"},
        {},
    )
    applicants_df.write.csv(f"{tmp_path}/applicants.csv", header=True)
    jobs.run_shortlist(spark, f"{tmp_path}/applicants.csv", str(tmp_path))
    shortlist_df = read_table(spark, f"{tmp_path}/shortlist")
    assert collect_sorted_rows(shortlist_df, "position", "row_no") == [
        (1, 4),
        (2, 6),
        (3, 1),
        (4, 3),
    ]
    assert {
        name: get_ordinal_levels(shortlist_df, name) for name in ORDERED_LEVELS
    } == ORDERED_LEVELS
    assert read_table(spark, f"{tmp_path}/cleaning_report").count() == 42


def test_cleaning_report_detects_skipped_imputation(spark, monkeypatch):
    raw_df = make_records_df(
        spark, CANDIDATES, DEFAULT_APPLICANT, {}, {"major_discipline": None}
    )

    def collect_missing_counts():
        missing_df = cleaning.cleaning_report(raw_df).filter(
            "stage = 'imputed' AND missing_count > 0"
        )
        return collect_sorted_rows(missing_df, "column_name", "missing_count")

    assert collect_missing_counts() == []
    monkeypatch.setattr(cleaning, "fill_mode", lambda df, *_: df)
    assert collect_missing_counts() == [("major_discipline", 1)]
