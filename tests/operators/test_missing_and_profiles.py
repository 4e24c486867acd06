import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tallyard import limits
from tallyard.operators import missing, profile, statistics
from tests.support import assert_rows_equal, frame, collect_sorted_rows


def make_strings_df(spark, *values):
    return frame(spark, "id bigint, v string", list(enumerate(values)))


def test_nan_is_missing_but_blank_strings_and_infinity_are_not(spark):
    rows = [(math.nan, "", 1), (math.inf, " ", 1), (None, "a", 1)]
    assert_rows_equal(
        profile.profile_columns(frame(spark, "x double, s string, n bigint", rows)),
        [
            ("x", 1, "double", 3, 3, 1, 0.6667, True),
            ("s", 2, "string", 3, 3, 3, 0.0, False),
            ("n", 3, "bigint", 3, 3, 3, 0.0, False),
        ],
    )
    empty_profile_df = profile.profile_columns(frame(spark, "x double", []))
    assert collect_sorted_rows(empty_profile_df) == [
        ("x", 1, "double", 0, 1, 0, None, False)
    ]


def test_cardinalities_exclude_missing_values(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (math.nan, "", None)]
    actual_df = profile.estimate_cardinalities(
        frame(spark, "x double, s string, n int", rows)
    )
    assert_rows_equal(actual_df, [("x", 2, 1), ("s", 3, 3), ("n", 0, 0)])


def test_fill_mode_breaks_ties_by_smallest_value(spark):
    filled_df = missing.fill_mode(
        make_strings_df(spark, "b", "a", "b", "a", None, None, None), "v"
    )
    assert [value for _, value in collect_sorted_rows(filled_df)] == list("babaaaa")
    assert collect_sorted_rows(
        missing.fill_mode(make_strings_df(spark, None), "v")
    ) == [(0, None)]


def test_fill_where_skips_rows_with_null_condition(spark):
    rows = [(0, None), (0, "x"), (1, None), (None, None)]
    filled_df = missing.fill_where(
        frame(spark, "n int, v string", rows), "v", col("n") == 0, "0", "f"
    )
    assert_rows_equal(
        filled_df,
        [(0, "0", True), (0, "x", False), (1, None, False), (None, None, False)],
    )


def test_fill_proportional_preserves_distribution_across_plans_and_partitioning(
    spark, set_conf
):
    observed = ["a"] * 70 + ["é"] * 20 + [""] * 10
    df = make_strings_df(spark, *observed, *[None] * 3000)

    def fill_and_collect(input_df, seed=81):
        return sorted(
            collect_sorted_rows(
                missing.fill_proportional(input_df, "v", ["id"], seed, "drawn")
            )
        )

    baseline = fill_and_collect(df)
    assert baseline[:100] == [
        (row_id, value, False) for row_id, value in enumerate(observed)
    ]
    imputed_counts = Counter(value for _, value, is_imputed in baseline if is_imputed)
    assert imputed_counts.total() == 3000
    for value, count in Counter(observed).items():
        assert abs(imputed_counts[value] - 30 * count) < 4 * math.sqrt(30 * count)
    assert fill_and_collect(df, seed=82) != baseline
    set_conf({limits.INLINE_LEVELS.key: "1"})
    assert fill_and_collect(df.orderBy(desc("id")).repartition(7)) == baseline


def test_fill_proportional_leaves_all_null_column_unchanged(spark):
    filled_df = missing.fill_proportional(
        make_strings_df(spark, None), "v", ["id"], 1, "drawn"
    )
    assert collect_sorted_rows(filled_df) == [(0, None, False)]


@pytest.mark.usefixtures("both_plans")
def test_exactly_half_missing_is_not_sparse(spark):
    rows = [
        ("f", 1, None),
        ("f", None, None),
        ("g", 2, 5),
        ("g", None, None),
        ("g", None, None),
    ]
    df = frame(spark, "file string, x int, y int", rows)
    nullified = missing.nullify_sparse_columns(df, ["x", "y"], "file", 0.5)
    assert_rows_equal(nullified.rows, [*rows[:2], *[("g", None, None)] * 3])
    assert nullified.without_sparse().columns == ["file", "x"]
    report_df = profile.sparse_column_report(df, ["file"], 0.5).filter("file = 'f'")
    assert_rows_equal(
        report_df, [("f", "x", 0.5, False, False), ("f", "y", 1.0, True, True)]
    )


@pytest.mark.usefixtures("both_plans")
def test_value_proportions_breaks_ties_by_code_point(spark):
    actual_df = statistics.value_proportions(
        make_strings_df(spark, "b", "b", "a", "Z", None), ["v"]
    )
    assert_rows_equal(
        actual_df,
        [("v", "b", 2, 0.5, 1), ("v", "Z", 1, 0.25, 2), ("v", "a", 1, 0.25, 3)],
    )


def test_describe_includes_all_null_columns(spark):
    df = frame(
        spark, "x int, one double, none double", [(1, 5.0, None), (3, math.nan, None)]
    )
    assert_rows_equal(
        statistics.describe(df, df.columns),
        [
            ("x", 2, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0),
            ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("none", 0, *[None] * 7),
        ],
    )
