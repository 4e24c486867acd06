import math

import numpy as np
import pytest
from pyspark.sql.functions import count

from tallyard.operators import charts
from tallyard.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    trim_by_quantiles,
)
from tests.support import (
    assert_near_quantile,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
)

QUANTILES = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "odd": 0.777, "highest": 1.0}


def make_sample_groups():
    rng = np.random.default_rng(1)
    return {
        "wide": rng.normal(0, 1e6, 300),
        "crowded": 1000 + rng.random(300) * 1e-7,
        "nested": np.concatenate([5 + rng.random(200) * 1e-12, [5.001, 5.002]]),
        "repeats": np.array([7.0] * 150 + [7.000001] * 149),
        "around zero": np.array([-1e-300, -0.0, 0.0, 1e-300, 1e-9]),
        "single": np.array([-3.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


def make_groups_df(spark, groups):
    rows = [(key, float(value)) for key, samples in groups.items() for value in samples]
    rows += [
        ("wide", invalid_value)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return frame(spark, "k string, v double", [*rows, ("nothing", None)])


def values(spark, *numbers):
    return frame(spark, "v double", [(number,) for number in numbers])


@pytest.mark.usefixtures("both_plans")
def test_exact_quantiles_match_numpy(spark):
    groups = make_sample_groups()
    expected = [
        (k, *np.quantile(v, list(QUANTILES.values())).tolist())
        for k, v in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(make_groups_df(spark, groups), "v", QUANTILES, ["k"]),
        expected,
        1e-14,
    )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    groups = {
        **make_sample_groups(),
        "many": np.random.default_rng(2).exponential(size=60_000),
    }
    for key, *estimates in collect_sorted_rows(
        approx_quantiles(make_groups_df(spark, groups), "v", QUANTILES, ["k"])
    ):
        for estimate, probability in zip(estimates, QUANTILES.values(), strict=True):
            assert_near_quantile(estimate, groups[key], probability)


def test_trim_by_quantiles_uses_inclusive_bounds(spark):
    assert collect_sorted_rows(
        trim_by_quantiles(values(spark, 1, 2, 4, 10), "v", 0.1, 0.9)
    ) == [(2,), (4,)]
    trimmed_df = trim_by_quantiles(values(spark, *range(31), None), "v", 0.1, 0.9)
    assert collect_sorted_rows(trimmed_df) == [(value,) for value in range(3, 28)]


@pytest.mark.usefixtures("both_plans")
def test_histograms_match_numpy(spark):
    groups = {"tenths": np.arange(31) / 10, **make_sample_groups()}
    expected = []
    for key, samples in groups.items():
        counts, edges = (array.tolist() for array in np.histogram(samples))
        expected += [(key, i + 1, edges[i], edges[i + 1], counts[i]) for i in range(10)]
    assert_rows_equal(
        charts.histogram(make_groups_df(spark, groups), "v", ["k"]), expected, 1e-15
    )


def test_histogram_handles_numerical_noise_and_all_null_input(spark):
    histogram_df = charts.histogram(values(spark, -1e-9, 2e-9), "v", bins=2, noise=1e-6)
    assert collect_sorted_rows(histogram_df) == [(1, -0.5, 0.0, 0), (2, 0.0, 0.5, 2)]
    assert charts.histogram(values(spark, None), "v").count() == 0


def test_box_stats_computes_quartiles_whiskers_and_outliers(spark):
    assert collect_sorted_rows(
        charts.box_stats(values(spark, 1, 2, 3, 4, 100), "v")
    ) == [(5, 2, 3, 4, 1, 4, 1)]
    boundary_df = values(spark, -1.1, 2, 3, 4, 7)
    assert collect_sorted_rows(charts.box_stats(boundary_df, "v")) == [
        (5, 2, 3, 4, 2, 7, 1)
    ]
    assert collect_sorted_rows(charts.box_stats(values(spark), "v")) == [
        (0, *[None] * 5, 0)
    ]


def test_map_cells_round_down_and_skip_invalid_coordinates(spark):
    points = [
        (-9.1, 0.3),
        (-9.25, 0.25),
        (0.0, 0.0),
        (91.0, 0.0),
        (math.nan, 0.0),
        (None, 0.0),
    ]
    cells_df = charts.map_cells(
        frame(spark, "lat double, lon double", points), 0.25, count("*")
    )
    assert_rows_equal(cells_df, [(-9.25, 0.25, 2), (0.0, 0.0, 1)])


def test_align_series_includes_keys_from_all_inputs(spark):
    actual_df = frame(spark, "t int, actual double", [(1, 1.0), (2, 2.0)])
    predicted_df = frame(spark, "t int, predicted double", [(2, 2.5), (3, 3.5)])
    aligned_df = charts.align_series([actual_df, predicted_df], ["t"])
    assert_rows_equal(aligned_df, [(1, 1.0, None), (2, 2.0, 2.5), (3, None, 3.5)])
    assert charts.line_series(aligned_df, ["t"], ["actual", "predicted"]).count() == 6
