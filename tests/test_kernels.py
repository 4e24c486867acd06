"""Property tests that kernel results do not depend on how Spark partitions a series or table."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.kernels import lagged
from tallyard.kernels.newton import compute_dense_sums, log_loss
from tests import brute_force

deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)

orders = st.integers(1, 6)
seeds = st.integers(0, 1000)


@st.composite
def gappy_series(draw):
    """Generate runs of repeated integer-valued readings to mimic forward-filled outages."""
    runs = draw(
        st.lists(
            st.tuples(st.integers(-1, 99), st.integers(1, 25)), min_size=1, max_size=30
        )
    )
    values = np.repeat(*zip(*runs, strict=True)).astype(float)
    return np.pad(values, (0, max(0, 20 - len(values))), mode="edge")


@deterministic_settings
@given(gappy_series(), orders, st.integers(6, 40))
def test_fit_from_merged_block_factors_matches_full_series_fit(
    values, order, block_size
):
    factors = []
    for start in range(0, len(values), block_size):
        overlap = min(start, 6)
        rows = lagged.build_regression_rows(
            values[start - overlap : start + block_size], overlap, 6
        )
        factors.append(lagged.merge_factors(rows))
    (actual,) = lagged.fit_orders(lagged.merge_factors(*factors), values[:6], [order])
    np.testing.assert_allclose(
        actual, brute_force.fit_ar(values, order)[0], rtol=1e-6, atol=1e-7
    )


@deterministic_settings
@given(gappy_series(), orders)
def test_expanding_forecasts_equal_full_refits(values, order):
    split_index = len(values) // 2
    history_factor = lagged.merge_factors(
        lagged.build_regression_rows(values[:split_index], 0, order)
    )
    actual = lagged.expanding_forecasts(
        history_factor, lagged.build_regression_rows(values, split_index, order)
    )
    expected = brute_force.backtest_ar(values, order, split_index)
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-7)


def compute_loss_derivatives(design, labels, weights):
    return compute_dense_sums(
        log_loss, design, np.empty((len(labels), 0), int), labels, weights
    )


@deterministic_settings
@given(seeds, st.integers(0, 30))
def test_log_loss_derivatives_are_additive_and_match_finite_differences(
    seed, split_index
):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(30, 3))
    labels = rng.integers(2, size=30).astype(float)
    weights = rng.normal(size=3)
    perturbation = rng.normal(size=3) * 1e-6
    full_sums = compute_loss_derivatives(design, labels, weights)
    partial_sums = (
        compute_loss_derivatives(design[s], labels[s], weights)
        for s in (np.s_[:split_index], np.s_[split_index:])
    )
    np.testing.assert_allclose(sum(partial_sums), full_sums, atol=1e-12)

    delta = compute_loss_derivatives(design, labels, weights + perturbation) - full_sums
    np.testing.assert_allclose(
        delta[:4], full_sums[1:].reshape(4, 3) @ perturbation, atol=1e-9
    )
