"""Compare forecasting reports on the sample readings with models fully refitted in NumPy."""

from datetime import timedelta
from functools import cached_property

import numpy as np
import pytest

from tallyard.plans.sensors import queries, sql
from tests import brute_force
from tests.support import assert_rows_equal

TOLERANCE = 1e-8


class SiteReference:
    """Hourly time series for one site, with reference results computed in NumPy."""

    def __init__(self, site_id, rows):
        self.number = site_id
        self.hours, values, self.filled = zip(*sorted(rows), strict=True)
        self.values = np.array(values)
        self.cut = len(values) * 9 // 10
        self.training = self.values[: self.cut]
        self.next_hour = self.hours[-1] + timedelta(hours=1)

    @cached_property
    def residuals_by_order(self):
        return {
            p: self.training[p:] - brute_force.fit_ar(self.training, p)[1]
            for p in range(1, 31)
        }

    @cached_property
    def errors(self):
        return {
            p: abs(residuals).mean() for p, residuals in self.residuals_by_order.items()
        }

    @cached_property
    def best(self):
        return min(
            p
            for p, mae in self.errors.items()
            if mae <= min(self.errors.values()) + 1e-9
        )

    @property
    def residuals(self):
        return self.residuals_by_order[self.best]

    @cached_property
    def predicted(self):
        return dict(
            enumerate(brute_force.backtest_ar(self.values, 26, self.cut), self.cut)
        )

    @property
    def baseline_error(self):
        return abs(self.training - self.training.mean()).mean()

    @property
    def backtest_error(self):
        return abs(self.values[self.cut :] - list(self.predicted.values())).mean()


@pytest.fixture(scope="module")
def sites(duck):
    rows_by_site = brute_force.group_by_first_column(
        duck.sql(sql.HOURLY_SERIES).fetchall()
    )
    return [
        SiteReference(site_id, hourly_rows)
        for site_id, hourly_rows in rows_by_site.items()
    ]


@pytest.fixture(scope="module")
def modelled(sites):
    return [site for site in sites if len(site.values) >= 100]


def test_partial_autocorrelation(spark, data_dir, sites):
    nonconstant_sites = [site for site in sites if np.ptp(site.values) >= 1e-9]
    expected = [
        (site.number, *row)
        for site in nonconstant_sites
        for row in brute_force.pacf(site.values)
    ]
    assert_rows_equal(queries.series_pacf(spark, data_dir), expected)


def test_ar_coefficients(spark, data_dir, modelled):
    expected = [
        (site.number, lag, coefficient)
        for site in modelled
        for lag, coefficient in enumerate(brute_force.fit_ar(site.training, 26)[0])
    ]
    assert_rows_equal(queries.ar_coefficients(spark, data_dir), expected, TOLERANCE)


def test_ar_order_sweep(spark, data_dir, modelled):
    expected = [
        (site.number, order, site.cut - order, mae, order == site.best)
        for site in modelled
        for order, mae in site.errors.items()
    ]
    assert_rows_equal(queries.ar_order_sweep(spark, data_dir), expected, TOLERANCE)


def test_residuals(spark, data_dir, modelled):
    expected = [
        (
            site.number,
            site.hours[t],
            site.best,
            site.values[t],
            site.values[t] - residual,
            residual,
        )
        for site in modelled
        for t, residual in enumerate(site.residuals, site.best)
    ]
    assert_rows_equal(queries.ar_residuals(spark, data_dir), expected, TOLERANCE)


def test_residual_histogram(spark, data_dir, modelled):
    expected = []
    for site in modelled:
        counts, edges = np.histogram(site.residuals * (np.ptp(site.residuals) >= 1e-6))
        expected += [
            (site.number, i + 1, edges[i], edges[i + 1], int(counts[i]))
            for i in range(10)
        ]
    assert_rows_equal(
        queries.ar_residual_histogram(spark, data_dir), expected, TOLERANCE
    )


def test_residual_autocorrelation(spark, data_dir, modelled):
    imperfect_fit_sites = [site for site in modelled if np.ptp(site.residuals) >= 1e-6]
    expected = [
        (site.number, *row)
        for site in imperfect_fit_sites
        for row in brute_force.acf(site.residuals)
    ]
    assert_rows_equal(queries.ar_residual_acf(spark, data_dir), expected, TOLERANCE)


def test_next_hour_forecast(spark, data_dir, modelled):
    expected = [
        (s.number, s.next_hour, brute_force.forecast_ar(s.values, 26)) for s in modelled
    ]
    assert_rows_equal(
        queries.ar_next_hour_forecast(spark, data_dir), expected, TOLERANCE
    )


def test_walk_forward_backtest(spark, data_dir, modelled):
    expected = [
        (site.number, site.hours[t], site.values[t], site.filled[t], predicted)
        for site in modelled
        for t, predicted in site.predicted.items()
    ]
    assert_rows_equal(
        queries.walk_forward_backtest(spark, data_dir), expected, TOLERANCE
    )


def test_site_forecast_scores(spark, data_dir, modelled):
    expected = [
        (
            s.number,
            s.cut,
            len(s.predicted),
            s.baseline_error,
            s.best,
            s.errors[s.best],
            s.backtest_error,
        )
        for s in modelled
    ]
    assert_rows_equal(
        queries.site_forecast_scores(spark, data_dir), expected, TOLERANCE
    )


def test_single_site_forecast(spark, data_dir, modelled):
    (site,) = (site for site in modelled if site.number == 11)
    scores = (site.best, site.baseline_error, round(site.backtest_error, 2))
    expected = [
        (site.hours[t], site.values[t], value, *scores)
        for t, value in site.predicted.items()
    ]
    assert_rows_equal(queries.sensor_forecast(spark, data_dir), expected, TOLERANCE)


def test_forecast_chart_lines(spark, data_dir, sites, modelled):
    expected = []
    for site in sites:
        predicted = site.predicted if site in modelled else {}
        points = [
            (hour, site.values[t], predicted.get(t))
            for t, hour in enumerate(site.hours)
        ]
        if predicted:
            points.append(
                (site.next_hour, None, brute_force.forecast_ar(site.values, 26))
            )
        for hour, actual, forecast in points:
            expected += [
                (site.number, hour, "actual", actual),
                (site.number, hour, "predicted", forecast),
            ]
    assert_rows_equal(
        queries.forecast_chart_lines(spark, data_dir), expected, TOLERANCE
    )
