import math
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tallyard.operators.autoregression import forecast_next
from tallyard.plans.sensors import forecasting, jobs, queries, readings
from tallyard.plans.sensors.incremental import SeriesStore
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.samples import START, generate_daily_cycle, documents, write_export, local
from tests.support import (
    Stopped,
    assert_near_quantile,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    stop_before_publishing,
    write_parquet_input,
)


def test_invalid_readings_are_dropped_before_forward_fill(spark, tmp_path):
    invalid_readings = [(1.5, 100.0), (2, math.nan), (2, -math.inf), (9, None)]
    source = write_parquet_input(
        documents(spark, (0, 10.0), (0.99, 20.0), (3, -1.0), *invalid_readings),
        tmp_path / "in",
    )
    for _ in range(2):
        jobs.run_series(spark, source, str(tmp_path))
    expected = [
        (11, local(h), mean, h in (1, 2))
        for h, mean in enumerate([15.0, 15.0, 15.0, -1.0])
    ]
    assert_rows_equal(read_table(spark, f"{tmp_path}/series"), expected)


def test_scan_pushes_down_filters_and_prunes_columns(spark, tmp_path, capsys):
    extra_column_df = documents(spark, (0, 1.0)).selectExpr("*", "'2.7' AS firmware")
    readings_df = jobs.read_readings(
        spark, write_parquet_input(extra_column_df, tmp_path / "in")
    )
    plan = get_physical_plan(
        readings.hourly_means(readings_df.filter("site = 11")), capsys
    )
    for pushed_filter in (
        "EqualTo(metadata.site,11)",
        "EqualTo(metadata.measurement,P2)",
        "LessThan(p2,100.0)",
    ):
        assert pushed_filter in plan
    assert "humidity" not in plan


def test_approximate_box_plot_stats_by_site(spark, data_dir, duck):
    raw = duck.sql(
        "SELECT metadata.site, p2 FROM sensor_readings"
        " WHERE metadata.measurement = 'P2' AND metadata.site IS NOT NULL AND isfinite(p2)"
    )
    by_site = brute_force.group_by_first_column(raw.fetchall())
    box_stats = collect_sorted_rows(queries.approx_site_box_stats(spark, data_dir))
    assert len(box_stats) == len(by_site)
    for site, count, over_limit, q1, median, q3, *whiskers_and_outliers in box_stats:
        values = np.ravel(by_site[site])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        assert (count, over_limit) == (len(values), (values >= 100).sum())
        assert whiskers_and_outliers == [
            inliers.min(),
            inliers.max(),
            len(values) - len(inliers),
        ]
        for estimate, probability in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_quantile(estimate, values, probability)


def test_site_forecast_job_writes_output_of_every_step(spark, tmp_path):
    readings_df = documents(spark, *enumerate(generate_daily_cycle(200)), site=7).union(
        documents(spark, (0, 1.0))
    )
    source = write_parquet_input(readings_df, tmp_path / "in")
    assert jobs.run_site_forecast(spark, source, str(tmp_path), site=7).count() == 20
    row_counts = {
        "sites": 2,
        "series": 200,
        "acf": 25,
        "pacf": 25,
        "order_sweep": 30,
        "backtest": 20,
    }
    row_counts |= {"baseline": 1, "residual_histogram": 10}
    assert {
        name: read_table(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts
    ordered_residuals = sorted(
        collect_sorted_rows(
            read_table(spark, f"{tmp_path}/residuals"), "local_hour", "residual"
        )
    )
    correlations = brute_force.acf(
        np.array([residual for _, residual in ordered_residuals])
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/residual_acf").drop("site"), correlations
    )
    assert jobs.run_site_forecast(spark, source, str(tmp_path), site=11).count() == 0


@pytest.mark.parametrize("order", [26, 48])
def test_saved_models_forecast_without_refitting(spark, tmp_path, order):
    values = generate_daily_cycle(200)
    source = write_parquet_input(documents(spark, *enumerate(values)), tmp_path / "in")
    jobs.run_model_fit(spark, source, str(tmp_path), order)
    forecast = brute_force.fit_ar(values[:180], order)[0] @ brute_force.build_ar_inputs(
        values, order
    )
    actual_df = jobs.run_stored_forecast(
        spark, source, f"{tmp_path}/models", str(tmp_path)
    )
    assert_rows_equal(actual_df, [(11, local(200), forecast)])


def test_model_order_exceeding_block_lookback_raises(spark):
    series_df = readings.build_hourly_series(
        readings.flatten(documents(spark, (0, 1.0), (200, 2.0)))
    )
    models_df = spark.sql("SELECT 11L AS site, array_repeat(0.1d, 49) AS coefficients")
    with pytest.raises(SparkRuntimeException, match="look back 30 steps"):
        forecast_next(forecasting.build_model_blocks(series_df), models_df).collect()


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize("given", [None, 33])
def test_backtest_uses_per_site_ar_order(spark, tmp_path, given):
    sites = {1: generate_daily_cycle(160), 2: 20 + np.sin(np.arange(120))}
    site_dfs = [
        documents(spark, *enumerate(values), site=site)
        for site, values in sites.items()
    ]
    source = write_parquet_input(site_dfs[0].union(site_dfs[1]), tmp_path / "in")
    expected = []
    for site, values in sites.items():
        train_size = len(values) * 9 // 10
        fits = {p: brute_force.fit_ar(values[:train_size], p)[1] for p in range(1, 31)}
        errors = {
            p: abs(fitted - values[p:train_size]).mean() for p, fitted in fits.items()
        }
        order = given or next(
            p for p in errors if errors[p] <= min(errors.values()) + 1e-9
        )
        predictions = brute_force.backtest_ar(values, order, train_size)
        mae = abs(values[train_size:] - predictions).mean()
        for hour, prediction in enumerate(predictions, train_size):
            expected.append((site, local(hour), order, values[hour], prediction, mae))
    assert_rows_equal(
        jobs.run_tuning(spark, source, str(tmp_path), given), expected, 1e-6
    )


@pytest.mark.parametrize(
    "first", [datetime(2024, 3, 8, 0, 30), datetime(2024, 11, 1, 0, 30)]
)
def test_dst_transitions_do_not_add_or_merge_hours(spark, tmp_path, first):
    values = generate_daily_cycle(110) + 200
    network = readings.Network("America/St_Johns", 500)
    values[5], offset_hours = values[4], (first - START) / timedelta(hours=1)
    input_readings = [
        (offset_hours + h + h % 2 * 0.99, value)
        for h, value in enumerate(values)
        if h != 5
    ]
    source = write_parquet_input(
        documents(spark, *input_readings, (offset_hours + 5, 500.0)), tmp_path / "in"
    )
    expected = []
    for hour, value in enumerate([*values, brute_force.forecast_ar(values, 40)]):
        utc_hour = first + timedelta(hours=hour)
        local_hour = (
            utc_hour.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(network.zone))
            .replace(tzinfo=None)
        )
        kind = {5: "filled", 110: "forecast"}.get(hour, "observed")
        expected.append((11, utc_hour, local_hour, kind, value))
    assert_rows_equal(
        jobs.run_network_forecast(spark, source, str(tmp_path), 40, 110, network),
        expected,
    )


def test_series_uses_only_latest_document_version(spark, tmp_path):
    write_export(
        tmp_path / "in",
        "1.jsonl",
        ("a", 11, 10),
        ("b", 11, 1),
        ("b", 11, 20),
        ("c", 11, 30),
    )
    # The malformed line is synthetic test data.
    export_dir = write_export(tmp_path / "in", "2.jsonl", ("c", 11, 500), "cut off")
    assert_rows_equal(
        jobs.run_series_from_exports(spark, export_dir, str(tmp_path)),
        [(11, local(0), 15.0, False)],
    )
    assert jobs.run_ingest(spark, export_dir, str(tmp_path)).count() == 5
    quarantine = collect_sorted_rows(read_table(spark, f"{tmp_path}/quarantine"))
    assert quarantine == [("2.jsonl", "cut off", "not a JSON object")]


def test_mirror_upserts_corrections_and_recovers_from_interrupted_write(
    spark, tmp_path
):
    output = f"{tmp_path}/out"
    first_export = write_export(tmp_path / "first", "1.jsonl", ("a", 1, 1), ("b", 1, 2))
    # The malformed line is synthetic test data.
    second_export = write_export(
        tmp_path / "second", "2.jsonl", ("a", None, None), ("b", 1, "fault")
    )
    jobs.run_mirror(spark, first_export, output, "first")
    with stop_before_publishing("latest_documents"), pytest.raises(Stopped):
        jobs.run_mirror(spark, second_export, output, "second")
    jobs.run_mirror(spark, second_export, output, "second")
    mirrored_df = jobs.run_mirror(spark, first_export, output, "first again")
    assert collect_sorted_rows(mirrored_df, "document_id", "site", "p2") == [
        ("a", None, None),
        ("b", 1, 2),
    ]
    assert read_table(spark, f"{output}/quarantine").count() == 1


def test_late_readings_update_only_affected_hours(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path))
    store.add(
        readings.flatten(documents(spark, (1, 10.0), (5, 50.0), (7, 70.0))), "first"
    )
    late_path = write_parquet_input(
        documents(spark, (1, 20.0), (3, 30.0), (0, 5.0)), tmp_path / "late"
    )
    with stop_before_publishing("running_series"), pytest.raises(Stopped):
        jobs.run_series_update(spark, late_path, str(tmp_path), "late")
    for _ in range(2):
        series_df = jobs.run_series_update(spark, late_path, str(tmp_path), "late")
    means = [5.0, 15.0, 15.0, 30.0, 30.0, 50.0, 50.0, 70.0]
    assert_rows_equal(
        series_df,
        [(11, local(h), mean, h in (2, 4, 6)) for h, mean in enumerate(means)],
    )
    assert spark.read.parquet(store.table.log.live_folders()[-1]).count() == 5
