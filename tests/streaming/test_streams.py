"""Streams that fail mid-batch and restart must produce the same results as uninterrupted runs."""

import math
import os
import shutil
import time

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import struct

from tallyard.models.encoding import fit_ordinal_codes
from tallyard.models.tree import TreeInput
from tallyard.plans.buildings.classifiers import FEATURES
from tallyard.plans.listings.preparation import PREPARED_SCHEMA, PRICE
from tallyard.plans.listings.pricing import fit_price_model
from tallyard.plans.sensors.incremental import (
    HourlyMeans,
    LiveForecasts,
    WeeklyAverages,
)
from tallyard.plans.sensors.readings import Network
from tallyard.sources import schemas
from tallyard.sources.tables import read_table
from tallyard.streaming import exports, monitors, scoring, sensors
from tallyard.streaming.inbox import TriggerConfig, await_streams
from tests import brute_force
from tests.samples import (
    DEFAULT_HOME,
    START,
    generate_daily_cycle,
    documents,
    write_export,
    local,
)
from tests.support import (
    assert_rows_equal,
    make_records_df,
    collect_sorted_rows,
    stop_before_publishing,
    write_parquet_input,
)


def run_with_restart(start_query, table):
    with stop_before_publishing(table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def remove_last_commit(table_path):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = table_path / "_progress" / "commits"
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_hourly_means_count_late_readings_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def start_query():
        return sensors.start_hourly_means(
            spark, str(input_dir), str(output_dir), TriggerConfig(files_per_batch=1)
        )

    write_parquet_input(documents(spark, (0, 10.0), (900, 7.0)).coalesce(1), input_dir)
    start_query().awaitTermination()
    write_parquet_input(
        documents(spark, (0.5, 20.0), (0.5, 30.0), (1, 100.0)), input_dir
    )
    run_with_restart(start_query, "hourly_means")
    remove_last_commit(output_dir / "hourly_means")
    start_query().awaitTermination()
    expected = [(11, local(0), 3, 20.0), (11, local(900), 1, 7.0)]
    assert_rows_equal(HourlyMeans(spark, str(output_dir)).read(), expected)


def test_processing_time_stream_starts_on_empty_dir_and_ingests_old_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    query = sensors.start_hourly_means(
        spark, str(input_dir), output_dir, TriggerConfig(interval="1 second")
    )
    try:
        for name, p2, mtime in (("new", 10.0, time.time()), ("old", 20.0, 1e9)):
            write_parquet_input(documents(spark, (0, p2)).coalesce(1), tmp_path / name)
            (part_file,) = (tmp_path / name).glob("part-*")
            os.utime(part_file, (mtime, mtime))
            part_file.rename(input_dir / f"{name}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(HourlyMeans(spark, output_dir).read(), [(11, local(0), 2, 15.0)])


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    input_dir = write_parquet_input(
        documents(spark, (0, 1.0)).drop("p2"), tmp_path / "in"
    )
    with pytest.raises(ValueError, match="lacks the columns: p2"):
        sensors.start_hourly_means(spark, input_dir, f"{tmp_path}/out")


@pytest.mark.parametrize("absent", ["p2", "metadata.site"])
def test_stream_fails_on_later_file_with_missing_column(spark, tmp_path, absent):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    readings_df = documents(spark, (0, 1.0))
    write_parquet_input(readings_df, input_dir / "a")
    sensors.start_hourly_means(spark, str(input_dir), output_dir).awaitTermination()
    missing_column_df = readings_df.select(
        struct("*").dropFields(absent).alias("all")
    ).select("all.*")
    write_parquet_input(missing_column_df, input_dir / "b [new] 100%")
    with pytest.raises(StreamingQueryException, match=f"lacks the columns: {absent}"):
        sensors.start_hourly_means(spark, str(input_dir), output_dir).awaitTermination()


def test_streams_sharing_output_dir_use_separate_checkpoints(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = write_parquet_input(
        documents(spark, *enumerate(generate_daily_cycle(120))), tmp_path / "in"
    )
    start_funcs = (
        sensors.start_hourly_means,
        sensors.start_weekly_averages,
        sensors.start_forecasts,
    )
    await_streams(
        [start_query(spark, input_dir, output_dir) for start_query in start_funcs]
    )
    assert (
        collect_sorted_rows(HourlyMeans(spark, output_dir).read(), "readings")
        == [(1,)] * 120
    )
    assert WeeklyAverages(spark, output_dir).read().count() == 1
    assert LiveForecasts(spark, output_dir).read().count() == 1


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path):
    input_dir = write_parquet_input(documents(spark, (0, 1.0)), tmp_path / "in")
    sensors.start_hourly_means(spark, input_dir, f"{tmp_path}/out").awaitTermination()
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(StreamingQueryException, match="filled by another stream"):
        sensors.start_hourly_means(
            spark, input_dir, f"{tmp_path}/copy"
        ).awaitTermination()


def test_late_reading_before_weekly_window_updates_forward_filled_hours(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"

    def start_query():
        return sensors.start_weekly_averages(spark, str(input_dir), output_dir)

    write_parquet_input(
        documents(spark, (0, 10.0), (400, 40.0)).union(
            documents(spark, (1, 1.0), site=2)
        ),
        input_dir,
    )
    start_query().awaitTermination()
    write_parquet_input(documents(spark, (5, 20.0)), input_dir)
    run_with_restart(start_query, "weekly_averages")
    expected = [(11, local(400), 40.0, (167 * 20 + 40) / 168), (2, local(1), 1.0, None)]
    assert_rows_equal(WeeklyAverages(spark, output_dir).read(), expected)


def test_forecasts_handle_out_of_order_readings(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    values = generate_daily_cycle(150)
    readings = list(enumerate(values))
    write_parquet_input(
        documents(spark, *readings[::2]).union(documents(spark, (1, 1.0), site=2)),
        input_dir,
    )
    sensors.start_forecasts(spark, str(input_dir), output_dir).awaitTermination()
    write_parquet_input(documents(spark, *readings[1::2]), input_dir)
    run_with_restart(
        lambda: sensors.start_forecasts(spark, str(input_dir), output_dir), "forecasts"
    )
    expected = [(11, 150, local(150), brute_force.forecast_ar(values, 26))]
    assert_rows_equal(LiveForecasts(spark, output_dir).read(), expected)


def test_forecast_stream_supports_custom_network_and_ar_order(spark, tmp_path):
    values = generate_daily_cycle(150) + 200
    output_dir = f"{tmp_path}/out"
    input_dir = write_parquet_input(
        documents(spark, *enumerate(values)), tmp_path / "in"
    )
    await_streams(
        [
            sensors.start_forecasts(
                spark, input_dir, output_dir, TriggerConfig(), Network("UTC", 500), 40
            )
        ]
    )
    expected = [(11, 150, local(150 - 3), brute_force.forecast_ar(values, 40))]
    assert_rows_equal(LiveForecasts(spark, output_dir).read(), expected)


@pytest.mark.parametrize("stopped_table", ["counts", "documents"])
def test_reexported_document_is_counted_once(spark, tmp_path, stopped_table):
    input_dir = write_export(
        tmp_path / "in", "1.jsonl", ("a", 1, 1), ("a", 1, 2), ("b", None, 1)
    )
    output_dir = f"{tmp_path}/out"
    exports.start_export_counts(spark, input_dir, output_dir).awaitTermination()
    # The malformed line is synthetic test data.
    write_export(tmp_path / "in", "2.jsonl", ("b", None, 2), ("a", None, 1), "cut off")
    run_with_restart(
        lambda: exports.start_export_counts(spark, input_dir, output_dir), stopped_table
    )
    archive = exports.ExportArchive(spark, output_dir)
    assert_rows_equal(
        archive.counts.read(),
        [(1, "P2", 2, 1, START, START), (None, "P2", 3, 2, START, START)],
    )
    assert (archive.documents.read().count(), archive.quarantine.read().count()) == (
        5,
        1,
    )


def test_market_prices_merge_both_feeds(spark, tmp_path):
    usd_dir = tmp_path / "usd"
    brl_dir = tmp_path / "brl"
    output_dir = tmp_path / "out"

    def run_streams():
        for query in monitors.start_market_prices(
            spark, str(usd_dir), str(brl_dir), str(output_dir), rate=2.0
        ):
            query.awaitTermination()

    write_parquet_input(
        make_records_df(
            spark, schemas.HOME_FEED_USD, DEFAULT_HOME, {}, {"price_usd": "ask"}
        ),
        usd_dir,
    )
    write_parquet_input(
        make_records_df(spark, schemas.HOME_FEED_BRL, DEFAULT_HOME, {"area_m2": 80.0}),
        brl_dir,
    )
    run_streams()
    remove_last_commit(output_dir / "state_prices")
    new_records = [{"area_m2": 60.0}, {"place_with_parent_names": "|"}]
    write_parquet_input(
        make_records_df(spark, schemas.HOME_FEED_USD, DEFAULT_HOME, *new_records),
        usd_dir,
    )
    run_streams()
    correlation = np.corrcoef([50, 80, 60], [1000, 4000, 1000])[0, 1]
    assert_rows_equal(
        monitors.get_market_prices_table(spark, str(output_dir)).read(),
        [
            ("South", "Rio Grande do Sul", 3, 2000.0, correlation),
            ("South", None, 1, 1000.0, None),
        ],
    )
    assert collect_sorted_rows(
        read_table(spark, f"{output_dir}/quarantine"), "reason"
    ) == [("bad_price",)]


def test_null_shares_accumulate_across_batches(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"

    def start_query():
        return monitors.start_null_shares(spark, str(input_dir), output_dir)

    write_parquet_input(make_records_df(spark, schemas.CANDIDATES, {}), input_dir)
    start_query().awaitTermination()
    assert monitors.null_shares(spark, output_dir).read().count() == 0
    write_parquet_input(
        make_records_df(spark, schemas.CANDIDATES, {}, {"job_change": math.nan}),
        input_dir,
    )
    start_query().awaitTermination()
    write_parquet_input(
        make_records_df(spark, schemas.CANDIDATES, {}, {"job_change": 0.0}, {}),
        input_dir,
    )
    run_with_restart(start_query, "null_shares")
    null_stats = collect_sorted_rows(monitors.null_shares(spark, output_dir).read())
    assert len(null_stats) == 14
    assert ("job_change", 3, 2, 0.6667) in null_stats


def score_in_two_runs(spark, tmp_path, start_query, schema, first_row, second_row):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for row in (first_row, second_row):
        write_parquet_input(
            make_records_df(spark, schema, {}, row).select(*reversed(schema.names)),
            input_dir,
        )
        start_query(
            spark, f"{tmp_path}/model", str(input_dir), str(output_dir)
        ).awaitTermination()
        (table_path,) = output_dir.iterdir()
        remove_last_commit(table_path)
    return read_table(spark, str(table_path))


@pytest.mark.usefixtures("both_plans")
def test_each_apartment_is_scored_exactly_once(spark, tmp_path):
    train_rows = [{"borough": "a", PRICE: 100.0}, {"borough": None, PRICE: 300.0}]
    fit_price_model(make_records_df(spark, PREPARED_SCHEMA, {}, *train_rows)).save(
        f"{tmp_path}/model"
    )
    scoring_rows = [{"row_no": 1, "borough": None}, {"row_no": 2, "borough": "unseen"}]
    predictions_df = score_in_two_runs(
        spark,
        tmp_path,
        scoring.start_price_scoring,
        schemas.APARTMENT_SCORING,
        *scoring_rows,
    )
    assert_rows_equal(predictions_df, [(1, 250.0), (2, 200.0)])


def test_each_building_is_classified_exactly_once(spark, tmp_path):
    train_rows = [{"b_id": 1, "roof_type": "tin"}, {"b_id": 2, "roof_type": "slate"}]
    train_df = make_records_df(
        spark, schemas.BUILDING_SCORING, {}, *train_rows
    ).selectExpr("*", "b_id - 1 AS y")
    ordinal_codes = fit_ordinal_codes(train_df, FEATURES.texts, "b_id")
    TreeInput.of(train_df, FEATURES, "y", ordinal_codes).grow(2).save(
        f"{tmp_path}/model"
    )
    scoring_rows = [
        {"row_no": 1, "roof_type": "slate"},
        {"row_no": 2, "b_id": 5, "roof_type": "unseen"},
    ]
    predictions_df = score_in_two_runs(
        spark,
        tmp_path,
        scoring.start_damage_scoring,
        schemas.BUILDING_SCORING,
        *scoring_rows,
    )
    assert_rows_equal(predictions_df, [(1, None, 1), (2, 5, 0)])
