"""Test incremental series spanning many time blocks and batches against the batch computation."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrameReader

from tallyard.plans.sensors import incremental, readings
from tallyard.plans.sensors.incremental import (
    BLOCK_HOURS,
    HourlyMeans,
    LiveForecasts,
    SeriesStore,
)
from tallyard.sources.store import COMPACT_AT
from tallyard.streaming.inbox import TriggerConfig
from tallyard.streaming.sensors import start_hourly_means
from tests import brute_force
from tests.samples import generate_daily_cycle, documents
from tests.support import assert_rows_equal, collect_sorted_rows


def batch(spark, *values):
    return readings.flatten(documents(spark, *values))


@contextmanager
def blocks_read():
    """Yield a set that records which block partitions are read within the context."""
    read_blocks = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        read_blocks.update(
            int(path.rpartition("=")[2]) for path in paths if "/_part=" in path
        )
        return original_parquet(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", parquet_spy):
        yield read_blocks


@pytest.mark.parametrize("kind", [HourlyMeans, SeriesStore, LiveForecasts])
def test_adding_one_hour_does_not_read_or_rewrite_old_partitions(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    last_hour = 20 * BLOCK_HOURS
    hourly_table = store.hours.table if kind is LiveForecasts else store.table
    store.add(
        batch(spark, *((hour, hour % 7.0) for hour in range(last_hour, 0, -50))),
        "history",
    )
    parts_before = hourly_table.log.live_parts()
    with blocks_read() as read_blocks:
        store.add(batch(spark, (last_hour + 1, 5.0)), "one hour")
    written_blocks = {
        block
        for block, live in hourly_table.log.live_parts().items()
        if live != parts_before[block]
    }
    assert len(parts_before) > 20 and written_blocks == {max(parts_before)}
    assert written_blocks <= read_blocks <= {max(parts_before), max(parts_before) - 1}


def test_out_of_order_batches_across_blocks_and_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "BLOCK_HOURS", 40)
    values = generate_daily_cycle(700)
    batch_hours = [
        range(200, 300),
        [650, 90, 91],
        [470, 255, 5],
        [],
        [*range(300, 380, 2), 699, 471],
    ]
    series = SeriesStore(spark, str(tmp_path))
    forecasts = LiveForecasts(spark, str(tmp_path))
    for batch_id, hours in enumerate(batch_hours):
        for store in (series, forecasts):
            store.add(
                batch(spark, *((h, values[h] + batch_id) for h in hours)),
                f"batch {batch_id}",
            )
    input_readings = [
        (h, values[h] + batch_id)
        for batch_id, hours in enumerate(batch_hours)
        for h in hours
    ]
    expected = sorted(
        collect_sorted_rows(
            readings.build_hourly_series(batch(spark, *input_readings)),
            *series.read().columns,
        )
    )
    assert_rows_equal(series.read(), expected)
    forecast = brute_force.forecast_ar(np.array([row[2] for row in expected]), 26)
    assert_rows_equal(forecasts.read().select("hours", "forecast"), [(695, forecast)])


def test_stream_exceeding_compaction_threshold_matches_batch_result(spark, tmp_path):
    input_readings = [
        (i % 3 * (1 + BLOCK_HOURS * (i == 1)), i + 0.5) for i in range(35)
    ]
    input_dir = tmp_path / "in"
    output = f"{tmp_path}/out"
    documents(spark, *input_readings).write.option("maxRecordsPerFile", 1).parquet(
        str(input_dir)
    )
    start_hourly_means(
        spark, str(input_dir), output, TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    means = HourlyMeans(spark, output)
    assert (
        len(means.table.log.commits())
        > COMPACT_AT
        > len(means.table.log.live_folders())
    )
    assert_rows_equal(
        means.read(),
        collect_sorted_rows(
            readings.hourly_means(batch(spark, *input_readings)).drop("total")
        ),
    )
