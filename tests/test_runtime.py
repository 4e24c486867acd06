from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyard import runtime
from tests.support import frame


def make_unconfigured_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_unconfigured_session("yarn"))


def test_configured_dir_is_used_for_checkpoints_and_scratch_tables():
    session = make_unconfigured_session("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.make_scratch_path(session, "homes").startswith(
        "hdfs:///shared/homes-"
    )
    assert session.sparkContext.folders == ["hdfs:///shared"]


def test_measure_counts_bytes_of_long_strings(spark):
    stats = runtime.measure(
        frame(spark, "x string", [("a" * 5000,), (None,)]), filled=count("x")
    )
    assert (stats.rows, stats.metrics) == (2, {"filled": 1})
    assert 5000 < stats.size < 5100


def test_measure_handles_empty_dataframe(spark):
    stats = runtime.measure(frame(spark, "x int", []), top=F.max("x"))
    assert (stats.rows, stats.size, stats.metrics) == (0, 0, {"top": None})


def test_collect_if_within_limit_returns_all_rows_or_none(spark):
    assert len(runtime.collect_if_within_limit(spark.range(5), 5)) == 5
    assert runtime.collect_if_within_limit(spark.range(6), 5) is None


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
