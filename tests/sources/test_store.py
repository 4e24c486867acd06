import pytest
from pyspark.sql.functions import length

from tallyard.sources import store
from tallyard.sources.schemas import INT, TEXT, struct
from tallyard.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    stop_before_publishing,
)

NOTES_SCHEMA = struct(k=TEXT, version=INT, note=TEXT)


def notes(spark, *rows):
    return frame(spark, NOTES_SCHEMA, rows)


def test_rerun_overwrites_table_atomically(spark, tmp_path):
    path = f"{tmp_path}/notes"
    store.write_table(notes(spark, ("a", 1, "first")), path)
    store.write_table(read_table(spark, path).replace("first", "second"), path)
    with stop_before_publishing("notes"), pytest.raises(Stopped):
        store.write_table(notes(spark, ("a", 1, "third")), path)
    assert collect_sorted_rows(read_table(spark, path)) == [("a", 1, "second")]


def test_single_partition_can_be_read_directly(spark, tmp_path):
    rows = [("a", 1, "x"), ("b", 2, "y")]
    assert_rows_equal(
        store.write_table(notes(spark, *rows), str(tmp_path), ["k"]), rows
    )
    (partition_dir,) = tmp_path.glob("*/k=b")
    assert collect_sorted_rows(spark.read.parquet(str(partition_dir))) == [(2, "y")]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = store.AppendTable(spark, f"{tmp_path}/notes", NOTES_SCHEMA)
    batch_df = notes(spark, ("a", 1, "x"))
    with stop_before_publishing("notes"), pytest.raises(Stopped):
        table.append(batch_df, "day 1/2: a-b")
    assert table.read().count() == 0
    for label in ("day 1/2: a-b", "day 1/2: a-b", "day 2"):
        table.append(batch_df, label)
    assert collect_sorted_rows(table.read()) == [("a", 1, "x")] * 2


@pytest.mark.parametrize("compact_at", [2, 32])
def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(
    spark, tmp_path, monkeypatch, compact_at
):
    monkeypatch.setattr(store, "COMPACT_AT", compact_at)
    table = store.KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["k"], version=["version"]
    )
    table.upsert(notes(spark, ("a", 2, "new"), ("b", 1, "x"), (None, 1, "x")), "first")
    table.upsert(notes(spark, ("a", 1, "old"), ("b", 1, None)), "second")
    table.upsert(notes(spark, (None, 1, "y"), ("c", 1, "z")), "third")
    table.upsert(notes(spark, ("b", 9, "repeated label")), "first")
    expected = [("a", 2, "new"), ("b", 1, None), ("c", 1, "z"), (None, 1, "y")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(read_table(spark, str(tmp_path)), expected)
    assert len(table.log.live_folders()) < compact_at


def test_empty_partitioned_table_can_be_read_back(spark, tmp_path):
    store.write_table(notes(spark), str(tmp_path), ["k"])
    assert read_table(spark, str(tmp_path), NOTES_SCHEMA).collect() == []


def test_only_modified_partitions_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AT", 3)
    table = store.KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["k"], partition=-length("k")
    )
    table.upsert(notes(spark), "nothing")
    assert read_table(spark, str(tmp_path)).collect() == []
    table.upsert(notes(spark, ("a", 0, "x"), ("b", 0, "x"), ("old", 0, "x")), "first")
    unmodified_dirs = table.log.live_folders([-3])
    with stop_before_publishing(tmp_path.name), pytest.raises(Stopped):
        table.upsert(notes(spark, ("old", 9, "lost")), "stopped")
    for version in (1, 2, 3):
        table.upsert(notes(spark, ("a", version, "y")), f"update {version}")
    assert (
        table.log.live_folders([-3]) == unmodified_dirs
        and len(table.log.live_folders([-1])) == 2
    )
    assert_rows_equal(table.read(parts=[-1]), [("a", 3, "y"), ("b", 0, "x")])
    assert_rows_equal(
        read_table(spark, str(tmp_path)),
        [("a", 3, "y"), ("b", 0, "x"), ("old", 0, "x")],
    )
