import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc_nulls_last, avg, desc, spark_partition_id

from tallyard import limits
from tallyard.operators.columns import align_columns, drop_matching_columns, union_all
from tallyard.operators.joins import join_ids, join_lookup, with_group_values
from tallyard.operators.ranking import (
    first_rows,
    latest_per_key,
    slice_rows,
    with_position,
)
from tallyard.runtime import materialize
from tests.support import (
    assert_rows_equal,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize(
    ("how", "unmatched"), [("inner", []), ("left", [("alone", None)])]
)
def test_join_lookup_matches_null_keys_and_preserves_duplicates(spark, how, unmatched):
    df = frame(spark, "k string", [("hot",)] * 40 + [(None,), ("alone",)])
    lookup_df = frame(
        spark, "k string, v int", [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)]
    )
    expected = [("hot", 1), ("hot", 2)] * 40 + [(None, 3), *unmatched]
    assert_rows_equal(join_lookup(df, lookup_df, ["k"], how), expected)


def test_join_lookup_mitigates_skew_when_lookup_is_too_large_to_broadcast(
    spark, set_conf
):
    set_conf(
        {
            limits.BROADCAST_BYTES.key: "0",
            limits.GROUP_ROWS.key: "500",
            **NO_COALESCING_CONF,
        }
    )
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 60_000, numPartitions=48).selectExpr(
        "if(id % 2 = 0, 0, id) AS k"
    )
    joined_df = join_lookup(
        df, spark.range(60_000).selectExpr("int(id) AS k", "-id AS v"), ["k"]
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 15_000


def test_shuffle_join_preserves_partitioning_without_skew(spark, set_conf, capsys):
    set_conf(
        {limits.BROADCAST_BYTES.key: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = materialize(frame(spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (None, 3)]))
    lookup_df = frame(spark, "k int, b int", [(1, 5), (None, 6)])
    joined_df = join_lookup(df, lookup_df, ["k"], join=join_ids).distinct()
    assert get_physical_plan(joined_df, capsys).count("ENSURE_REQUIREMENTS") == 2
    assert collect_sorted_rows(joined_df) == [(1, 1, 5)]


def test_with_group_values_avoids_join_for_global_aggregates(spark, capsys):
    df = frame(spark, "x double", [(1.0,), (3.0,)])
    with_mean_df = with_group_values(df, df.agg(avg("x").alias("mean")), [])
    assert "Join" not in get_physical_plan(with_mean_df, capsys)
    assert_rows_equal(with_mean_df, [(1.0, 2.0), (3.0, 2.0)])


@pytest.mark.usefixtures("both_plans")
def test_positions_are_consecutive_across_partitions(spark, set_conf):
    set_conf(NO_COALESCING_CONF)
    rows = [
        (key, value)
        for key, size in (("a", 200), (None, 5), ("b", 1))
        for value in range(size)
    ]
    df = frame(spark, "k string, v int", rows)
    group_ranked_df = with_position(df, ["v"], ["k"])
    assert_rows_equal(group_ranked_df, [(key, value, value + 1) for key, value in rows])
    ranked_df = with_position(df, [desc("v"), asc_nulls_last("k")])
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0] or "z"))
    assert_rows_equal(
        ranked_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )
    assert with_position(df.filter("v < 0"), ["v"]).count() == 0


def test_first_rows_preserves_scan_parallelism(spark):
    def add_partition_id(batches):
        for batch in batches:
            yield batch.append_column(
                "task", [TaskContext.get().partitionId()] * len(batch)
            )

    df = spark.range(0, 400, numPartitions=40).mapInArrow(
        add_partition_id, "id bigint, task bigint"
    )
    assert collect_sorted_rows(first_rows(df, [desc("id")], 2)) == [
        (398, 39),
        (399, 39),
    ]


@pytest.mark.usefixtures("both_plans")
def test_slice_rows_preserves_global_positions(spark):
    df = frame(spark, "v int", [(value,) for value in range(10)])
    assert collect_sorted_rows(slice_rows(df, [desc("v")], 2, skip=3)) == [
        (5, 5),
        (6, 4),
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "only")]
    df = frame(spark, "k string, version int, v string", rows)
    assert_rows_equal(latest_per_key(df, ["k"], ["version"]), rows[1:])


def test_columns_are_matched_by_name(spark):
    df = frame(spark, "b int, a_post_eq int, id int, a int", [(1, 2, 3, 4)])
    assert drop_matching_columns(df, "post_eq").columns == ["b", "id", "a"]
    assert collect_sorted_rows(align_columns(df, ["id"], ["a", "b"])) == [(3, 4, 1)]
    assert_rows_equal(
        union_all([df.select("a", "b"), df.select("b")]), [(4, 1), (None, 1)]
    )
    with pytest.raises(ValueError, match="lacks the columns: c, d"):
        align_columns(df, ["id"], ["a", "c", "d"])
