from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyard.limits import GROUP_ROWS
from tallyard.operators.grouping import aggregate_by_keys
from tests.support import assert_rows_equal, frame, collect_sorted_rows


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
def test_aggregates_each_complete_group_exactly_once(spark, keys):
    rows = (
        [(1, "x")] * 20
        + [(None, None)] * 9
        + [(1, None), (None, "x"), (2, "y"), (2, "y")]
    )
    df = frame(spark, "a long, b string", rows)
    counts_df = aggregate_by_keys(
        df, keys, lambda subset_df: subset_df.groupBy(*keys).count()
    )
    expected = Counter(row[: len(keys)] for row in rows)
    assert_rows_equal(counts_df, [(*key, count) for key, count in expected.items()])


@pytest.mark.parametrize(
    "key", ["id", "if(id % 3 = 0, 0, id)", "if(id % 3 = 0, NULL, id)"]
)
def test_rows_per_task_stay_below_twice_the_limit(spark, set_conf, key):
    set_conf({GROUP_ROWS.key: "200"})
    df = spark.range(6000, numPartitions=10).selectExpr(f"{key} AS key")

    def count_per_task(subset_df):
        return (
            subset_df.withColumn("task", spark_partition_id())
            .groupBy("key", "task")
            .count()
        )

    rows_per_task = Counter()
    for _, task, count in collect_sorted_rows(
        aggregate_by_keys(df, ["key"], count_per_task)
    ):
        rows_per_task[task] += count
    assert rows_per_task.total() == 6000 and max(rows_per_task.values()) < 400
