"""Results must not change when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext

from tallyard.models.encoding import Features
from tallyard.models.ridge import fit_ridge
from tallyard.operators.charts import box_stats
from tallyard.operators.missing import fill_proportional
from tallyard.operators.ranking import with_position
from tallyard.operators.sampling import random_split
from tallyard.runtime import make_scratch_path
from tallyard.sources.store import write_table
from tests.support import assert_rows_equal, collect_sorted_rows

OPERATORS = {
    "split": lambda df: random_split(df, ["id"], 0.2, seed=1),
    "fill": lambda df: fill_proportional(df, "k", ["id"], 1, "drawn"),
    "position": lambda df: with_position(df, ["x", "id"]),
    "box": lambda df: box_stats(df, "x", ["k"]),
    "ridge": lambda df: fit_ridge(df, Features(("x",), ("k",)), "id").terms(),
    "write": lambda df: write_table(df, make_scratch_path(df.sparkSession, "retried")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id", "string(nullif(id % 4, 0)) AS k", "sin(id) AS x"
    )
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert_rows_equal(
        OPERATORS[name](flaky_df), collect_sorted_rows(OPERATORS[name](df))
    )
