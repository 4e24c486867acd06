import pytest
from pyspark.sql.functions import desc

from tallyard import limits
from tallyard.operators.sampling import VALIDATION, random_split, uniform_sample
from tests.support import collect_sorted_rows


def collect_validation_ids(df, seed=42):
    split_rows = collect_sorted_rows(random_split(df, ["id"], 0.2, seed))
    assert len(split_rows) == df.count()
    return {row_id for row_id, split in split_rows if split == VALIDATION}


@pytest.mark.parametrize(
    ("rows", "validating"), [(0, 0), (1, 1), (11, 3), (15, 3), (35, 7)]
)
def test_split_sizes_are_exact(spark, rows, validating):
    assert len(collect_validation_ids(spark.range(rows))) == validating


def test_split_is_uniform_and_independent_of_plan_and_partitioning(spark, set_conf):
    validation_ids = collect_validation_ids(spark.range(50_000))
    assert len(validation_ids) == 10_000
    for decile in range(10):
        assert (
            abs(sum(row_id // 5000 == decile for row_id in validation_ids) - 1000) < 120
        )
    assert collect_validation_ids(spark.range(50_000), seed=1) != validation_ids
    set_conf({limits.GROUP_ROWS.key: "2"})
    assert (
        collect_validation_ids(spark.range(50_000).orderBy(desc("id")).repartition(5))
        == validation_ids
    )


def test_sample_is_deterministic_and_capped_at_row_count(spark):
    sample = collect_sorted_rows(uniform_sample(spark.range(1000), ["id"], 50, 42))
    assert len(set(sample)) == 50
    assert (
        collect_sorted_rows(
            uniform_sample(spark.range(1000).repartition(7), ["id"], 50, 42)
        )
        == sample
    )
    assert uniform_sample(spark.range(3), ["id"], 50, 42).count() == 3
