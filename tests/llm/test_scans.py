"""Repartitioning a scan must preserve its rows and happen only when cores would be idle."""

from tallyard.llm.scans import spread
from tests.llm import corpus
from tests.support import assert_rows_equal, write_parquet_input


def test_repartitions_only_scans_with_too_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    rows = corpus.make_edge_case_rows()
    single_file_path = write_parquet_input(
        corpus.make_texts_df(spark, rows).coalesce(1), tmp_path / "one"
    )
    repartitioned_df = spread(spark.read.parquet(single_file_path))
    assert repartitioned_df.rdd.getNumPartitions() == parallelism
    assert_rows_equal(repartitioned_df, rows)

    multi_file_df = spark.read.parquet(
        write_parquet_input(
            spark.range(0, parallelism, 1, parallelism), tmp_path / "many"
        )
    )
    assert spread(multi_file_df) is multi_file_df
