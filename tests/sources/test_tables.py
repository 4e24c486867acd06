from datetime import datetime

import pytest
from pyspark.errors import NumberFormatException

from tallyard.operators.profile import profile_columns
from tallyard.sources.schemas import DOUBLE, LONG, SENSOR_METADATA, TEXT, TIME, struct
from tallyard.sources.tables import read_sql, read_table
from tests.support import frame, collect_sorted_rows, write_parquet_input

HOMES_SCHEMA = struct(row_no=LONG, lat_lon=TEXT, area=DOUBLE)


def write_csv_file(tmp_path, text):
    (tmp_path / "homes.csv").write_text(text)
    return str(tmp_path / "homes.csv")


def test_csv_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [
        "area,extra,lat-lon",
        'NA,x,"1,""2"""',
        *(f"{n},,null" for n in range(2, 400)),
    ]
    homes_df = read_table(
        spark, write_csv_file(tmp_path, "\n".join(lines)), HOMES_SCHEMA
    )
    assert sorted(collect_sorted_rows(homes_df)) == [
        (1, '1,"2"', None),
        *((n, None, n) for n in range(2, 400)),
    ]


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    homes_df = read_table(
        spark, write_csv_file(tmp_path, "id,area.m2,town\n1,NA,x\n2,7,N/A\n")
    )
    assert homes_df.dtypes == [
        ("id", "bigint"),
        ("area.m2", "double"),
        ("town", "string"),
    ]
    assert collect_sorted_rows(homes_df) == [(1, None, "x"), (2, 7.0, None)]
    assert ("area.m2", 0.5) in collect_sorted_rows(
        profile_columns(homes_df), "column_name", "null_share"
    )


def test_multiline_prefix_reads_quoted_newlines(spark, tmp_path):
    notes_df = read_table(
        spark, "multiline:" + write_csv_file(tmp_path, 'id,note\n1,"a\nb"\n')
    )
    assert collect_sorted_rows(notes_df) == [(1, "a\nb")]


def test_integer_columns_accept_float_notation(spark, tmp_path):
    hours_df = read_table(
        spark, write_csv_file(tmp_path, "hours\n120.0\n10\n"), struct(hours=LONG)
    )
    assert collect_sorted_rows(hours_df) == [(10,), (120,)]


def test_invalid_number_in_csv_with_explicit_schema_raises(spark, tmp_path):
    with pytest.raises(NumberFormatException):
        read_table(
            spark,
            write_csv_file(tmp_path, "row_no,lat_lon,area\n1,,big\n"),
            HOMES_SCHEMA,
        ).collect()


def test_error_lists_missing_columns(spark, tmp_path):
    parquet_path = write_parquet_input(
        spark.range(1).toDF("row_no"), tmp_path / "homes"
    )
    for source in (parquet_path, write_csv_file(tmp_path, "row_no\n1\n")):
        with pytest.raises(ValueError, match="lacks the columns: lat_lon, area"):
            read_table(spark, source, HOMES_SCHEMA)


def test_json_requires_each_column_in_at_least_one_record(spark, tmp_path):
    path = tmp_path / "homes.jsonl"
    path.write_text('{"area": 5}\n{"AREA": 6}\n')
    with pytest.raises(ValueError, match="lacks the columns: lat_lon$"):
        read_table(spark, str(path), HOMES_SCHEMA)
    path.write_text('{"area": 5}\n\n{"lat_lon": null}\n')
    assert collect_sorted_rows(read_table(spark, str(path), HOMES_SCHEMA)) == [
        (1, None, 5.0),
        (2, None, None),
    ]


def test_error_lists_missing_nested_fields(spark, tmp_path):
    documents_df = spark.sql("SELECT named_struct('measurement', 'P2') metadata")
    documents_df.write.json(f"{tmp_path}/d.jsonl")
    for source in (
        f"{tmp_path}/d.jsonl",
        write_parquet_input(documents_df, tmp_path / "d"),
    ):
        with pytest.raises(ValueError, match="lacks the columns: metadata.site"):
            read_table(spark, source, struct(metadata=SENSOR_METADATA))


def test_nested_fields_are_matched_by_name_in_every_source(spark, tmp_path):
    documents_df = spark.sql(
        "SELECT named_struct('measurement', 'P2', 'x', 0, 'site', 11) metadata"
    )
    documents_df.createOrReplaceTempView("nested_documents")
    documents_df.write.json(f"{tmp_path}/d.jsonl")
    for source in (
        "table:nested_documents",
        f"{tmp_path}/d.jsonl",
        write_parquet_input(documents_df, tmp_path / "d"),
    ):
        actual_df = read_table(spark, source, struct(metadata=SENSOR_METADATA))
        assert collect_sorted_rows(actual_df, "metadata.*") == [(11, "P2")]


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(spark, tmp_path):
    source = write_parquet_input(
        spark.sql("SELECT TIMESTAMP '2024-03-10 02:30:00.5Z' AS ts"), tmp_path / "t"
    )
    timestamps_df = read_table(spark, source, struct(ts=TIME))
    assert collect_sorted_rows(timestamps_df) == [
        (datetime(2024, 3, 10, 2, 30, 0, 500_000),)
    ]


def test_read_sql_returns_key_column_first(spark):
    tables = {"pairs": frame(spark, "v int, id int", [(5, 1), (6, 2)])}
    actual_df = read_sql(
        spark, tables, "SELECT * FROM pairs WHERE v = :v", "id", {"v": 6}
    )
    assert collect_sorted_rows(actual_df) == [(2, 6)]
    with pytest.raises(ValueError, match="lacks the columns: id"):
        read_sql(spark, tables, "SELECT v FROM pairs", "id")
