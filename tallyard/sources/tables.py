"""Read tables and validate them against a declared schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from tallyard.functions.clock import to_utc_time
from tallyard.operators.columns import require_columns, require_fields
from tallyard.runtime import run_concurrently
from tallyard.sources.commits import CommitLog
from tallyard.sources.csv_files import read_csv
from tallyard.sources.json_files import read_json
from tallyard.sources.schemas import INPUT_SCHEMAS, TIME
from tallyard.sources.store import resolve_latest_rows

CATALOG_PREFIX = "table:"
MULTILINE_PREFIX = "multiline:"


def read_table(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read `source`; given a schema, select its columns in order and fail if any are missing.

    `source` is a catalog table (`table:NAME`), `.csv` files with a header, `.json` or `.jsonl`
    lines, a table written by this library, or any other Parquet path. `multiline:PATH` reads CSV
    whose quoted fields may contain line breaks; each such file is read by a single task.
    """
    suffix = source.lower().removesuffix(".gz").rpartition(".")[2]
    if source.startswith(CATALOG_PREFIX):
        df = spark.read.table(source.removeprefix(CATALOG_PREFIX))
    elif source.startswith(MULTILINE_PREFIX):
        df = read_csv(
            spark, source.removeprefix(MULTILINE_PREFIX), schema, multiline=True
        )
    elif suffix == "csv":
        df = read_csv(spark, source, schema)
    elif suffix in ("json", "jsonl"):
        df = read_json(spark, source, schema)
    else:
        folders = [] if suffix == "parquet" else CommitLog(spark, source).live_folders()
        df = (
            resolve_latest_rows(spark.read.parquet(*folders))
            if folders
            else spark.read.parquet(source)
        )
    return df if schema is None else _conform_to_schema(df, schema, source)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its schema in `INPUT_SCHEMAS`."""
    return read_table(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, listing and validating their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def read_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    key_column: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register `tables` as temp views, run `sql`, and return the result with `key_column` first."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result_df = spark.sql(sql, dict(parameters or {}))
    require_columns(result_df, [key_column], "the query's result")
    return result_df.select(
        key_column, *(name for name in result_df.columns if name != key_column)
    )


def _conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    if df.schema == schema:
        return df
    require_fields(df.schema, schema, source)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts, has_struct_mismatch = {}, False
    for field in schema:
        if actual_types[field.name] == field.dataType:
            continue
        if isinstance(field.dataType, StructType):
            has_struct_mismatch = True
        elif (actual_types[field.name], field.dataType) == (TimestampType(), TIME):
            casts[field.name] = to_utc_time(field.name)
        else:
            casts[field.name] = col(field.name).cast(field.dataType)
    selected_df = df.withColumns(casts).select(*schema.names)
    # `to` matches struct fields by name, but prevents predicate pushdown on them.
    return selected_df.to(schema) if has_struct_mismatch else selected_df
