"""Shared helpers for checkpointing, bounded collects and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.functions import top_level

_MAX_CONCURRENT_ACTIONS = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyard-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A checkpointed DataFrame with its row count, estimated size in bytes and custom metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]


def measure(df: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize `df`, collecting its row count, estimated size and `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = {
        "_rows": count("*"),
        "_size": F.sum(_estimate_row_bytes(df.schema)),
        **metrics,
    }
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metric_values = dict(observation.get)
    return MaterializedFrame(
        materialized_df,
        metric_values.pop("_rows"),
        metric_values.pop("_size") or 0,
        metric_values,
    )


def _estimate_row_bytes(
    schema: StructType, get_field: Callable[[str], Column] = top_level
) -> Column:
    size = lit(8 * (len(schema) + 1))
    for field in schema:
        value = get_field(field.name)
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size += zeroifnull(octet_length(value))
        elif isinstance(data_type, StructType):
            size += _estimate_row_bytes(data_type, value.getField)
        elif isinstance(getattr(data_type, "elementType", None), NumericType):
            size += 8 * zeroifnull(array_size(value))
        elif isinstance(data_type, ArrayType | MapType):
            size += zeroifnull(octet_length(to_json(value)))
    return size


def collect_if_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect `df` to the driver if it has at most `limit` rows; otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so scans need no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
