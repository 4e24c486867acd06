"""Helpers for Parquet file stream sources and foreachBatch sinks."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import zip_longest
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.columns import require_fields
from tallyard.runtime import run_concurrently
from tallyard.sources.commits import CommitLog, escape_glob
from tallyard.sources.store import AppendTable, KeyedTable

_LABEL_PREFIX = "stream-"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without `interval`, the query processes all available files and stops. With an interval such
    as '1 minute', it keeps polling for new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def source_options(self) -> dict[str, object]:
        """Return file source options, overriding the default that skips files over a week old."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return {"maxFileAge": "36500d", **rate_limit}

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read Parquet files in a directory and its subdirectories as a streaming DataFrame.

    If files already exist, one is checked for missing columns to fail before the query starts.
    """
    try:
        require_fields(
            spark.read.parquet(input_dir, recursiveFileLookup=True).schema,
            schema,
            input_dir,
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema).options(**trigger_config.source_options())
    return reader.parquet(input_dir, recursiveFileLookup=True)


def for_each_batch(
    stream_df: DataFrame,
    tables: Sequence[AppendTable | KeyedTable],
    trigger_config: TriggerConfig,
    batch_handler: Callable[[DataFrame, str], object],
    schemas: Sequence[StructType] = (),
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its commit label.

    The label is stable across replays. `tables` are the tables that `batch_handler` writes to.
    The checkpoint is stored inside the first, so streams sharing an output directory do not
    collide. The query fails before writing the batch if a table was written under a different
    checkpoint, or if a file is missing a column required by its source's entry in `schemas`.
    """
    checkpoint_dir = f"{tables[0].log.path}/_progress"

    @cache
    def validate_table_ownership(owner: str) -> None:
        for table in tables:
            _validate_log_owner(table.log, owner)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = stream_df.sparkSession
        owner = _LABEL_PREFIX + spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        validate_table_ownership(owner)
        files = _iter_batch_files(spark, checkpoint_dir, batch_id) if schemas else ()
        run_concurrently(
            spark,
            *(
                partial(_validate_file_schema, spark, path, schemas[i])
                for i, path in files
            ),
        )
        batch_handler(batch_df, f"{owner}-{batch_id}")

    writer = stream_df.writeStream.trigger(**trigger_config.trigger()).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.outputMode("update").foreachBatch(process_batch).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _validate_log_owner(log: CommitLog, owner: str) -> None:
    for commit in log.commits():
        if commit.label.startswith(_LABEL_PREFIX) and not commit.label.startswith(
            owner
        ):
            raise ValueError(
                f"{log.path} was filled by another stream, or its progress is lost"
            )


def _iter_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> Iterator[tuple[int, str]]:
    """Yield (source index, path) for each file in a micro-batch, from Spark's write-ahead logs."""

    def read_log_entries(name: str) -> list[str]:
        return (
            spark.read.text(f"{checkpoint_dir}/{name}", wholetext=True)
            .first()[0]
            .splitlines()[1:]
        )

    offsets = read_log_entries(f"offsets/{batch_id}")[1:]
    prev_offsets = (
        read_log_entries(f"offsets/{batch_id - 1}")[1:]
        if batch_id and len(offsets) > 1
        else []
    )
    for source, (offset, prev_offset) in enumerate(
        zip_longest(offsets, prev_offsets, fillvalue="-")
    ):
        if offset != prev_offset:
            log_offset = json.loads(offset)["logOffset"]
            entries = map(
                json.loads,
                read_log_entries(
                    f"sources/{source}/{{{log_offset},{log_offset}.compact}}"
                ),
            )
            yield from (
                (source, unquote(e["path"]))
                for e in entries
                if e["batchId"] == log_offset
            )


def _validate_file_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    require_fields(spark.read.parquet(escape_glob(path)).schema, schema, path)
