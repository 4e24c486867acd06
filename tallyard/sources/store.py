"""Parquet tables with atomic overwrite, append and upsert operations.

Appends and upserts carry a label, such as a delivery name or a streaming batch ID. Writes with
an already committed label are skipped, which makes reruns idempotent.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyard.functions import top_level
from tallyard.operators.ranking import latest_per_key
from tallyard.runtime import create_local_dataframe, run_concurrently
from tallyard.sources.commits import (
    DELTA,
    FULL,
    PART_COLUMN,
    PARTS,
    CommitLog,
    escape_glob,
)

# A partition of a `KeyedTable` is compacted into a single commit once it spans this many.
COMPACT_AT = 32


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at `path` and return a DataFrame over the written files."""

    def write(folder: str, commit_number: int) -> None:
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        if partition_by:
            _write_schema_file(df.sparkSession, folder, df.schema)

    folder = CommitLog(df.sparkSession, path).commit(write, FULL)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return stored_df.select(*map(top_level, df.columns))


def write_tables(
    spark: SparkSession, output: str, **tables: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each under its name in `output`."""

    def make_writer(name: str) -> Callable[[], DataFrame]:
        return lambda: write_table(tables[name](), f"{output}/{name}")

    return dict(
        zip(tables, run_concurrently(spark, *map(make_writer, tables)), strict=True)
    )


class MultiTableWrite:
    """A write that computes and stages rows once, then publishes them as multiple tables."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._staged = f"{output}/_staged/{uuid.uuid4().hex}"

    def add(self, rows: DataFrame, table: Column) -> None:
        """Stage the rows, partitioned by the target table name that `table` evaluates to."""
        rows.withColumn("_table", table).write.parquet(self._staged, "append", "_table")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the rows currently staged for `table`."""
        reader = self.spark.read.schema(StructType([*schema]).add("_table", "string"))
        return (
            reader.parquet(self._staged).filter(col("_table") == table).drop("_table")
        )

    def publish(self, table: str, schema: StructType) -> DataFrame:
        """Overwrite `table` with its staged files, exposing the columns of `schema`."""
        log = CommitLog(self.spark, f"{self.output}/{table}")
        staging_glob = escape_glob(self._staged)

        def write(folder: str, commit_number: int) -> None:
            create_local_dataframe(self.spark, [], schema).write.parquet(
                f"{self._staged}/_{table}"
            )
            has_rows = log.move(f"{staging_glob}/_table={table}", folder)
            # Parquet readers take a directory's schema from its summary file, if present.
            file_name = "_common_metadata" if has_rows else "empty.parquet"
            log.move(f"{staging_glob}/_{table}/part-*", f"{folder}/{file_name}")

        return self.spark.read.schema(schema).parquet(log.commit(write, FULL))


class AppendTable:
    """An append-only table written in labelled batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self.log = CommitLog(spark, path)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the rows, unless a batch with this label is already committed."""
        if not self.log.has(label):
            writer = rows.select(*self.schema.names).write
            self.log.commit(lambda folder, _: writer.parquet(folder), DELTA, label)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all batches, or only those with the given labels."""
        commits = (
            c
            for c in self.log.commits()
            if labels is None or unquote(c.label) in labels
        )
        folders = [f"{self.log.path}/{commit.folder}" for commit in commits]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the incoming rows. Reads return each key's row with the highest `version`
    values, breaking ties by latest commit. `partition` is an integer expression derived from the
    keys; each partition can be read independently and is compacted only by upserts that touch it.
    An unpartitioned table is fully rewritten every `COMPACT_AT` upserts, which suits small tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self.log = CommitLog(spark, path)
        self._rule = {"keys": list(keys), "order": [*version, "_commit"]}

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert one row per key, unless a batch with this label is already committed."""
        if self.log.has(label):
            return
        self._write(rows, DELTA, label)
        parts_to_compact = {
            part
            for part, folders in self.log.live_parts().items()
            if len(folders) >= COMPACT_AT
        }
        if parts_to_compact:
            self._write(
                self.read(parts=parts_to_compact),
                FULL if None in parts_to_compact else PARTS,
            )

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to the given partitions.

        `key_filter` is applied before deduplication and must keep all versions of a selected key.
        """
        folder_groups = self.log.live_parts(parts).values()
        if not folder_groups:
            return create_local_dataframe(self.spark, [], self.schema)
        commit_field = StructField("_commit", IntegerType(), metadata=self._rule)
        reader = self.spark.read.schema(StructType([*self.schema, commit_field]))
        stored_df = key_filter(
            reader.parquet(*(folder for folders in folder_groups for folder in folders))
        )
        return (
            resolve_latest_rows(stored_df)
            if max(map(len, folder_groups)) > 1
            else stored_df.drop("_commit")
        )

    def _write(self, rows: DataFrame, kind: str, label: str = "") -> None:
        def write(folder: str, commit_number: int) -> None:
            commit_column = lit(commit_number).alias("_commit", metadata=self._rule)
            versioned_df = rows.select(*self.schema.names, commit_column)
            if self.partition is None:
                versioned_df.write.parquet(folder)
            else:
                versioned_df.withColumn(PART_COLUMN, self.partition).write.parquet(
                    folder, partitionBy=PART_COLUMN
                )
                _write_schema_file(self.spark, folder, versioned_df.schema)

        self.log.commit(write, kind, label)


def resolve_latest_rows(stored_df: DataFrame) -> DataFrame:
    """Deduplicate `KeyedTable` rows using the `_commit` metadata; return other tables unchanged."""
    if "_commit" not in stored_df.columns:
        return stored_df
    dedup_rule = stored_df.schema["_commit"].metadata
    return latest_per_key(stored_df, dedup_rule["keys"], dedup_rule["order"]).drop(
        "_commit"
    )


def _write_schema_file(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Write a schema-only file if needed, since an empty partitioned write creates no data files."""
    if not spark.read.schema(schema).parquet(folder).inputFiles():
        create_local_dataframe(spark, [], schema).write.parquet(folder, mode="append")
