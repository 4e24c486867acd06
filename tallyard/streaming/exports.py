"""Streaming ingestion and counting of sensor documents from JSON exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.columns import union_all
from tallyard.operators.joins import join_groups, join_lookup
from tallyard.plans.sensors.exports import (
    DOCUMENTS_SCHEMA,
    get_all_versions,
    id_bucket,
    parse_exports,
)
from tallyard.runtime import materialize, measure, run_concurrently
from tallyard.sources.lines import QUARANTINE_SCHEMA, get_rejected_lines, stream_lines
from tallyard.sources.schemas import LONG, TEXT, TIME, struct
from tallyard.sources.store import AppendTable, KeyedTable
from tallyard.streaming.inbox import AVAILABLE_NOW, TriggerConfig, for_each_batch

_GROUP_KEYS = ["site", "measurement"]
_SEEN_IDS_SCHEMA = struct(site=LONG, measurement=TEXT, document_id=TEXT)
_COUNTS_SCHEMA = struct(
    site=LONG,
    measurement=TEXT,
    line_count=LONG,
    documents=LONG,
    first_ts=TIME,
    last_ts=TIME,
)


class ExportArchive:
    """Stores accepted `documents`, `quarantined_lines`, and running `counts` by site and measurement.

    New documents are detected by a lookup in `seen_ids`, a narrow table partitioned by ID bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.counts = KeyedTable(spark, f"{path}/counts", _COUNTS_SCHEMA, _GROUP_KEYS)
        self.documents = AppendTable(spark, f"{path}/documents", DOCUMENTS_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{path}/quarantined_lines", QUARANTINE_SCHEMA
        )
        self.seen = KeyedTable(
            spark,
            f"{path}/seen_ids",
            _SEEN_IDS_SCHEMA,
            _SEEN_IDS_SCHEMA.names,
            partition=id_bucket(),
        )
        self.tables = [self.counts, self.documents, self.quarantine, self.seen]

    def add(self, lines_df: DataFrame, label: str) -> None:
        """Ingest a batch of export lines, using `label` as the idempotency key."""
        parsed_df = materialize(parse_exports(lines_df))
        documents_df = get_all_versions(parsed_df)
        run_concurrently(
            self.spark,
            lambda: self._count(documents_df, label),
            lambda: self.documents.append(documents_df, label),
            lambda: self.quarantine.append(get_rejected_lines(parsed_df), label),
        )

    def _count(self, documents_df: DataFrame, label: str) -> None:
        batch_ids = measure(
            documents_df.select(*_SEEN_IDS_SCHEMA.names).distinct(),
            buckets=collect_set(id_bucket()),
        )
        seen_ids_df = self.seen.read(
            lambda df: join_lookup(df, batch_ids, _SEEN_IDS_SCHEMA.names, "semi"),
            batch_ids.metrics["buckets"],
        )
        new_ids_df = materialize(
            join_groups(batch_ids.frame, seen_ids_df, _SEEN_IDS_SCHEMA.names, "anti")
        )
        self.counts.upsert(self._counts_with(documents_df, new_ids_df), label)
        # Upsert the IDs last: the counts treat every ID in this table as seen in an earlier batch.
        self.seen.upsert(
            new_ids_df.repartitionByRange(id_bucket(), "document_id"), label
        )

    def _counts_with(self, documents_df: DataFrame, new_ids_df: DataFrame) -> DataFrame:
        line_counts_df = documents_df.selectExpr(
            *_GROUP_KEYS, "1 AS line_count", "ts AS first_ts", "ts AS last_ts"
        )
        groups_df = documents_df.select(*_GROUP_KEYS).distinct()
        current_counts_df = self.counts.read(
            lambda df: join_groups(df, groups_df, _GROUP_KEYS, "semi")
        )
        return (
            union_all(
                [
                    current_counts_df,
                    line_counts_df,
                    new_ids_df.selectExpr(*_GROUP_KEYS, "1 AS documents"),
                ]
            )
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("documents").alias("documents"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )


def start_export_counts(
    spark: SparkSession, inbox: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that stores documents from incoming JSON exports and updates their `counts`."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ExportArchive(batch_df.sparkSession, output).add(batch_df, label)

    stream_df = stream_lines(spark, inbox, **pace.source_options())
    return for_each_batch(
        stream_df, ExportArchive(spark, output).tables, pace, process_batch
    )
