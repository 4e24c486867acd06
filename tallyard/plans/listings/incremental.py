"""Incremental loading of prepared listings from batches of source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit
from pyspark.sql.types import StructType

from tallyard.operators.joins import join_lookup
from tallyard.plans.listings.preparation import (
    CAPITAL_APARTMENTS,
    FILE,
    PREPARED_SCHEMA,
    Market,
    prepare,
)
from tallyard.runtime import measure
from tallyard.sources.schemas import LONG, TEXT, struct
from tallyard.sources.store import AppendTable, KeyedTable

_LOADED_FILES_SCHEMA = struct(source_file=TEXT, delivery=TEXT, rows_read=LONG)


class ListingStore:
    """An append-only table of prepared listings with a `loaded_files` manifest.

    The manifest maps each source file to its current batch ID (the `delivery` column). A batch
    becomes visible only once it is committed to the manifest, so each file is replaced atomically,
    even if it yields no prepared rows. Rows from other files are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*PREPARED_SCHEMA, _LOADED_FILES_SCHEMA["delivery"]])
        self._rows = AppendTable(spark, f"{path}/delivered_listings", schema)
        self.loaded_files = KeyedTable(
            spark, f"{path}/loaded_files", _LOADED_FILES_SCHEMA, [FILE]
        )

    def add(
        self, raw_df: DataFrame, batch_id: str, market: Market = CAPITAL_APARTMENTS
    ) -> None:
        """Prepare complete files and replace their previous rows. Idempotent per `batch_id`."""
        if self.loaded_files.log.has(batch_id):
            return
        batch_id_col = lit(batch_id)
        prepared = prepare(raw_df, market=market)
        self._rows.append(prepared.rows.withColumn("delivery", batch_id_col), batch_id)
        file_counts_df = raw_df.groupBy(FILE).agg(count("*").alias("rows_read"))
        self.loaded_files.upsert(
            file_counts_df.withColumn("delivery", batch_id_col), batch_id
        )

    def read(self) -> DataFrame:
        """Read the prepared rows from each file's latest batch, skipping superseded batches."""
        manifest_df = self.loaded_files.read().drop("rows_read")
        measured_manifest = measure(manifest_df, deliveries=collect_set("delivery"))
        listings_df = self._rows.read(set(measured_manifest.metrics["deliveries"]))
        return join_lookup(listings_df, measured_manifest, [FILE, "delivery"]).drop(
            "delivery"
        )
