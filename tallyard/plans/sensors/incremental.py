"""Sensor tables that are updated incrementally from new exports and batches of readings.

Hourly data is partitioned by time block and documents by id bucket. A batch reads and rewrites
only the affected partitions, regardless of how much history is stored.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lag,
    lead,
    sequence,
)
from pyspark.sql.types import ArrayType, StructType

from tallyard.operators.autoregression import forecast_from_segments, summarise_segments
from tallyard.operators.series import combine_steps, fill_gaps, get_latest_rolling_mean
from tallyard.plans.sensors.exports import (
    DOCUMENTS_SCHEMA,
    id_bucket,
    get_latest_versions,
    parse_exports,
)
from tallyard.plans.sensors.forecasting import FORECAST_ORDER, MIN_HOURS, HOURS_PER_WEEK
from tallyard.plans.sensors.readings import (
    DEFAULT_NETWORK,
    HOURLY_LAYOUT,
    SERIES_COLUMNS,
    Network,
    hourly_means,
)
from tallyard.runtime import MaterializedFrame, materialize, measure, run_concurrently
from tallyard.sources.commits import DELTA
from tallyard.sources.lines import (
    QUARANTINE_SCHEMA,
    get_accepted_rows,
    get_rejected_lines,
)
from tallyard.sources.schemas import BOOLEAN, DOUBLE, LONG, TIME, struct
from tallyard.sources.store import AppendTable, KeyedTable

# Store each hour's count and sum so late readings can be merged without rereading earlier ones.
_HOURLY_MEANS_SCHEMA = struct(
    site=LONG, local_hour=TIME, readings=LONG, total=DOUBLE, p2=DOUBLE
)
_HOUR_KEY = ["site", "local_hour"]
_BLOCK_KEY = ["site", "block"]

BLOCK_HOURS = 6 * HOURS_PER_WEEK


class DocumentMirror:
    """Maintains the latest version of each exported document and a quarantine of rejected lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self.documents = KeyedTable(
            spark,
            f"{path}/latest_documents",
            DOCUMENTS_SCHEMA,
            ["document_id"],
            version=["source_file"],
            partition=id_bucket(),
        )

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Upsert complete export files idempotently. Older files never overwrite newer versions."""
        if self.documents.log.has(batch_id) and self.quarantine.log.has(batch_id):
            return
        parsed = materialize(parse_exports(lines))
        run_concurrently(
            self.spark,
            lambda: self.documents.upsert(
                get_latest_versions(get_accepted_rows(parsed)), batch_id
            ),
            lambda: self.quarantine.append(get_rejected_lines(parsed), batch_id),
        )


class HourlyMeans:
    """Maintains the mean PM2.5 per site and observed hour across batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        network: Network = DEFAULT_NETWORK,
        name: str = "hourly_means",
    ):
        self.network = network
        self.table = KeyedTable(
            spark, f"{path}/{name}", _HOURLY_MEANS_SCHEMA, _HOUR_KEY, partition=_block()
        )
        self.tables = [self.table]

    def add(self, readings: DataFrame, batch_id: str) -> MaterializedFrame:
        """Merge a batch idempotently and return that batch's hourly means with a `blocks` metric."""
        batch = measure(
            hourly_means(readings, self.network), blocks=collect_set(_block())
        )
        if batch.rows and not self.table.log.has(batch_id):
            existing = self.table.read(
                lambda hours: hours.join(batch.frame, _HOUR_KEY, "semi"),
                batch.metrics["blocks"],
            )
            self.table.upsert(
                combine_steps(existing.unionByName(batch.frame), HOURLY_LAYOUT),
                batch_id,
            )
        return batch

    def read(self) -> DataFrame:
        """Return the reading count and mean for each site and observed hour."""
        return self.table.read().drop("total")


class WeeklyAverages:
    """Maintains each site's latest seven-day rolling mean across batches.

    Each row also stores the site's last week of observed hours, so older history is not needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, network: Network = DEFAULT_NETWORK
    ):
        self.network = network
        recent_type = ArrayType(struct(local_hour=TIME, readings=LONG, total=DOUBLE))
        schema = struct(
            site=LONG,
            latest_hour=TIME,
            p2=DOUBLE,
            rolling_mean=DOUBLE,
            recent=recent_type,
        )
        self.table = KeyedTable(spark, f"{path}/weekly_averages", schema, ["site"])
        self.tables = [self.table]

    def add(self, readings: DataFrame, batch_id: str) -> None:
        """Update the sites present in the batch. Idempotent per `batch_id`."""
        batch = materialize(hourly_means(readings, self.network).drop("p2"))
        batch_sites = batch.select("site").distinct()
        existing = self.table.read(lambda df: df.join(batch_sites, "site", "semi"))
        hours = combine_steps(
            existing.select("site", inline("recent")).unionByName(batch), HOURLY_LAYOUT
        )
        latest = get_latest_rolling_mean(hours, HOURLY_LAYOUT, HOURS_PER_WEEK)
        self.table.upsert(
            latest.withColumnRenamed("local_hour", "latest_hour"), batch_id
        )

    def read(self) -> DataFrame:
        """Return each site's latest hour with its hourly mean and seven-day rolling mean."""
        return self.table.read().drop("recent")


class LiveForecasts:
    """Maintains each site's next-hour forecast, refitted on all batches received.

    A compact summary is stored per time block and recomputed only when that block changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        network: Network = DEFAULT_NETWORK,
        order: int = FORECAST_ORDER,
    ):
        self.order = order
        schema = struct(site=LONG, hours=LONG, forecast_hour=TIME, forecast=DOUBLE)
        summary_type = ArrayType(ArrayType(DOUBLE))
        summary_schema = struct(
            site=LONG, block=LONG, first_tick=LONG, last_tick=LONG, summary=summary_type
        )
        self.table = KeyedTable(spark, f"{path}/forecasts", schema, ["site"])
        self.hours = HourlyMeans(spark, path, network, "forecast_hours")
        self.summaries = KeyedTable(
            spark, f"{path}/forecast_blocks", summary_schema, _BLOCK_KEY
        )
        self.tables = [self.table, self.hours.table, self.summaries]

    def add(self, readings: DataFrame, batch_id: str) -> None:
        """Refit the models for the sites present in the batch. Idempotent per `batch_id`."""
        batch = self.hours.add(readings, batch_id)
        batch_blocks = batch.frame.select("site", _block()).distinct()
        hours = self.hours.table.read(
            lambda df: _filter_to_blocks(df, batch_blocks), batch.metrics["blocks"]
        )
        updated_summaries = summarise_segments(
            hours.select("*", _block()), HOURLY_LAYOUT, "block", self.order
        )
        self.summaries.upsert(updated_summaries, batch_id)
        segments = self.summaries.read(lambda df: df.join(batch_blocks, "site", "semi"))
        forecasts = forecast_from_segments(segments, HOURLY_LAYOUT, self.order)
        eligible_forecasts = forecasts.filter(
            col("length") >= max(MIN_HOURS, self.order + 1)
        )
        self.table.upsert(eligible_forecasts.toDF(*self.table.schema.names), batch_id)

    def read(self) -> DataFrame:
        """Return the series length in hours and the next-hour forecast for each modelled site."""
        return self.table.read()


class SeriesStore:
    """Maintains each site's gap-filled hourly series across batches.

    Each batch is written as one commit under its batch id, which also marks it as applied.
    `observed_blocks` indexes the blocks in which a site has readings, to locate gap boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, network: Network = DEFAULT_NETWORK
    ):
        self.network = network
        series_schema = StructType([*_HOURLY_MEANS_SCHEMA, *struct(is_filled=BOOLEAN)])
        block_schema = struct(site=LONG, block=LONG)
        self.table = KeyedTable(
            spark, f"{path}/running_series", series_schema, _HOUR_KEY, (), _block()
        )
        self.blocks = KeyedTable(
            spark, f"{path}/observed_blocks", block_schema, _BLOCK_KEY
        )

    def add(self, readings: DataFrame, batch_id: str) -> None:
        """Merge new and late-arriving readings, upserting only new or changed hours."""
        self._list_blocks()
        if self.table.log.has(batch_id):
            return
        batch = materialize(hourly_means(readings, self.network))
        required_blocks = measure(
            self._surroundings(batch), blocks=collect_set("block")
        )
        existing = materialize(
            self.table.read(
                lambda hours: _filter_to_blocks(hours, required_blocks.frame),
                required_blocks.metrics["blocks"],
            )
        )
        observed = existing.filter("NOT is_filled").drop("is_filled").unionByName(batch)
        merged = combine_steps(observed, HOURLY_LAYOUT).select("*", _block())
        segments = merged.join(required_blocks.frame, _BLOCK_KEY).drop("block")
        filled = fill_gaps(
            segments, replace(HOURLY_LAYOUT, keys=("site", "around"))
        ).fillna({"readings": 0})
        changed = filled.join(existing, [*_HOUR_KEY, "readings", "p2"], "anti")
        self.table.upsert(changed.dropDuplicates(_HOUR_KEY), batch_id)

    def read(self) -> DataFrame:
        """Return the stored hourly series."""
        return self.table.read().select(*SERIES_COLUMNS)

    def _list_blocks(self) -> None:
        """Update the `observed_blocks` index from the hours in the latest delta commit."""
        for commit in [
            commit for commit in self.table.log.commits() if commit.kind == DELTA
        ][-1:]:
            reader = self.table.spark.read.schema(self.table.schema)
            hours = reader.parquet(f"{self.table.log.path}/{commit.folder}").filter(
                "NOT is_filled"
            )
            self.blocks.upsert(hours.select("site", _block()).distinct(), commit.folder)

    def _surroundings(self, batch: DataFrame) -> DataFrame:
        """Expand each batch block (`around`) to the `block` range out to its nearest observed neighbours."""
        batch_blocks = batch.select("site", _block()).distinct()
        observed_blocks = self.blocks.read(
            lambda df: df.join(batch_blocks, "site", "semi")
        )
        all_blocks = observed_blocks.unionByName(
            batch_blocks.selectExpr("*", "block AS around"), True
        )
        site_window = Window.partitionBy("site").orderBy("block")
        bounds = (
            coalesce(offset_fn("block").over(site_window), "block")
            for offset_fn in (lag, lead)
        )
        return (
            all_blocks.groupBy(*_BLOCK_KEY)
            .agg(F.max("around").alias("around"))
            .withColumn("blocks", sequence(*bounds))
            .filter("around IS NOT NULL")
            .select("site", "around", explode("blocks").alias("block"))
        )


def _block() -> Column:
    return floor(HOURLY_LAYOUT.tick() / BLOCK_HOURS).alias("block")


def _filter_to_blocks(hours: DataFrame, blocks: DataFrame) -> DataFrame:
    return hours.select("*", _block()).join(blocks, _BLOCK_KEY, "semi").drop("block")
