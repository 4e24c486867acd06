"""Parse JSON exports of the sensor collection into flat, typed documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tallyard.operators.ranking import latest_per_key
from tallyard.plans.sensors.readings import flatten
from tallyard.sources.json_files import parse_json_lines
from tallyard.sources.lines import get_accepted_rows
from tallyard.sources.schemas import DOUBLE, LONG, SENSOR_EXPORT, TEXT, TIME, struct

DOCUMENTS_SCHEMA = struct(
    document_id=TEXT,
    ts=TIME,
    sensor_id=LONG,
    site=LONG,
    measurement=TEXT,
    p2=DOUBLE,
    source_file=TEXT,
)

_NUM_ID_BUCKETS = 16


def id_bucket() -> Column:
    """Return the hash bucket used to partition tables for lookups by `document_id`."""
    return pmod(xxhash64("document_id"), _NUM_ID_BUCKETS)


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse export lines into document columns, with a rejection `reason` for invalid lines."""
    parsed = flatten(
        parse_json_lines(lines, SENSOR_EXPORT, required=("_id", "timestamp"))
    )
    return parsed.withColumnsRenamed(
        {"_id": "document_id", "timestamp": "ts", "P2": "p2"}
    )


def get_all_versions(parsed: DataFrame) -> DataFrame:
    """Return one document per accepted line, without deduplicating."""
    return get_accepted_rows(parsed).select(*DOCUMENTS_SCHEMA.names)


def get_latest_versions(accepted_lines: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each document; file names must sort in export order."""
    latest = latest_per_key(accepted_lines, ["document_id"], ["source_file", "line_no"])
    return latest.select(*DOCUMENTS_SCHEMA.names)
