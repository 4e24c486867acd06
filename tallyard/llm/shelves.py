"""Distributed lookup of every n-gram in a corpus against a table as large as the corpus.

Documents are hash partitioned into chunks of a few megabytes, identified by the `shelf` column.
Each chunk sends its distinct keys as requests to hash buckets, and the responses are cogrouped
with the chunk's documents. Even a hot key reaches its bucket only once per chunk. All steps in a
plan reuse a single shuffle of the texts and are deterministic, so Spark can recompute partitions
after losing an executor.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyard.functions import top_level
from tallyard.llm.limits import CHUNK_BYTES, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 16
_CHUNKS_PER_TASK = 8
# To keep all cores busy on a small corpus, chunks can shrink to this fraction of the usual size.
_MIN_CHUNK_FRACTION = 1 / 16


@dataclass(frozen=True)
class Shelves:
    """Documents partitioned by chunk id (`shelf`), with `count` chunks and `count` hash buckets."""

    documents: DataFrame
    count: int
    partitions: int

    @classmethod
    def of(cls, documents: DataFrame, total_bytes: int) -> "Shelves":
        """Hash partition rows with `doc_id` and `text` columns into chunks.

        `total_bytes` is the sum of `estimate_row_bytes` over all rows.
        """
        size_in_chunks = total_bytes / CHUNK_BYTES.of(documents)
        parallelism = get_shuffle_partitions(documents)
        num_chunks = max(
            1,
            ceil(size_in_chunks),
            min(parallelism, ceil(size_in_chunks / _MIN_CHUNK_FRACTION)),
        )
        num_partitions = max(
            min(num_chunks, parallelism), ceil(num_chunks / _CHUNKS_PER_TASK)
        )
        partition_key = coalesce("doc_id", xxhash64("text"))
        chunked = documents.withColumn(
            "shelf", pmod(xxhash64(partition_key), num_chunks).cast("int")
        )
        return cls(
            chunked.repartitionById(num_partitions, "shelf"), num_chunks, num_partitions
        )

    def send(
        self, kernel: Callable[[pa.Table], pa.Table], payload_ddl: str
    ) -> DataFrame:
        """Apply `kernel` to each chunk's documents to produce requests."""
        by_chunk = self.documents.groupBy("shelf")
        return by_chunk.applyInArrow(
            lambda documents: kernel(documents), _message_schema(payload_ddl)
        )

    def answer(
        self,
        requests: DataFrame,
        kernel: Callable[[pa.Table], pa.Table],
        payload_ddl: str,
    ) -> DataFrame:
        """Apply `kernel` to each bucket's requests to produce responses."""
        by_bucket = self._group(requests, "bucket")
        return by_bucket.applyInArrow(
            lambda messages: kernel(messages), _message_schema(payload_ddl)
        )

    def receive(
        self,
        responses: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each chunk's documents with its responses and apply `kernel`."""
        cogrouped = self.documents.groupBy("shelf").cogroup(
            self._group(responses, "shelf")
        )
        return cogrouped.applyInArrow(
            lambda documents, messages: kernel(documents, messages), schema
        )

    def send_again(
        self,
        responses: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        payload_ddl: str,
    ) -> DataFrame:
        """Apply `kernel` to each chunk's documents and responses to produce follow-up requests."""
        return self.receive(responses, kernel, _message_schema(payload_ddl))

    def _group(self, messages: DataFrame, key: str) -> GroupedData:
        return messages.repartitionById(self.partitions, key).groupBy(key)


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a chunk, including a fixed overhead even if it has no text."""
    return zeroifnull(octet_length("text")).cast("bigint") + _ROW_OVERHEAD_BYTES


def estimate_total_bytes(documents: DataFrame) -> int:
    """Return the sum of `estimate_row_bytes` over all rows."""
    return documents.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def packed(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns` for a kernel; pack all but `text` into `row`."""
    non_text_columns = [top_level(name) for name in documents.columns if name != "text"]
    return documents.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        struct(*non_text_columns).alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def build_result_schema(
    chunks: Shelves, result_ddl: str, passthrough_column: str = "text"
) -> StructType:
    """Build a kernel's output schema: `row`, one passthrough column, then the result fields."""
    fields = [chunks.documents.schema[name] for name in ("row", passthrough_column)]
    return StructType([*fields, *StructType.fromDDL(result_ddl)])


def unpack_rows(results: DataFrame, documents: DataFrame) -> DataFrame:
    """Restore the columns of `documents` from `row` and `text`, followed by the result columns."""
    result_columns = [name for name in results.columns if name not in ("row", "text")]
    packed_columns = results.schema["row"].dataType.names
    passthrough_columns = [
        col("row")[name].alias(name) if name in packed_columns else col("text")
        for name in documents.columns
        if name.lower() not in result_columns
    ]
    return results.select(*passthrough_columns, *result_columns)


def _message_schema(payload_ddl: str) -> str:
    return f"shelf int, bucket int, {payload_ddl}"
