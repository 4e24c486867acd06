"""Session settings that limit the memory use of corpus operators without affecting results."""

from pyspark.sql import DataFrame

from tallyard.limits import IntSetting

# Bytes of text that a task hashes and sorts at a time. Memory use is about 50 times this value.
CHUNK_BYTES = IntSetting("spark.tallyard.llm.shelfBytes", 4 << 20)

# Maximum size of a Bloom filter that is copied to every Python worker.
FILTER_BYTES = IntSetting("spark.tallyard.llm.filterBytes", 128 << 20)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
