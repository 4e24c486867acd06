"""Fixtures for the corpus operator tests."""

import duckdb
import pytest

from tallyard.llm.limits import CHUNK_BYTES
from tallyard.sources.tables import input_path


@pytest.fixture
def small_shelves(set_conf):
    """Lower the chunk size so that even a tiny corpus is split into many chunks and buckets."""
    set_conf({CHUNK_BYTES.key: "20000"})


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    """Return a DuckDB connection with the sample corpus tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection
