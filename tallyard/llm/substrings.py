"""Cross-document substring deduplication using fixed-size anchor blocks."""

from pyspark.sql import DataFrame

from tallyard.llm.kernels.anchors import AnchorSearch, match_anchors, match_extensions
from tallyard.llm.shelves import (
    Shelves,
    packed,
    estimate_total_bytes,
    unpack_rows,
    build_result_schema,
)

_SOURCES_SCHEMA = "source_ids array<bigint>, source_starts array<int>"
_RESULTS_SCHEMA = """n_words bigint, n_removed bigint,
    repeats array<struct<start: int, length: int, source_id: bigint, source_start: int>>"""


def remove_repeats(documents: DataFrame, window_size: int = 50) -> DataFrame:
    """Remove every span of `window_size` words that also occurs under a smaller `doc_id`.

    1. Split each document into anchors: non-overlapping blocks of half the window size.
    2. Probe the anchor index with every sliding block of every document.
    3. Chain hits on consecutive anchors from the same source, then extend the ends word by
       word. Both sides fingerprint every extension of the anchor to a full window and are
       matched on those fingerprints. This compares a hit with all documents containing its
       anchor in one step, avoiding a pairwise blowup when millions share a passage.

    Matching is exact, uses hashes of at least 64 bits, and always runs on the original text.

    Returns every row with the deduplicated `text`, plus `n_words`, `n_removed` and `repeats`.
    `repeats` lists the maximal duplicate spans with their word offsets in this document and in
    one earlier source. Whitespace after retained words is preserved. Null, empty and short
    texts are unchanged. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are neither modified nor used as sources.
    """
    if window_size < 2:
        raise ValueError("a window needs at least two words")
    shards = Shelves.of(packed(documents), estimate_total_bytes(documents))
    search = AnchorSearch(window_size, shards.count)
    match_schema = f"keys array<bigint>, {_SOURCES_SCHEMA}"

    probes = shards.send(
        search.probe, f"probes array<int>, keys array<int>, {_SOURCES_SCHEMA}"
    )
    anchor_hits = shards.answer(
        probes, match_anchors, f"{match_schema}, shared array<boolean>"
    )
    extensions = shards.send_again(anchor_hits, search.extend, match_schema)
    extension_hits = shards.answer(extensions, match_extensions, match_schema)
    matches = anchor_hits.unionByName(extension_hits, allowMissingColumns=True)
    return unpack_rows(
        shards.receive(
            matches, search.remove, build_result_schema(shards, _RESULTS_SCHEMA)
        ),
        documents,
    )
