"""Shingle sets ordered by corpus frequency, and connected components of a bounded edge list."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels import parcels
from tallyard.llm.kernels.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from tallyard.llm.kernels.words import Texts, hash_shingles

_LOW_32_MASK = (1 << 32) - 1


def build_shingle_sets(
    texts: Texts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct shingle hashes and the indices of distinct (text, shingle) pairs."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    pairs = distinct(offsets_to_row_indices(offsets) << 32 | inverse)
    return unique_hashes, pairs >> 32, pairs & _LOW_32_MASK


@dataclass(frozen=True)
class SetOrdering:
    """Per-chunk steps for ordering shingle sets. A row flagged `is_copy` excludes its `doc_id`."""

    size: int
    similarity: Fraction
    buckets: int

    def count(self, documents: pa.Table) -> pa.Table:
        """Return each shingle's document frequency within the chunk, partitioned by bucket."""
        unique_hashes, _, shingle_idx = build_shingle_sets(
            _drop_duplicate_texts(documents)["text"], self.size
        )
        messages = parcels.partition_by_bucket(
            parcels.get_chunk_id(documents),
            parcels.hash_to_bucket(unique_hashes, self.buckets),
            keys=parcels.low_32_bits(unique_hashes),
            counts=np.bincount(shingle_idx).astype(np.int32),
        )
        return pa.table(messages)

    def order(self, documents: pa.Table, replies: pa.Table) -> pa.Table:
        """Return each set's size and the shingles it shares with other sets, rarest first.

        A set with too few shared shingles to reach the similarity threshold gets an empty list.
        """
        documents = _drop_duplicate_texts(documents)
        unique_hashes, row_idx, shingle_idx = build_shingle_sets(
            documents["text"], self.size
        )
        level = parcels.flatten_column(replies.sort_by("bucket"), "levels").astype(
            np.int64
        )[shingle_idx]
        sizes = np.bincount(row_idx, minlength=len(documents))
        num_shared = np.bincount(row_idx[level > 0], minlength=len(documents))
        min_overlap = -(
            -sizes * self.similarity.numerator // self.similarity.denominator
        )
        num_shared[num_shared < min_overlap] = 0

        sort_keys = np.sort(
            (row_idx << 40 | level << 32 | shingle_idx)[
                (level > 0) & (num_shared > 0)[row_idx]
            ]
        )
        shared = to_list_array(
            unique_hashes[sort_keys & _LOW_32_MASK].view(np.int64),
            lengths_to_offsets(num_shared),
        )
        return pa.table(
            {"doc_id": documents["doc_id"], "size": sizes, "shared": shared}
        )


def frequency_levels(received: pa.Table) -> pa.Table:
    """Build replies with ceil(log2(count)) per shingle, which is 0 if only one set contains it.

    Key collisions only inflate a count, equally for all sets, so no similar pair is missed.
    """
    _, totals, inverse = parcels.sum_counts(received)
    return parcels.build_replies(
        received, "keys", levels=np.ceil(np.log2(totals)).astype(np.int8)[inverse]
    )


def smallest_reachable(links: pa.Table) -> pa.Table:
    """Map each id in `high` and `low` to its component's minimum id, omitting self-mappings."""
    ids, edges = np.unique(
        [links["high"].to_numpy(), links["low"].to_numpy()], return_inverse=True
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root = root != np.arange(len(ids))
    return pa.table({"high": ids[non_root], "low": ids[root[non_root]]})


def _drop_duplicate_texts(documents: pa.Table) -> pa.Table:
    """Drop ids flagged `is_copy` and deduplicate the rest. Duplicate rows share a chunk."""
    duplicate_ids = documents.filter(documents["is_copy"])["doc_id"].combine_chunks()
    filtered = documents.filter(pc.invert(pc.is_in(documents["doc_id"], duplicate_ids)))
    if len(filtered["doc_id"].unique()) == len(filtered):
        return filtered
    return filtered.group_by(["doc_id", "text"], use_threads=False).aggregate([])
