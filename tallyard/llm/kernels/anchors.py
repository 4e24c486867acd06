"""Detect duplicate spans across documents using fixed-size word blocks as anchors.

If a source document is split into blocks of half a window, any duplicate span of `window` words
contains at least one complete block. A location is a (document ID, word position) pair; the
smallest location is treated as the first occurrence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels import parcels
from tallyard.llm.kernels.arrays import (
    intervals_to_mask,
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    to_list_array,
)
from tallyard.llm.kernels.words import hash_runs, split_words


class _Matches(NamedTuple):
    """Word spans in a chunk, each with its matching location in an earlier document."""

    start: np.ndarray
    end: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray

    def take(self, selection: np.ndarray) -> "_Matches":
        return _Matches(*(column[selection] for column in self))


class _DocumentChunk:
    """A tokenized chunk, sorted by `doc_id` so a key's first index is its earliest location."""

    def __init__(self, documents: pa.Table, window: int):
        self.number = parcels.get_chunk_id(documents)
        self.documents = documents.sort_by("doc_id")
        self.words = split_words(self.documents["text"])
        self.owner = offsets_to_row_indices(self.words.offsets)
        ids = self.documents["doc_id"]
        self.ids = ids.fill_null(0).to_numpy()
        self.compared = ids.is_valid().to_numpy() & (self.words.counts >= window)

    def starts(self, length: int) -> np.ndarray:
        """Return the start index of each `length`-word n-gram in documents eligible to match."""
        counts = np.where(self.compared, self.words.counts - length + 1, 0)
        return concat_ranges(self.words.offsets[:-1], counts)

    def doc_id(self, word_idx: np.ndarray) -> np.ndarray:
        return self.ids[self.owner[word_idx]]

    def place(self, word_idx: np.ndarray) -> np.ndarray:
        return (word_idx - self.words.offsets[self.owner[word_idx]]).astype(np.int32)

    def locations(self, word_idx: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "source_ids": self.doc_id(word_idx),
            "source_starts": self.place(word_idx),
        }

    def chained(self, matches: _Matches) -> _Matches:
        """Merge overlapping or adjacent matches that have the same source and alignment."""
        shift = matches.start - matches.source_start
        order = np.lexsort((matches.start, shift, matches.source_id))
        matches, shift = matches.take(order), shift[order]
        group_ids = np.cumsum(
            run_start_mask(matches.source_id, shift, self.owner[matches.start])
        )
        group_offsets = group_ids * (len(self.owner) + 1)
        is_chain_start = np.ones(len(group_offsets), bool)
        is_chain_start[1:] = (matches.start + group_offsets)[
            1:
        ] > np.maximum.accumulate(matches.end + group_offsets)[:-1]
        ends = np.maximum.reduceat(matches.end, np.flatnonzero(is_chain_start))
        return matches.take(is_chain_start)._replace(end=ends)


@dataclass(frozen=True)
class AnchorSearch:
    """Per-chunk stages of the duplicate span search, defined in execution order."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        """Number of words per anchor."""
        return (self.window + 1) // 2

    def probe(self, documents: pa.Table) -> pa.Table:
        """Bucket the non-overlapping blocks to index and all rolling blocks to look up."""
        chunk = _DocumentChunk(documents, self.window)
        starts, keys = self._rolling_blocks(chunk)
        is_aligned = chunk.place(starts) % self.block == 0
        anchors, first_idx = np.unique(keys[is_aligned], return_index=True)
        probes = distinct(keys)
        request_columns = parcels.partition_by_bucket(
            chunk.number,
            parcels.address_to_bucket(probes),
            probes=parcels.low_32_bits(probes),
        )
        anchor_columns = {
            "keys": parcels.low_32_bits(anchors),
            **chunk.locations(starts[is_aligned][first_idx]),
        }
        request_columns |= parcels.split_by_route(
            parcels.address_to_bucket(anchors),
            request_columns["bucket"],
            **anchor_columns
        )
        return pa.table(request_columns)

    def extend(self, documents: pa.Table, hits: pa.Table) -> pa.Table:
        """Bucket the fingerprints of the word-level extensions that still need to be checked."""
        chunk = _DocumentChunk(documents, self.window)
        _, starts = self._chains_and_extensions(chunk, hits)
        keys, first_idx = np.unique(
            self._fingerprints(chunk, starts), return_index=True
        )
        # Bucket by a second, independent hash to increase the effective fingerprint width.
        bucket_hashes = hash_runs(
            chunk.words.hashes, starts[first_idx], self.window, seed=2
        )
        bucket_ids = parcels.hash_to_bucket(bucket_hashes, self.buckets)
        order = np.lexsort((first_idx, bucket_ids))
        locations = chunk.locations(starts[first_idx][order])
        return pa.table(
            parcels.partition_by_bucket(
                chunk.number, bucket_ids[order], keys=keys[order], **locations
            )
        )

    def remove(self, documents: pa.Table, replies: pa.Table) -> pa.Table:
        """Return each document's maximal duplicate spans and its text with those spans removed."""
        chunk = _DocumentChunk(documents, self.window)
        is_hit = replies["shared"].is_valid()
        chains, starts = self._chains_and_extensions(chunk, replies.filter(is_hit))
        extensions = self._confirmed(chunk, starts, replies.filter(pc.invert(is_hit)))
        matches = _Matches(*map(np.concatenate, zip(chains, extensions, strict=True)))
        repeats = _drop_nested_matches(chunk.chained(matches))
        is_removed = intervals_to_mask(repeats.start, repeats.end, len(chunk.owner))
        repeat_fields = {
            "start": chunk.place(repeats.start),
            "length": (repeats.end - repeats.start).astype(np.int32),
            "source_id": repeats.source_id,
            "source_start": repeats.source_start,
        }
        repeat_counts = np.bincount(
            chunk.owner[repeats.start], minlength=len(chunk.ids)
        )
        repeat_structs = pa.StructArray.from_arrays(
            list(repeat_fields.values()), list(repeat_fields)
        )
        return pa.table(
            {
                "row": chunk.documents["row"],
                "text": _remove_words(chunk, is_removed),
                "n_words": chunk.words.counts,
                "n_removed": row_sums(is_removed, chunk.words.offsets),
                "repeats": to_list_array(
                    repeat_structs, lengths_to_offsets(repeat_counts)
                ),
            }
        )

    def _rolling_blocks(self, chunk: _DocumentChunk) -> tuple[np.ndarray, np.ndarray]:
        starts = chunk.starts(self.block)
        hashes = hash_runs(chunk.words.hashes, starts, self.block)
        bucket_ids = parcels.hash_to_bucket(hashes, self.buckets)
        return starts, parcels.pack_address(bucket_ids, parcels.low_32_bits(hashes))

    def _fingerprints(self, chunk: _DocumentChunk, starts: np.ndarray) -> np.ndarray:
        return hash_runs(chunk.words.hashes, starts, self.window).view(np.int64)

    def _chains_and_extensions(
        self, chunk: _DocumentChunk, hits: pa.Table
    ) -> tuple[_Matches, np.ndarray]:
        """Return chains of block hits and the candidate window starts for word-level extension.

        Candidates are the windows around each hit and around each local anchor that was hit.
        Windows inside a chain are skipped: they are known duplicates, so none can be a first
        occurrence.
        """
        starts, keys = self._rolling_blocks(chunk)
        bucket_ids = parcels.repeat_per_entry(hits, "bucket", "keys")
        hit_idx = find_indices(
            keys, parcels.pack_address(bucket_ids, parcels.flatten_column(hits, "keys"))
        )
        starts, hit_idx = starts[hit_idx >= 0], hit_idx[hit_idx >= 0]
        sources = (
            parcels.flatten_column(hits, name)[hit_idx]
            for name in ("source_ids", "source_starts")
        )
        blocks = _Matches(starts, starts + self.block, *sources)
        has_earlier_source = blocks.source_id < chunk.doc_id(starts)
        chains = chunk.chained(blocks.take(has_earlier_source))
        # Short keys can collide, so require more than one block: two collisions at consecutive
        # positions in the same source are vanishingly unlikely.
        chains = chains.take(chains.end - chains.start > self.block)

        was_hit = parcels.flatten_column(hits, "shared").copy()
        was_hit[hit_idx[has_earlier_source]] = True
        seeds = starts[
            has_earlier_source
            | (was_hit[hit_idx] & (chunk.place(starts) % self.block == 0))
        ]
        offsets = chunk.words.offsets
        num_words = len(chunk.owner)
        min_starts = np.maximum(
            seeds + self.block - self.window, offsets[chunk.owner[seeds]]
        )
        max_starts = np.minimum(seeds, offsets[chunk.owner[seeds] + 1] - self.window)
        is_in_chain = intervals_to_mask(
            chains.start, chains.end - self.window + 1, num_words
        )
        return chains, np.flatnonzero(
            intervals_to_mask(min_starts, max_starts + 1, num_words) & ~is_in_chain
        )

    def _confirmed(
        self, chunk: _DocumentChunk, starts: np.ndarray, replies: pa.Table
    ) -> _Matches:
        """Return the extensions that match an earlier document in this chunk or another."""
        keys = self._fingerprints(chunk, starts)
        earliest_idx = find_indices(
            keys, np.concatenate([parcels.flatten_column(replies, "keys"), keys])
        )
        sources = (
            np.concatenate([parcels.flatten_column(replies, name), local_values])[
                earliest_idx
            ]
            for name, local_values in chunk.locations(starts).items()
        )
        windows = _Matches(starts, starts + self.window, *sources)
        return windows.take(windows.source_id < chunk.doc_id(starts))


def match_anchors(received: pa.Table) -> pa.Table:
    """Return each matching probe's earliest anchor and whether other chunks also matched it."""
    anchors, source_ids, source_starts = _find_first_occurrences(received)
    probes = parcels.flatten_column(received, "probes")
    anchor_idx = find_indices(probes, anchors)
    hit_idx = np.flatnonzero(anchor_idx >= 0)
    anchor_idx = anchor_idx[hit_idx]
    return parcels.build_replies(
        received,
        "probes",
        hit_idx,
        keys=probes[hit_idx].astype(np.int64),
        source_ids=source_ids[anchor_idx],
        source_starts=source_starts[anchor_idx],
        shared=np.bincount(anchor_idx)[anchor_idx] > 1,
    )


def match_extensions(received: pa.Table) -> pa.Table:
    """Return the first occurrence of each extension that appears in an earlier document."""
    unique_keys, source_ids, source_starts = _find_first_occurrences(received)
    keys = parcels.flatten_column(received, "keys")
    earliest_idx = find_indices(keys, unique_keys)
    duplicate_idx = np.flatnonzero(
        source_ids[earliest_idx] < parcels.flatten_column(received, "source_ids")
    )
    earliest_idx = earliest_idx[duplicate_idx]
    sources = {
        "source_ids": source_ids[earliest_idx],
        "source_starts": source_starts[earliest_idx],
    }
    return parcels.build_replies(
        received, "keys", duplicate_idx, keys=keys[duplicate_idx], **sources
    )


def _find_first_occurrences(received: pa.Table) -> list[np.ndarray]:
    """Return each distinct key with its earliest location."""
    columns = [
        parcels.flatten_column(received, name)
        for name in ("keys", "source_ids", "source_starts")
    ]
    order = np.lexsort(columns[::-1])
    first_idx = order[run_start_mask(columns[0][order])]
    return [column[first_idx] for column in columns]


def _drop_nested_matches(matches: _Matches) -> _Matches:
    """Drop matches contained in another match and return the rest sorted by start index."""
    matches = matches.take(np.lexsort((matches.source_id, -matches.end, matches.start)))
    return matches.take(run_start_mask(np.maximum.accumulate(matches.end)))


def _remove_words(chunk: _DocumentChunk, is_removed: np.ndarray) -> pa.Array:
    """Return the texts with the flagged words and their trailing whitespace removed."""
    texts = chunk.documents["text"].combine_chunks()
    offsets = chunk.words.offsets
    is_changed = row_sums(is_removed, offsets) > 0
    cleaned_texts = []
    for row in np.flatnonzero(is_changed):
        text_bytes = np.frombuffer(texts[row].as_buffer(), np.uint8)
        word_slice = slice(offsets[row], offsets[row + 1])
        byte_lengths = np.diff(
            chunk.words.byte_starts[word_slice], prepend=0, append=len(text_bytes)
        )
        cleaned_texts.append(
            text_bytes[
                np.repeat(np.append(True, ~is_removed[word_slice]), byte_lengths)
            ].tobytes()
        )
    replacements = (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()).cast(texts.type)
    )
    return pc.replace_with_mask(texts, pa.array(is_changed), replacements)
