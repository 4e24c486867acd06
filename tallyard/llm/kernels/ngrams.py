"""N-gram counts for a batch of texts, and the log-frequency Bloom filter that stores them.

A count c is stored as the events (n-gram, 1) to (n-gram, 1 + floor(log2 c)), and read back by
probing successive levels until one is absent (Talbot and Osborne, 2007). False positives can only
overestimate a count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels import parcels
from tallyard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tallyard.llm.kernels.words import (
    SLICE_BYTES,
    Texts,
    hash_runs,
    slices,
    split_words,
)

# Additive smoothing constant, so that unseen tokens have a non-zero probability.
PSEUDO_COUNT = 0.1

_BITS_PER_PROBE = 5


@dataclass(frozen=True)
class Tokens:
    """Hashes of each text's lower-cased words, between start and end markers.

    The start marker only provides context and does not count as a token.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenize the texts, treating null as empty."""
        words = split_words(texts, fold_case=True)
        offsets = words.offsets + 2 * np.arange(len(words.offsets))
        hashes = np.full(offsets[-1], GOLDEN_RATIO_64)
        hashes[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes
        return cls(
            hashes,
            offsets,
            concat_ranges(np.zeros_like(words.counts), words.counts + 2),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding the start marker."""
        return row_sums(values * (self.places > 0), self.offsets)


@dataclass(frozen=True)
class Ngrams:
    """N-grams up to `order`, addressed by bucket and a key whose lowest bit flags a unigram."""

    order: int
    buckets: int

    def addresses(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and addresses of the n-grams of each order."""
        for length in range(1, self.order + 1):
            ends = np.flatnonzero(tokens.places >= length - 1)
            if length == 1:
                hashes = tokens.hashes | 1
            else:
                hashes = hash_runs(tokens.hashes, ends - length + 1, length) >> 1 << 1
            bucket = parcels.hash_to_bucket(hashes, self.buckets)
            yield ends, parcels.pack_address(bucket, parcels.low_32_bits(hashes))

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial n-gram counts for the `text` column, partitioned by bucket."""
        for batch in batches:
            for rows in slices(batch["text"], 4 * SLICE_BYTES):
                tokens = Tokens.of(batch["text"][rows])
                by_order = [
                    keys[tokens.places[ends] > 0]
                    for ends, keys in self.addresses(tokens)
                ]
                addresses, counts = np.unique(
                    np.concatenate(by_order), return_counts=True
                )
                yield pa.record_batch(
                    _partition_by_address(0, addresses, counts=counts.astype(np.int32))
                )


def build_filter_slice(received: pa.Table, bits_per_event: int) -> pa.Table:
    """Build one bucket's filter slice, sized by its event count.

    Also returns the bucket's estimated total (`mass`) and distinct (`types`) unigram counts.
    """
    keys, counts, _ = parcels.sum_counts(received)
    levels = np.frexp(counts)[1].astype(np.int64)
    words = np.zeros(-(-levels.sum() * bits_per_event // 64), np.uint64)
    event_levels = concat_ranges(np.ones_like(levels), levels).view(np.uint64)
    np.bitwise_or.at(
        words, *_probe(np.repeat(keys, levels), event_levels, np.uint64(len(words)))
    )
    unigram_levels = levels[keys & 1 == 1]
    return pa.table(
        {
            "bucket": received["bucket"][:1],
            "mass": [_expected_count(unigram_levels).sum()],
            "types": [len(unigram_levels)],
            "bits": [words.tobytes()],
        }
    )


@dataclass(frozen=True)
class BloomFilter:
    """Concatenated filter slices, where the slice for bucket `b` starts at `starts[b]`."""

    words: np.ndarray
    starts: np.ndarray

    def levels(self, addresses: np.ndarray) -> np.ndarray:
        """Return the number of consecutive successful membership probes for each n-gram."""
        bucket = parcels.address_to_bucket(addresses)
        keys = parcels.low_32_bits(addresses)
        sizes = np.diff(self.starts).astype(np.uint64)
        levels = np.zeros(len(keys), np.int8)
        active = np.flatnonzero(sizes[bucket])
        for level in range(1, 64):
            if not len(active):
                break
            word_idx, mask = _probe(
                keys[active], np.uint64(level), sizes[bucket[active]]
            )
            active = active[
                self.words[self.starts[bucket[active]] + word_idx] & mask == mask
            ]
            levels[active] = level
        return levels


def probe_slice(received: pa.Table) -> pa.Table:
    """Look up a bucket's requested keys in its filter slice, the only row with non-null `bits`."""
    words = np.frombuffer(b"".join(received["bits"].drop_null().to_pylist()), np.uint64)
    addresses = parcels.pack_address(0, parcels.flatten_column(received, "keys"))
    levels = BloomFilter(words, np.array([0, len(words)])).levels(addresses)
    return parcels.build_replies(received, "keys", levels=levels)


@dataclass(frozen=True)
class Scorer:
    """Interpolated n-gram scorer. A history seen c times has weight trust * c / (c + patience)."""

    ngrams: Ngrams
    mass: float
    types: int
    trust: float
    patience: float

    def score(
        self, texts: Texts, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's log10 probability. `lookup_levels` receives ascending addresses."""
        tokens = Tokens.of(texts)
        ends, addresses = zip(*self.ngrams.addresses(tokens), strict=True)
        unique_addresses, inverse = np.unique(
            np.concatenate(addresses), return_inverse=True
        )
        bounds = np.cumsum([len(part) for part in ends])[:-1]
        lower_order, *higher_orders = np.split(
            _expected_count(lookup_levels(unique_addresses))[inverse], bounds
        )
        probability = (lower_order + PSEUDO_COUNT) / (
            self.mass + PSEUDO_COUNT * (self.types + 1)
        )
        for end, count in zip(ends[1:], higher_orders, strict=True):
            history_count = lower_order[end - 1]
            # Cap the count at its prefix and suffix counts, which cancels many false positives.
            count = np.minimum(count, np.minimum(history_count, lower_order[end]))
            scale = self.trust / (history_count + self.patience)
            probability[end] += scale * (count - history_count * probability[end])
            lower_order[end] = count
        return pa.array(tokens.sums(np.log10(probability)))

    def ask(self, documents: pa.Table) -> pa.Table:
        """Build per-bucket lookup requests for a chunk's distinct n-grams."""
        by_order = [
            keys for _, keys in self.ngrams.addresses(Tokens.of(documents["text"]))
        ]
        addresses = distinct(np.concatenate(by_order))
        return pa.table(
            _partition_by_address(parcels.get_chunk_id(documents), addresses)
        )

    def score_shelf(self, documents: pa.Table, replies: pa.Table) -> pa.Table:
        """Add `score` to a chunk's documents, using the levels in `replies`."""
        levels = parcels.flatten_column(replies.sort_by("bucket"), "levels")
        scores = self.score(documents["text"], lambda _: levels)
        return documents.select(["row", "text"]).append_column("score", scores)


def count_tokens(documents: pa.Table, buckets: int) -> pa.Table:
    """Partition all of a chunk's distinct tokens by bucket, with their counts in `trains` rows."""
    tokens = Tokens.of(documents["text"])
    unique_hashes, inverse = np.unique(tokens.hashes, return_inverse=True)
    is_train = documents["trains"].to_numpy()[
        offsets_to_row_indices(tokens.offsets)
    ] & (tokens.places > 0)
    messages = parcels.partition_by_bucket(
        parcels.get_chunk_id(documents),
        parcels.hash_to_bucket(unique_hashes, buckets),
        keys=unique_hashes.view(np.int64),
        counts=np.bincount(inverse[is_train], minlength=len(unique_hashes)).astype(
            np.int32
        ),
    )
    return pa.table(messages)


def total_counts(received: pa.Table) -> pa.Table:
    """Build replies with each token's exact corpus count."""
    _, totals, inverse = parcels.sum_counts(received)
    return parcels.build_replies(received, "keys", counts=totals[inverse])


def sum_log_counts(documents: pa.Table, replies: pa.Table) -> pa.Table:
    """Return total and known tokens, summed log counts and vocabulary share per document."""
    tokens = Tokens.of(documents["text"])
    inverse = np.unique(tokens.hashes, return_inverse=True)[1]
    counts = parcels.flatten_column(replies.sort_by("bucket"), "counts")[inverse]
    return pa.table(
        {
            "row": documents["row"],
            "trains": documents["trains"],
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": tokens.sums(counts > 0),
            "log_counts": tokens.sums(np.log10(counts + PSEUDO_COUNT)),
            # Each of a token's c occurrences contributes 1/c, so the token counts as one type.
            "types": tokens.sums(1 / np.maximum(counts, 1)),
        }
    )


def _partition_by_address(
    chunk_id: int, addresses: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    keys = parcels.low_32_bits(addresses)
    return parcels.partition_by_bucket(
        chunk_id, parcels.address_to_bucket(addresses), keys=keys, **columns
    )


def _probe(
    keys: np.ndarray, levels: np.ndarray, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's word index within its slice and its bitmask.

    Using a single word limits a probe to one cache miss.
    """
    hashes = mix(parcels.pack_address(levels, keys))
    mask = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), mask


def _expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range."""
    upper_bound = np.exp2(levels.astype(float))
    return np.sqrt(upper_bound / 2 * (upper_bound - 1))
