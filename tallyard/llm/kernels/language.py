"""Byte n-gram extraction and per-language Bloom filters with shared hash functions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tallyard.llm.kernels.words import (
    SLICE_BYTES,
    Texts,
    sliding_int_view,
    to_padded_bytes,
    slices,
)

NGRAM_ORDERS = (3, 4)
NUM_HASHES = 3

_MULTIPLIERS = (
    mix(np.arange(1, NUM_HASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
_BYTES = np.arange(256, dtype=np.uint8)
_KEEP_LETTERS = np.where(
    (_BYTES > 0x7F) | (_BYTES - ord("a") < 26), _BYTES, np.uint8(ord(" "))
)
_BITS = np.unpackbits(_BYTES[:, None], axis=1, bitorder="little").astype(float)
# Number of partial counts a task buffers before merging and flushing them to the shuffle.
_MAX_PENDING_COUNTS = 1_000_000


def extract_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield lowercased UTF-8 byte n-grams as integers, with their row indices.

    Texts are padded with a space at each end, and runs of ASCII non-letters collapse to one space.
    """
    data, offsets = to_padded_bytes(pc.utf8_lower(texts))
    data = _KEEP_LETTERS[data]
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != ord(" ")) | (data[:-1] != ord(" "))
    keep_mask[offsets[:-1]] = True
    row_idx = offsets_to_row_indices(lengths_to_offsets(row_sums(keep_mask, offsets)))
    packed = sliding_int_view(data[keep_mask], "<u4")
    for order in NGRAM_ORDERS:
        start_rows = row_idx[: max(len(row_idx) - order + 1, 0)]
        in_same_row = start_rows == row_idx[order - 1 :]
        yield packed[: len(start_rows)][in_same_row] & np.uint32(
            (1 << 8 * order) - 1
        ), start_rows[in_same_row]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by `lang` and `gram` from batches of `lang` and `text` rows."""
    pending = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slices(texts, 2 * SLICE_BYTES):
                for ngrams, _ in extract_ngrams(texts[row_slice]):
                    keys, counts = np.unique(ngrams, return_counts=True)
                    columns = [pa.repeat(lang, len(keys)), keys.view(np.int32), counts]
                    pending.append(pa.table(columns, ["lang", "gram", "count"]))
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from _merge_counts(pending)
                    pending = []
    if pending:
        yield from _merge_counts(pending)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


@dataclass(frozen=True)
class SlicedFilters:
    """Per-language Bloom filters, stored bit-sliced so each position has one bit per language.

    `planes[p]` holds the bits of languages 8p to 8p + 7. `false_rates` holds the false positive
    rate of each language's filter.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, languages: tuple[str, ...], bitmaps: list[bytes]) -> "SlicedFilters":
        """Transpose the per-language bitmaps into the bit-sliced layout."""
        planes = np.zeros((-(-len(bitmaps) // 8), 8 * len(bitmaps[0])), np.uint8)
        fill_ratios = np.empty(len(bitmaps))
        for lang_idx, bitmap in enumerate(bitmaps):
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
            planes[lang_idx // 8] |= bits << lang_idx % 8
            fill_ratios[lang_idx] = bits.mean()
        return cls(languages, planes, fill_ratios**NUM_HASHES)

    def classify(self, texts: Texts) -> pa.StructArray:
        """Return each text's best language and its n-gram hit rate, adjusted for false positives."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros((len(texts), 1))
        for ngrams, row_idx in extract_ngrams(texts):
            bit_idx = _hash_to_bit_indices(ngrams, self.planes.shape[1])
            totals[:, 0] += np.bincount(row_idx, minlength=len(texts))
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(plane.take(bit_idx))
                mask_counts = np.bincount(
                    row_idx * 256 + masks, minlength=256 * len(texts)
                )
                hits[:, 8 * plane_idx : 8 * plane_idx + 8] += (
                    mask_counts.reshape(-1, 256) @ _BITS
                )
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)
        hit_rates = np.clip(
            (hit_rates - self.false_rates) / (1 - self.false_rates), 0, 1
        )
        predictions = pa.array(self.languages, pa.string()).take(
            hit_rates.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, hit_rates.max(axis=1)], ["lang", "score"]
        )


def build_bitmap(selected_ngrams: pa.Table, num_bits: int) -> pa.Table:
    """Build the Bloom filter for one language's selected n-grams."""
    bits = np.zeros(num_bits, bool)
    bits[
        _hash_to_bit_indices(
            selected_ngrams["gram"].to_numpy().view(np.uint32), num_bits
        )
    ] = True
    bitmap = pa.array([np.packbits(bits).tobytes()])
    return selected_ngrams.select(["lang", "total"])[:1].append_column("bitmap", bitmap)


def _hash_to_bit_indices(ngrams: np.ndarray, num_bits: int) -> np.ndarray:
    hashes = ngrams * _MULTIPLIERS[0]
    hashes ^= hashes >> 15
    return (hashes * _MULTIPLIERS[:, None]) >> (33 - num_bits.bit_length())
