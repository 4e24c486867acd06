"""Vectorized extraction of words and word n-grams as 64-bit hashes of their UTF-8 bytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

Texts = pa.Array | pa.ChunkedArray

# Bytes of text per kernel call. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(column: Texts, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list column into row slices of about `size` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *np.flatnonzero(run_start_mask(starts // size))[1:].tolist(),
        len(column),
    ]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def make_sliced_kernel(
    kernel: Callable[..., pa.Array], size: int = SLICE_BYTES
) -> Callable[..., pa.Array]:
    """Wrap a row-wise `kernel` to run per slice, so its memory use is independent of batch size."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[rows] for column in columns] for rows in slices(columns[0], size)
        )
        return pa.concat_arrays([kernel(*part) for part in parts])

    return apply


def to_padded_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets of the texts, padded with a space on each side. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the integer starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch's hashed words, in order. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: Texts, fold_case: bool = False) -> Words:
    """Split on ASCII whitespace, optionally lower-casing ASCII letters first."""
    data, text_starts = to_padded_bytes(pc.ascii_lower(texts) if fold_case else texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1] + 1, np.diff(offsets))
    return Words(_hash_spans(data, starts, lengths), offsets, relative_starts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in eight-byte blocks; most words fit in a single block."""
    blocks = sliding_int_view(data, "<u8")
    hashes = mix(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_words = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_extra)
    block_idx = concat_ranges(np.ones_like(num_extra), num_extra)
    extra_blocks = (
        blocks[starts[word_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix(extra_blocks + block_idx.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix(hashes)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 1
) -> np.ndarray:
    """Hash word n-grams of any length with a polynomial rolling hash."""
    base = (int(GOLDEN_RATIO_64) * seed << 3 | 3) % (1 << 64)
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix((prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts])


def hash_shingles(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of each lower-cased text's word shingles, including duplicates.

    A text with fewer than `shingle_size` words has one shingle, and one without words has none.
    """
    words = split_words(texts, fold_case=True)
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return hash_runs(
        words.hashes, starts, np.repeat(lengths, counts)
    ), lengths_to_offsets(counts)
