"""MinHash signatures and exact Jaccard similarities for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import GOLDEN_RATIO_64, mix, run_start_mask
from tallyard.llm.kernels.sets import build_shingle_sets
from tallyard.llm.kernels.words import hash_shingles


@dataclass(frozen=True)
class Permutations:
    """A strongly universal family of multiply-add-shift hash functions over 32-bit shingles."""

    count: int
    shingle_size: int
    seed: int

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature, as four big-endian bytes per hash function."""
        hashes, offsets = hash_shingles(texts, self.shingle_size)
        keys, values = hashes >> 32, np.empty_like(hashes)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.full((len(texts), self.count), 0xFFFFFFFF, ">u4")
        seed_offsets = (
            np.arange(1, 2 * self.count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        coefficients = mix(seed_offsets + np.uint64(self.seed)).reshape(-1, 2)
        for i, (multiplier, increment) in enumerate(coefficients):
            np.multiply(keys, multiplier, out=values)
            values += increment
            min_hashes[non_empty, i] = (
                np.minimum.reduceat(values, offsets[non_empty]) >> 32
            )
        return pa.array([row.tobytes() for row in min_hashes], pa.binary())

    def jaccard(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return the exact Jaccard similarity of each pair's shingle sets; 0 if both are empty."""
        _, row_idx, shingle_idx = build_shingle_sets(
            pa.concat_arrays([left, right]), self.shingle_size
        )
        pair_keys = np.sort(row_idx % max(len(left), 1) << 32 | shingle_idx)
        is_first = run_start_mask(pair_keys)
        union = np.bincount(pair_keys[is_first] >> 32, minlength=len(left))
        intersection = np.bincount(pair_keys[~is_first] >> 32, minlength=len(left))
        return pa.array(intersection / np.maximum(union, 1))
