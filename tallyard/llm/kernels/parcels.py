"""Shuffle messages: rows that pack all hashed keys for one destination into arrays.

A row per key would cost several times the key itself, and a corpus has a key for every word.
"""

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import distinct, from_list_array, to_list_array


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its high 32 bits, preserving sort order."""
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).astype(np.int32)


def low_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each hash, used as its key within a bucket."""
    return hashes.astype(np.uint32).view(np.int32)


def pack_address(bucket: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Pack a bucket and 32-bit key into an address identifying a hash across a shuffle."""
    return np.asarray(bucket, np.uint64) << np.uint64(32) | keys.astype(np.uint32)


def address_to_bucket(addresses: np.ndarray) -> np.ndarray:
    """Extract the bucket from each address."""
    return (addresses >> 32).astype(np.int32)


def split_by_route(
    route_keys: np.ndarray, targets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build list columns with one row per target. Entries must be sorted by `route_keys`."""
    offsets = np.append(np.searchsorted(route_keys, targets), len(route_keys))
    return {name: to_list_array(values, offsets) for name, values in columns.items()}


def partition_by_bucket(
    shelf: int, bucket: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build message columns for the chunk with id `shelf`. Entries must be sorted by bucket."""
    targets = distinct(bucket)
    chunk_ids = np.full(len(targets), shelf, np.int32)
    return {
        "shelf": chunk_ids,
        "bucket": targets,
        **split_by_route(bucket, targets, **columns),
    }


def flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column across all messages."""
    return from_list_array(messages[name])[0]


def repeat_per_entry(messages: pa.Table, name: str, list_col: str) -> np.ndarray:
    """Repeat each value of a scalar column once per entry of `list_col`."""
    return np.repeat(
        messages[name].to_numpy(), np.diff(from_list_array(messages[list_col])[1])
    )


def build_replies(
    messages: pa.Table,
    list_col: str,
    indices: np.ndarray | None = None,
    **columns: np.ndarray
) -> pa.Table:
    """Build replies to the source chunks, with a value per entry of `list_col`.

    If `indices` is given, only those entries are included.
    """
    offsets = from_list_array(messages[list_col])[1]
    if indices is not None:
        offsets = np.searchsorted(indices, offsets)
    lists = {name: to_list_array(values, offsets) for name, values in columns.items()}
    replies = pa.table(
        {"shelf": messages["shelf"], "bucket": messages["bucket"], **lists}
    )
    return replies.filter(np.diff(offsets) > 0)


def sum_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct `keys`, their summed `counts`, and the inverse indices."""
    keys, inverse = np.unique(flatten_column(messages, "keys"), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, flatten_column(messages, "counts").astype(np.int64))
    return keys, totals, inverse


def get_chunk_id(documents: pa.Table) -> int:
    """Return the id of the chunk that contains these documents."""
    return documents["shelf"][0].as_py()
