"""Helpers for processing Arrow text columns in size-limited chunks within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**20


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes and the ``len(values) + 1`` offsets into them."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    if not len(binary) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes`` bytes.

    An oversized value gets its own slice. Empty input yields one empty slice.
    """
    _, offsets = get_bytes_and_offsets(values)
    start = 0
    while start < max(len(values), 1):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield values.slice(start, end - start)
        start = end


def map_chunks(
    fn: Callable[[pa.Array], pa.Array], values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``fn``, which returns one result per value, to each chunk and concatenate."""
    return pa.concat_arrays([fn(chunk) for chunk in iter_chunks(values, max_bytes)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)
