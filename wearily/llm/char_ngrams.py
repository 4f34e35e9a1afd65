"""Vectorised character n-gram hashing for text columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearily.llm.arrow_texts import get_bytes_and_offsets

NGRAM_SIZES = range(3, 9)
HASH_BITS = 22
# Each character starts several n-grams, so texts are processed in small chunks.
NGRAM_CHUNK_BYTES = 2**17
# MinHash shingle length, long enough that unrelated texts rarely share a shingle.
SIGNATURE_CHARS = 32

# Small enough for a block's hashes to fit in the CPU cache, regardless of text length.
_BLOCK_CHARS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_FOLDING = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def count_ngrams(
    texts: pa.Array, hash_to_index: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and count of each distinct n-gram per text, sorted by row.

    Case is ignored and ASCII punctuation separates words. An n-gram spans at most one word and its
    surrounding spaces. If ``hash_to_index`` is given, hashes are replaced by their indices, and
    n-grams mapped to -1 are dropped.
    """
    code_points, lengths = _to_code_points(texts)
    ends = np.cumsum(lengths)
    keys = [np.zeros(0, np.int64)]
    for offset in range(0, len(code_points), _BLOCK_CHARS):
        block = code_points[offset : offset + _BLOCK_CHARS + max(NGRAM_SIZES) - 1]
        cumulative_spaces = np.cumsum(block == ord(" "))
        for size, hashes in _window_hashes(block, NGRAM_SIZES):
            ngrams = (hashes[:_BLOCK_CHARS] >> np.uint64(64 - HASH_BITS)).view(np.int64)
            if hash_to_index is not None:
                ngrams = hash_to_index[ngrams]
            starts = np.flatnonzero(ngrams >= 0)
            starts = starts[
                cumulative_spaces[starts] == cumulative_spaces[starts + size - 2]
            ]
            rows = np.searchsorted(ends, offset + starts, "right")
            keys.append(rows << HASH_BITS | ngrams[starts])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return unique_keys >> HASH_BITS, unique_keys & (2**HASH_BITS - 1), counts


def min_hashes(texts: pa.Array) -> pa.Array:
    """Return a MinHash per text. Two texts match with probability equal to their similarity."""
    code_points, lengths = _to_code_points(texts, margin=" " * SIGNATURE_CHARS)
    if not len(texts):
        return pa.array([], pa.int64())
    ((_, hashes),) = _window_hashes(code_points, [SIGNATURE_CHARS])
    # Windows that cross into the next text are all padding; wrap their hash to the maximum value.
    hashes = hashes - hashes[0] - np.uint64(1)
    return pa.array(
        np.minimum.reduceat(hashes, np.cumsum(lengths) - lengths).view(np.int64)
    )


def _to_code_points(
    texts: pa.Array, margin: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and pad the texts, and return their concatenated code points and lengths."""
    padding = pa.scalar(margin, texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts), padding, separator
    )
    normalised = get_bytes_and_offsets(padded)[0].tobytes().translate(_ASCII_FOLDING)
    code_points = np.frombuffer(normalised.decode().encode("utf-32-le"), "<u4")
    return code_points, pc.utf8_length(padded).to_numpy()


def _window_hashes(
    code_points: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the 64-bit hashes of all sliding windows of that size."""
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        if size in sizes:
            yield size, hashes
