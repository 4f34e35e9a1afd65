"""Helpers for packing token ids as bytes and encoding each distinct piece of text only once.

A sequence of ids is stored as one binary value of little-endian unsigned 32-bit integers. Training
data loaders read this format directly, and Spark transfers it much faster than an array.
"""

import os
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<u4")
# Maximum number of encoded pieces cached per worker (about 100 MB).
MAX_CACHE_ENTRIES = 690_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``pieces`` between each pair of consecutive ``offsets``."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")


def encode_by_piece(
    pieces: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the token ids of each list of pieces, encoding each distinct piece only once."""
    dict_array = pieces.values.dictionary_encode()
    ids = encode_distinct(dict_array.dictionary).take(dict_array.indices)
    return concat_pieces(ids, pieces.offsets.to_numpy())


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Create a dictionary cache that is local to each Python worker and persists across tasks."""
    return spark.sparkContext.broadcast({})


def recall(
    cache: dict, pieces: Sequence[Hashable], encode: Callable[[list], Iterable[bytes]]
) -> pa.Array:
    """Return the token ids of distinct ``pieces``, encoding and caching only the cache misses."""
    results = list(map(cache.get, pieces))
    miss_indices = [i for i, ids in enumerate(results) if ids is None]
    if len(cache) + len(miss_indices) > MAX_CACHE_ENTRIES:
        cache.clear()
    for i, ids in zip(
        miss_indices, encode([pieces[i] for i in miss_indices]), strict=True
    ):
        results[i] = cache[pieces[i]] = ids
    return pa.array(results, pa.binary())
