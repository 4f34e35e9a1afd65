"""Helpers for running NumPy code on Arrow batches of input vectors."""

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert non-null vectors of equal length to a matrix with one row each, without copying."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def map_vectors(
    vectors: Column, make_batch_fn: Callable[[], MatrixFunction], result_type: DataType
) -> Column:
    """Apply a matrix function to a column of vectors in batches; null vectors map to null.

    ``make_batch_fn`` runs once per task and returns the function to apply. That function returns
    one scalar per matrix row or, if ``result_type`` is an array, one vector per row.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            if batch.null_count == len(batch):
                yield pa.nulls(len(batch))
                continue
            with np.errstate(all="ignore"):
                results = _from_numpy(batch_fn(to_matrix(batch.drop_null())))
            null_mask = batch.is_null().to_numpy(zero_copy_only=False)
            yield results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

    return F.arrow_udf(map_batches, result_type)(vectors)


def _from_numpy(results: np.ndarray) -> pa.Array:
    if results.ndim == 1:
        return pa.array(results)
    offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
    return pa.ListArray.from_arrays(offsets, results.ravel())
