"""Single-pass aggregations in which each task reduces its examples to small partial sums."""

from collections.abc import Callable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.models.batches import to_matrix

Batches = Iterator[tuple[np.ndarray, np.ndarray]]
Shapes = Sequence[tuple[int, ...]]

_PARTIAL_SUMS_SCHEMA = "position bigint, value double"


def sum_over_tasks(
    examples: DataFrame,
    partition_fn: Callable[[Batches], Iterator[Sequence[np.ndarray]]],
    shapes: Shapes,
) -> list[np.ndarray]:
    """Apply ``partition_fn`` to each partition's inputs and labels, and sum the yielded arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            (to_matrix(b["vector"]), b["label"].to_numpy())
            for b in batches
            if b.num_rows
        )
        total = sum(map(_flatten_arrays, partition_fn(pairs)))
        if np.ndim(total):
            yield pa.record_batch({"position": np.arange(len(total)), "value": total})

    input_df = examples.select("vector", F.col("label").cast("double"))
    return _merge_partial_sums(
        input_df.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA), shapes
    )


def sum_over_shards(
    examples: DataFrame,
    n_shards: int,
    shard_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    shapes: Shapes,
) -> list[np.ndarray]:
    """Apply ``shard_fn`` to each shard's inputs and labels, and sum the returned arrays.

    Examples are sharded and sorted by a hash of survey_id, so the result is independent of the
    cluster and the input partitioning.
    """

    def process_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
        inputs = to_matrix(sorted_shard["vector"].combine_chunks())
        total = _flatten_arrays(shard_fn(inputs, sorted_shard["label"].to_numpy()))
        return pa.table({"position": np.arange(len(total)), "value": total})

    survey_hash = F.xxhash64("survey_id")
    sharded_df = examples.select(
        F.pmod(survey_hash, F.lit(n_shards)).alias("shard"),
        survey_hash.alias("place"),
        "vector",
        F.col("label").cast("double"),
    )
    return _merge_partial_sums(
        sharded_df.groupBy("shard").applyInArrow(process_shard, _PARTIAL_SUMS_SCHEMA),
        shapes,
    )


def _flatten_arrays(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(part) for part in parts])


def _merge_partial_sums(partial_sums: DataFrame, shapes: Shapes) -> list[np.ndarray]:
    """Sum by position in a shuffle, so the driver only collects enough values for ``shapes``."""
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    ends = np.cumsum([prod(shape) for shape in shapes])
    flat = np.zeros(ends[-1])
    flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return [
        part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)
    ]
