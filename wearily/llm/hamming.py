"""Meet-in-the-middle search for 64-bit fingerprints within a given Hamming distance.

Two fingerprints are within the distance if and only if their Hamming balls of half that radius
share a *variant*. At distance 4 each fingerprint has 2,081 variants, which are partitioned by bit
prefix. A fingerprint's variants with the same prefix are shuffled as a single row, since the
remaining bit flips can be derived from it, and are expanded in the receiving task.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.frames import union_by_name
from wearily.llm.arrow_texts import parent_indices
from wearily.llm.tables import stored

BITS = 64
# Minimum bucket prefix length in bits, and the number of bits added by each split.
FIRST_WIDTH, WIDTH_STEP = 8, 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_variants: int
) -> DataFrame:
    """Return (``high``, ``low``) edges between the distinct, materialised ``fingerprint`` values.

    Every edge is within ``max_distance``, and any two fingerprints within that distance are
    connected by a path. The edge count stays linear even for clusters of thousands of
    near-duplicates. Buckets with more than ``max_variants`` variants are split on longer prefixes
    until they fit.
    """
    radius = math.ceil(max_distance / 2)
    n_variants = fingerprints.count() * _hamming_ball_size(BITS, radius)
    pending_df = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("bucket"),
        F.lit(radius).alias("spare"),
    )
    bucketed_dfs, prefix_bits = [], 0
    while True:
        prefix_bits += WIDTH_STEP
        pending_df = _extend_buckets(pending_df, radius, prefix_bits)
        if prefix_bits == BITS:
            break
        if prefix_bits < FIRST_WIDTH or n_variants >> prefix_bits > 0.75 * max_variants:
            continue
        ball_sizes = F.lit(
            [
                _hamming_ball_size(BITS - prefix_bits, flips)
                for flips in range(radius + 1)
            ]
        )
        bucket_sizes = pending_df.groupBy("bucket").agg(
            F.sum(ball_sizes[F.col("spare")]).alias("load")
        )
        oversized = bucket_sizes.where(F.col("load") > max_variants).select("bucket")
        oversized = stored(oversized, "crowded-buckets")
        if oversized.isEmpty():
            break
        bucketed_dfs.append(
            pending_df.join(oversized, "bucket", "left_anti").withColumn(
                "width", F.lit(prefix_bits)
            )
        )
        pending_df = stored(
            pending_df.join(oversized, "bucket", "left_semi"), "crowded-variants"
        )
    bucketed_dfs.append(pending_df.withColumn("width", F.lit(prefix_bits)))

    def process_bucket(key: tuple, table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy())
        return _find_bucket_edges(values, key[0].as_py(), key[1].as_py(), max_distance)

    buckets = union_by_name(bucketed_dfs).drop("spare").groupBy("width", "bucket")
    return buckets.applyInArrow(process_bucket, "high bigint, low bigint")


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all ``n_bits``-bit masks with at most ``radius`` bits set, by ascending popcount."""
    bit_masks = [1 << bit for bit in range(n_bits)]
    return [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_masks, flips)
    ]


def _extend_buckets(df: DataFrame, radius: int, prefix_bits: int) -> DataFrame:
    """Extend ``bucket`` to ``prefix_bits`` bits, with one row per prefix within ``spare`` flips."""
    masks = F.array(
        *(F.lit(_hamming_ball_masks(WIDTH_STEP, flips)) for flips in range(radius + 1))
    )
    next_bits = F.shiftrightunsigned("fingerprint", BITS - prefix_bits).bitwiseAND(
        2**WIDTH_STEP - 1
    )
    return df.withColumn("mask", F.explode(masks[F.col("spare")])).select(
        "fingerprint",
        F.shiftleft("bucket", WIDTH_STEP)
        .bitwiseOR(next_bits.bitwiseXOR(F.col("mask")))
        .alias("bucket"),
        (F.col("spare") - F.bit_count("mask")).alias("spare"),
    )


def _find_bucket_edges(
    signed: np.ndarray, prefix_bits: int, bucket: int, max_distance: int
) -> pa.Table:
    """Connect each of a bucket's sorted fingerprints to the smallest in its local component."""
    fingerprints = signed.view(np.uint64)
    suffix_bits = BITS - prefix_bits
    radius = math.ceil(max_distance / 2)
    base_variants = fingerprints & np.uint64(2**suffix_bits - 1) | np.uint64(
        (bucket << suffix_bits) % 2**BITS
    )
    flips_left = radius - np.bitwise_count(base_variants ^ fingerprints).astype(
        np.int64
    )
    masks = np.array(_hamming_ball_masks(suffix_bits, radius), np.uint64)
    node_order = np.argsort(flips_left, kind="stable")
    ball_sizes = np.array(
        [_hamming_ball_size(suffix_bits, flips) for flips in range(radius + 1)]
    )
    variants = np.concatenate(
        [
            (base_variants[flips_left == flips, None] ^ masks[:size]).ravel()
            for flips, size in enumerate(ball_sizes)
        ]
    )

    order = np.argsort(variants)
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    nodes = node_order[
        np.searchsorted(
            np.cumsum(ball_sizes[flips_left[node_order]]), order[is_shared], "right"
        )
    ]
    variants = variants[is_shared]

    # If a fingerprint is within max_distance of all others sharing a variant, so is the one nearest
    # to that variant.
    _, starts, counts = np.unique(variants, return_index=True, return_counts=True)
    distances = np.bitwise_count(variants ^ fingerprints[nodes]).astype(np.int64)
    nearest = np.minimum.reduceat(distances * len(signed) + nodes, starts) % len(signed)
    left, right = np.divmod(
        np.unique(nodes * len(signed) + nearest[parent_indices(counts)]), len(signed)
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    roots = _min_connected_nodes(len(signed), left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(signed))
    return pa.table({"high": signed[is_non_root], "low": signed[roots[is_non_root]]})


def _min_connected_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``left`` to ``right``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
