"""Exact top-k inner product search, pruned using segment means and standard deviations.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of the segment length times the squared differences of the means and of the standard
deviations. A *summary* holds these statistics, scaled by the square root of the segment length. It
has the same norm as its vector, so the lower bound on the distance makes the inner product of two
summaries an upper bound on the inner product of their vectors.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Factor by which segments shrink at each resolution; also the minimum segment length.
REFINEMENT_FACTOR = 4
# Number of queries and candidates whose bounds are held in memory at once.
QUERY_TILE, CANDIDATE_TILE = 256, 1024
# Above this fraction of unpruned pairs in a tile, a dense matrix product is cheaper than a gather.
DENSITY_THRESHOLD = 0.02

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_LONG = np.iinfo(np.int64)


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    query_block: int = 8192,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. The score is the exact inner
    product, clamped to the range of a long, and ties are broken by smallest ``vec_id``. A query
    never matches its own id. Both sides are hash-partitioned into blocks of roughly the given
    sizes, each pair of blocks is searched within a task, and only the top ``k`` results from each
    pair are merged. Nothing is broadcast.

    Rows with a null id, vector or vector element are dropped. Shorter vectors, including empty
    ones, are zero-padded. Rows are deduplicated; different vectors with the same id are separate
    candidates but share one ranking as queries. If either input is empty, the result is empty.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries_df = _filter_valid_vectors(queries_df)
    valid_candidates_df = _filter_valid_vectors(candidates_df)
    num_query_blocks = max(1, math.ceil(valid_queries_df.count() / query_block))
    num_cores = queries_df.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = math.ceil(
        max(valid_candidates_df.count() / candidate_block, num_cores / num_query_blocks)
    )

    def replicate_to_cells(
        rows: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ):
        block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
        replicated_df = rows.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        cell_id = block_id * stride + F.col("other").cast("long") * other_stride
        return replicated_df.select(cell_id.alias("cell"), "vec_id", "vector")

    sides = (
        replicate_to_cells(
            valid_queries_df,
            num_query_blocks,
            num_candidate_blocks,
            num_candidate_blocks,
            1,
        ),
        replicate_to_cells(
            valid_candidates_df,
            num_candidate_blocks,
            1,
            num_query_blocks,
            num_candidate_blocks,
        ),
    )
    # Cells are small but compute-heavy, so fix the partition count to prevent coalescing by size.
    num_partitions = min(num_query_blocks * num_candidate_blocks, 64 * num_cores)
    left, right = (
        side.repartition(num_partitions, "cell").groupBy("cell") for side in sides
    )
    matches_df = left.cogroup(right).applyInArrow(
        lambda cell_queries, cell_candidates: _search_cell(
            cell_queries, cell_candidates, k
        ),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(F.col("rank") <= k)


def segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute each vector's summary at every resolution, from coarsest (one segment) to finest."""
    num_vectors, dim = vectors.shape
    summaries, segment_length = [], 1
    while not summaries or segment_length < dim:
        segment_length *= REFINEMENT_FACTOR
        padded = np.pad(vectors, [(0, 0), (0, -dim % segment_length)])
        segments = padded.reshape(
            num_vectors, padded.shape[1] // segment_length, segment_length
        )
        statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        summaries.append(math.sqrt(segment_length) * statistics)
    return summaries[::-1]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.where(
        F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
    ).distinct()


class _Tile:
    """A batch of vectors with their ids, norms and segment summaries."""

    def __init__(self, rows: pa.Table, dim: int) -> None:
        vectors = rows["vector"].combine_chunks()
        has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
        self.ids = rows["vec_id"].to_numpy()
        self.integers = np.zeros(has_value.shape, np.int64)
        self.integers[has_value] = vectors.flatten().to_numpy()
        self.values = self.integers.astype(np.float64)
        self.norms = np.linalg.norm(self.values, axis=1)
        self.summaries = segment_summaries(self.values)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    lengths = (pc.list_value_length(side["vector"]) for side in (queries, candidates))
    dim = max(pc.max(length).as_py() for length in lengths)

    def build_tiles(rows: pa.Table, size: int) -> list[_Tile]:
        return [
            _Tile(rows.slice(start, size), dim) for start in range(0, len(rows), size)
        ]

    candidate_tiles = build_tiles(candidates.sort_by("vec_id"), CANDIDATE_TILE)
    return pa.concat_tables(
        _search(tile, candidate_tiles, k) for tile in build_tiles(queries, QUERY_TILE)
    )


def _search(queries: _Tile, candidate_tiles: list[_Tile], k: int) -> pa.Table:
    """Return the top ``k`` matches for each query in the tile.

    Candidates are sorted by ascending id, so a later one must strictly exceed a query's k-th score.
    """
    rows = ids = scores = np.zeros(0, np.int64)
    min_scores = np.full(len(queries.ids), -np.inf)
    for tile in candidate_tiles:
        matches = _prune_and_score(queries, tile, min_scores, k)
        rows, ids, scores = map(np.concatenate, zip((rows, ids, scores), matches))
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        rows, ids, scores = (column[order[ranks < k]] for column in (rows, ids, scores))
        is_kth = ranks[ranks < k] == k - 1
        min_scores[rows[is_kth]] = scores[is_kth] + 1.0
    return pa.table([queries.ids[rows], ids, scores], schema=_MATCH_SCHEMA)


def _prune_and_score(
    queries: _Tile, tile: _Tile, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query row, candidate id and exact score of each pair that survives pruning."""
    upper_bounds = queries.norms * tile.norms.max()
    # Well above any floating-point rounding error in a bound.
    tolerance = 1e-9 * upper_bounds[:, None]
    keep_mask = queries.ids[:, None] != tile.ids
    for query_matrix, candidate_matrix in zip(
        [*queries.summaries, queries.values], [*tile.summaries, tile.values]
    ):
        products = _compute_inner_products(query_matrix, candidate_matrix, keep_mask)
        keep_mask &= products >= min_scores[:, None] - tolerance
    products = np.clip(products, _LONG.min, _LONG.max)
    rows_over_k = np.flatnonzero(keep_mask.sum(axis=1) > k)
    if len(rows_over_k):
        masked_scores = np.where(keep_mask[rows_over_k], products[rows_over_k], -np.inf)
        kth_scores = np.partition(masked_scores, -k, axis=1)[:, [-k]]
        keep_mask[rows_over_k] = (
            masked_scores >= kth_scores - 2 * tolerance[rows_over_k]
        )
    rows, columns = keep_mask.nonzero()
    if upper_bounds.max() < 2**52:
        return rows, tile.ids[columns], products[rows, columns].astype(np.int64)
    exact_scores = [
        min(
            max(
                queries.integers[row].astype(object) @ tile.integers[column], _LONG.min
            ),
            _LONG.max,
        )
        for row, column in zip(rows, columns)
    ]
    return rows, tile.ids[columns], np.array(exact_scores, np.int64)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute the matrix of pairwise row inner products. Entries outside ``mask`` may be zero."""
    if np.count_nonzero(mask) > DENSITY_THRESHOLD * mask.size:
        return left @ right.T
    rows, columns = mask.nonzero()
    products = np.zeros(mask.shape)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products
