"""Test the pruned top-k inner product search against brute-force pairwise scoring."""

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import write_data_dir, make_df, with_conflicting_columns
from wearily.llm import queries, queries_sql
from wearily.llm.top_k import segment_summaries, top_k_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in sorted(query_rows):
        scores = [
            (
                min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        top_matches = sorted(scores, key=lambda match: (-match[0], match[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return results


@pytest.mark.parametrize("width", [0, 1, 5, 64, 100])
def test_summaries_upper_bound_the_inner_product(width):
    vectors = np.random.default_rng(width).normal(1, 9, (60, width))
    for summary in segment_summaries(vectors):
        assert (summary @ summary.T >= vectors @ vectors.T - 1e-6).all()
        assert np.allclose(
            np.linalg.norm(summary, axis=1), np.linalg.norm(vectors, axis=1)
        )


def test_finer_summaries_give_tighter_bounds():
    summaries = segment_summaries(np.random.default_rng(0).normal(size=(60, 64)))
    assert [summary.shape[1] for summary in summaries] == [2, 8, 32]
    assert (
        np.diff([summary @ summary.T for summary in summaries], axis=0) <= 1e-9
    ).all()


@pytest.mark.parametrize("blocks", [{}, {"query_block": 2, "candidate_block": 30_000}])
def test_matches_reference_with_clusters_duplicates_and_ties(spark, blocks):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-20, 20, (40, 4)).repeat(3, axis=1)
    vectors = centroids[rng.integers(0, 40, 24_000)] + rng.integers(-1, 2, (24_000, 12))
    vectors[::3] = vectors[0]
    candidate_rows = list(enumerate(vectors.tolist()))
    query_rows = candidate_rows[:20] + [(-1, [0] * 12)]
    input_dfs = [
        make_df(spark, rows, VECTORS_SCHEMA) for rows in (query_rows, candidate_rows)
    ]
    result_df = top_k_inner_products(*input_dfs, 7, **blocks)
    assert collect_sorted_tuples(result_df) == reference_top_k(
        query_rows, candidate_rows, 7
    )


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (0, [1, 2, 3]),
        (1, [5]),
        (2, []),
        (3, [large_value, 1]),
        (4, [large_value, 2]),
        (5, [-(2**62)] * 3),
    ]
    rows = [*valid_rows, valid_rows[0], (6, None), (7, [1, None]), (None, [9, 9, 9])]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "cell", "score", "other"
    )
    for k in (2, 20):
        result_df = top_k_inner_products(vectors_df, vectors_df, k)
        assert collect_sorted_tuples(result_df) == reference_top_k(
            valid_rows, valid_rows, k
        )
    assert collect_dicts(top_k_inner_products(vectors_df, vectors_df.limit(0), 3)) == []
    assert collect_dicts(top_k_inner_products(vectors_df.limit(0), vectors_df, 3)) == []


def test_embedding_values_are_floored_and_must_be_finite(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (20, None),
    ]
    embeddings = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    result_df = queries.nearest_embeddings(
        spark, write_data_dir(tmp_path, embeddings=embeddings)
    )
    assert collect_sorted_tuples(result_df) == [(0, 1, 1, -64)]


def test_sample_results_match_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
