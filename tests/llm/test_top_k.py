import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesift.llm.top_k import (
    bucket_by_norm,
    prune_candidates,
    quantize,
    top_inner_products,
)
from linesift.session import create_small_df
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns


def assert_matches_brute_force(spark, queries, candidates, k, **sizes):
    def filter_valid_rows(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or []))
            and math.hypot(*vector) < 2**31
        ]

    def create_vectors_df(rows):
        schema = "vec_id bigint, vector array<bigint>"
        return add_conflicting_columns(create_small_df(spark, rows, schema))

    expected = []
    valid_candidates = filter_valid_rows(candidates)
    for query_id, query in filter_valid_rows(queries):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, n + 1, candidate_id, -neg_score)
            for n, (neg_score, candidate_id) in enumerate(ranked[:k])
        ]
    result_df = top_inner_products(
        create_vectors_df(queries), create_vectors_df(candidates), k, **sizes
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "sizes", [{}, {"queries_per_block": 16, "candidates_per_slab": 400}]
)
def test_handles_varied_norms_and_heavily_duplicated_vector(spark, sizes):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 8)) * rng.lognormal(2, 1, (3000, 1))
    vectors[::3] = [60, -50, 0, 0, 70, 0, 1, 1]
    rows = list(enumerate(vectors.astype(int).tolist()))
    assert_matches_brute_force(spark, rows[::20], rows, 5, **sizes)


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors(spark, k):
    large_value = 2**30 + 1
    rows = [
        *enumerate(
            [[0, 0], [], [-3, -4], [3, 4], [3, 4], [5], [1, 2, 9], None, [1, None]]
        ),
        *[
            (3, [3, 4]),
            (None, [9, 9]),
            (20, [large_value, 1]),
            (21, [large_value, 2]),
            (22, [2**40, 0]),
        ],
    ]
    assert_matches_brute_force(
        spark, rows, rows, k, queries_per_block=4, candidates_per_slab=3
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 5)
    assert_matches_brute_force(spark, [(1, [1])], [], 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, math.inf], [None], None, [1e30]]
    embeddings_df = create_small_df(spark, zip(vectors), "embedding array<float>")
    actual = embeddings_df.select(quantize(F.col("embedding"), 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], *[None] * 5]


def test_high_local_threshold_prunes_by_coordinates_without_false_negatives():
    vectors = np.random.default_rng(0).normal(size=(1000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_mask = prune_candidates(
        vectors[:2], np.array([0.7, 0.1]), vectors, np.ones(1000)
    )
    assert candidate_mask[0, vectors @ vectors[0] >= 0.7].all()
    assert candidate_mask[0].mean() < 0.1 and candidate_mask[1].all()


def test_buckets_split_where_norms_drop():
    norms = np.repeat([100.0, 95.0, 50.0], [40, 40, 1500])
    assert bucket_by_norm(norms) == [slice(0, 80), slice(80, 1104), slice(1104, 1580)]
