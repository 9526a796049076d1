"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.search.mtree import MTree
from tallyhouse.llm.search.top_k import (
    top_k_per_partition,
    quantize,
    top_k_by_inner_product,
)
from tallyhouse.session import session_settings
from tests.helpers import assert_matches_sql, collect_rows


def brute_force_top_k(vectors, query_id, k):
    ranked = sorted(
        (-score, i)
        for i, score in enumerate(vectors @ vectors[query_id])
        if i != query_id
    )
    return [(i, -score) for score, i in ranked[:k]]


def make_vectors(kind):
    rng = np.random.default_rng(0)
    uniform_vectors = rng.integers(-1000, 1000, (600, 8))
    return {
        "spread": uniform_vectors,
        "uneven norms": uniform_vectors // rng.integers(1, 300, (600, 1)),
        "ties": rng.integers(-1, 2, (600, 3)),
        "copies": np.vstack(
            [uniform_vectors[:100], np.tile(uniform_vectors[0], (500, 1))]
        ),
        "zeros": np.zeros((600, 4), np.int64),
        "huge": 2**29 + rng.integers(0, 3, (600, 8)),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["spread", "uneven norms", "ties", "copies", "zeros", "huge"]
)
def test_mtree_search_matches_brute_force(kind):
    vectors = make_vectors(kind)
    tree = MTree(np.arange(len(vectors)), vectors, capacity=8)
    assert max(len(page.entries) for page in tree.pages) <= 8
    for query_id in range(0, len(vectors), 50):
        assert list(
            zip(*tree.search(vectors[query_id], 10, query_id))
        ) == brute_force_top_k(vectors, query_id, 10)


def test_mtree_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.choice([-1000, 1000], (40, 16))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-20, 20, (4000, 16))
    tree = MTree(np.arange(len(vectors)), vectors, capacity=32)
    for query_id in range(0, 4000, 400):
        assert list(
            zip(*tree.search(vectors[query_id], 10, query_id))
        ) == brute_force_top_k(vectors, query_id, 10)
    assert tree.distances_computed < 0.15 * 10 * len(vectors)


def test_search_across_shards_and_query_blocks_matches_brute_force(spark):
    vectors = make_vectors("ties")[:120]
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    assert sorted(
        collect_rows(top_k_by_inner_product(vectors_df, vectors_df, k=3, group_rows=25))
    ) == [
        (query_id, rank, *match)
        for query_id in range(len(vectors))
        for rank, match in enumerate(brute_force_top_k(vectors, query_id, 3), 1)
    ]


def test_top_k_per_partition_returns_best_distinct_matches_across_batches(spark):
    candidates = [(1, 7, 50), (2, 7, 5), (1, 9, 10), (1, 7, 40), (1, 8, 10), (1, 6, -3)]
    matches_df = spark.createDataFrame(
        candidates, "query_id long, vec_id long, score long"
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        top_matches = collect_rows(top_k_per_partition(matches_df, k=2))
    assert top_matches == [(1, 1, 7, 50), (1, 2, 8, 10), (2, 1, 7, 5)]


def test_search_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [math.inf], [1e30, 1.0]]
    valid_rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0]),
    ]
    input_rows = [
        *valid_rows,
        (3, [0.25, 0.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings_df = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize(embeddings_df.selectExpr("*", "1 AS vector", "2 AS score"))
    assert sorted(
        collect_rows(
            top_k_by_inner_product(vectors_df.filter("vec_id = 0"), vectors_df)
        )
    ) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 3, 1024 * 256),
        (0, 3, 2, 0),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual_df = queries.query_nearest_embeddings(spark, data_dir)
    assert_matches_sql(actual_df, queries.NEAREST_EMBEDDINGS_SQL, data_dir)
