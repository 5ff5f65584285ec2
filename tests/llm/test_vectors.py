"""Test nearest-neighbour search and embedding deduplication against brute-force results."""

from functools import reduce

import numpy as np
import pytest

from tests.llm.support import (
    brute_force_components,
    create_vectors_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from yieldlens.llm.cap_filters import CapFilters, ProductCode, sample_pairs_with_cosine
from yieldlens.llm.neighbours import exact_neighbours, nearest_neighbours, recall
from yieldlens.llm.prefix_forest import PrefixForest
from yieldlens.llm.queries import embedding_near_duplicates, nearest_embeddings
from yieldlens.llm.vector_duplicates import vector_near_duplicates
from yieldlens.sources.parquet import read_table

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [1.0, 0.0, 0.0],
]


def pairwise_cosines(points: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix, with -2 on the diagonal to exclude self-matches."""
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    return normalized @ normalized.T - 3 * np.eye(len(points))


def test_recall_across_shards_and_query_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 32))
    points[1::3] = points[1]
    vectors = create_vectors_df(spark, points)
    similarities = pairwise_cosines(points).round(12)
    queries = vectors.filter("vec_id % 50 = 0")
    top_k = {
        query: np.argsort(-similarities[query], kind="stable")[:5].tolist()
        for query in range(0, 6000, 50)
    }
    exact_df = exact_neighbours(vectors, queries, block_bytes=100 * 32 * 8)
    assert_same_rows(
        exact_df,
        [
            (q, rank, i, float(similarities[q, i]))
            for q in top_k
            for rank, i in enumerate(top_k[q], 1)
        ],
    )

    approx_df = nearest_neighbours(vectors, queries, block_bytes=2000 * 32 * 8)
    assert recall(approx_df, exact_df) > 0.95
    results = rows(approx_df)
    assert len(results) == 600 and all(
        score == pytest.approx(similarities[q, i], abs=1e-11)
        for q, _, i, score in results
    )
    assert [i for q, _, i, _ in results if q == 100] == [1, 4, 7, 10, 13]


def test_query_in_tight_cluster_returns_small_candidate_set():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        scale=0.05, size=(4000, 32)
    )
    forest = PrefixForest(points, n_trees=32, seed=0)
    for cluster, candidates in enumerate(forest.candidates(points[::20], per_tree=6)):
        assert len(candidates) < 100 and np.sum(candidates // 20 == cluster) >= 15
    assert len(next(forest.candidates(points[:1], per_tree=10**6))) == 4000


def test_sample_embeddings_meet_recall_target_and_link_counts_match_brute_force(
    spark, data_dir
):
    embeddings = read_table(spark, data_dir, "embeddings")
    exact_df = exact_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"))
    assert recall(nearest_embeddings(spark, data_dir), exact_df) >= 0.9
    points = np.array([vector for _, vector in rows(embeddings, "vec_id", "embedding")])
    link_counts = [
        n
        for _, n in rows(
            embedding_near_duplicates(spark, data_dir), "vec_id", "n_links"
        )
    ]
    assert link_counts == (pairwise_cosines(points) >= 0.95).sum(axis=1).tolist()


def test_search_handles_invalid_vectors_duplicate_rows_and_empty_input(spark):
    vectors = create_vectors_df(
        spark, [[1e200, 0.0], [-3e-200, 4e-200], [2.0, 0.0], *INVALID_VECTORS]
    )
    vectors = with_conflicting_columns(
        vectors.union(vectors), "vector", "rank", "score", "shard"
    )
    neighbours_df = nearest_neighbours(vectors, vectors.filter("vec_id != 2"))
    assert_same_rows(
        neighbours_df,
        [(0, 1, 2, 1.0), (0, 2, 1, -0.6), (1, 1, 0, -0.6), (1, 2, 2, -0.6)],
    )
    assert rows(nearest_neighbours(vectors.limit(0), vectors)) == []
    assert (
        rows(
            nearest_neighbours(
                vectors.filter("vec_id = 0"), vectors.filter("vec_id = 0")
            )
        )
        == []
    )


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    rng = np.random.default_rng(2)
    code = ProductCode.random(20, 20_000, rng)
    points = rng.normal(size=(50, 20))
    all_scores = reduce(
        lambda acc, block_scores: (acc[:, :, None] + block_scores[:, None]).reshape(
            50, -1
        ),
        code.scores(points),
    )
    actual = set(zip(*code.decode(points, 0.36)))
    assert len(actual) > 200
    assert (
        set(zip(*np.nonzero(all_scores > 0.36001)))
        <= actual
        <= set(zip(*np.nonzero(all_scores > 0.35999)))
    )


@pytest.mark.parametrize(
    "dimensions, size, cosine", [(64, 10**5, 0.95), (3, 100, 0.95), (300, 10**9, 0.8)]
)
def test_filters_have_high_recall_at_threshold_across_dataset_sizes(
    dimensions, size, cosine
):
    filters = CapFilters.design(dimensions, size, cosine, recall=0.999, seed=0)
    filter_matches = map(
        filters.passed,
        sample_pairs_with_cosine(cosine, 1000, dimensions, np.random.default_rng(3)),
    )
    left, right = (
        np.split(filter_ids, np.cumsum(counts)[:-1])
        for filter_ids, counts in filter_matches
    )
    assert np.mean([not set(a).isdisjoint(b) for a, b in zip(left, right)]) > 0.99


def test_dense_clusters_duplicates_and_borderline_pairs_match_brute_force(spark):
    rng = np.random.default_rng(4)
    dense_cluster = rng.normal(size=32) + rng.normal(scale=0.24, size=(200, 32))
    borderline = [
        side
        for cosine in (0.9499, 0.9501)
        for side in sample_pairs_with_cosine(cosine, 40, 32, rng)
    ]
    points = np.vstack(
        [
            rng.normal(size=(400, 32)),
            dense_cluster,
            *[dense_cluster[:2]] * 60,
            3 * dense_cluster[:5],
            *borderline,
        ]
    )
    points = rng.permutation(points)
    adjacency = pairwise_cosines(points) >= 0.95
    components = brute_force_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    actual_df = vector_near_duplicates(
        create_vectors_df(spark, points), recall=0.999999, block_rows=24
    )
    assert rows(actual_df) == [
        (i, adjacency[i].sum(), root, root == i) for i, root in components.items()
    ]


def test_deduplication_handles_invalid_vectors_duplicate_rows_and_empty_input(spark):
    vectors = create_vectors_df(
        spark,
        [[1e200, 0.0], [1e-200, -0.0], [0.0, 1.0], *INVALID_VECTORS, *INVALID_VECTORS],
    )
    vectors = with_conflicting_columns(
        vectors.union(vectors.filter("vec_id = 2")),
        "vector",
        "n_links",
        "kept",
        "filters",
    )
    expected = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *[(2, 1, 2, True)] * 2,
        *[(i, 0, i, True) for i in range(3, 17)],
    ]
    assert rows(vector_near_duplicates(vectors)) == expected
    assert rows(vector_near_duplicates(vectors.limit(0))) == []
