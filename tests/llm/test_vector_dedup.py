import math

import numpy as np
import pytest

from salesmart.llm import graph_index
from salesmart.llm.vector_dedup import (
    IndexConfig,
    LowRecallError,
    find_near_duplicate_vectors,
)
from salesmart.sources.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def generate_near_threshold_pairs(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate random vector pairs with cosine similarity just above or below the threshold."""
    vectors = l2_normalize(rng.normal(size=(count, 48)))
    return np.vstack(
        [vectors, rotate_to_cosine(vectors, rng.uniform(0.945, 0.97, count), rng)]
    )


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def test_graph_is_sparse_and_search_from_medoid_finds_near_duplicates():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1_000, 48))).astype(np.float32)
    graph = graph_index.build_graph(vectors, degree=16, beam=24, alpha=1.2)
    assert graph.shape == (1_000, 16) and not (graph == np.arange(1_000)[:, None]).any()
    queries = rotate_to_cosine(vectors, np.full(1_000, 0.96), rng).astype(np.float32)
    matches = graph_index.range_search(
        vectors, graph, queries, np.full((1_000, 1), -1), 24, 0.95
    )
    assert matches.sum() == matches.trace() >= 900


def test_robust_prune_drops_candidate_occluded_by_closer_neighbor():
    angles = np.radians([0, 10, 15, -30])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbors = graph_index.robust_prune(
        vectors, np.array([0]), np.array([[2, 3, -1, 1, 0, 1]]), 3, 1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_recall_holds_across_shards_and_for_clusters_exceeding_shard_size(spark):
    rng = np.random.default_rng(1)
    centroids = np.repeat(l2_normalize(rng.normal(size=(2, 48))), [1_100, 300], axis=0)
    cosines = [rng.uniform(*args) for args in [(0.995, 1, 1_000), (0.93, 0.99, 400)]]
    vectors = np.vstack(
        [
            generate_near_threshold_pairs(900, rng),
            rotate_to_cosine(centroids, np.hstack(cosines), rng),
        ]
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, index=IndexConfig(shard_size=200)
    )
    result_pdf = result_df.orderBy("vec_id").toPandas()

    adjacency = vectors @ vectors.T >= 0.95
    expected_links = adjacency.sum(axis=1) - 1
    assert (result_pdf.n_links <= expected_links).all()
    for segment in np.split(np.arange(len(expected_links)), [1_800, 2_800, 2_900]):
        assert result_pdf.n_links[segment].sum() >= 0.95 * expected_links[segment].sum()
    assert result_pdf.recall[0] == pytest.approx(
        (result_pdf.n_links / expected_links).mean(), abs=0.02
    )
    expected_components = np.where(
        result_pdf.n_links > 0, adjacency.argmax(axis=1), result_pdf.vec_id
    )
    assert (result_pdf.component_id == expected_components)[:2_800].all()
    assert (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()


def test_low_recall_raises_when_attempts_are_exhausted(spark):
    vectors = generate_near_threshold_pairs(300, np.random.default_rng(2))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    with pytest.raises(LowRecallError):
        find_near_duplicate_vectors(
            embeddings_df, index=IndexConfig(degree=1, beam=1, min_recall=1, attempts=1)
        )


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    duplicate_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (None, [3e-200, 4.1e-200]),
    ]
    distinct_rows = [(22, [-3.0, -4.0]), (23, [3.0, 4.0, 0.0])]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(
            spark, [*enumerate(invalid_vectors), *duplicate_rows, *distinct_rows]
        )
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows]
    assert_rows_equal(result_df.drop("recall"), expected)
