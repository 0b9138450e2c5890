"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tablon.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    probes_bucket,
    unit_rows,
)
from tablon.llm.embedding_dedup import group_similar_vectors
from tests.llm.support import create_corpus_df, add_conflicting_columns
from tests.support.brute_force import components
from tests.support.rows import collect_sorted_tuples


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(10**4, 64), (10**10, 64), (10**6, 300)]
)
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(vectors, dimension):
    base, noise, unrelated = map(
        unit_rows, np.random.default_rng(5).normal(size=(3, 500, dimension))
    )
    similar = 0.98 * base + (1 - 0.98**2) ** 0.5 * unit_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    index = CrossPolytope.tuned(vectors, 0.98, 1e-4)

    def compute_collision_rate(candidates):
        tables = zip(
            *(index.buckets(side).swapaxes(0, 1) for side in (base, candidates))
        )
        return np.any(
            [
                probes_bucket(left, right) | probes_bucket(right, left)
                for left, right in tables
            ],
            axis=0,
        ).mean()

    assert compute_collision_rate(similar) >= 0.998
    assert compute_collision_rate(unrelated) <= 0.002


@pytest.mark.parametrize("vectors_per_part", [512, 16])
def test_link_counts_and_components_match_brute_force(spark, vectors_per_part):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 64))[np.minimum(rng.integers(0, 90, 450), 59)]
    vectors = (centroids + 0.14 * rng.normal(size=centroids.shape)).astype(np.float32)[
        rng.integers(0, 450, 600)
    ]
    labels = rng.integers(0, 2, len(vectors))
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    component_ids = components(np.argwhere(adjacency).tolist())
    embeddings_df = create_corpus_df(
        spark, "embeddings", zip(range(600), vectors.tolist(), labels.tolist())
    )
    result = group_similar_vectors(embeddings_df, vectors_per_part=vectors_per_part)
    assert collect_sorted_tuples(result) == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *[(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 10)],
        *[
            (30, [1.0, 0.0], None),
            (31, [1.0, 0.0], None),
            (32, [1.0, 0.0, 0.0], 1),
            (33, [1.0, 0.0], 2),
        ],
        *[
            (None, [1.0, 0.0], 1),
            (1, [3e38, 1e30], 1),
            (2, [1e-44, 0.0], 1),
            (2, [1e-44, 0.0], 1),
        ],
    ]
    result = group_similar_vectors(
        add_conflicting_columns(
            create_corpus_df(spark, "embeddings", rows), "node", "content", "kept"
        )
    )
    singletons = [(i, 0, i, True) for i in [*range(10, 22), 30, 31, 32, 33]]
    assert collect_sorted_tuples(result) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        *singletons,
    ]
