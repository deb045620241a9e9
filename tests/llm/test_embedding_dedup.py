"""Test embedding deduplication against a double-precision all-pairs reference. All vectors are synthetic."""

import math

import numpy as np
import pytest

from tests.tables import collect_sorted_rows
from txlake.llm.embedding_dedup import (
    cosine_bounds,
    drop_similar_vectors,
    quantise,
    similar_vector_groups,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_groups(vectors: np.ndarray, threshold: float) -> list[tuple]:
    squared_norms = (vectors**2).sum(axis=1)
    adjacency = (
        vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))
        >= threshold
    )
    components = np.arange(len(vectors))
    for _ in vectors:
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    return [
        (i, int(adjacency[i].sum()) - 1, int(min_id), i == min_id)
        for i, min_id in enumerate(components)
    ]


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_cosine_estimates_are_within_error_bounds(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [
            rng.normal(size=(100, width)),
            rng.standard_cauchy((100, width)),
            np.ones((1, width)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = quantise(vectors * 10.0 ** rng.integers(-200, 200, (len(vectors), 1)))
    ((_, estimates, margins),) = cosine_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8 and np.all(
        np.abs(unit_vectors @ unit_vectors.T - estimates) <= margins
    )
    assert margins[:100, :100].max() < 0.03


@pytest.mark.parametrize("components_per_tile", [1 << 19, 16 * 80, 16 * 15])
def test_groups_match_brute_force_for_any_tile_size(frame, components_per_tile):
    rng = np.random.default_rng(1)
    # A third are near-duplicates with cosines around the threshold. The chain connects distant vectors transitively.
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(100, 16))
    chain = [
        [math.cos(0.4 * step), math.sin(0.4 * step), *[0] * 14] for step in range(10)
    ]
    vectors = rng.permutation(
        np.vstack(
            [cluster, chain, cluster[[0] * 30 + [1] * 2], rng.normal(size=(158, 16))]
        )
    )
    embeddings = frame(list(enumerate(vectors.tolist())), SCHEMA)
    assert collect_sorted_rows(
        similar_vector_groups(embeddings, 0.9, components_per_tile)
    ) == brute_force_groups(vectors, 0.9)


def test_borderline_pairs_are_verified_in_full_precision(frame):
    def vector_with_cosine(cosine: float, axis: int) -> list[float]:
        return [cosine, *(math.sqrt(1 - cosine**2) * (axis == dim) for dim in range(3))]

    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        vector_with_cosine(0.9 + 1e-12, 0),
        vector_with_cosine(0.9 - 1e-12, 1),
        [9.0, -3.0, -3.0, 1.0],
    ]
    groups = similar_vector_groups(
        frame(list(enumerate(vectors)), SCHEMA), components_per_tile=1
    )
    assert collect_sorted_rows(groups) == [
        (0, 2, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 1, 0, False),
    ]


def test_handles_edge_case_vectors_and_ids(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [0.0, 0.0],
    ]
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [1.0] * 20_000,
        [2.0] * 20_000,
    ]
    rows = [
        *enumerate(invalid_vectors),
        *enumerate(valid_vectors, 10),
        (10, [1e300, 1e300]),
        (None, [1.0, 1.0]),
    ]
    embeddings = frame(
        rows, SCHEMA, clash=("vector", "width", "n_links", "kept", "tile")
    )
    expected_valid = [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]
    assert (
        collect_sorted_rows(similar_vector_groups(embeddings))
        == [(i, 0, i, True) for i in range(7)] + expected_valid
    )
    deduped_df = drop_similar_vectors(embeddings)
    assert deduped_df.columns == embeddings.columns
    assert [vec_id for (vec_id,) in collect_sorted_rows(deduped_df, "vec_id")] == [
        None,
        *range(7),
        10,
        10,
        12,
        13,
    ]


def test_empty_input_returns_no_groups(frame):
    groups = similar_vector_groups(frame([], SCHEMA))
    assert (
        groups.columns == ["vec_id", "n_links", "component_id", "kept"]
        and groups.isEmpty()
    )
