import math
from itertools import product

import numpy as np
import pytest

from txlake.llm.curve_search import CurveSettings, nearest_neighbours
from txlake.llm.hilbert import hilbert_keys
from txlake.llm.term_search import quantize, top_inner_products

SCHEMA = "vec_id bigint, embedding array<double>"
CONFLICTING_COLUMNS = ("vector", "score", "rank", "query_id", "terms", "point", "shard")
INVALID_ROWS = [
    (9000, None),
    (9010, [1.0, None]),
    (9020, [math.nan, 1.0]),
    (9030, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(vectors: dict[int, list], cost_fn, k: int) -> list[tuple]:
    return [
        (query_id, rank, vec_id, abs(value) if isinstance(value, float) else -value)
        for query_id in sorted(vectors)
        if query_id % 10 == 0
        for rank, (value, vec_id) in enumerate(
            sorted(
                (cost_fn(vectors[query_id], vector), i)
                for i, vector in vectors.items()
                if i != query_id
            )[:k],
            1,
        )
    ]


def distance(a: list, b: list) -> float:
    n_dims = max(len(a), len(b))
    return math.dist(a + [0.0] * (n_dims - len(a)), b + [0.0] * (n_dims - len(b)))


def negated_product(a: list, b: list) -> int:
    return -max(
        min(
            sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b)),
            2**63 - 1,
        ),
        -(2**63),
    )


def test_inner_products_match_brute_force_across_shards_and_blocks(frame):
    rng = np.random.default_rng(6)
    vectors = dict(
        enumerate(rng.choice([0, 0, 0, 0.5, -0.3, 0.0004, -0.0004], (300, 6)).tolist())
    )
    vectors |= {
        400: [],
        410: [0.0] * 6,
        420: [1e9, 1e9],
        421: [1e9, -1e9],
        422: [2e9],
        430: [0.1] * 5000,
    }
    corpus_df = quantize(
        frame(
            [*vectors.items(), (0, vectors[0]), *INVALID_ROWS],
            SCHEMA,
            CONFLICTING_COLUMNS,
        )
    )
    result = top_inner_products(
        corpus_df, corpus_df.filter("vec_id % 10 = 0"), k=5, postings_per_part=1000
    )
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, negated_product, 5
    )


@pytest.mark.parametrize(
    "dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2), (1, 16), (2, 9)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [
        int.from_bytes(key.tobytes()) >> (-dimensions * bits % 8)
        for key in hilbert_keys(cells, bits)
    ]
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_full_window_search_is_exact_with_ties_and_edge_case_vectors(frame):
    rng = np.random.default_rng(7)
    vectors = dict(enumerate(rng.integers(1, 5, (200, 3)).astype(float).tolist()))
    vectors |= {vec_id: [2.0, 2.0, 2.0] for vec_id in range(200, 300)} | {
        400: [3.0],
        410: [1.0] * 500,
    }
    corpus_df = frame(
        [
            *vectors.items(),
            (0, vectors[0]),
            (500, [0.0, -0.0]),
            (510, []),
            *INVALID_ROWS,
        ],
        SCHEMA,
        CONFLICTING_COLUMNS,
    )
    result = nearest_neighbours(
        corpus_df,
        corpus_df.filter("vec_id % 10 = 0"),
        5,
        1000,
        CurveSettings(n_curves=2, page_size=16),
    )
    assert np.allclose(
        sorted(result.collect()),
        brute_force_top_k(vectors, distance, 5),
        rtol=1e-14,
        atol=0,
    )


def test_vectors_are_not_padded_to_longest_vector(frame):
    # Padding these rows to the length of the longest vector would take 24 GB.
    vectors = dict(
        enumerate(np.random.default_rng(11).standard_normal((3000, 3)).tolist(), 1)
    )
    vectors[0] = [*vectors[10], *[2.0**-20] * 2**20]
    corpus_df = frame(list(vectors.items()), SCHEMA)
    result = nearest_neighbours(
        corpus_df,
        corpus_df.filter("vec_id IN (0, 10)"),
        3,
        3000,
        CurveSettings(n_curves=2),
    )
    next_nearest_ids = sorted(
        range(1, 3001), key=lambda vec_id: distance(vectors[10], vectors[vec_id])
    )[1:3]
    expected = [
        (query_id, rank, vec_id, distance(vectors[query_id], vectors[vec_id]))
        for query_id, nearest_id in ((0, 10), (10, 0))
        for rank, vec_id in enumerate([nearest_id, *next_nearest_ids], 1)
    ]
    assert np.allclose(sorted(result.collect()), expected, rtol=1e-14, atol=0)


@pytest.mark.parametrize(
    "hidden_dimensions, window", [(32, None), (4, 25)], ids=["measured", "narrow"]
)
def test_recall_against_brute_force(frame, hidden_dimensions, window):
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal((2000, hidden_dimensions)) @ rng.standard_normal(
        (hidden_dimensions, 32)
    )
    vectors = dict(enumerate(matrix.tolist()))
    corpus_df = frame(list(vectors.items()), SCHEMA)
    settings = CurveSettings(probe_queries=40, page_size=256)
    actual = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 10 = 0"), 10, window, settings
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, distance, 10)
    }
    assert len(actual) == len(expected) and sum(
        (row.query_id, row.vec_id) in expected for row in actual
    ) >= 0.9 * len(expected)


def test_narrow_window_finds_neighbours_in_large_dense_cluster(frame):
    rng = np.random.default_rng(9)
    latent = rng.standard_normal((1800, 4))
    latent[:600] = 1 + latent[:600] / 50
    vectors = dict(enumerate((latent @ rng.standard_normal((4, 32))).tolist()))
    corpus_df = frame(list(vectors.items()), SCHEMA)
    actual = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 10 = 0 AND vec_id < 600"), 10, 25
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, distance, 10)
        if query_id < 600
    }
    assert len(actual) == len(expected) and sum(
        (row.query_id, row.vec_id) in expected for row in actual
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "corpus_type, query_type", [("float", "float"), ("double", "float")]
)
def test_floats_are_scored_in_double_precision(frame, corpus_type, query_type):
    matrix = np.vstack(
        [np.random.default_rng(10).standard_normal((40, 5)), np.full(5, 3e38)]
    )
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    corpus_df, queries_df = (
        frame(list(vectors.items()), SCHEMA.replace("double", dtype))
        for dtype in (corpus_type, query_type)
    )
    result = nearest_neighbours(
        corpus_df,
        queries_df.filter("vec_id % 10 = 0"),
        3,
        100,
        CurveSettings(n_curves=2),
    )
    assert np.allclose(
        sorted(result.collect()),
        brute_force_top_k(vectors, distance, 3),
        rtol=1e-14,
        atol=0,
    )


@pytest.mark.parametrize(
    "rows, n_hits", [([], 0), ([(0, [1.0]), (1, [3.0])], 2)], ids=["empty", "two rows"]
)
def test_search_handles_fewer_than_k_rows(frame, rows, n_hits):
    embeddings = frame(rows, SCHEMA)
    assert nearest_neighbours(embeddings, embeddings).count() == n_hits
    assert (
        top_inner_products(quantize(embeddings), quantize(embeddings)).count() == n_hits
    )
