"""Embedding near-duplicate detection using tiled int8 matrix products with rigorous error bounds.

A unit vector u is stored as `scale * codes`, with codes from -127 to 127, and its `error` is the norm of the residual.
By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within
`error_u + error_v + error_u * error_v` of the cosine. The search is thus exact while shuffling one byte per component:

1. Identical vectors are deduplicated and counted, then hash-partitioned into bounded-size tiles and quantised once.
2. Each tile pair (a host and a guest) is compared in a task to find *candidates*: vectors that may reach the threshold.
3. Only candidates are fetched in full precision, and only pairs that the bound leaves undecided are recomputed.

Vector pairs are never materialized as rows. A task returns each candidate's edge count and one edge that keeps its
component connected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit

from txlake.functions.common import named
from txlake.llm.vectors import to_padded_matrix, filter_finite_vectors
from txlake.operators.components import connected_components
from txlake.operators.scaling import broadcast_if_small
from txlake.sources.scratch import materialize, release, scratch_scope
from txlake.sources.tables import empty_table

# Each pass replicates a tile to about twice this many tile pairs, which bounds the shuffle files that exist at once.
TILE_OFFSETS_PER_PASS = 8

_MAX_QUANTISED_VALUE = 127
_CELLS_PER_CHUNK = 1 << 20
# Added to every error bound to cover rounding in the few single-precision operations used to compute an estimate.
_ROUNDING_TOLERANCE = 1e-5

_FINGERPRINT_COLUMNS = ["vector_hash", "second_hash"]
_TILE_PAIR_KEYS = ("width", "host", "distance")
_TILE_SCHEMA = "width int, tile bigint, n_tiles bigint, ids binary, codes binary, scales binary, errors binary"
_CANDIDATE_SCHEMA = (
    "width int, host bigint, distance bigint, vec_id bigint, is_guest boolean"
)
_EDGE_SCHEMA = "vec_id bigint, n_links bigint, anchor bigint"


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 `codes`, with a scale and a bound on the quantisation error for each."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so that its largest component is near 1 and squaring can't overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise finite, non-zero vectors to unit length and quantise them to int8."""
    unit_vectors = _rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None].astype(float), axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(codes, scales, errors.astype(np.float32))


def cosine_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start row, estimated cosines with `right`, and error bounds for each chunk of `left`."""
    # Floats multiply small integers exactly, and unlike integers they have a fast matrix product.
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    right_matrix = right.codes.astype(exact_dtype).T
    chunk_rows = max(_CELLS_PER_CHUNK // len(right.codes), 1)
    for start in range(0, len(left.codes), chunk_rows):
        codes, scales, errors = (field[start : start + chunk_rows] for field in left)
        estimates = codes.astype(exact_dtype) @ right_matrix
        estimates *= scales[:, None]
        estimates *= right.scales
        margins = np.outer(errors, 1 + right.errors)
        margins += right.errors
        yield start, estimates, margins


def _find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row and column indices of pairs that may reach the threshold, and a mask of the guaranteed matches."""
    for start, estimates, margins in cosine_bounds(left, right):
        flat_indices = np.flatnonzero(estimates + margins >= threshold)
        rows, columns = np.divmod(flat_indices, estimates.shape[1])
        is_certain = (
            estimates.ravel()[flat_indices] - margins.ravel()[flat_indices] >= threshold
        )
        unique_pairs = rows + start < columns if left is right else slice(None)
        yield rows[unique_pairs] + start, columns[unique_pairs], is_certain[
            unique_pairs
        ]


def _pack_tile(members: pa.Table) -> pa.Table:
    fields = {
        "ids": members["vec_id"].to_numpy(),
        **quantise(to_padded_matrix(members["vector"]))._asdict(),
    }
    metadata = {name: members[name][:1] for name in ("width", "tile", "n_tiles")}
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in fields.items()}
    )


def _unpack_tile(tile: dict) -> QuantisedVectors:
    codes = np.frombuffer(tile["codes"], np.int8).reshape(-1, tile["width"])
    return QuantisedVectors(
        codes,
        np.frombuffer(tile["scales"], np.float32),
        np.frombuffer(tile["errors"], np.float32),
    )


def _find_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors in either tile that may match one in the other. A single tile is compared with itself."""
    tiles = tile_pair.sort_by("is_guest").to_pylist()
    sides = [_unpack_tile(tile) for tile in tiles]
    masks = [np.zeros(len(side.codes), bool) for side in sides]
    for rows, columns, _ in _find_candidate_pairs(sides[0], sides[-1], threshold):
        masks[0][rows] = masks[-1][columns] = True
    ids = np.concatenate(
        [np.frombuffer(tile["ids"], np.int64)[mask] for tile, mask in zip(tiles, masks)]
    )
    candidates = (
        tile_pair.select(_TILE_PAIR_KEYS)
        .take(np.zeros(len(ids), np.int64))
        .append_column("vec_id", pa.array(ids))
    )
    return candidates.append_column(
        "is_guest", pa.array(np.arange(len(ids)) >= masks[0].sum())
    )


def _compute_cosines(
    vectors: np.ndarray, squared_norms: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        np.arange(len(a)), 1 + len(a) * vectors.shape[1] // _CELLS_PER_CHUNK
    )
    dot_products = [
        np.einsum("ij,ij->i", vectors[a[chunk]], vectors[b[chunk]]) for chunk in chunks
    ]
    return np.concatenate(dot_products) / np.sqrt(squared_norms[a] * squared_norms[b])


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components at both ends of each edge in place, keeping the lowest root (union-find)."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _verify_candidates(suspects: pa.Table, threshold: float) -> pa.Table:
    """Return the edge count (including duplicates) and component root of each matched candidate in one tile pair."""
    suspects = suspects.sort_by([("is_guest", "ascending"), ("vec_id", "ascending")])
    ids = suspects["vec_id"].to_numpy()
    n_copies = suspects["n_copies"].to_numpy()
    vectors = to_padded_matrix(suspects["vector"])
    vectors = _rescale_vectors(vectors)
    right_start = max(pc.index(suspects["is_guest"], True).as_py(), 0)
    right = quantise(vectors[right_start:])
    left = quantise(vectors[:right_start]) if right_start else right
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    n_links = np.zeros_like(ids)
    roots = np.arange(len(ids))
    for a, columns, is_match in _find_candidate_pairs(left, right, threshold):
        b, is_uncertain = columns + right_start, ~is_match
        is_match[is_uncertain] = (
            _compute_cosines(vectors, squared_norms, a[is_uncertain], b[is_uncertain])
            >= threshold
        )
        a, b = a[is_match], b[is_match]
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        _union_components(roots, a, b)
    return pa.table({"vec_id": ids, "n_links": n_links, "anchor": ids[roots]}).filter(
        n_links > 0
    )


def _apply_per_tile_pair(
    df: DataFrame, n_tasks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each tile pair. Rows are few but costly, so Spark must not coalesce the partitions by size."""
    return (
        df.repartition(n_tasks, *_TILE_PAIR_KEYS)
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(lambda tile_pair: func(tile_pair), schema)
    )


def _build_tiles(distinct_vectors: DataFrame, components_per_tile: int) -> DataFrame:
    """Hash-partition vectors of the same dimension into tiles and materialize one row per tile."""
    n_tiles_expr = f"least(ceil(sum(width) / {components_per_tile}), count(*))"
    tile_counts = distinct_vectors.groupBy("width").agg(*named(n_tiles=n_tiles_expr))
    bucketed = distinct_vectors.join(
        broadcast_if_small(tile_counts), "width"
    ).withColumn("tile", expr("pmod(xxhash64(vec_id), n_tiles)"))
    return materialize(
        bucketed.groupBy("width", "tile").applyInArrow(_pack_tile, _TILE_SCHEMA)
    )


def _pair_tiles(tiles: DataFrame, offsets: range) -> DataFrame:
    """Pair each host tile with the guest at each of `offsets` modulo `n_tiles`, up to half way so no pair repeats."""
    return (
        tiles.withColumn("distance", explode(lit(list(offsets)).cast("array<bigint>")))
        .withColumn(
            "is_guest",
            expr("explode(IF(distance = 0, array(false), array(false, true)))"),
        )
        .withColumn("host", expr("IF(is_guest, pmod(tile - distance, n_tiles), tile)"))
        .filter("2 * distance < n_tiles OR 2 * distance = n_tiles AND host < distance")
    )


def _find_all_edges(
    distinct_vectors: DataFrame, threshold: float, components_per_tile: int
) -> DataFrame:
    tiles = _build_tiles(distinct_vectors, components_per_tile)
    n_tiles, max_tiles_per_width = tiles.selectExpr(
        "count(*)", "coalesce(max(n_tiles), 0)"
    ).first()
    offsets = range(max_tiles_per_width // 2 + 1)
    edges = empty_table(tiles.sparkSession, _EDGE_SCHEMA)

    def find_tile_pair_candidates(tile_pair: pa.Table) -> pa.Table:
        # An empty tile has no row. The other tile in its pair must not be compared with itself instead.
        is_complete = len(tile_pair) == 2 or tile_pair["distance"][0].as_py() == 0
        return _find_candidates(tile_pair, threshold if is_complete else np.inf)

    for start in offsets[::TILE_OFFSETS_PER_PASS]:
        pass_offsets = offsets[start : start + TILE_OFFSETS_PER_PASS]
        n_tasks = max(n_tiles * len(pass_offsets), 1)
        candidates = _apply_per_tile_pair(
            _pair_tiles(tiles, pass_offsets),
            n_tasks,
            find_tile_pair_candidates,
            _CANDIDATE_SCHEMA,
        )
        candidate_vectors = candidates.join(
            distinct_vectors.drop("width").hint("merge"), "vec_id"
        )
        combined_edges = edges.union(
            _apply_per_tile_pair(
                candidate_vectors,
                n_tasks,
                partial(_verify_candidates, threshold=threshold),
                _EDGE_SCHEMA,
            )
        )
        aggregated_edges = combined_edges.groupBy("vec_id", "anchor").agg(
            *named(n_links="sum(n_links)")
        )
        previous_edges = edges
        edges = materialize(aggregated_edges.select(edges.columns))
        release(previous_edges)
    return edges


def similar_vector_groups(
    embeddings: DataFrame, threshold: float = 0.9, components_per_tile: int = 1 << 19
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`, matching those whose double-precision cosine is at least `threshold`.

    Returns one row per id: `vec_id`, the number of matching vectors as `n_links`, the smallest id in its connected
    component as `component_id`, and `kept`, which is true for that smallest id. The threshold is inclusive.

    Vectors that are null, empty or zero, or that contain a null or non-finite component, match nothing. Vectors of
    different dimensions never match, so a very long one costs only its own size. Identical vectors all match each
    other. A duplicate id uses the lowest of its finite vectors, and null ids are dropped. Other columns are ignored,
    and empty input returns no rows. The tile size doesn't affect the result.
    """
    if not (-1 <= threshold <= 1 and components_per_tile > 0):
        raise ValueError("The threshold must be a cosine, and a tile must have room.")
    with scratch_scope(embeddings.sparkSession) as keep:
        hashes = named(
            width="size(vector)",
            vector_hash="xxhash64(vector)",
            second_hash="xxhash64(1, vector)",
        )
        vectors = materialize(
            filter_finite_vectors(embeddings)
            .filter("exists(vector, x -> x != 0)")
            .select("*", *hashes)
        )
        hash_groups = vectors.groupBy(_FINGERPRINT_COLUMNS).agg(
            *named(original="min(vec_id)", n_copies="count(*)")
        )
        duplicates = vectors.join(
            materialize(hash_groups.filter("n_copies > 1")), _FINGERPRINT_COLUMNS
        )
        duplicates = materialize(duplicates.select("vec_id", "original", "n_copies"))
        distinct_vectors = vectors.join(duplicates, "vec_id", "left").filter(
            "coalesce(original = vec_id, true)"
        )
        distinct_vectors = distinct_vectors.selectExpr(
            "vec_id", "width", "vector", "coalesce(n_copies, 1) AS n_copies"
        )

        edges = _find_all_edges(distinct_vectors, threshold, components_per_tile)
        components = connected_components(
            edges.selectExpr("vec_id AS a", "anchor AS b")
        )
        degrees = edges.groupBy(*named(node="vec_id")).agg(
            *named(n_others="sum(n_links)")
        )
        matched_nodes = materialize(degrees.join(components, "node", "left"))
        ids = (
            embeddings.selectExpr("bigint(vec_id) AS vec_id")
            .dropna()
            .distinct()
            .join(duplicates, "vec_id", "left")
        )
        groups = (
            ids.withColumn("node", coalesce("original", "vec_id"))
            .join(matched_nodes, "node", "left")
            .selectExpr(
                "vec_id",
                "nvl(n_copies - 1, 0) + nvl(n_others, 0) AS n_links",
                "nvl(component, node) AS component_id",
            )
        )
        return keep(groups.withColumn("kept", expr("vec_id = component_id")))


def drop_similar_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Drop the rows whose id `similar_vector_groups` doesn't mark as `kept`. Remaining rows are unchanged."""
    duplicate_ids = (
        similar_vector_groups(embeddings, threshold).filter("NOT kept").select("vec_id")
    )
    return embeddings.join(
        duplicate_ids, embeddings["vec_id"] == duplicate_ids["vec_id"], "left_anti"
    )
