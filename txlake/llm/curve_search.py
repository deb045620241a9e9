"""Approximate nearest neighbour search by Euclidean distance, using shifted space-filling curves.

Identical vectors are deduplicated into one *point*. For each curve, Spark range-partitions and sorts the points by
Hilbert key, numbers them and splits them into *pages*. A query's candidates are the points within a *window* of
positions around its own on any curve. Each page reranks its candidates using the original vectors, and the top hits of
all pages are merged.

The required window size depends on the data, so it is calibrated: a bounded sample of the queries is searched by brute
force, and the smallest window that reaches the target recall is used. Clustered embeddings need only a small window.
Unstructured vectors need one that covers much of the table, which costs as much as brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    asc,
    broadcast,
    explode,
    posexplode,
    row_number,
    xxhash64,
)

from txlake.functions.common import named
from txlake.llm.batches import group_sorted_batches
from txlake.llm.documents import downsample_by_hash
from txlake.llm.hilbert import MAX_BITS, Curve
from txlake.llm.vectors import (
    to_padded_matrix,
    filter_finite_vectors,
    bucket_by_length,
    select_top_k_hits,
)
from txlake.operators.scaling import (
    number_rows,
    range_partition_and_sort,
    hint_sort_merge,
    with_row_id,
)
from txlake.sources.scratch import materialize, release, scratch_scope
from txlake.sources.tables import empty_table

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HIT_SCHEMA = "asker bigint, point bigint, ids array<bigint>, score double"
_QUERIES_PER_CHUNK = 256


@dataclass(frozen=True)
class CurveSettings:
    """Index settings. Curves are fitted on `fit_sample` points; the window is calibrated on `probe_queries` queries.

    A key has `bits` bits for each of `dimensions` axes. Points within a grid cell have no meaningful order, so the
    grid must be fine enough to resolve the densest cluster.
    """

    n_curves: int = 8
    dimensions: int = 20
    bits: int = 12
    recall: float = 0.96
    fit_sample: int = 4096
    probe_queries: int = 200
    page_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            self.n_curves > 0
            and self.dimensions > 0
            and 1 <= self.bits <= MAX_BITS
            and 0 < self.recall <= 1
        ):
            raise ValueError(
                f"Use at least one curve and dimension, 1 to {MAX_BITS} bits, and a recall in (0, 1]."
            )


def _find_nearest(
    queries: np.ndarray, vectors: np.ndarray, k: int, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, vector indices and distances for each query's `k` nearest allowed vectors, including ties.

    Final distances are computed from component-wise differences. The narrower matrix is treated as zero-padded.
    """
    min_width, max_width = sorted((queries.shape[1], vectors.shape[1]))
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    query_tail_sq, vector_tail_sq = (
        np.square(matrix[:, min_width:]).sum(axis=1) for matrix in (queries, vectors)
    )
    queries, vectors = queries[:, :min_width], vectors[:, :min_width]
    approx_sq_dists = np.where(allowed, squared_norms - 2 * queries @ vectors.T, np.inf)
    error_bound = squared_norms * (4 * max_width * np.finfo(float).eps)
    kth = min(k, len(vectors)) - 1
    thresholds = np.partition(approx_sq_dists + error_bound, kth, axis=1)[:, [kth]]
    is_candidate = ~(approx_sq_dists - error_bound > thresholds) & allowed
    sq_dists = [
        np.square(vectors[mask] - query).cumsum(axis=1)[:, -1]
        for query, mask in zip(queries, is_candidate)
    ]
    query_indices, vector_indices = np.nonzero(is_candidate)
    return (
        query_indices,
        vector_indices,
        np.sqrt(
            np.concatenate(sq_dists)
            + query_tail_sq[query_indices]
            + vector_tail_sq[vector_indices]
        ),
    )


class _PointPage:
    """A searchable page of points. Points and queries are bucketed by length so one long vector doesn't pad the rest."""

    def __init__(self, points: pa.Table):
        self._points = points.select(["point", "ids"]).combine_chunks()
        self._classes = bucket_by_length(points["vector"])

    def nearest(
        self, queries: pa.RecordBatch, k: int, allowed: np.ndarray | bool = True
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's `k` nearest allowed points per length bucket, including ties."""
        allowed = np.broadcast_to(allowed, (len(queries), len(self._points)))
        for (query_rows, query_vectors), (point_rows, point_vectors) in product(
            bucket_by_length(queries["vector"]), self._classes
        ):
            query_indices, point_indices, scores = _find_nearest(
                query_vectors,
                point_vectors,
                k,
                allowed[query_rows].take(point_rows, axis=1),
            )
            hits = self._points.take(point_rows[point_indices]).add_column(
                0, "asker", queries["point"].take(query_rows[query_indices])
            )
            yield from hits.append_column("score", pa.array(scores)).to_batches()


def _chunk_queries(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        queries.slice(start, _QUERIES_PER_CHUNK)
        for start in range(0, len(queries), _QUERIES_PER_CHUNK)
    )


def _points(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Deduplicate corpus and query vectors into points, with `asks` marking those used by a query.

    Each point keeps only its k + 1 lowest `ids`, since further duplicates can never reach the top k.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    capped_df = (
        corpus.withColumn("copy_no", duplicate_rank)
        .filter(f"copy_no <= {k + 1}")
        .selectExpr("vector", "vec_id")
    )
    combined_df = capped_df.union(queries.selectExpr("vector", "NULL").distinct())
    points = combined_df.groupBy("vector").agg(
        *named(ids="collect_list(vec_id)", asks="bool_or(vec_id IS NULL)")
    )
    return with_row_id(points, "point")


def _sample_points(points: DataFrame, size: int) -> pa.Table:
    vector_hash = xxhash64("vector")
    return (
        downsample_by_hash(points, size, vector_hash)
        .orderBy(vector_hash)
        .limit(size)
        .select("point", "vector")
        .toArrow()
        .combine_chunks()
    )


def _compute_curve_positions(points: DataFrame, settings: CurveSettings) -> DataFrame:
    """Compute the `position` of every `point` on every `curve`. The sort shuffles only the keys, not the vectors.

    Projections use at most twice the sample's median vector length. Later components only affect reranking.
    """
    sample = _sample_points(points, settings.fit_sample)["vector"]
    width = int(2 * np.median(pc.list_value_length(sample)))
    sample = to_padded_matrix(pc.list_slice(sample, 0, width))
    rng = np.random.default_rng(settings.seed)
    curves = [
        Curve.draw(sample, settings.dimensions, rng) for _ in range(settings.n_curves)
    ]

    @arrow_udf("array<binary>")
    def compute_hilbert_keys(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors)
        keys = np.stack([curve.keys(matrix, settings.bits) for curve in curves], axis=1)
        n_keys = len(matrix) * len(curves)
        flat_keys = pa.Array.from_buffers(
            pa.binary(keys.shape[2]), n_keys, [None, pa.py_buffer(keys.tobytes())]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, n_keys + 1, len(curves)), flat_keys.cast(pa.binary())
        )

    tiebreaker = xxhash64("vector").alias("tie")
    keys = compute_hilbert_keys(F.slice("vector", 1, width))
    keyed_df = materialize(
        points.select("point", tiebreaker, posexplode(keys).alias("curve", "key"))
    )
    sorted_df = materialize(
        range_partition_and_sort(keyed_df, "curve", "key", "tie").drop("key", "tie")
    )
    positions = materialize(number_rows(sorted_df, ["curve"], "position"))
    release(keyed_df, sorted_df)
    return positions


def _rank_hits(hits: DataFrame, query_ids: DataFrame, k: int) -> DataFrame:
    """Merge hits into the `k` nearest ids per query, excluding the query's own id."""
    distinct_hits_df = hits.select(
        "asker", explode("ids").alias("vec_id"), "score"
    ).distinct()
    nearest_df = select_top_k_hits(
        distinct_hits_df.withColumnRenamed("asker", "query_id"), asc("score"), k + 1
    )
    neighbours_df = query_ids.join(
        nearest_df.withColumnRenamed("query_id", "asker"), "asker"
    ).filter("vec_id != query_id")
    return select_top_k_hits(neighbours_df, asc("score"), k)


def _calibrate_window(
    points: DataFrame, positions: DataFrame, k: int, settings: CurveSettings
) -> int:
    """Return the smallest window, at least k + 1, that reaches the target recall@k on a sample of the queries."""
    probes = _sample_points(points.filter("asks"), settings.probe_queries).to_batches()[
        0
    ]

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), settings.page_size):
                page = _PointPage(pa.table(batch.slice(start, settings.page_size)))
                for chunk in _chunk_queries(probes):
                    yield from page.nearest(chunk, k + 1)

    hits = (
        points.filter("size(ids) > 0")
        .mapInArrow(brute_force_search, _HIT_SCHEMA)
        .filter("asker != point")
    )
    distance_rank = row_number().over(
        Window.partitionBy("asker").orderBy("score", array_min("ids"))
    )
    ground_truth_df = broadcast(
        hits.withColumn("rank", distance_rank)
        .filter(f"rank <= {k}")
        .select("asker", "point")
    )
    query_positions_df = positions.selectExpr(
        "point AS asker", "curve", "position AS home"
    ).join(ground_truth_df, "asker")
    gaps = positions.join(broadcast(query_positions_df), ["point", "curve"]).groupBy(
        "asker", "point"
    )
    gaps = gaps.agg(*named(gap="min(abs(position - home))")).toArrow()["gap"].to_numpy()
    return max(
        int(np.quantile(gaps, settings.recall, method="higher")) if len(gaps) else 0,
        k + 1,
    )


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int, page_size: int
) -> DataFrame:
    """Search each page for the queries whose windows overlap it. The page is held in memory and queries are streamed."""
    positioned_df = points.join(hint_sort_merge(positions), "point")
    pages_expr = f"sequence(greatest(position - {window}, 0) DIV {page_size}, (position + {window}) DIV {page_size})"
    corpus_df = positioned_df.filter("size(ids) > 0").selectExpr(
        "*", f"position DIV {page_size} AS page", "false AS visits"
    )
    queries_df = positioned_df.filter("asks").selectExpr(
        "*", f"explode({pages_expr}) AS page", "true AS visits"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (*page_key, is_query), group in group_sorted_batches(
            batches, ["curve", "page", "visits"]
        ):
            if not is_query:
                table = pa.Table.from_batches(group)
                loaded_key = page_key
                page = _PointPage(table)
                page_positions = table["position"].to_numpy()
            elif page_key == loaded_key:
                for chunk in (
                    chunk for queries in group for chunk in _chunk_queries(queries)
                ):
                    yield from page.nearest(
                        chunk,
                        k + 1,
                        np.abs(chunk["position"].to_numpy()[:, None] - page_positions)
                        <= window,
                    )

    partitioned_df = (
        corpus_df.union(queries_df)
        .repartition("curve", "page")
        .sortWithinPartitions("curve", "page", "visits")
    )
    return partitioned_df.mapInArrow(search_partition, _HIT_SCHEMA)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    window: int | None = None,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id`, `score` (exact distance).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. If `window` is omitted, it is calibrated from
    the data. A query never matches its own id, and ties, such as identical vectors, go to the smaller id. Rows with a
    null id are dropped, as are vectors that are null, empty or all zeros, or contain a null or non-finite component.
    A duplicate id resolves to its lowest-sorting vector, and shorter vectors are treated as zero-padded. Very long
    vectors are compared in full, without increasing the memory used by the others. Empty input returns no rows.
    """
    spark = embeddings.sparkSession
    corpus, queries = (
        filter_finite_vectors(df).filter("exists(vector, x -> x != 0)")
        for df in (embeddings, queries)
    )
    with scratch_scope(spark) as retain:
        queries = materialize(queries)
        if queries.isEmpty():
            return empty_table(spark, RESULT_SCHEMA)
        points = _points(corpus, queries, k)
        positions = _compute_curve_positions(points, settings)
        window = window or _calibrate_window(points, positions, k, settings)
        hits = _search_windows(points, positions, window, k, settings.page_size)
        query_ids = queries.join(points.filter("asks"), "vector").selectExpr(
            "vec_id AS query_id", "point AS asker"
        )
        return retain(_rank_hits(hits, query_ids, k))
