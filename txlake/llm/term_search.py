"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation (Turtle and Flood, 1995).

Rows are sparse vectors: `vec_id`, `terms` and their integer `weights`. The corpus is hash-partitioned into shards and
the queries into blocks, both of bounded size. Each (block, shard) pair is processed in one task, which builds an
inverted index of the shard. Each query accumulates the weighted postings of its terms into a dense score array, and
partition-based selection finds the top hits. Only those hits are merged across shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, floor, lit, pmod, transform, xxhash64

from txlake.functions.common import evaluate_once
from txlake.llm.batches import flatten
from txlake.llm.documents import repeat_rows
from txlake.llm.vectors import filter_finite_vectors, select_top_k_hits
from txlake.sources.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert `vec_id` and `embedding` to sparse rows, mapping each component x to floor(scale * x) and omitting zeros.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids are resolved by
    keeping the smallest vector. An empty vector has no terms, and other columns are ignored.
    """
    rounded = transform(
        "vector", lambda component: floor(component.cast("double") * scale)
    )
    terms = expr(
        "array_compact(transform(rounded, (weight, term) -> IF(weight != 0, term, NULL)))"
    )
    return (
        filter_finite_vectors(embeddings)
        .withColumn("rounded", rounded)
        .withColumn("terms", evaluate_once(terms))
        .selectExpr("vec_id", "terms", "array_remove(rounded, 0L) AS weights")
    )


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    higher_idx = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [higher_idx, np.flatnonzero(scores == kth_score)[: k - len(higher_idx)]]
    )


class _InvertedIndex:
    """Inverted index of one shard, with rows numbered in `vec_id` order."""

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        terms, rows = flatten(shard["terms"].combine_chunks())
        order = np.argsort(terms.to_numpy(), kind="stable")
        self._terms = terms.to_numpy()[order]
        self._rows = rows[order]
        self._weights = pc.list_flatten(shard["weights"]).to_numpy()[order]
        self._heaviest = np.abs(self._weights.astype(float)).max(initial=0)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every row against one query, accumulating in arbitrary precision if int64 could overflow."""
        fits_int64 = self._heaviest * np.abs(weights.astype(float)).sum() < 2.0**62
        scores = np.zeros(len(self.ids), np.int64 if fits_int64 else object)
        starts = np.searchsorted(self._terms, terms)
        ends = np.searchsorted(self._terms, terms, "right")
        for start, end, weight in zip(starts, ends, weights.tolist()):
            np.add.at(
                scores,
                self._rows[start:end],
                self._weights[start:end].astype(scores.dtype, copy=False) * weight,
            )
        return (
            scores
            if fits_int64
            else np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    index = _InvertedIndex(shard)
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        queries["vec_id"].to_numpy(), queries["terms"], queries["weights"]
    ):
        scores = index.scores(terms.values.to_numpy(), weights.values.to_numpy())
        top_idx = _best(scores, k + 1)
        top_idx = top_idx[index.ids[top_idx] != query_id]
        hits.append(
            np.stack(
                [np.full(len(top_idx), query_id), index.ids[top_idx], scores[top_idx]]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _assign_partitions(
    df: DataFrame, postings_per_part: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with a hash partition id in `partition_col`, along with the partition count."""
    schema = {"vec_id": "bigint", "terms": "array<bigint>", "weights": "array<bigint>"}
    materialized = materialize(
        df.select(
            *(col(column).cast(dtype) for column, dtype in schema.items())
        ).dropna()
    )
    n_parts = math.ceil(
        materialized.selectExpr("coalesce(sum(size(terms) + 1), 1)").first()[0]
        / postings_per_part
    )
    return (
        materialized.withColumn(partition_col, pmod(xxhash64("vec_id"), lit(n_parts))),
        n_parts,
    )


def top_inner_products(
    corpus: DataFrame, queries: DataFrame, k: int = 10, postings_per_part: int = 1 << 18
) -> DataFrame:
    """Return each query's top `k` sparse rows of `corpus` by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Every row except the one with the query's id is a candidate, even if it shares no term with the query. Ties are
    broken by the smaller id, so identical rows are ranked in id order. Scores are clamped to the int64 range. Rows
    with a null column are dropped, other columns are ignored, and empty input gives empty output.
    """
    corpus, n_shards = _assign_partitions(corpus, postings_per_part, "shard")
    queries, n_blocks = _assign_partitions(queries, postings_per_part, "block")
    # The data is small relative to its compute cost, so Spark must not coalesce partitions by size.
    n_tasks = min(4 * n_shards * n_blocks, 1 << 17)
    grouped_queries, grouped_corpus = (
        repeat_rows(df, f"{n_copies}L", column)
        .repartition(n_tasks, "block", "shard")
        .groupBy("block", "shard")
        for df, n_copies, column in (
            (queries, n_shards, "shard"),
            (corpus, n_blocks, "block"),
        )
    )
    hits = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    return select_top_k_hits(hits, desc("score"), k)
