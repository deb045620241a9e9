"""Shared vector search helpers: preparing `vec_id` and `embedding` tables, and merging top-k hits across tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from txlake.functions.common import named


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for the rows with a non-null id and only finite components.

    Ids are expected to be unique; duplicates resolve to the lexicographically smallest vector. Components are cast
    to double, except floats, which halve the shuffle size and are widened losslessly where they are used.
    """
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    vectors = embeddings.select(*named(vec_id="bigint(vec_id)", vector=vector))
    finite_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))"
    )
    return finite_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def bucket_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and matrix of each power-of-two length bucket, so padding never doubles a vector."""
    bucket_ids = np.frexp(pc.list_value_length(vectors).to_numpy())[1]
    bucket_rows = (
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    )
    return [(rows, to_padded_matrix(vectors.take(rows))) for rows in bucket_rows]


def pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad the matrix to at least `width` columns."""
    return (
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
        if width > matrix.shape[1]
        else matrix
    )


def select_top_k_hits(hits: DataFrame, sort_order: Column, k: int) -> DataFrame:
    """Return the top `k` hits per query, breaking ties by smallest id. Each task prunes its hits before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
