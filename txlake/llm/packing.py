"""Pack documents into padded batches, using length buckets that minimise padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)

from txlake.functions.common import named
from txlake.llm.batches import (
    MAX_SLICE_BYTES,
    with_memory_release,
    apply_text_kernel,
    group_sorted_batches,
)
from txlake.llm.documents import document_key, repeat_rows
from txlake.llm.token_counts import ChunkedEncoder
from txlake.operators.scaling import broadcast_if_small, repartition_if_small
from txlake.sources.scratch import default_setting, materialize

SEQUENCES_PER_BLOCK = 100_000
MIN_BLOCKS = 256
# Spark sizes tasks by compressed bytes and Parquet buffers by row count. A batch is a single row, many times larger
# than its compressed size, so size tasks by padded token count instead. This also bounds the output file size.
TOKENS_PER_TASK = 4 << 20

_BLOCKS_PER_TASK = 8
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_ARROW_BATCH = 4
_SEQUENCE_KEYS = ("doc_id", "doc_hash", "copy", "start")
_BLOCK_KEYS = ["bucket", "block"]
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY bucket ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_BATCH_SCHEMA = """
    batch_id bigint, input_ids array<array<int>>, lengths array<int>,
    origins array<struct<doc_id: bigint, copy: bigint, start: bigint>>"""


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the padded lengths of at most `n_buckets` buckets that minimise padding for a length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # min_cost[b, n]: the minimum padded token count when b buckets cover the n shortest lengths.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62, np.int64)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for n, length in enumerate(lengths, 1):
        split_costs = min_cost[:-1, :n] + length * (
            cumulative_counts[n] - cumulative_counts[:n]
        )
        min_cost[1:, n], backpointers[1:, n] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    boundaries, n = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.insert(0, int(lengths[n - 1]))
        n = backpointers[bucket, n]
    return boundaries


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    starts = expr(
        f"explode(IF(n_tokens > 0, sequence(0L, n_tokens - 1, {max_length}), array()))"
    )
    return docs.withColumn("start", starts).withColumn(
        "length", expr(f"int(least(n_tokens - start, {max_length}))")
    )


def _validate_sizes(max_length: int, n_buckets: int, batch_tokens: int) -> None:
    if not (0 < max_length <= batch_tokens and n_buckets > 0):
        raise ValueError(
            "There must be a bucket, and a batch must have room for the longest sequence."
        )


def _compute_batch_runs(bucketed: DataFrame) -> DataFrame:
    """Return, per bucket and block, the `run` of batches starting there, its first sort key (`opener`) and `earlier_run`.

    A run is identified by its first batch id, and `earlier_run` is the run that carries over from preceding blocks.
    Rows are numbered within each block, so only the block counts need a bucket-wide window.
    """
    blocks = (
        bucketed.groupBy(_BLOCK_KEYS)
        .count()
        .selectExpr(*_BLOCK_KEYS, f"sum(count) {_PRECEDING_BLOCKS_WINDOW} AS n_before")
        .fillna(0)
    )
    index_in_bucket = (
        col("n_before")
        + row_number().over(Window.partitionBy(_BLOCK_KEYS).orderBy("draw"))
        - 1
    )
    batch_starts = (
        bucketed.join(blocks, _BLOCK_KEYS)
        .withColumn("number", index_in_bucket)
        .filter("number % capacity = 0")
    )
    runs = batch_starts.groupBy(_BLOCK_KEYS).agg(
        *named(run="min(first_batch + number DIV capacity)", opener="min(draw)")
    )
    earlier_run_expr = f"max(run) {_PRECEDING_BLOCKS_WINDOW} AS earlier_run"
    return blocks.join(runs, _BLOCK_KEYS, "left").selectExpr(
        *_BLOCK_KEYS, "run", "opener", earlier_run_expr
    )


def _assign_batch_slots(
    sequences: DataFrame, max_length: int, n_buckets: int, batch_tokens: int, seed: int
) -> DataFrame:
    """Assign a bucket, batch and slot to all `n_rows` copies of each materialized sequence, sorted by batch and slot.

    Batch boundaries are computed from the lengths alone, so the other columns are shuffled only once. If they include
    `tokens`, the shuffle targets about `TOKENS_PER_TASK` tokens per partition.
    """
    histogram = dict(sequences.groupBy("length").agg(F.sum("n_rows")).collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
        len(boundaries),
    )
    capacities = batch_tokens // np.array(boundaries)
    first_batch_ids = np.cumsum([0, *-(-bucket_sizes.astype(np.int64) // capacities)])
    bucket_lookups = {
        "padded_length": boundaries,
        "capacity": capacities.tolist(),
        "first_batch": first_batch_ids.tolist(),
    }

    tasks_per_bucket = bucket_sizes * boundaries / TOKENS_PER_TASK
    n_blocks = max(
        MIN_BLOCKS - 1,
        bucket_sizes.max() // SEQUENCES_PER_BLOCK,
        tasks_per_bucket.max() * _BLOCKS_PER_TASK,
    )
    block_bits = int(n_blocks).bit_length()
    bucketed = (
        repeat_rows(sequences, "n_rows", "copy")
        .withColumn(
            "bucket",
            size(F.filter(lit(boundaries), lambda boundary: boundary < col("length"))),
        )
        .withColumns(
            {
                name: lit(values)[col("bucket")]
                for name, values in bucket_lookups.items()
            }
        )
        .withColumn(
            "draw",
            struct(xxhash64(lit(seed), *_SEQUENCE_KEYS).alias("lot"), *_SEQUENCE_KEYS),
        )
        .withColumn("block", shiftright("draw.lot", 64 - block_bits))
    )
    with_runs = bucketed.join(
        broadcast_if_small(_compute_batch_runs(bucketed)), _BLOCK_KEYS
    ).withColumn("run", expr("IF(draw >= opener, run, earlier_run)"))
    if "tokens" in sequences.columns:
        n_cores = sequences.sparkSession.sparkContext.defaultParallelism
        with_runs = with_runs.repartition(
            max(int(tasks_per_bucket.sum()) + 1, n_cores), "run"
        )
    return (
        with_runs.withColumn(
            "in_run", row_number().over(Window.partitionBy("run").orderBy("draw")) - 1
        )
        .sortWithinPartitions("run", "draw")
        .selectExpr(
            "*",
            "run + in_run DIV capacity AS batch_id",
            "int(in_run % capacity) AS slot",
        )
    )


def plan_batches(
    docs: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Compute the layout that `pack_batches` would produce, using only `doc_id`, `text` and `n_tokens`.

    Returns one row per sequence: `doc_id`, `doc_hash`, `copy`, the `start` and `length` of its tokens, its `bucket` and
    `padded_length`, its `batch_id` and its `slot` in the batch. Documents with a null or zero token count produce no
    sequences. All other edge cases are handled as in `pack_batches`.
    """
    _validate_sizes(max_length, n_buckets, batch_tokens)
    doc_sizes = docs.select(
        "doc_id", *document_key(), col("n_tokens").cast("long")
    ).drop("doc_order")
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(*named(n_rows="count(*)"))
    )
    assignments = _assign_batch_slots(
        _split_into_sequences(doc_sizes, max_length),
        max_length,
        n_buckets,
        batch_tokens,
        seed,
    )
    return assignments.select(
        *_SEQUENCE_KEYS, "length", "bucket", "padded_length", "batch_id", "slot"
    )


def _encode_sequences(
    docs: DataFrame, encoder: ChunkedEncoder, max_length: int
) -> DataFrame:
    """Tokenize each distinct document into sequences, storing `tokens` as two bytes per id, or four if required."""

    def encode(texts: pa.Array) -> pa.Array:
        documents = []
        for ids in encoder.id_lists(texts).to_numpy(zero_copy_only=False):
            ids = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids
            chunks = {
                start: ids[start : start + max_length]
                for start in range(0, len(ids), max_length)
            }
            documents.append(
                [
                    (start, len(chunk), chunk.tobytes())
                    for start, chunk in chunks.items()
                ]
            )
        return pa.array(
            documents,
            pa.list_(
                pa.struct({"start": "int64", "length": "int32", "tokens": "binary"})
            ),
        )

    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "1L AS n_rows")
    # Unique ids imply unique documents, which avoids shuffling the texts to deduplicate them.
    has_unique_ids = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    distinct_docs = (
        repartition_if_small(docs)
        if has_unique_ids
        else docs.groupBy("doc_id", "text").agg(*named(n_rows="count(*)"))
    )
    sequences_col = apply_text_kernel(
        encode, "array<struct<start: bigint, length: int, tokens: binary>>"
    )
    encoded = distinct_docs.select(
        "doc_id", *document_key(), "n_rows", sequences_col.alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id", "doc_hash", "n_rows", "inline_outer(pieces)"
    ).filter("length > 0")


def _build_padded_batch(slots: pa.RecordBatch, pad_id: int) -> pa.RecordBatch:
    """Pad the sequences of one batch and combine them into a single row. The input must be sorted by slot."""
    padded = np.full((len(slots), slots["padded_length"][0].as_py()), pad_id, np.int32)
    for row, tokens, length in zip(
        padded, slots["tokens"].to_pylist(), slots["length"].to_pylist()
    ):
        row[:length] = np.frombuffer(tokens, f"u{len(tokens) // length}")
    input_ids = pa.ListArray.from_arrays(
        np.arange(0, padded.size + 1, padded.shape[1]), padded.ravel()
    )
    origins = slots.select(["doc_id", "copy", "start"]).to_struct_array()
    list_columns = [
        pa.ListArray.from_arrays([0, len(slots)], values)
        for values in (input_ids, slots["length"], origins)
    ]
    return pa.record_batch(
        [slots["batch_id"][:1], *list_columns],
        ["batch_id", "input_ids", "lengths", "origins"],
    )


def pack_batches(
    docs: DataFrame,
    encoder: ChunkedEncoder,
    pad_id: int,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents with `doc_id` and `text` columns and pack them into padded training batches.

    Each document is encoded once and split into sequences of at most `max_length` tokens, so nothing is truncated.
    Only the length histogram, with at most `max_length` rows, is collected to the driver. Each bucket's sequences are
    randomly ordered and numbered across many tasks, then grouped into batches of at most `batch_tokens` padded tokens.
    Only the last batch in a bucket can be partial.

    Returns one row per batch: a consecutive, zero-based `batch_id` and, for each slot, the padded `input_ids`, the
    unpadded `lengths` and the `origins` (the `doc_id`, its `copy` number and the sequence's `start` token offset).

    Null and empty texts produce no sequences. Each duplicate row is packed with its own `copy` number, and null ids
    stay null. Other columns are ignored, and empty input returns no rows. Ties are broken by hash, so results are
    deterministic.
    """
    _validate_sizes(max_length, n_buckets, batch_tokens)

    def build_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slots in group_sorted_batches(record_batches, ["batch_id"]):
            yield _build_padded_batch(pa.concat_batches(list(slots)), pad_id)

    # Limit the Arrow batch size: several copies of a batch's texts, and then its tokens, are held outside the JVM heap.
    with default_setting(
        docs.sparkSession,
        _ARROW_MAX_BYTES_CONF,
        str(_SLICES_PER_ARROW_BATCH * MAX_SLICE_BYTES),
    ):
        sequences = materialize(_encode_sequences(docs, encoder, max_length))
    assignments = _assign_batch_slots(
        sequences, max_length, n_buckets, batch_tokens, seed
    )
    slots = assignments.select(
        "batch_id",
        "slot",
        "padded_length",
        "doc_id",
        "copy",
        "start",
        "length",
        "tokens",
    )
    return slots.mapInArrow(with_memory_release(build_batches), _BATCH_SCHEMA)
