"""Merkle trees (Merkle, 1987) over file blocks, used to detect and locate differences between copies of a file.

A *blocks* table has one row per file `path` and 1-based `block_no`, with the block's SHA-256 `digest`. Unlike a
whole-file MD5, block digests can be computed in parallel. The tree is then reduced in subtrees of bounded size.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.common import named
from txlake.operators.scaling import broadcast_if_small, repartition_if_small
from txlake.sources.files import open_file
from txlake.sources.scratch import materialize

BLOCK_BYTES = 256
RANGE_BYTES = 16 << 20
SUBTREE_LEVELS = 10

_RANGES_PER_TASK = 16
_BLOCK_SCHEMA = "path string, block_no bigint, digest binary"


def _hash_blocks(
    path: str, first_block: int, content: memoryview, block_bytes: int
) -> pa.RecordBatch:
    """Hash `content` in blocks numbered from `first_block`. Empty content produces a single empty block."""
    offsets = range(0, max(len(content), 1), block_bytes)
    digests = [
        hashlib.sha256(content[offset : offset + block_bytes]).digest()
        for offset in offsets
    ]
    block_numbers = pa.array(range(first_block, first_block + len(offsets)), pa.int64())
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(offsets)),
            "block_no": block_numbers,
            "digest": digests,
        }
    )


def stored_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute block digests for files whose bytes are stored in the `content` column."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            yield _hash_blocks(
                path.as_py(), 1, memoryview(content.as_buffer()), block_bytes
            )

    return repartition_if_small(files.select("path", "content")).mapInArrow(
        hash_files, _BLOCK_SCHEMA
    )


def file_blocks(
    files: DataFrame, block_bytes: int = BLOCK_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compute block digests for the output of `list_files`. Large files are read in parallel by byte range."""
    blocks_per_range = max(range_bytes // block_bytes, 1)
    aligned_range_bytes = blocks_per_range * block_bytes

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_range in (row for batch in batches for row in batch.to_pylist()):
            with open_file(file_range["uri"]) as file:
                offset = file_range["range_no"] * aligned_range_bytes
                content = memoryview(
                    file.read_at(
                        min(aligned_range_bytes, file_range["n_bytes"] - offset), offset
                    )
                )
            yield _hash_blocks(
                file_range["path"],
                file_range["range_no"] * blocks_per_range + 1,
                content,
                block_bytes,
            )

    ranges = files.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(n_bytes - 1, 0) DIV {aligned_range_bytes})) AS range_no",
    )
    n_tasks = files.selectExpr(
        f"coalesce(sum(n_bytes), 0) DIV {_RANGES_PER_TASK * RANGE_BYTES}"
    ).first()[0]
    partitioned_ranges = ranges.repartition(
        max(n_tasks, files.sparkSession.sparkContext.defaultParallelism),
        "path",
        "range_no",
    )
    return partitioned_ranges.select("path", "uri", "n_bytes", "range_no").mapInArrow(
        hash_ranges, _BLOCK_SCHEMA
    )


def compute_merkle_roots(
    blocks: DataFrame, subtree_levels: int = SUBTREE_LEVELS
) -> DataFrame:
    """Return each file's `n_blocks` and hex-encoded Merkle `root`, computed from its materialized blocks.

    Each level hashes adjacent pairs of nodes from the level below. An unpaired last node is promoted unchanged.
    """
    parent_sql = "nvl(unhex(sha2(level[i] || get(level, i + 1), 256)), level[i])"
    subtree_root_sql = f"""
        aggregate(sequence(1, {subtree_levels}), sort_array(collect_list(struct(node, digest))).digest,
                  (level, height) -> transform(sequence(0, size(level) - 1, 2), i -> {parent_sql}))[0]"""
    nodes = blocks.selectExpr(
        "path", "block_no - 1 AS node", "digest", "1L AS n_blocks"
    )
    height = nodes.selectExpr("coalesce(max(node), 0)").first()[0].bit_length()
    for _ in range(0, height, subtree_levels):
        subtrees = nodes.groupBy("path", expr(f"node >> {subtree_levels} AS subtree"))
        nodes = subtrees.agg(
            *named(digest=subtree_root_sql, n_blocks="sum(n_blocks)")
        ).withColumnRenamed("subtree", "node")
    return nodes.selectExpr("path", "n_blocks", "lower(hex(digest)) AS root")


def compare_copies(
    sent_roots: DataFrame, sent_blocks: DataFrame, received_blocks: DataFrame
) -> DataFrame:
    """Return both roots, a `status`, the mismatched block count and the first mismatched block for each file.

    The status is `ok`, `changed`, `missing` (not received) or `unexpected` (never sent). A block present on only one
    side counts as a mismatch. Blocks are compared only for files whose roots differ.
    """
    received_blocks = materialize(received_blocks)
    roots = sent_roots.selectExpr("path", "root AS sent_root").join(
        compute_merkle_roots(received_blocks).selectExpr(
            "path", "root AS received_root"
        ),
        "path",
        "full",
    )
    status_sql = """
        CASE WHEN received_root IS NULL THEN 'missing' WHEN sent_root IS NULL THEN 'unexpected'
             WHEN sent_root = received_root THEN 'ok' ELSE 'changed' END AS status"""
    files = materialize(roots.selectExpr("*", status_sql))
    mismatched_paths = broadcast_if_small(files.filter("status != 'ok'").select("path"))
    sent, received = (
        blocks.join(mismatched_paths, "path", "left_semi").selectExpr(
            "path", "block_no", f"digest AS {side}"
        )
        for side, blocks in (("sent", sent_blocks), ("received", received_blocks))
    )
    mismatched_blocks = sent.join(received, ["path", "block_no"], "full").filter(
        "sent IS DISTINCT FROM received"
    )
    mismatch_summary = mismatched_blocks.groupBy("path").agg(
        *named(n_bad_blocks="count(*)", first_bad_block="min(block_no)")
    )
    return files.join(mismatch_summary, "path", "left").fillna({"n_bad_blocks": 0})
