"""Read and write Merkle roots and block digests of delivered files, stored as TSVs next to the MD5 manifests."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txlake.operators.delivery import CHECKSUMMED_FOLDER_OF_PATH
from txlake.session import run_concurrently
from txlake.sources.files import read_tsv, write_tsv
from txlake.sources.filesystem import build_glob_path
from txlake.sources.tables import empty_table

# Each list is written by a single task, so a folder's digests are sharded into lists of about this many blocks.
BLOCKS_PER_LIST = 1 << 20

_ROOTS_FILE_NAME = "sha256_roots.tsv"
_BLOCKS_FILE_TEMPLATE = "sha256_blocks_%s.tsv"
IS_DIGEST_LIST = (
    r"path RLIKE r'/(md5sum_[a-z]+\.txt|sha256_(roots|blocks_[0-9]+)\.tsv)\z'"
)


class DigestLists(NamedTuple):
    """Per-file Merkle roots (`roots`, with `n_blocks` and `block_bytes`) and per-block digests (`blocks`)."""

    roots: DataFrame
    blocks: DataFrame


def _with_list_no(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    valid_blocks = blocks.join(roots, "path").filter("block_no <= n_blocks")
    return valid_blocks.withColumn(
        "list_no", expr(f"(n_before + block_no - 1) DIV {BLOCKS_PER_LIST}")
    )


def write_digest_lists(lists: DigestLists, folder: str) -> None:
    """Write `sha256_roots.tsv` and `sha256_blocks_<n>.tsv` into each checksummed folder below `folder`."""
    offset_expr = f"sum(n_blocks) OVER (PARTITION BY {CHECKSUMMED_FOLDER_OF_PATH} ORDER BY path) - n_blocks AS n_before"
    roots = lists.roots.selectExpr(
        "path", "root", "block_bytes", "n_blocks", offset_expr
    )
    blocks = _with_list_no(lists.blocks, roots).selectExpr(
        "list_no", "path", "block_no", "lower(hex(digest)) digest"
    )
    roots_path = expr(f"{CHECKSUMMED_FOLDER_OF_PATH} || '{_ROOTS_FILE_NAME}'")
    blocks_path = expr(
        f"{CHECKSUMMED_FOLDER_OF_PATH} || format_string('{_BLOCKS_FILE_TEMPLATE}', list_no)"
    )
    run_concurrently(
        roots.sparkSession,
        partial(write_tsv, roots, folder, roots_path, ["path"]),
        partial(write_tsv, blocks, folder, blocks_path, ["path", "block_no"]),
    )


def read_digest_lists(spark: SparkSession, folder: str) -> DigestLists:
    """Read the output of `write_digest_lists`, ignoring stale lists from an earlier, larger delivery."""

    def read_lists(name: str, schema: str) -> DataFrame:
        pattern = build_glob_path(
            spark, folder, f"delivery/*/{{star,featurecounts,fastq/*}}/{name}"
        )
        return (
            read_tsv(spark, pattern, schema) if pattern else empty_table(spark, schema)
        )

    roots = read_lists(
        _ROOTS_FILE_NAME,
        "path string, root string, block_bytes int, n_blocks bigint, n_before bigint",
    )
    raw_blocks = read_lists(
        _BLOCKS_FILE_TEMPLATE % "*",
        "listed_in bigint, path string, block_no bigint, digest string",
    )
    blocks = _with_list_no(raw_blocks, roots).filter("listed_in = list_no")
    return DigestLists(
        roots, blocks.selectExpr("path", "block_no", "unhex(digest) AS digest")
    )
