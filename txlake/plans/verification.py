"""Block-level verification of a received delivery against the digests of the source files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txlake.catalog import job
from txlake.operators import delivery, hash_trees
from txlake.session import run_concurrently
from txlake.sources.digest_lists import (
    IS_DIGEST_LIST,
    DigestLists,
    read_digest_lists,
    write_digest_lists,
)
from txlake.sources.files import list_files, write_lines
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.tables import read_table


def write_digests(
    stored_files: DataFrame, folder: str, block_bytes: int = hash_trees.BLOCK_BYTES
) -> None:
    """Write MD5 manifests, block digests and Merkle roots for the delivered files under `folder`."""
    if block_bytes < 1:
        raise ValueError("A block must hold at least one byte.")
    source_files = delivery.checksummed(stored_files)
    blocks = materialize(hash_trees.stored_blocks(source_files, block_bytes))
    roots = materialize(hash_trees.compute_merkle_roots(blocks)).withColumn(
        "block_bytes", lit(block_bytes)
    )
    md5_lines = delivery.manifest_lines(
        delivery.checksum_manifest(delivery.checksums(source_files))
    )
    run_concurrently(
        source_files.sparkSession,
        partial(write_digest_lists, DigestLists(roots, blocks), folder),
        partial(write_lines, md5_lines, folder, ["relative_path"]),
    )


def verify_copy(received_files: DataFrame, digest_dir: str) -> DataFrame:
    """Verify files using only the digests under `digest_dir`; see `hash_trees.compare_copies`.

    `received_files` must have either a `content` column, or `uri` and `n_bytes` columns for reading the content.
    """
    roots, blocks = read_digest_lists(received_files.sparkSession, digest_dir)
    roots = materialize(roots)
    min_size, max_size = roots.selectExpr(
        "min(block_bytes)", "max(block_bytes)"
    ).first()
    if min_size != max_size:
        raise ValueError(
            f"The digests below {digest_dir} have blocks of different sizes. Write them anew."
        )
    hash_blocks = (
        hash_trees.stored_blocks
        if "content" in received_files.columns
        else hash_trees.file_blocks
    )
    results = hash_trees.compare_copies(
        roots, blocks, hash_blocks(received_files, max_size or hash_trees.BLOCK_BYTES)
    )
    project_id_expr = (
        r"nullif(regexp_extract(path, r'\Adelivery/([^/]+)/'), '') AS project_id"
    )
    return results.selectExpr("path", project_id_expr, *results.columns[1:])


def verify_folder(
    spark: SparkSession, received_dir: str, digest_dir: str | None = None
) -> DataFrame:
    """Run `verify_copy` on a folder containing `delivery/`, by default against the digests in that folder.

    Every file without digests, other than the digest lists themselves, is reported as `unexpected`.
    """
    results = verify_copy(
        materialize(list_files(spark, received_dir)), digest_dir or received_dir
    )
    return results.filter(f"NOT (status = 'unexpected' AND {IS_DIGEST_LIST})")


@job
def delivery_verification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    received_dir: str | None = None,
    block_bytes: int = hash_trees.BLOCK_BYTES,
) -> DataFrame:
    """Write the block digests of every delivered FASTQ, alignment and count file, and verify a copy against them.

    The copy is read from `received_dir`. If omitted, the stored files are used, which validates the written digest
    lists. Returns each file's status, corrupt block count and first corrupt block.
    """
    stored_files = read_table(spark, data_dir, "stored_files")
    folder = resolve_output_folder(spark, out_dir)
    write_digests(stored_files, folder, block_bytes)
    if received_dir:
        return verify_folder(spark, received_dir, folder)
    return verify_copy(delivery.checksummed(stored_files), folder)
