"""File store jobs: detect missing files, deliver files and compute checksums."""

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.operators import delivery
from txlake.operators.projects import primed_sheets
from txlake.operators.scaling import repartition_if_small
from txlake.plans.sheets import read_validated_sheets
from txlake.sources.files import write_files, write_lines
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.tables import read_table


@job
def missing_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find FASTQ files that are listed in a sample sheet but missing from the file store."""
    return delivery.missing_fastq(
        read_validated_sheets(spark, data_dir),
        read_table(spark, data_dir, "stored_files"),
    )


@job
def missing_bam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find BAM files that are listed in a sample sheet but missing from the project's delivery folder."""
    return delivery.missing_bam(
        read_validated_sheets(spark, data_dir),
        read_table(spark, data_dir, "stored_files"),
    )


@job
def fastq_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy each complete project's pending FASTQ files to its delivery folder, without overwriting existing files."""
    stored_files = read_table(spark, data_dir, "stored_files")
    moves = materialize(
        delivery.fastq_moves(
            primed_sheets(read_validated_sheets(spark, data_dir)), stored_files
        )
    )
    files_to_copy = delivery.moved_files(moves.filter("action = 'move'"), stored_files)
    write_files(
        files_to_copy, resolve_output_folder(spark, out_dir), keep_existing=True
    )
    return moves


@job
def checksum_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the MD5 of every delivered FASTQ, alignment and count file. Writes `md5sum_<folder>.txt` per folder."""
    manifest = materialize(
        delivery.checksum_manifest(
            delivery.checksums(read_table(spark, data_dir, "stored_files"))
        )
    )
    write_lines(
        delivery.manifest_lines(manifest),
        resolve_output_folder(spark, out_dir),
        order_by=["relative_path"],
    )
    return manifest


@job
def delivery_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each project's sample sheet and results, excluding scratch folders, for delivery to the customer."""
    project_sheets = primed_sheets(read_validated_sheets(spark, data_dir))
    staged_files = delivery.staged_files(
        project_sheets, read_table(spark, data_dir, "stored_files")
    )
    write_files(
        repartition_if_small(staged_files), resolve_output_folder(spark, out_dir)
    )
    return staged_files.select("path", "project_id", "origin", "n_bytes")
