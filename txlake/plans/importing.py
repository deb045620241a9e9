"""Import raw files into the lab's tables. Imports are idempotent, even after a crash.

New rows are first committed as a load in a staging store, and their files are then moved into the target table.
Every import starts by publishing any committed files left behind by an earlier run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index

from txlake.functions.common import base_name
from txlake.operators.scaling import broadcast_if_small
from txlake.plans.reads import write_new_records
from txlake.sources import folders
from txlake.sources.alignment_files import read_alignment_files
from txlake.sources.files import list_files, move_files
from txlake.sources.filesystem import exists
from txlake.sources.scratch import materialize
from txlake.sources.store import Load, Store
from txlake.sources.tables import read_table

_TABLE_READERS = {
    "sample_sheets": folders.read_sheet_files,
    "stored_files": folders.read_stored_files,
    "count_lines": folders.read_count_files,
    "gene_results": folders.read_quantifier_files,
}
SPECIES_READERS = {"gtf_rows": folders.read_gtf, "genome_contigs": folders.read_fasta}
IMPORTED_TABLES = (*_TABLE_READERS, *SPECIES_READERS, "fastq_reads", "alignments")

# Key columns used to deduplicate incoming rows against each target table.
_DEDUP_KEYS = {
    "sample_sheets": ("sheet_id",),
    "stored_files": ("path",),
    "count_lines": ("path", "written_at"),
    "gene_results": ("sample_id", "written_at"),
    "gtf_rows": ("species", "line_no", "chrom", "attributes"),
    "genome_contigs": ("genome", "chrom"),
    "alignments": ("sample_id", "aligned_at"),
}

# Matches <sample>_R<mate>.fastq.gz, <sample>_<mate>.fastq.gz, or <sample>.fastq.gz (treated as mate 1).
_PLAIN_FASTQ_NAME_PATTERN = r"([^/]*?)(?:_R?([12]))?\.fastq\.gz\z"


def _ingest_new_reads(store: Store, load: Load, path: str) -> DataFrame:
    """Ingest unprocessed FASTQ files and return their valid reads. Malformed records remain in the store."""
    records, files = write_new_records(
        store, load, materialize(list_files(store.spark, path))
    )
    return (
        records.filter("status = 'ok'")
        .join(broadcast_if_small(files), "path")
        .selectExpr(
            f"coalesce(sample_id, regexp_extract(path, r'{_PLAIN_FASTQ_NAME_PATTERN}', 1)) AS sample_id",
            "read_name",
            f"coalesce(mate, try_cast(regexp_extract(path, r'{_PLAIN_FASTQ_NAME_PATTERN}', 2) AS INT), 1) AS mate",
            "seq",
            "qual",
            "modified_at AS sequenced_at",
        )
    )


def _get_next_alignment_id(spark: SparkSession, data_dir: str) -> int:
    if not exists(spark, f"{data_dir}/alignments.parquet"):
        return 0
    return (
        read_table(spark, data_dir, "alignments")
        .selectExpr("coalesce(max(aln_id) + 1, 0)")
        .first()[0]
    )


def _read_new_rows(
    spark: SparkSession, table: str, path: str, data_dir: str, species: str | None
) -> DataFrame:
    if table == "alignments":
        rows = read_alignment_files(
            spark, path, _get_next_alignment_id(spark, data_dir)
        )
    elif table in SPECIES_READERS:
        rows = SPECIES_READERS[table](spark, path, species)
    else:
        rows = _TABLE_READERS[table](spark, path)
    if not exists(spark, f"{data_dir}/{table}.parquet"):
        return rows
    dedup_key = struct(*_DEDUP_KEYS[table])
    existing_keys = (
        read_table(spark, data_dir, table).select(dedup_key.alias("present")).distinct()
    )
    return rows.join(
        broadcast_if_small(existing_keys), dedup_key == col("present"), "left_anti"
    )


def _publish_staged_files(store: Store, table_dir: str) -> None:
    committed_partitions = [f"load={load_id}" for load_id in store.loads()]
    staged_files = list_files(store.spark, f"{store.folder}/rows").filter(
        "endswith(path, '.parquet')"
    )
    committed_files = staged_files.filter(
        substring_index("path", "/", 1).isin(committed_partitions)
    )
    move_files(committed_files.withColumn("path", base_name()), table_dir)


def import_files(
    spark: SparkSession,
    table: str,
    path: str,
    data_dir: str,
    species: str | None = None,
) -> None:
    """Import the raw files at `path` into one of `IMPORTED_TABLES`. `species` is required for GTF and FASTA files."""
    store = Store(
        spark,
        f"{data_dir}/{'fastq_ingest' if table == 'fastq_reads' else f'imports/{table}'}",
    )
    _publish_staged_files(store, f"{data_dir}/{table}.parquet")
    with store.new_load() as load:
        if table == "fastq_reads":
            load.write("rows", _ingest_new_reads(store, load, path))
        else:
            load.write("rows", _read_new_rows(spark, table, path, data_dir, species))
    _publish_staged_files(store, f"{data_dir}/{table}.parquet")
