"""Jobs on raw reads: FASTQ ingestion, read QC and contaminant screening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txlake.catalog import job
from txlake.operators import (
    motifs,
    read_positions,
    read_verdicts,
    reads,
    screening,
    sketches,
)
from txlake.operators.gapless import MAX_MISMATCHES
from txlake.operators.scaling import broadcast_if_small, repartition_if_small
from txlake.session import run_concurrently
from txlake.sources.fastq import fastq_files, fastq_records
from txlake.sources.files import list_files
from txlake.sources.scratch import materialize
from txlake.sources.store import Load, Store, open_store
from txlake.sources.tables import read_table, read_tables


def _read_fastq_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fastq_reads")


def write_new_records(
    store: Store, load: Load, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the `records` of FASTQ files not yet ingested, and register those files in `files`. Returns both tables.

    Valid records go to the partition `shelf=reads`, and all others to `shelf=quarantine`.
    """
    file_versions = files.select("path", "modified_at")
    new_files = fastq_files(files).join(
        broadcast_if_small(store.all_rows("files", file_versions.schema)),
        file_versions.columns,
        "left_anti",
    )
    partition_col = expr("IF(status = 'ok', 'reads', 'quarantine')")
    records, ingested_files = run_concurrently(
        store.spark,
        lambda: load.write(
            "records",
            fastq_records(repartition_if_small(new_files)).withColumn(
                "shelf", partition_col
            ),
            partition_by=["shelf"],
        ),
        lambda: load.write("files", new_files.select(file_versions.columns)),
    )
    return records, ingested_files


@job
def fastq_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fastq_dir: str | None = None,
) -> DataFrame:
    """Ingest the stored `.fastq.gz` files, or those under `fastq_dir`, quarantining malformed records and files.

    Returns all records in `out_dir`. Each file is ingested once; a modified file replaces its previous records.
    """
    files = (
        materialize(list_files(spark, fastq_dir))
        if fastq_dir
        else read_table(spark, data_dir, "stored_files")
    )
    store = open_store(spark, out_dir)
    with store.new_load() as load:
        records, _ = write_new_records(store, load, files)
    return store.current("records", ["path"], records.schema).drop("shelf")


def write_read_qc(load: Load, fastq_reads: DataFrame) -> dict[str, DataFrame]:
    """Write the QC report, its per-position tables and the rejected reads. Returns the QC tables by name."""
    base_quality, base_counts, file_metrics, _ = run_concurrently(
        fastq_reads.sparkSession,
        lambda: load.write(
            "per_base_quality", read_positions.per_base_quality(fastq_reads)
        ),
        lambda: load.write("base_content", read_positions.base_content(fastq_reads)),
        lambda: load.write("file_figures", reads.file_figures(fastq_reads)),
        lambda: load.write("quarantine", reads.get_rejected_reads(fastq_reads)),
    )
    report = load.write(
        "report", reads.build_qc_report(file_metrics, base_quality, base_counts)
    )
    return {
        "report": report,
        "per_base_quality": base_quality,
        "base_content": base_counts,
    }


@job
def read_qc_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report basic statistics and pass/warn/fail statuses per FASTQ file. Stores the report and underlying tables."""
    with open_store(spark, out_dir).new_load() as load:
        return write_read_qc(load, _read_fastq_reads(spark, data_dir))["report"]


@job
def read_module_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign pass/warn/fail to each file's GC curve, base content, tiles, adapters and overrepresented sequences.

    Stores the statuses in `verdicts`, and each file's observed GC distribution and fitted normal curve in `gc_curves`.
    """
    fastq_reads, libraries = read_tables(spark, data_dir, "fastq_reads", "libraries")
    with open_store(spark, out_dir).new_load() as load:
        gc_curves = load.write("gc_curves", read_verdicts.gc_curves(fastq_reads))
        return load.write(
            "verdicts",
            read_verdicts.compute_module_verdicts(fastq_reads, libraries, gc_curves),
        )


@job
def enriched_read_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 7-mers enriched at a specific read position in each file, which indicate adapter dimers or priming bias."""
    return motifs.find_enriched_motifs(_read_fastq_reads(spark, data_dir))


@job
def contaminant_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = screening.SCREEN_SIZE,
) -> DataFrame:
    """Screen `size` reads per file against all genomes to detect contamination or a species mismatch."""
    screen_results = screening.contaminant_screen(
        *read_tables(spark, data_dir, "fastq_reads", "genome_contigs"), size
    )
    return open_store(spark, out_dir).add(screen=screen_results)[0]


@job
def error_tolerant_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = screening.SCREEN_SIZE,
    max_mismatches: int = MAX_MISMATCHES,
) -> DataFrame:
    """Align `size` reads per file end-to-end against every genome, allowing up to `max_mismatches` mismatches.

    One error in the middle of a short read leaves no intact k-mer, so `contaminant_screen` misses the read. Returns
    one row per read and genome, with the hit count and the best hit. Stores these rows in `places`, and each file's
    proportions of unique, multi-mapping and multi-genome hits in `screen`.
    """
    fastq_reads, contigs = read_tables(spark, data_dir, "fastq_reads", "genome_contigs")
    sampled_reads = screening.screened_reads(fastq_reads, size)
    with open_store(spark, out_dir).new_load() as load:
        hits = load.write(
            "places", screening.read_places(sampled_reads, contigs, max_mismatches)
        )
        load.write("screen", screening.place_shares(sampled_reads, hits, contigs))
    return hits


@job
def per_base_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and percentiles of base quality by read position, to show where a run's quality drops."""
    return read_positions.per_base_quality(_read_fastq_reads(spark, data_dir))


@job
def per_tile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare base quality per flow-cell tile with the file's baseline, to detect bubbles and debris."""
    return read_positions.per_tile_quality(_read_fastq_reads(spark, data_dir))


@job
def base_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base composition and the proportion of uncalled bases by read position."""
    return read_positions.base_content(_read_fastq_reads(spark, data_dir)).drop(
        *read_positions.LETTER_COUNTS
    )


@job
def per_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of mean read quality for each file."""
    return reads.per_read_quality(_read_fastq_reads(spark, data_dir))


@job
def gc_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GC content histogram for each file. A second peak suggests contamination."""
    return reads.gc_histogram(_read_fastq_reads(spark, data_dir))


@job
def read_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read length histogram for each file."""
    return reads.length_histogram(_read_fastq_reads(spark, data_dir))


@job
def sequence_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence duplication levels for each file. High duplication indicates low library complexity."""
    return reads.duplication_levels(_read_fastq_reads(spark, data_dir))


@job
def overrepresented_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences that make up more than 0.1% of a file, and flag adapters among them."""
    return reads.find_overrepresented_sequences(
        *read_tables(spark, data_dir, "fastq_reads", "libraries")
    )


@job
def adapter_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative proportion of reads with adapter read-through by position, a sign of short inserts."""
    return reads.adapter_content(
        *read_tables(spark, data_dir, "fastq_reads", "libraries")
    )


@job
def read_subsample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return a deterministic sample of `size` reads from each file."""
    return reads.subsample_reads(_read_fastq_reads(spark, data_dir), size)


@job
def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of mean read quality per file."""
    return sketches.estimate_quality_quantiles(_read_fastq_reads(spark, data_dir))


@job
def approx_distinct_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sequences per sample, per project and for the whole lab."""
    return sketches.estimate_distinct_sequences(
        *read_tables(spark, data_dir, "fastq_reads", "libraries")
    )


@job
def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences that are frequent across all samples, which indicates a technical artefact."""
    return sketches.estimate_frequent_sequences(_read_fastq_reads(spark, data_dir))
