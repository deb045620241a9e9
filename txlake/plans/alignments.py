"""Jobs for read alignment, filtering, sorting, summary metrics and duplicate marking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txlake.catalog import job
from txlake.functions import sam
from txlake.operators import aligner, alignments, annotation, duplicates
from txlake.operators.duplicates import DuplicateSets
from txlake.operators.optical import PIXEL_DISTANCE, optical_pairs
from txlake.operators.reads import filter_valid_reads
from txlake.operators.scaling import number_rows, filter_by_keys
from txlake.operators.stitching import MAX_NOVEL_INTRON
from txlake.plans.annotation import load_annotated_alignments
from txlake.session import run_concurrently
from txlake.sources.files import write_files
from txlake.sources.scratch import materialize, resolve_output_folder, scratch_scope
from txlake.sources.sorted_alignments import write_sorted
from txlake.sources.store import Store, open_store
from txlake.sources.tables import SCHEMAS, read_table, read_tables


def _read_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alignments")


def align_samples(
    reads: DataFrame,
    libraries: DataFrame,
    contigs: DataFrame,
    gtf_rows: DataFrame,
    out_dir: str,
    max_novel_intron: int,
) -> tuple[DataFrame, DataFrame]:
    """Align the samples not yet stored in `out_dir`, and return the records and log files of all stored samples.

    A log file marks its sample as complete, so logs are committed with the records and only published afterwards.
    """
    store = Store(reads.sparkSession, f"{out_dir}/tables/aligned")
    completed_samples = store.all_rows("samples", "sample_id string, last_id bigint")
    next_aln_id = completed_samples.selectExpr("coalesce(max(last_id) + 1, 0)").first()[
        0
    ]
    pending_samples = libraries.join(completed_samples, "sample_id", "left_anti").join(
        contigs, expr("species = genome"), "left_semi"
    )
    if (
        not store.loads()
        or not filter_valid_reads(
            filter_by_keys(reads, pending_samples, "sample_id")
        ).isEmpty()
    ):
        with scratch_scope(store.spark):
            transcripts = materialize(annotation.transcripts(gtf_rows))
            records = aligner.align(
                reads, pending_samples, contigs, gtf_rows, next_aln_id, max_novel_intron
            )
            junctions = alignments.find_splice_junctions(
                records, libraries, transcripts, contigs
            )
            log_texts = aligner.log_texts(
                alignments.summarize_mapping(records), junctions
            )
            with store.new_load() as load:
                run_concurrently(
                    store.spark,
                    lambda: write_sorted(load, records),
                    lambda: load.write(
                        "logs",
                        aligner.log_files(log_texts.join(libraries, "sample_id")),
                    ),
                    lambda: load.write(
                        "samples",
                        records.groupBy("sample_id").agg(
                            F.max("aln_id").alias("last_id")
                        ),
                    ),
                )
    logs = store.all_rows("logs", SCHEMAS["stored_files"])
    write_files(logs, out_dir, keep_existing=True)
    return store.all_rows("alignments", SCHEMAS["alignments"]), logs


@job
def spliced_read_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_novel_intron: int = MAX_NOVEL_INTRON,
) -> DataFrame:
    """Run splice-aware alignment of each sample's reads to its species' genome and return all stored records.

    Writes coordinate-sorted, indexed records and one log per sample. Skips samples that were completed by an earlier
    run, are unregistered or have no reference genome. Detects unannotated introns of up to `max_novel_intron` bases.
    """
    tables = read_tables(
        spark, data_dir, "fastq_reads", "libraries", "genome_contigs", "gtf_rows"
    )
    records, _ = align_samples(
        *tables, resolve_output_folder(spark, out_dir), max_novel_intron
    )
    return records


@job
def primary_mapped_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter out unmapped and secondary alignments and store the rest for read counting."""
    (filtered,) = open_store(spark, out_dir).add(
        alignments=alignments.primary_mapped(_read_alignments(spark, data_dir))
    )
    return filtered.select(
        "aln_id", "sample_id", "qname", "flag", "chrom", "pos", "cigar", "tags.nh"
    )


@job
def coordinate_sort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each sample's records in coordinate order, indexed for `sorted_alignments.read_region`."""
    with open_store(spark, out_dir).new_load() as load:
        sorted_records = write_sorted(load, _read_alignments(spark, data_dir))
    return number_rows(sorted_records, ["sample_id"], "sort_no").select(
        "aln_id", "sample_id", "chrom", "pos", "sort_no"
    )


@job
def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's records by SAM flag category."""
    return alignments.count_flags(_read_alignments(spark, data_dir))


@job
def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's mapping rates, splice counts and mismatch rate from its alignment records."""
    return alignments.summarize_mapping(_read_alignments(spark, data_dir))


@job
def splice_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's splice junctions, with their read support and whether they are annotated and canonical."""
    records, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    contigs = read_table(spark, data_dir, "genome_contigs")
    return alignments.find_splice_junctions(
        records, samples, annotation.transcripts(gtf_rows), contigs
    )


def find_duplicate_sets_and_tags(
    records: DataFrame, pixel_distance: int = PIXEL_DISTANCE
) -> tuple[DuplicateSets, DataFrame]:
    """Return the materialized duplicate sets and the tag of each duplicate."""
    fragments = materialize(duplicates.fragments(records))
    duplicate_sets, optical_duplicates = run_concurrently(
        records.sparkSession,
        lambda: duplicates.duplicate_sets(fragments, stored=True),
        lambda: optical_pairs(fragments, pixel_distance),
    )
    return duplicate_sets, duplicates.tag_duplicates(
        fragments, duplicate_sets, optical_duplicates
    )


def mark_duplicates_with_metrics(
    records: DataFrame, with_tags: bool
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Mark, and optionally tag, duplicates. Returns the records, the duplication metrics and the tags (or None)."""
    if with_tags:
        duplicate_sets, tags = find_duplicate_sets_and_tags(records)
        tags = materialize(tags)
        records_to_mark = records.join(
            tags.selectExpr("aln_id", "tag AS duplicate_tag"), "aln_id", "left"
        )
    else:
        duplicate_sets = duplicates.duplicate_sets(
            duplicates.fragments(records), stored=True
        )
        tags = None
        records_to_mark = records
    return (
        duplicates.mark_duplicates(records_to_mark, duplicate_sets),
        duplicates.duplication_metrics(records, duplicate_sets),
        tags,
    )


@job
def mark_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_tags: bool = False,
) -> DataFrame:
    """Flag amplification duplicates, then store all records and the duplication metrics in a single load.

    `with_tags` adds the column `duplicate_tag` to the stored records; see `duplicate_tags`.
    """
    marked, metrics, _ = mark_duplicates_with_metrics(
        _read_alignments(spark, data_dir), with_tags
    )
    marked, _ = open_store(spark, out_dir).add(alignments=marked, metrics=metrics)
    return marked.selectExpr(
        "aln_id",
        "sample_id",
        "flag",
        f"{sam.any_flag_set(sam.DUPLICATE)} AS is_duplicate",
    )


@job
def duplication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's unpaired read count, read pair count and duplication rate."""
    records = _read_alignments(spark, data_dir)
    return duplicates.duplication_metrics(
        records, duplicates.duplicate_sets(duplicates.fragments(records))
    )


@job
def duplicate_tags(
    spark: SparkSession, data_dir: str, pixel_distance: int = PIXEL_DISTANCE
) -> DataFrame:
    """Classify each duplicate as an optical (`SQ`) or library (`LB`) duplicate."""
    _, tags = find_duplicate_sets_and_tags(
        _read_alignments(spark, data_dir), pixel_distance
    )
    return tags


@job
def library_size_estimate(
    spark: SparkSession, data_dir: str, pixel_distance: int = PIXEL_DISTANCE
) -> DataFrame:
    """Estimate the number of distinct molecules per library, which indicates the benefit of deeper sequencing."""
    fragments = materialize(duplicates.fragments(_read_alignments(spark, data_dir)))
    return duplicates.library_sizes(
        duplicates.duplicate_sets(fragments), optical_pairs(fragments, pixel_distance)
    )
