"""QC jobs: aligner log metrics, per-project reports and the lab's persistent QC archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from txlake.catalog import job
from txlake.functions.common import file_path, named
from txlake.operators import (
    aligner_logs,
    annotation,
    project_qc,
    qc_overview,
    read_positions,
    reads,
    rna_metrics,
)
from txlake.operators.screening import contaminant_screen
from txlake.operators.upserts import ARCHIVE_KEYS, build_archive_entries, merge_archive
from txlake.plans.alignments import duplication_metrics, mapping_summary
from txlake.plans.annotation import load_annotated_alignments
from txlake.plans.counting import assignment_summary
from txlake.plans.rna_metrics import read_genomic_origin
from txlake.session import run_concurrently
from txlake.sources.files import to_csv_line, write_lines, write_tsv
from txlake.sources.scratch import materialize, resolve_output_folder, scratch_scope
from txlake.sources.store import Store, open_store
from txlake.sources.tables import read_table, read_tables


def _read_aligner_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligner_logs.parsed_logs(read_table(spark, data_dir, "stored_files"))


@job
def aligner_qc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the QC table for each sample's report: eight metrics with their guideline values."""
    return aligner_logs.qc_table(
        _read_aligner_logs(spark, data_dir), read_table(spark, data_dir, "libraries")
    )


@job
def aligner_qc_flags(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Flag QC threshold violations in each aligner log. `exact` compares full values instead of four characters."""
    return aligner_logs.qc_flags(_read_aligner_logs(spark, data_dir), exact)


def merge_logs(store: Store, stored_files: DataFrame) -> DataFrame:
    """Upsert a batch of aligner logs into the archive and return the archive. Already processed logs are skipped."""
    file_versions = stored_files.select("path", "modified_at")
    new_files = stored_files.join(
        store.all_rows("logs", file_versions.schema), file_versions.columns, "left_anti"
    )
    entries = build_archive_entries(
        aligner_logs.log_entries(aligner_logs.parsed_logs(new_files))
    )
    store.add(
        logs=aligner_logs.log_files(new_files).select(file_versions.columns),
        archive=merge_archive(
            store.current("archive", ARCHIVE_KEYS, entries.schema), entries
        ),
    )
    archive = store.current("archive", ARCHIVE_KEYS, entries.schema)
    return archive.select(
        "sample_id", "label", "value", "project_id", "modified_at", "n_logs"
    )


@job
def qc_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the aligner logs into the QC archive in `out_dir`. Rerunning a sample updates its metrics."""
    return merge_logs(
        open_store(spark, out_dir), read_table(spark, data_dir, "stored_files")
    )


def write_qc_tables(table: DataFrame, folder: str) -> None:
    """Write each project's rows to its `qc/<project>_qc.tsv`, atomically replacing any existing file."""
    write_tsv(
        table,
        folder,
        file_path("delivery/%s/qc/%s_qc.tsv", "project_id", "project_id"),
        ["sample_id"],
    )


def _build_headline_table(
    spark: SparkSession, data_dir: str, base_metrics: DataFrame, assignment: DataFrame
) -> DataFrame:
    libraries, fastq_reads = read_tables(spark, data_dir, "libraries", "fastq_reads")
    combined_metrics = project_qc.gather(
        libraries,
        reads.compute_sample_metrics(fastq_reads),
        duplication_metrics(spark, data_dir),
        base_metrics,
        aligner_logs.unique_shares(_read_aligner_logs(spark, data_dir)),
        project_qc.assigned_shares(assignment),
    )
    return project_qc.headline_table(combined_metrics)


def _compute_base_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    return rna_metrics.base_metrics(
        alignments, samples, annotation.build_base_class_ranges(gtf_rows)
    )


@job
def project_qc_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect the key metrics of every stage for each registered sample. Writes one table per project."""
    qc_table = _build_headline_table(
        spark,
        data_dir,
        _compute_base_metrics(spark, data_dir),
        assignment_summary(spark, data_dir),
    )
    qc_table = materialize(qc_table)
    write_qc_tables(qc_table, resolve_output_folder(spark, out_dir))
    return qc_table


def _compute_overview_sections(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Compute the values of every overview section. The QC tools run concurrently, each only once."""
    libraries, fastq_reads, contigs = read_tables(
        spark, data_dir, "libraries", "fastq_reads", "genome_contigs"
    )
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    transcripts, base_metrics, assignment = run_concurrently(
        spark,
        lambda: materialize(annotation.transcripts(gtf_rows)),
        lambda: materialize(_compute_base_metrics(spark, data_dir)),
        lambda: materialize(assignment_summary(spark, data_dir)),
    )
    section_builders = {
        "project_qc_table": partial(
            _build_headline_table, spark, data_dir, base_metrics, assignment
        ),
        "per_base_quality": partial(read_positions.per_base_quality, fastq_reads),
        "per_read_quality": partial(reads.per_read_quality, fastq_reads),
        "base_content": partial(read_positions.base_content, fastq_reads),
        "gc_histogram": partial(reads.gc_histogram, fastq_reads),
        "read_length_histogram": partial(reads.length_histogram, fastq_reads),
        "sequence_duplication_levels": partial(reads.duplication_levels, fastq_reads),
        "adapter_content": partial(reads.adapter_content, fastq_reads, libraries),
        "contaminant_screen": partial(contaminant_screen, fastq_reads, contigs),
        "assignment_summary": lambda: assignment,
        "rna_base_metrics": lambda: base_metrics,
        "gene_body_coverage": partial(
            rna_metrics.gene_body_coverage, alignments, samples, transcripts
        ),
        "inner_distance": partial(
            rna_metrics.inner_distance, alignments, samples, transcripts
        ),
    }

    def compute_section(name: str) -> DataFrame:
        return materialize(
            qc_overview.extract_section_values(name, section_builders[name]())
        )

    return run_concurrently(
        spark, *(partial(compute_section, name) for name in qc_overview.SECTIONS)
    )


def _write_overviews(libraries: DataFrame, overview: DataFrame, folder: str) -> None:
    """Write the HTML and TSV overviews for every registered project, so that no stale files remain."""
    headers = libraries.select(
        "project_id", lit("\t".join(overview.columns)).alias("line")
    ).distinct()
    sort_key = "struct(section, sample_id, mate, try_cast(point AS INT) AS x, point)"
    data_lines = overview.select(
        "project_id", *named(place=sort_key, line=to_csv_line(overview.columns))
    )
    tsv_lines = data_lines.unionByName(headers, allowMissingColumns=True)
    lines_by_suffix = {
        "html": qc_overview.render_page_lines(libraries, overview),
        "tsv": tsv_lines,
    }

    def write_format(suffix: str) -> None:
        templates = (
            f"{parent}/%s_qc_overview.{suffix}"
            for parent in ("delivery/%s/qc", "qc_archive/%s")
        )
        path = explode(
            array(
                *(
                    file_path(template, "project_id", "project_id")
                    for template in templates
                )
            )
        )
        write_lines(lines_by_suffix[suffix].withColumn("path", path), folder, ["place"])

    run_concurrently(
        overview.sparkSession,
        *(partial(write_format, suffix) for suffix in lines_by_suffix),
    )


@job
def project_qc_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect the metrics and curves of all QC tools for each registered sample, along with the project median.

    Writes the self-contained page `<project>_qc_overview.html` and its data as `.tsv` to both the delivery's `qc/`
    and `qc_archive/<project>/`. Every run recomputes all metrics and replaces each file atomically.
    """
    libraries = read_table(spark, data_dir, "libraries")
    with scratch_scope(spark) as persist_result:
        overview = persist_result(
            qc_overview.build_overview(
                libraries, _compute_overview_sections(spark, data_dir)
            )
        )
    _write_overviews(libraries, overview, resolve_output_folder(spark, out_dir))
    return overview


@job
def sample_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample metrics of four stages in long format (stage, metric, value), for plots and outlier checks."""
    return project_qc.long_metrics(
        reads=reads.compute_sample_metrics(read_table(spark, data_dir, "fastq_reads")),
        mapping=mapping_summary(spark, data_dir),
        duplicates=duplication_metrics(spark, data_dir),
        origin=read_genomic_origin(spark, data_dir),
    )
