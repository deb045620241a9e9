"""Resumable pipeline stages for a project run. Each stage processes a batch of samples.

A stage takes `work`, one row per project and sample. It writes its files to the project delivery folders, then
writes one row of summary metrics per sample to the `figures` table, which marks that sample as complete.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from txlake.functions import sam
from txlake.functions.common import file_path, named, recode
from txlake.operators import (
    abundance,
    aligner,
    annotation,
    duplicates,
    project_qc,
    reads,
    reports,
    rna_metrics,
)
from txlake.operators.aligner_logs import parsed_logs, unique_shares
from txlake.operators.alignments import summarize_mapping, find_splice_junctions
from txlake.operators.cases import Cases
from txlake.operators.delivery import checksum_manifest, manifest_lines
from txlake.operators.fragment_model import quantify_reads
from txlake.operators.projects import METRICS_STRANDS
from txlake.operators.references import stored_sequences
from txlake.operators.scaling import filter_by_keys
from txlake.operators.screening import contaminant_screen
from txlake.operators.subtypes import classify
from txlake.operators.word_matching import map_to_transcripts, unplaced_hits
from txlake.plans.alignments import (
    mark_duplicates_with_metrics,
    find_duplicate_sets_and_tags,
)
from txlake.plans.counting import write_counts
from txlake.plans.quality import write_qc_tables
from txlake.plans.reads import write_read_qc
from txlake.session import run_concurrently
from txlake.sources.files import (
    checksum_files,
    list_files,
    move_files,
    write_files,
    write_lines,
    write_tsv,
)
from txlake.sources.gene_results import write_gene_files
from txlake.sources.scratch import materialize, scratch_scope
from txlake.sources.sorted_alignments import write_sorted_parts
from txlake.sources.store import Load, Store
from txlake.sources.tables import read_table

SAMPLE_KEYS = ["project_id", "sample_id"]

Stage = Callable[["Run", Load, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Input and output configuration for a pipeline run.

    `fastq_dir` holds FASTQ files that aren't in the file store. `full_qc` adds the contaminant screen, the
    detailed read tables, duplicate tags and all RNA metrics to every profile. `derived` holds tables produced by this
    run, which override the lab's input tables. Derived reads and alignments are scoped by `project_id`.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    fastq_dir: str | None = None
    full_qc: bool = False
    derived: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str, samples: DataFrame | None = None) -> DataFrame:
        """Read an input table, optionally filtered to the given samples."""
        df = (
            self.derived[name]
            if name in self.derived
            else read_table(self.spark, self.data_dir, name)
        )
        return df if samples is None else filter_by_keys(df, samples, "sample_id")

    def cases(self, work: DataFrame, *setting_columns: str) -> Cases:
        """Return the distinct cases in `work` for an analysis that depends on `setting_columns`."""
        return Cases(
            work, SAMPLE_KEYS if self.derived else ["sample_id"], setting_columns
        )

    def write_per_sample(self, df: DataFrame, name: str, *order_by: str) -> None:
        """Write one TSV per project and sample to the delivery folder; `%s` in `name` is replaced by the sample ID."""
        write_tsv(
            df,
            self.folder,
            file_path(f"delivery/%s/{name}", *SAMPLE_KEYS),
            order_by or ["sample_id"],
        )

    def store(self, stage_name: str) -> Store:
        """Return the store for a stage's tables."""
        return Store(self.spark, f"{self.folder}/tables/{stage_name}")

    def stage(self, name: str, stage_fn: Stage, work: DataFrame) -> DataFrame:
        """Run `stage_fn` on the samples in `work` that are not yet complete. Return summary metrics from all runs."""
        store = self.store(name)
        if store.loads():
            completed = store.all_rows("figures")
            work = materialize(work.join(completed, SAMPLE_KEYS, "left_anti"))
            if work.isEmpty():
                _log.info("Stage %s has nothing left to do.", name)
                return completed
        summary = self.redo(name, stage_fn, work)
        return store.all_rows("figures", summary.schema)

    def redo(self, name: str, stage_fn: Stage, work: DataFrame) -> DataFrame:
        """Run `stage_fn` on all of `work`, including completed samples. Return this run's summary metrics."""
        _log.info("Stage %s starts.", name)
        with self.store(name).new_load() as load, scratch_scope(self.spark):
            summary = load.write(
                "figures",
                project_qc.gather(work.select(SAMPLE_KEYS), stage_fn(self, load, work)),
            )
        _log.info("Stage %s is finished.", name)
        return summary


def _write_tables(
    run: Run, cases: Cases, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table per sample to `<folder>/<sample>.<table>.tsv` and return the materialized tables."""

    def write_table(name: str) -> DataFrame:
        df = materialize(tables[name])
        run.write_per_sample(cases.named(df), f"{folder}/%s.{name}.tsv", *df.columns)
        return df

    return dict(
        zip(
            tables,
            run_concurrently(
                run.spark, *(partial(write_table, name) for name in tables)
            ),
        )
    )


def alignment(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Align each sample to its species' genome, and write the `alignments` and `logs` tables for later delivery."""
    cases = run.cases(work, "species")
    contigs = run.table("genome_contigs")
    gtf_rows = run.table("gtf_rows")
    samples = cases.libraries()
    transcripts = materialize(annotation.transcripts(gtf_rows))
    previous_runs = run.store("alignment").all_rows("figures", "last_id bigint")
    first_id = previous_runs.selectExpr("coalesce(max(last_id) + 1, 0)").first()[0]
    records = aligner.align(
        cases.rows(run.table("fastq_reads")), samples, contigs, gtf_rows, first_id
    )
    summary = project_qc.gather(samples, summarize_mapping(records))
    logs = aligner.log_texts(
        summary, find_splice_junctions(records, samples, transcripts, contigs)
    )
    run_concurrently(
        run.spark,
        partial(load.write, "alignments", cases.named(records)),
        partial(load.write, "logs", aligner.log_files(cases.named(logs))),
    )
    agg_exprs = named(
        n_mapped=f"count_if({sam.IS_REPRESENTATIVE_ALIGNMENT})", last_id="max(aln_id)"
    )
    return cases.named(records.groupBy("sample_id").agg(*agg_exprs))


def _deliver_gene_results(run: Run, load: Load, gene_abundance: DataFrame) -> None:
    gene_abundance = materialize(gene_abundance)
    write_gene_files(
        gene_abundance,
        run.folder,
        file_path("delivery/%s/gene_results/%s.genes.results", *SAMPLE_KEYS),
    )
    load.write("gene_results", abundance.as_gene_results(gene_abundance, "project_id"))


def run_model_quantification(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Like `run_quantification`, but use the fragment model and also write its estimates to `transcript_results/`."""
    cases = run.cases(work, "species")
    gtf_rows = run.table("gtf_rows")
    sequences = stored_sequences(gtf_rows, run.table("genome_contigs"))
    model = quantify_reads(
        cases.rows(run.table("fastq_reads")), cases.libraries(), sequences
    )
    _write_tables(
        run,
        cases,
        "transcript_results",
        {"isoforms": model.transcripts, **model.learnt()},
    )
    _deliver_gene_results(
        run, load, cases.named(model.genes(annotation.genes(gtf_rows)))
    )
    return work.select(SAMPLE_KEYS)


def run_quantification(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Quantify genes from raw reads, and write the `gene_results` table and `gene_results/<sample>.genes.results`."""
    cases = run.cases(work, "species")
    gtf_rows = run.table("gtf_rows")
    sequences = stored_sequences(gtf_rows, run.table("genome_contigs"))
    hits = unplaced_hits(
        map_to_transcripts(
            cases.rows(run.table("fastq_reads")), cases.libraries(), sequences
        )
    )
    estimates = abundance.gene_abundance(
        abundance.transcript_abundance(hits, sequences), annotation.genes(gtf_rows)
    )
    _deliver_gene_results(run, load, cases.named(estimates))
    return work.select(SAMPLE_KEYS)


def read_qc(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Run QC on raw reads and write the results to `read_qc/<sample>.*.tsv`."""
    cases = run.cases(work)
    tables = write_read_qc(load, cases.rows(run.table("fastq_reads")))
    tables = {name: cases.named(df) for name, df in tables.items()}
    run_concurrently(
        run.spark,
        partial(
            run.write_per_sample, tables["report"], "read_qc/%s.report.tsv", "mate"
        ),
        *(
            partial(
                run.write_per_sample,
                tables[name],
                f"read_qc/%s.{name}.tsv",
                "mate",
                "position",
            )
            for name in ("per_base_quality", "base_content")
        ),
    )
    count_exprs = named(
        n_reads="nullif(sum(n_reads), 0)", n_read_rows="sum(n_reads + n_rejected)"
    )
    gc_content = (
        tables["base_content"]
        .groupBy(SAMPLE_KEYS)
        .agg(*named(gc_pct=reads.overall_gc_pct()))
    )
    return project_qc.gather(
        tables["report"].groupBy(SAMPLE_KEYS).agg(*count_exprs), gc_content
    )


def run_contaminant_screening(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Screen both mates against all genomes and write the results to `read_qc/<sample>.screen.tsv`."""
    cases = run.cases(work)
    screen = contaminant_screen(
        cases.rows(run.table("fastq_reads")), run.table("genome_contigs")
    )
    tables = _write_tables(run, cases, "read_qc", {"screen": screen})
    return project_qc.own_genome_shares(cases.named(tables["screen"]), work)


def run_detailed_read_qc(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write adapter, mean quality, GC content, length, duplication and overrepresentation tables to `read_qc/`."""
    cases = run.cases(work, "adapter_1", "adapter_2")
    fastq_reads = cases.rows(run.table("fastq_reads"))
    libraries = cases.libraries()
    tables = {
        "adapter_content": reads.adapter_content(fastq_reads, libraries),
        "per_read_quality": reads.per_read_quality(fastq_reads),
        "gc_content": reads.gc_histogram(fastq_reads),
        "read_lengths": reads.length_histogram(fastq_reads),
        "duplication_levels": reads.duplication_levels(fastq_reads),
        "overrepresented": reads.find_overrepresented_sequences(fastq_reads, libraries),
    }
    return cases.named(
        project_qc.adapter_shares(
            _write_tables(run, cases, "read_qc", tables)["adapter_content"]
        )
    )


def _write_duplicate_qc(
    run: Run, cases: Cases, metrics: DataFrame, tags: DataFrame | None = None
) -> DataFrame:
    """Write duplication metrics to `qc/` and return a per-sample summary. Without `tags`, `n_optical` is null."""
    (metrics,) = _write_tables(
        run, cases, "qc", {"duplication_metrics": metrics}
    ).values()
    summary = metrics.selectExpr(
        "sample_id",
        "n_single_duplicates + 2 * n_pair_duplicates AS n_duplicates",
        "duplicate_pct",
    )
    if tags is None:
        return cases.named(summary.withColumn("n_optical", lit(None).cast("bigint")))
    optical_counts = tags.groupBy("sample_id").agg(
        *named(n_optical="count_if(tag = 'SQ')")
    )
    return cases.named(
        project_qc.gather(cases.libraries(), summary, optical_counts).fillna(
            {"n_optical": 0}
        )
    )


def run_duplicate_qc(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write duplication metrics to `qc/` and duplicate tags to the `tags` table.

    Tags grow with sequencing depth, so they go to a table rather than a per-sample file written by a single task.
    """
    cases = run.cases(work)
    records = cases.rows(run.table("alignments"))
    duplicate_sets, tags = find_duplicate_sets_and_tags(records)
    tags = materialize(tags)
    load.write("tags", cases.named(tags))
    return _write_duplicate_qc(
        run, cases, duplicates.duplication_metrics(records, duplicate_sets), tags
    )


def duplicate_marking(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Mark duplicates, and write sorted part files for `alignment_delivery` along with duplication metrics."""
    cases = run.cases(work)
    marked, metrics, tags = mark_duplicates_with_metrics(
        cases.rows(run.table("alignments")), with_tags=run.full_qc
    )
    folders = work.select(
        *SAMPLE_KEYS, file_path("delivery/%s/star/%s", *SAMPLE_KEYS).alias("folder")
    )
    _, summary = run_concurrently(
        run.spark,
        partial(write_sorted_parts, load, cases.named(marked), folders),
        partial(_write_duplicate_qc, run, cases, metrics, tags),
    )
    return summary


def alignment_delivery(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Move the coordinate-sorted part files to `star/<sample>/part-<n>.parquet` and list the regions in each.

    Sort partition boundaries can vary between attempts, so part files are delivered only once all are written and
    are never mixed with those of another attempt.
    """
    parts = (
        run.store("duplicates").all_rows("parts").join(work, SAMPLE_KEYS, "left_semi")
    )
    parts = parts.withColumn("file", format_string("part-%05d.parquet", "part_no"))
    regions = parts.select(*SAMPLE_KEYS, "file", "chrom", "first_pos", "last_pos")
    run_concurrently(
        run.spark,
        partial(
            move_files,
            parts.selectExpr("uri", "folder || '/' || file AS path").distinct(),
            run.folder,
        ),
        partial(run.write_per_sample, regions, "star/%s.regions.tsv", "file", "chrom"),
    )
    return work.select(SAMPLE_KEYS)


def run_gene_counting(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write the count matrix and its summary.

    A matrix has a single gene list, so all its samples use the counting settings from the sample sheet header.
    """
    settings = {
        "species": "header.Species",
        "strandness": "header.Strandness",
        "paired": "header.PairedEnd = 'true'",
    }
    cases = run.cases(work.select(*SAMPLE_KEYS, *named(**settings)), *settings)
    records = cases.labelled(run.table("alignments")).drop("project_id")
    samples = cases.members
    genes = materialize(annotation.genes(run.table("gtf_rows")))
    counts, summary = write_counts(
        load, run.folder, records, samples, genes, ("sample_id", "case_id")
    )
    detected_gene_counts = counts.groupBy(SAMPLE_KEYS).agg(
        *named(n_genes="count_if(n > 0)")
    )
    return project_qc.gather(project_qc.assigned_shares(summary), detected_gene_counts)


def base_metrics(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write RNA metrics to `qc/<sample>.rna_metrics.tsv`. Unannotated species get `no_annotation.tsv` instead."""
    cases = run.cases(work, "species")
    gtf_rows = run.table("gtf_rows")
    unannotated = work.join(
        annotation.filter_annotated_samples(work, gtf_rows), SAMPLE_KEYS, "left_anti"
    )
    samples = annotation.filter_annotated_samples(cases.libraries(), gtf_rows)
    metrics = rna_metrics.base_metrics(
        cases.rows(run.table("alignments")),
        samples,
        annotation.build_base_class_ranges(gtf_rows),
    )
    tables, _ = run_concurrently(
        run.spark,
        partial(_write_tables, run, cases, "qc", {"rna_metrics": metrics}),
        partial(
            run.write_per_sample,
            unannotated.select(*SAMPLE_KEYS, "species"),
            "qc/%s.no_annotation.tsv",
        ),
    )
    return cases.named(tables["rna_metrics"].select("sample_id", "mrna_pct"))


def run_transcript_qc(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write gene-body coverage, inner distance, end bias and strand metrics to `qc/`."""
    cases = run.cases(
        work.withColumn("strandness", recode("metrics_strand", METRICS_STRANDS)),
        "species",
        "strandness",
    )
    records = cases.rows(run.table("alignments"))
    gtf_rows = run.table("gtf_rows")
    samples = materialize(
        annotation.filter_annotated_samples(cases.libraries(), gtf_rows)
    )
    transcripts = materialize(annotation.transcripts(gtf_rows))
    tables = {
        "gene_body_coverage": rna_metrics.gene_body_coverage(
            records, samples, transcripts
        ),
        "inner_distance": rna_metrics.inner_distance(records, samples, transcripts),
        "end_bias": rna_metrics.end_bias(records, samples, transcripts),
        "strand_metrics": rna_metrics.strand_metrics(
            records, samples, annotation.genes(gtf_rows)
        ),
    }
    tables = _write_tables(run, cases, "qc", tables)
    summary = project_qc.gather(
        tables["strand_metrics"].select("sample_id", "correct_pct"),
        tables["end_bias"].drop("n_transcripts"),
        project_qc.three_prime_shares(tables["gene_body_coverage"]),
        project_qc.distance_modes(tables["inner_distance"]),
    )
    return cases.named(summary)


def finalize_delivery(run: Run, load: Load, work: DataFrame) -> DataFrame:
    """Write the combined QC table and checksum manifests for the files currently in the delivery folders."""
    qc_metrics = project_qc.gather(
        work, unique_shares(parsed_logs(run.table("stored_files")))
    )
    folders = work.select(
        file_path("delivery/%s", "project_id").alias("path")
    ).distinct()
    files = list_files(run.spark, run.folder, folders).filter(
        r"NOT path RLIKE r'/md5sum_[a-z]+\.txt\z'"
    )
    manifest = load.write("checksums", checksum_manifest(checksum_files(files)))
    run_concurrently(
        run.spark,
        partial(write_qc_tables, project_qc.headline_table(qc_metrics), run.folder),
        partial(write_lines, manifest_lines(manifest), run.folder, ["relative_path"]),
    )
    return work.select(SAMPLE_KEYS)


def run_reporting(
    run: Run, load: Load, work: DataFrame, gene_results: DataFrame, report_date: date
) -> DataFrame:
    """Write each sample's classifier record and report page, using metadata from the sample sheet."""
    cases = run.cases(work)
    calls = cases.named(
        classify(
            cases.rows(gene_results), run.table("pair_rules"), run.table("forest_nodes")
        )
    )
    sample_metadata = work.selectExpr(
        "*", "CAST(NULL AS STRING) AS dv200", "CAST(NULL AS DATE) AS arrived_on"
    )
    logs = parsed_logs(run.table("stored_files"))
    records = load.write(
        "records", reports.report_records(sample_metadata, calls, logs, report_date)
    )
    write_files(reports.report_files(records), run.folder)
    return records.select(
        *SAMPLE_KEYS,
        "report.main_subtype",
        "report.subclass",
        "report.grade",
        "report.n_qc_failed",
    )
