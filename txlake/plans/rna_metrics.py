"""Jobs that assess RNA quality and library preparation from alignments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.functions.common import file_path
from txlake.operators import annotation, depth, rna_metrics
from txlake.operators.scaling import broadcast_if_small
from txlake.plans.annotation import load_annotated_alignments
from txlake.session import run_concurrently
from txlake.sources.files import write_tsv
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.store import Store


def _write_per_sample(
    df: DataFrame, out_dir: str | None, report_name: str, order_by: str
) -> DataFrame:
    materialized = materialize(df)
    write_tsv(
        materialized,
        resolve_output_folder(df.sparkSession, out_dir),
        file_path(f"%s.{report_name}.tsv", "sample_id"),
        [order_by],
    )
    return materialized


@job
def rna_base_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the proportions of coding, UTR, intronic and intergenic aligned bases. Writes one file per sample."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    metrics = rna_metrics.base_metrics(
        alignments, samples, annotation.build_base_class_ranges(gtf_rows)
    )
    return _write_per_sample(metrics, out_dir, "rna_metrics", "sample_id")


@job
def read_genomic_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniquely mapped exonic, intronic and intergenic reads. Many intergenic reads suggest DNA contamination."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    return rna_metrics.genomic_origin(
        alignments, samples, annotation.build_base_class_ranges(gtf_rows)
    )


@job
def strand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each sample's reads match its declared strandedness."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    return rna_metrics.strand_metrics(alignments, samples, annotation.genes(gtf_rows))


@job
def gene_body_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 5' to 3' coverage of housekeeping transcripts to detect RNA degradation. Writes one file per sample."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    curves = rna_metrics.gene_body_coverage(
        alignments, samples, annotation.transcripts(gtf_rows)
    )
    return _write_per_sample(curves, out_dir, "gene_body_coverage", "percentile")


@job
def inner_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the histogram of inner distances between mates, excluding introns. Writes one file per sample."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    histograms = rna_metrics.inner_distance(
        alignments, samples, annotation.transcripts(gtf_rows)
    )
    return _write_per_sample(histograms, out_dir, "inner_distance", "bin_start")


@job
def transcript_end_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median 5' and 3' coverage bias over each sample's highest-coverage transcripts."""
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    return rna_metrics.end_bias(alignments, samples, annotation.transcripts(gtf_rows))


@job
def transcript_coverage_evenness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute coverage depth and evenness per sample and transcript, with the sample's median coefficient of variation.

    Stores the `depth` table, partitioned by sample and sorted by coordinate. Writes `<sample>.coverage_variation.tsv`.
    """
    alignments, samples, gtf_rows = load_annotated_alignments(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    sort_columns = ("sample_id", "chrom", "start_pos")
    depth_track = materialize(depth.compute_depth_track(alignments, samples))
    sorted_track = (
        depth_track.drop("species")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    with Store(spark, folder).new_load() as load:
        evenness, _ = run_concurrently(
            spark,
            lambda: materialize(
                depth.compute_transcript_evenness(
                    depth_track, annotation.transcripts(gtf_rows)
                )
            ),
            partial(load.write, "depth", sorted_track, partition_by=["sample_id"]),
        )
    median_cv = _write_per_sample(
        depth.compute_median_cv(evenness), folder, "coverage_variation", "sample_id"
    )
    return evenness.join(
        broadcast_if_small(median_cv.drop("n_transcripts")), "sample_id"
    )
