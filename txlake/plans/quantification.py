"""Jobs that estimate transcript and gene abundance without aligning to the genome."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.functions.common import file_path
from txlake.operators import abundance, annotation
from txlake.operators.fragment_model import quantify_reads
from txlake.operators.references import stored_sequences
from txlake.operators.scaling import broadcast_if_small
from txlake.operators.validated_mapping import mapping_rates, validated_hits
from txlake.operators.word_matching import (
    as_transcript_hits,
    directed_hits,
    map_to_transcripts,
    unplaced_hits,
)
from txlake.session import run_concurrently
from txlake.sources.files import write_tsv
from txlake.sources.gene_results import (
    read_gene_results,
    read_transcript_results,
    write_gene_results,
    write_transcript_results,
)
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.tables import read_table, read_tables


def _load_hits_and_transcripts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    hits, gtf_rows = read_tables(spark, data_dir, "transcript_hits", "gtf_rows")
    return hits, annotation.transcripts(gtf_rows)


def _load_transcript_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_sequences(*read_tables(spark, data_dir, "gtf_rows", "genome_contigs"))


def _write_transcript_results(estimates: DataFrame, folder: str) -> None:
    write_tsv(
        estimates,
        folder,
        file_path("transcript_results/%s.isoforms.results", "sample_id"),
        ["transcript_id"],
    )


def _map_fragments(
    spark: SparkSession, data_dir: str, sequences: DataFrame
) -> DataFrame:
    return map_to_transcripts(
        *read_tables(spark, data_dir, "fastq_reads", "libraries"), sequences
    )


@job
def read_transcript_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw fragment to its best-matching transcripts by shared 31-mers."""
    mappings = _map_fragments(
        spark, data_dir, _load_transcript_sequences(spark, data_dir)
    )
    return mappings.select(
        "sample_id", "read_name", "transcript_id", "n_words", "n_shared"
    )


@job
def validated_transcript_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each raw fragment to positions on its best-aligning transcripts, validating hits base by base.

    Unlike `read_transcript_mapping`, this rejects hits supported only by one shared k-mer, and fragments whose mates
    come from different transcripts. Writes mapped and unmapped fragment counts to `mapping/<sample>.fragments.tsv`.
    """
    reads, libraries = read_tables(spark, data_dir, "fastq_reads", "libraries")
    hits = materialize(
        validated_hits(
            reads, libraries, _load_transcript_sequences(spark, data_dir)
        ).drop("fragment_id")
    )
    path = file_path("mapping/%s.fragments.tsv", "sample_id")
    write_tsv(
        mapping_rates(reads, hits),
        resolve_output_folder(spark, out_dir),
        path,
        ["sample_id"],
    )
    return hits


@job
def transcript_hits_from_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each raw fragment on its best-matching transcripts. Save as `transcript_hits` to use in quantification."""
    sequences = _load_transcript_sequences(spark, data_dir)
    return as_transcript_hits(_map_fragments(spark, data_dir, sequences), sequences)


@job
def abundance_from_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transcript abundance from raw reads, distributing each fragment across its best-matching transcripts."""
    sequences = _load_transcript_sequences(spark, data_dir)
    return abundance.transcript_abundance(
        unplaced_hits(_map_fragments(spark, data_dir, sequences)), sequences
    )


@job
def stranded_read_quantification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate transcript abundance from raw reads, excluding hits whose strand contradicts the inferred library type.

    The declared strandedness is ignored because it is often wrong. Writes `<sample>.isoforms.results` and a fragment
    assignment summary, `<sample>.fragments.tsv`, to `transcript_results/`.
    """
    reads, libraries = read_tables(spark, data_dir, "fastq_reads", "libraries")
    sequences = _load_transcript_sequences(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    hits = materialize(
        directed_hits(map_to_transcripts(reads, libraries, sequences), sequences)
    )
    flagged_hits = abundance.with_strand_verdicts(hits, libraries)
    summary_path = file_path("transcript_results/%s.fragments.tsv", "sample_id")
    estimates, _ = run_concurrently(
        spark,
        lambda: materialize(abundance.stranded_abundance(flagged_hits, sequences)),
        lambda: write_tsv(
            abundance.fragment_fates(reads, flagged_hits),
            folder,
            summary_path,
            ["sample_id"],
        ),
    )
    _write_transcript_results(estimates, folder)
    return estimates


@job
def library_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each library's strandedness from its transcript hits, to detect incorrect declarations."""
    return abundance.library_types(
        *read_tables(spark, data_dir, "transcript_hits", "libraries")
    )


@job
def transcript_abundance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate expected counts and TPM per transcript. Writes `transcript_results/<sample>.isoforms.results`."""
    estimates = materialize(
        abundance.transcript_abundance(*_load_hits_and_transcripts(spark, data_dir))
    )
    _write_transcript_results(estimates, resolve_output_folder(spark, out_dir))
    return estimates


@job
def transcript_abundance_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transcript abundance using effective lengths, iterating until each sample's counts converge."""
    return abundance.converged_abundance(*_load_hits_and_transcripts(spark, data_dir))


@job
def stranded_transcript_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate converged transcript abundance, excluding hits whose strand contradicts the inferred library type."""
    hits, transcripts = _load_hits_and_transcripts(spark, data_dir)
    flagged_hits = abundance.with_strand_verdicts(
        hits, read_table(spark, data_dir, "libraries")
    )
    return abundance.converged_abundance(flagged_hits.filter("allowed"), transcripts)


@job
def read_start_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's distribution of fragment start positions along transcripts, jointly with abundance."""
    return abundance.start_distribution(*_load_hits_and_transcripts(spark, data_dir))


def _exclude_quantified_samples(
    df: DataFrame, existing_results: DataFrame
) -> DataFrame:
    return df.join(
        broadcast_if_small(existing_results.select("sample_id").distinct()),
        "sample_id",
        "left_anti",
    )


def quantify_genes(hits: DataFrame, gtf_rows: DataFrame, folder: str) -> DataFrame:
    """Write gene results for samples that have none in `folder` yet, and return the results for all samples."""
    existing_results = read_gene_results(hits.sparkSession, folder)
    pending_hits = _exclude_quantified_samples(hits, existing_results)
    transcript_estimates = abundance.transcript_abundance(
        pending_hits, annotation.transcripts(gtf_rows)
    )
    new_results = materialize(
        abundance.gene_abundance(transcript_estimates, annotation.genes(gtf_rows))
    )
    write_gene_results(new_results, folder)
    return new_results.unionByName(existing_results)


@job
def gene_abundance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the gene expression table used by the classifier. A restart skips samples that are already written."""
    hits, gtf_rows = read_tables(spark, data_dir, "transcript_hits", "gtf_rows")
    return quantify_genes(hits, gtf_rows, resolve_output_folder(spark, out_dir)).drop(
        "effective_length"
    )


@job
def gene_results_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quantify with effective lengths and read-start bias, and return gene results in the classifier's input format.

    Writes `transcript_results/` and then `gene_results/` under `quantified/`. The gene file is the completion marker
    for both, so a restart skips samples that have one. `import gene_results` loads those files into the lab's table.
    """
    hits, gtf_rows = read_tables(spark, data_dir, "transcript_hits", "gtf_rows")
    folder = f"{resolve_output_folder(spark, out_dir)}/quantified"
    existing_results = read_gene_results(spark, folder)
    pending_hits = _exclude_quantified_samples(hits, existing_results)
    transcripts, mean_spans = run_concurrently(
        spark,
        lambda: materialize(annotation.transcripts(gtf_rows)),
        lambda: materialize(abundance.mean_spans(pending_hits)),
    )
    estimates = materialize(
        abundance.bias_aware_abundance(pending_hits, transcripts, mean_spans)
    )
    new_results, _ = run_concurrently(
        spark,
        lambda: materialize(
            abundance.bias_aware_genes(
                estimates, annotation.genes(gtf_rows), transcripts, mean_spans
            )
        ),
        lambda: _write_transcript_results(estimates, folder),
    )
    write_gene_results(new_results, folder)
    return new_results.unionByName(existing_results).selectExpr(
        "sample_id",
        "row_no",
        "row_name AS gene_id",
        "effective_length",
        "expected_count",
        "tpm",
    )


@job
def fragment_model_quantification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quantify transcripts from raw reads using validated hits and per-sample strand, length and start bias models.

    Writes `transcript_results/`, the fitted `models/` and then `gene_results/` under `modelled/`. The gene file is the
    completion marker for all three, so a restart skips samples that have one. `import gene_results` loads those files
    into the lab's table.
    """
    reads, libraries, gtf_rows = read_tables(
        spark, data_dir, "fastq_reads", "libraries", "gtf_rows"
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/modelled"
    completed_samples = read_gene_results(spark, folder).select("sample_id").distinct()
    existing_results = materialize(
        read_transcript_results(spark, folder).join(
            completed_samples, "sample_id", "left_semi"
        )
    )
    model = quantify_reads(
        reads,
        _exclude_quantified_samples(libraries, existing_results),
        _load_transcript_sequences(spark, data_dir),
    )

    def write_model(name: str, df: DataFrame) -> None:
        write_tsv(
            df, folder, file_path(f"models/%s.{name}.tsv", "sample_id"), df.columns
        )

    gene_results, *_ = run_concurrently(
        spark,
        lambda: materialize(model.genes(annotation.genes(gtf_rows))),
        partial(write_transcript_results, model.transcripts, folder),
        *(partial(write_model, name, df) for name, df in model.learnt().items()),
    )
    write_gene_results(gene_results, folder)
    return model.transcripts.select(existing_results.columns).union(existing_results)
