"""Jobs that build reference data for downstream stages from the gene annotation and the genome."""

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import job
from txlake.operators import (
    aligner,
    annotation,
    gapless,
    genome,
    references,
    validated_mapping,
    word_matching,
)
from txlake.session import run_concurrently
from txlake.sources.files import write_lines
from txlake.sources.folders import read_gtf
from txlake.sources.scratch import materialize, resolve_output_folder
from txlake.sources.store import open_store
from txlake.sources.tables import read_table, read_tables


def load_annotated_alignments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the alignments, the registered samples whose species is annotated, and the GTF rows."""
    alignments, libraries, gtf_rows = read_tables(
        spark, data_dir, "alignments", "libraries", "gtf_rows"
    )
    return (
        alignments,
        annotation.filter_annotated_samples(libraries, gtf_rows),
        gtf_rows,
    )


@job
def gtf_exons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gtf_file: str | None = None,
    species: str = "Homo sapiens",
) -> DataFrame:
    """Store exons with typed attributes, read from `gtf_file` for `species` if given, else the annotation table."""
    gtf_rows = (
        read_gtf(spark, gtf_file, species)
        if gtf_file
        else read_table(spark, data_dir, "gtf_rows")
    )
    return open_store(spark, out_dir).add(exons=annotation.build_exon_table(gtf_rows))[
        0
    ]


@job
def gene_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's merged exons and their total length, used to normalise counts."""
    return annotation.compute_gene_lengths(
        annotation.genes(read_table(spark, data_dir, "gtf_rows"))
    )


@job
def transcript_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per transcript, with its exons and coding range, partitioned by species."""
    models = annotation.flatten_transcript_models(
        annotation.transcripts(read_table(spark, data_dir, "gtf_rows"))
    )
    with open_store(spark, out_dir).new_load() as load:
        load.write("transcripts", models, partition_by=["species"])
    return models


@job
def transcript_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each transcript's spliced sequence and write `<species>.transcripts.fa` for quantification."""
    gtf_rows, contigs = read_tables(spark, data_dir, "gtf_rows", "genome_contigs")
    sequences = materialize(
        genome.extract_transcript_sequences(annotation.transcripts(gtf_rows), contigs)
    )
    write_lines(
        genome.format_fasta_records(sequences),
        resolve_output_folder(spark, out_dir),
        order_by=["transcript_id"],
    )
    return sequences


@job
def reference_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the persistent screening, alignment and quantification indexes, and return a summary per genome.

    Only new or changed genomes and annotations are indexed; other jobs discover the indexes automatically. Stores the
    summary in `summary` and the transcripts whose sequence is missing from the genome in `without_sequence`.
    """
    gtf_rows, contigs = read_tables(spark, data_dir, "gtf_rows", "genome_contigs")
    sequences = references.stored_sequences(gtf_rows, contigs)
    genome_kmers, transcript_kmers, introns, *_ = run_concurrently(
        spark,
        lambda: word_matching.screen_index(contigs).rows(),
        lambda: word_matching.transcript_index(sequences).rows(),
        lambda: references.stored_introns(gtf_rows, sequences),
        lambda: aligner.seed_index(contigs),
        lambda: gapless.seed_indexes(contigs),
        lambda: validated_mapping.seed_index(sequences),
    )
    summary, _ = open_store(spark, out_dir).add(
        summary=references.index_summary(
            contigs, genome_kmers, sequences, transcript_kmers, introns
        ),
        without_sequence=sequences.filter("sequence IS NULL").drop("sequence"),
    )
    return summary
