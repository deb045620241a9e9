"""Gene annotation: exons, genes and transcripts from GTF rows.

The distinct exons of each gene or transcript are collected into one sorted array. Its size is bounded by the
annotation and doesn't grow with the volume of sequencing data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.common import named
from txlake.functions.text import gtf_attribute, has_gtf_tag
from txlake.operators.intervals import CHROM_KEYS, flatten_layers, merge_ranges_sql
from txlake.operators.scaling import broadcast_if_small

# Base classes in priority order. Bases in none of these classes are intergenic.
BASE_CLASSES = ("coding", "utr", "intronic")

# Introns cover half of a genome. Bins of 8,192 bases keep their table small enough to broadcast.
CLASS_BIN_BITS = 13

_DISTINCT_EXONS_SQL = "sort_array(collect_set(struct(start_pos, end_pos)) FILTER (WHERE feature = 'exon'))"


def _attribute_exprs(*keys: str) -> list[str]:
    return [f"{gtf_attribute(key)} AS {key}" for key in keys]


def _total_length_sql(ranges: str) -> str:
    return f"aggregate({ranges}, 0L, (total, part) -> total + part.end_pos - part.start_pos + 1)"


def _join_numbers_sql(numbers: str, separator: str) -> str:
    return f"array_join(CAST({numbers} AS ARRAY<STRING>), '{separator}')"


def filter_annotated_samples(samples: DataFrame, gtf_rows: DataFrame) -> DataFrame:
    """Return the samples whose species has an annotation."""
    return samples.join(
        broadcast_if_small(gtf_rows.select("species").distinct()),
        "species",
        "left_semi",
    )


def build_exon_table(gtf_rows: DataFrame) -> DataFrame:
    """Return one row per GTF exon line, with its attributes parsed into columns."""
    return gtf_rows.filter("feature = 'exon'").selectExpr(
        *("species", "line_no", "chrom", "start_pos", "end_pos", "strand"),
        *_attribute_exprs("gene_id", "transcript_id", "gene_name", "gene_type"),
        f"try_cast({gtf_attribute('exon_number')} AS INT) AS exon_number",
    )


def genes(gtf_rows: DataFrame) -> DataFrame:
    """Build one row per gene with its distinct `exons`, merged `segments`, and the name and type of its first exon."""
    exons = gtf_rows.filter("feature = 'exon'").selectExpr(
        "*", *_attribute_exprs("gene_id", "gene_name", "gene_type")
    )
    aggregated = exons.groupBy("gene_id", *CHROM_KEYS, "strand").agg(
        *named(
            gene_no="min(line_no)",
            gene_name="min_by(gene_name, line_no)",
            gene_type="min_by(gene_type, line_no)",
            exons=_DISTINCT_EXONS_SQL,
        )
    )
    merged = aggregated.withColumn("segments", expr(merge_ranges_sql("exons")))
    return merged.withColumn("length", expr(_total_length_sql("segments")))


def compute_gene_lengths(gene_models: DataFrame) -> DataFrame:
    """Return each gene's merged segments as delimited strings, along with their total length in bases."""
    return gene_models.selectExpr(
        *("gene_id", *CHROM_KEYS, "strand"),
        "size(exons) AS n_exons",
        "size(segments) AS n_segments",
        f"{_join_numbers_sql('segments.start_pos', ';')} AS starts",
        f"{_join_numbers_sql('segments.end_pos', ';')} AS ends",
        "length",
    )


def explode_gene_segments(gene_models: DataFrame) -> DataFrame:
    """Return one row per merged segment, with `gene_id`, `gene_strand` and `gene_no` (unique within a species)."""
    return gene_models.selectExpr(
        *CHROM_KEYS,
        "gene_id",
        "gene_no",
        "strand AS gene_strand",
        "inline_outer(segments)",
    )


def transcripts(gtf_rows: DataFrame) -> DataFrame:
    """Build one row per transcript with its distinct `exons`, genomic span, CDS range and length."""
    features = gtf_rows.filter("feature IN ('exon', 'CDS')").selectExpr(
        "*", *_attribute_exprs("transcript_id", "gene_id")
    )
    aggregated = features.groupBy(
        "transcript_id", "gene_id", *CHROM_KEYS, "strand"
    ).agg(
        *named(
            exons=_DISTINCT_EXONS_SQL,
            cds_start="min(start_pos) FILTER (WHERE feature = 'CDS')",
            cds_end="max(end_pos) FILTER (WHERE feature = 'CDS')",
            housekeeping=f"bool_or(feature = 'exon' AND {has_gtf_tag('housekeeping')})",
        )
    )
    return aggregated.filter("size(exons) > 0").selectExpr(
        "*",
        "exons[0].start_pos AS tx_start",
        "array_max(exons.end_pos) AS tx_end",
        f"{_total_length_sql('exons')} AS length",
    )


def flatten_transcript_models(transcript_models: DataFrame) -> DataFrame:
    """Flatten transcripts into a table with exon coordinates as comma-separated strings."""
    return transcript_models.selectExpr(
        *(
            "transcript_id",
            "gene_id",
            *CHROM_KEYS,
            "strand",
            "tx_start",
            "tx_end",
            "cds_start",
            "cds_end",
        ),
        f"{_join_numbers_sql('exons.start_pos', ',')} AS exon_starts",
        f"{_join_numbers_sql('exons.end_pos', ',')} AS exon_ends",
        "length",
        "housekeeping",
    )


def explode_transcript_exons(transcript_models: DataFrame) -> DataFrame:
    """Return one row per transcript and exon. Adding `shift` to a genomic position gives its 1-based position in
    the spliced transcript, counted from the lowest genomic coordinate."""
    exons_with_shift_sql = f"""
        transform(exons, (exon, i) -> struct(
            exon.start_pos, exon.end_pos, {_total_length_sql('slice(exons, 1, i)')} - exon.start_pos + 1 AS shift))"""
    return transcript_models.selectExpr(
        *CHROM_KEYS,
        "transcript_id",
        "strand",
        "length",
        f"inline({exons_with_shift_sql})",
    )


def build_base_class_ranges(gtf_rows: DataFrame) -> DataFrame:
    """Build disjoint ranges with a `layer` from `BASE_CLASSES`. Intergenic regions have a null `layer` or no row."""
    features = gtf_rows.filter("feature IN ('exon', 'CDS')")
    exonic_ranges = features.selectExpr(
        *CHROM_KEYS,
        "start_pos",
        "end_pos",
        "IF(feature = 'CDS', 'coding', 'utr') AS layer",
    )
    transcript_spans = (
        features.filter("feature = 'exon'")
        .groupBy(*CHROM_KEYS, expr(*_attribute_exprs("transcript_id")))
        .agg(
            *named(
                start_pos="min(start_pos)", end_pos="max(end_pos)", layer="'intronic'"
            )
        )
        .drop("transcript_id")
    )
    return flatten_layers(
        exonic_ranges.unionByName(transcript_spans), BASE_CLASSES, CLASS_BIN_BITS
    )
