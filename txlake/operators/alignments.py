"""Alignment records: filters, per-sample summaries and splice junctions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from txlake.functions import sam
from txlake.functions.common import named, share_pct, sql_list
from txlake.operators.genome import TILE_SIZE, split_into_tiles, tile_index_sql
from txlake.operators.intervals import CHROM_KEYS
from txlake.operators.scaling import broadcast_if_small, repartition_if_small

# The first and last two bases of canonical introns (GT-AG, GC-AG, AT-AC), each on both strands.
CANONICAL_MOTIFS = ("GTAG", "CTAC", "GCAG", "CTGC", "ATAC", "GTAT")

FLAG_CATEGORIES = {
    "total": "true",
    "mapped": sam.no_flags_set(sam.UNMAPPED),
    "primary_mapped": sam.IS_PRIMARY_MAPPED,
    "secondary": sam.any_flag_set(sam.SECONDARY),
    "supplementary": sam.any_flag_set(sam.SUPPLEMENTARY),
    "duplicate": sam.any_flag_set(sam.DUPLICATE),
    "paired": sam.any_flag_set(sam.PAIRED),
    "proper_pair": sam.any_flag_set(sam.PROPER_PAIR),
    "first": sam.any_flag_set(sam.FIRST_MATE),
    "second": sam.any_flag_set(sam.SECOND_MATE),
    "singleton": f"{sam.any_flag_set(sam.MATE_UNMAPPED)} AND {sam.no_flags_set(sam.UNMAPPED)}",
}


def primary_mapped(alignments: DataFrame) -> DataFrame:
    """Filter out unmapped and secondary records."""
    return alignments.filter(sam.IS_PRIMARY_MAPPED)


def filter_aligned_samples(samples: DataFrame, alignments: DataFrame) -> DataFrame:
    """Return the samples that have at least one alignment record."""
    return samples.join(
        alignments.select("sample_id").distinct(), "sample_id", "left_semi"
    )


def explode_aligned_blocks(records: DataFrame, condition: str = "true") -> DataFrame:
    """Explode the records matching `condition` into one row per aligned block, from `start_pos` to `end_pos`.

    Every other record keeps one row with a null range, so that it still counts towards its sample or fragment.
    """
    return (
        records.withColumn(
            "steps", expr(f"IF({condition}, {sam.REFERENCE_OP_LENGTHS}, NULL)")
        )
        .withColumn("blocks", expr(sam.ALIGNED_BLOCKS))
        .selectExpr("* EXCEPT (steps, blocks)", "inline_outer(blocks)")
    )


def count_flags(alignments: DataFrame) -> DataFrame:
    """Count the records that passed and failed vendor QC, per sample and `FLAG_CATEGORIES` category."""
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in FLAG_CATEGORIES.items()
    )
    flag_counts = alignments.groupBy("sample_id", "flag").count()
    unpivoted = flag_counts.selectExpr(
        "*", f"stack({len(FLAG_CATEGORIES)}, {stack_args}) AS (category, applies)"
    )
    return unpivoted.groupBy("sample_id", "category").agg(
        *named(
            n_passed=f"sum(IF(applies AND {sam.no_flags_set(sam.FAILED_QC)}, count, 0))",
            n_failed=f"sum(IF(applies AND {sam.any_flag_set(sam.FAILED_QC)}, count, 0))",
        )
    )


def summarize_mapping(alignments: DataFrame) -> DataFrame:
    """Summarize unique and multi-mapped reads per sample, with the splice count and mismatch rate of unique reads."""
    read_stats = (
        repartition_if_small(alignments, "qname")
        .groupBy("sample_id", "qname")
        .agg(
            *named(
                multi=f"max(IF({sam.IS_REPRESENTATIVE_ALIGNMENT}, {sam.IS_MULTI_MAPPED}, NULL))",
                splices=f"sum(IF({sam.IS_REPRESENTATIVE_ALIGNMENT}, {sam.INTRON_COUNT}, 0))",
                mismatches=f"sum(IF({sam.IS_REPRESENTATIVE_ALIGNMENT}, tags.nm, 0))",
                compared=f"sum(IF({sam.IS_REPRESENTATIVE_ALIGNMENT} AND tags.nm IS NOT NULL, {sam.ALIGNED_BASES}, 0))",
            )
        )
    )
    return read_stats.groupBy("sample_id").agg(
        *named(
            n_input="count(*)",
            n_unique="count_if(NOT multi)",
            n_multi="count_if(multi)",
            unique_pct=share_pct("count_if(NOT multi)", "count(*)"),
            multi_pct=share_pct("count_if(multi)", "count(*)"),
            n_splices="sum(IF(NOT multi, splices, 0))",
            mismatch_pct=share_pct(
                "sum(IF(NOT multi, mismatches, 0))", "sum(IF(NOT multi, compared, 0))"
            ),
        )
    )


def extract_annotated_introns(transcripts: DataFrame) -> DataFrame:
    """Return the distinct introns between adjacent exons, from `intron_start` to `intron_end`."""
    introns_sql = """
        transform(slice(exons, 2, size(exons)), (exon, i) ->
            struct(exons[i].end_pos + 1 AS intron_start, exon.start_pos - 1 AS intron_end))"""
    return transcripts.selectExpr(*CHROM_KEYS, f"inline({introns_sql})").distinct()


def find_splice_junctions(
    alignments: DataFrame,
    samples: DataFrame,
    transcripts: DataFrame,
    contigs: DataFrame,
) -> DataFrame:
    """Return each sample's splice junctions with their read support, splice-site motif and annotation status."""
    junction_keys = ["sample_id", "chrom", "intron_start", "intron_end"]
    annotated_introns = extract_annotated_introns(transcripts).withColumn(
        "annotated", lit(True)
    )
    junctions = (
        alignments.filter(f"contains(cigar, 'N') AND {sam.IS_REPRESENTATIVE_ALIGNMENT}")
        .selectExpr("*", f"inline({sam.INTRONS}) AS (intron_start, intron_end)")
        .groupBy(*junction_keys)
        .agg(
            *named(
                n_unique=f"count_if(NOT {sam.IS_MULTI_MAPPED})",
                n_multi=f"count_if({sam.IS_MULTI_MAPPED})",
            )
        )
        .join(broadcast_if_small(samples.select("sample_id", "species")), "sample_id")
        .join(
            broadcast_if_small(annotated_introns),
            [*CHROM_KEYS, "intron_start", "intron_end"],
            "left",
        )
    )
    tiles = broadcast_if_small(split_into_tiles(contigs, overlap=1))
    for bases_col, position_sql in (
        ("left_bases", "intron_start"),
        ("right_bases", "intron_end - 1"),
    ):
        junctions = (
            junctions.withColumn("tile", expr(tile_index_sql(position_sql)))
            .join(tiles, [*CHROM_KEYS, "tile"], "left")
            .withColumn(
                bases_col,
                expr(f"substr(bases, {position_sql} - tile * {TILE_SIZE}, 2)"),
            )
            .drop("tile", "bases")
        )
    motif_sql = "IF(length(left_bases || right_bases) = 4, upper(left_bases || right_bases), NULL)"
    return junctions.selectExpr(
        *junction_keys,
        "n_unique",
        "n_multi",
        "annotated IS NOT NULL AS annotated",
        f"{motif_sql} AS motif",
        f"{motif_sql} IN ({sql_list(CANONICAL_MOTIFS)}) AS canonical",
    )
