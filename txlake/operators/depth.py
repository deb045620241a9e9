"""Run-length encoded read depth and transcript coverage evenness, computed without expanding to one row per base."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from txlake.functions import sam
from txlake.functions.common import named, share_pct
from txlake.operators.alignments import explode_aligned_blocks
from txlake.operators.intervals import CHROM_KEYS, OVERLAP_LENGTH_SQL, overlap_join
from txlake.operators.rna_metrics import BEST_COVERED, MIN_BIAS_LENGTH
from txlake.operators.scaling import broadcast_if_small, repartition_if_small

# Depth deltas are summed per region of 65,536 bases, which bounds each window partition to that many rows.
REGION_BITS = 16

_TRACK_KEYS = ("sample_id", *CHROM_KEYS)


def compute_depth_track(
    alignments: DataFrame, samples: DataFrame, region_bits: int = REGION_BITS
) -> DataFrame:
    """Return each sample's maximal intervals (`start_pos` to `end_pos`) of constant, positive `depth`.

    Each aligned block of a representative alignment that passed QC adds +1 at its start and -1 after its end. These
    deltas are pre-aggregated by position, so a deep pileup shuffles no more data than a single read. Depth is the
    running sum of the deltas within a region, offset by the totals of all preceding regions.
    """
    passing_alignments = repartition_if_small(
        alignments.filter(
            f"{sam.IS_REPRESENTATIVE_ALIGNMENT} AND {sam.no_flags_set(sam.FAILED_QC)}"
        ),
        "aln_id",
    )
    deltas = (
        explode_aligned_blocks(
            passing_alignments.join(
                broadcast_if_small(samples.select("sample_id", "species")), "sample_id"
            )
        )
        .selectExpr(
            *_TRACK_KEYS, "stack(2, start_pos, 1, end_pos + 1, -1) AS (border, change)"
        )
        .groupBy(*_TRACK_KEYS, "border", expr(f"border >> {region_bits} AS region"))
        .agg(*named(change="sum(change)"))
        .filter("change != 0")
        .repartition(*_TRACK_KEYS, "region")
    )
    regions = deltas.groupBy(*_TRACK_KEYS, "region").agg(
        *named(net="sum(change)", first_border="min(border)")
    )
    chrom_window = Window.partitionBy(*_TRACK_KEYS).orderBy("region")
    offset_cols = named(
        carried=F.sum("net").over(chrom_window) - col("net"),
        next_border=lead("first_border").over(chrom_window),
    )
    region_window = Window.partitionBy(*_TRACK_KEYS, "region").orderBy("border")
    interval_cols = named(
        start_pos="border",
        end_pos=coalesce(lead("border").over(region_window), "next_border") - 1,
        depth=col("carried") + F.sum("change").over(region_window),
    )
    with_offsets = deltas.join(
        regions.select(*_TRACK_KEYS, "region", *offset_cols).hint("merge"),
        [*_TRACK_KEYS, "region"],
    )
    return with_offsets.select(*_TRACK_KEYS, *interval_cols).filter("depth > 0")


def compute_transcript_evenness(
    depth_track: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Compute depth statistics per sample and covered transcript, over all exonic positions including uncovered ones.

    `cv` is the coefficient of variation of the depth (standard deviation divided by mean). Moments are summed as exact
    decimals, so uniform coverage gives exactly 0 at any depth.
    """
    exons = transcripts.selectExpr(
        *CHROM_KEYS, "transcript_id", "length", "inline(exons)"
    )
    moments = (
        overlap_join(depth_track, exons)
        .groupBy("sample_id", "transcript_id", "length")
        .agg(
            *named(
                covered=f"sum({OVERLAP_LENGTH_SQL})",
                total=f"CAST(sum({OVERLAP_LENGTH_SQL} * depth) AS DECIMAL(19))",
                squares=f"sum({OVERLAP_LENGTH_SQL} * depth * CAST(depth AS DECIMAL(19)))",
                max_depth="max(depth)",
            )
        )
    )
    metric_cols = named(
        mean_depth="double(total) / length",
        max_depth="max_depth",
        covered_pct=share_pct("covered", "length"),
        cv="sqrt(length * squares - total * total) / total",
    )
    return moments.select("sample_id", "transcript_id", "length", *metric_cols)


def compute_median_cv(evenness: DataFrame, top_n: int = BEST_COVERED) -> DataFrame:
    """Return the median `cv` of each sample's `top_n` long transcripts by mean depth, and the number used."""
    is_long = f"length >= {MIN_BIAS_LENGTH}"
    rank_sql = f"row_number() OVER (PARTITION BY sample_id ORDER BY {is_long} DESC, mean_depth DESC, transcript_id)"
    top_cvs = evenness.selectExpr(
        "sample_id", f"IF({is_long} AND {rank_sql} <= {top_n}, cv, NULL) AS cv"
    )
    return top_cvs.groupBy("sample_id").agg(
        *named(n_transcripts="count(cv)", sample_median_cv="median(cv)")
    )
