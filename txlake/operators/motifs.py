"""Detect k-mers enriched at specific read positions in a file, as caused by adapter dimers and biased primers.

K-mer counts are pre-aggregated by position before the shuffle. Window partitions are therefore bounded by read length,
regardless of sequencing depth.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.bases import normalize_bases
from txlake.functions.common import named
from txlake.functions.packed import packed, extract_window
from txlake.functions.statistics import binomial_log_pmf, log_binomial_tail
from txlake.operators.reads import FILE_KEYS, filter_valid_reads
from txlake.operators.scaling import broadcast_if_small, repartition_if_small
from txlake.sources.scratch import materialize

MOTIF_LENGTH = 7
MIN_ENRICHMENT = 5
SIGNIFICANCE_LEVEL = 0.01

# Bonferroni correction factor: every possible k-mer is tested.
_N_KMERS = 4**MOTIF_LENGTH


def count_kmers_by_position(reads: DataFrame) -> DataFrame:
    """Count the k-mers in valid reads by file, `position` and `code`, skipping k-mers that contain unknown bases."""
    normalized = repartition_if_small(
        filter_valid_reads(reads).select(*FILE_KEYS, "seq")
    ).withColumn("seq", normalize_bases("seq"))
    kmer_offsets = normalized.selectExpr(
        *FILE_KEYS, "octet_length(seq) AS length", *packed("seq")
    ).selectExpr(
        "*", f"explode_outer(sequence(0, greatest(length - {MOTIF_LENGTH}, 0))) AS at"
    )
    valid_kmers = kmer_offsets.filter(
        f"{extract_window('unknown', 'at', MOTIF_LENGTH)} = 0"
    )
    grouped_kmers = valid_kmers.groupBy(
        *FILE_KEYS,
        *named(position="at + 1", code=extract_window("codes", "at", MOTIF_LENGTH)),
    )
    return grouped_kmers.agg(*named(observed="count(*)"))


def find_enriched_motifs(reads: DataFrame) -> DataFrame:
    """Return each file's enriched k-mers, each at the enriched position with its highest `observed` count.

    Under the null hypothesis, a k-mer has the same positional distribution as all k-mers combined. It is enriched at
    a position if its count exceeds `MIN_ENRICHMENT` times the `expected` count and a binomial test is significant.
    Ties are broken by lowest position.
    """
    kmer_counts = materialize(count_kmers_by_position(reads))
    position_totals = kmer_counts.groupBy(*FILE_KEYS, "position").agg(
        *named(n_here="sum(observed)")
    )
    position_totals = position_totals.selectExpr(
        "*", "sum(n_here) OVER (PARTITION BY sample_id, mate) AS n_anywhere"
    )
    binomial_args = ("observed", "n_total", "chance")
    log_p_threshold = math.log(SIGNIFICANCE_LEVEL / _N_KMERS)
    exceeds_min_enrichment = f"CAST(observed AS DECIMAL(19)) * n_anywhere > CAST(n_total AS DECIMAL(19)) * n_here * {MIN_ENRICHMENT}"
    # The PMF is a lower bound on the tail probability, so checking it first rules out nearly all rows cheaply.
    log_tail_sql = f"""
        CASE WHEN n_here = n_anywhere THEN NULL
             WHEN {binomial_log_pmf(*binomial_args)} >= {log_p_threshold}D THEN NULL
             WHEN {exceeds_min_enrichment} THEN {log_binomial_tail(*binomial_args, MIN_ENRICHMENT)} END"""
    enriched = (
        kmer_counts.join(broadcast_if_small(position_totals), [*FILE_KEYS, "position"])
        .withColumn(
            "n_total", expr("sum(observed) OVER (PARTITION BY sample_id, mate, code)")
        )
        .withColumn("chance", expr("n_here / n_anywhere"))
        .withColumn("log_tail", expr(log_tail_sql))
        .filter(f"log_tail < {log_p_threshold}D")
    )
    rank_sql = "row_number() OVER (PARTITION BY sample_id, mate, code ORDER BY observed DESC, position) AS place"
    kmer_sql = f"translate(lpad(conv(string(code), 10, 4), {MOTIF_LENGTH}, '0'), '0123', 'ACGT') AS word"
    return (
        enriched.selectExpr("*", rank_sql)
        .filter("place = 1")
        .selectExpr(
            *(*FILE_KEYS, kmer_sql, "position", "n_total", "observed"),
            "n_total * chance AS expected",
            f"(log_tail + ln({_N_KMERS})) / ln(10) AS log10_p",
        )
    )
