"""Read-level QC of raw reads. A FASTQ file corresponds to the reads of one sample and mate.

Reads are aggregated into histograms before window functions are applied, so no task holds all of a file's reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, row_number

from txlake.functions.bases import (
    IS_VALID_READ,
    count_bases_with_min_quality,
    count_bases,
    quality_sum,
)
from txlake.functions.common import named, share_pct
from txlake.operators.grids import fill_missing_bins
from txlake.operators.scaling import (
    get_broadcast_limit,
    repartition_across_cores,
    broadcast_if_small,
    estimate_source_bytes,
    with_row_id,
)
from txlake.sources.scratch import materialize

FILE_KEYS = ("sample_id", "mate")
READ_KEYS = (*FILE_KEYS, "read_name")
DUPLICATION_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 50, 100, 500, 1000, 5000, 10000)
ADAPTER_PROBE_LENGTH = 12

# Approximate ratio of the reads' in-memory size to their on-disk size.
_DECOMPRESSION_FACTOR = 8


def filter_valid_reads(reads: DataFrame) -> DataFrame:
    """Return the reads that have a non-empty sequence and a quality score for each base."""
    return reads.filter(IS_VALID_READ)


def get_rejected_reads(reads: DataFrame) -> DataFrame:
    """Return the reads that fail validation."""
    return reads.filter(f"NOT {IS_VALID_READ}")


def build_fragments(reads: DataFrame, samples: DataFrame, *fields: str) -> DataFrame:
    """Materialize one row per sample and read name, with a unique `fragment` ID, its `species`, and each valid
    mate's `fields` in the structs `first` and `second`."""
    mates = filter_valid_reads(reads).join(
        broadcast_if_small(samples.select("sample_id", "species")), "sample_id"
    )
    read_struct = f"struct({', '.join(fields)})"
    fragments = mates.groupBy("sample_id", "read_name", "species").agg(
        *named(
            first=f"max(IF(mate = 1, {read_struct}, NULL))",
            second=f"max(IF(mate = 2, {read_struct}, NULL))",
        )
    )
    return with_row_id(fragments, "fragment")


def _pct_of_file(count_col: str) -> Column:
    return share_pct(count_col, f"sum({count_col}) OVER (PARTITION BY sample_id, mate)")


def compute_mean_qualities(reads: DataFrame) -> DataFrame:
    """Compute the `mean_quality` of each valid read."""
    return filter_valid_reads(reads).select(
        *FILE_KEYS, (quality_sum() / octet_length("qual")).alias("mean_quality")
    )


def per_read_quality(reads: DataFrame) -> DataFrame:
    """Compute the histogram of mean read quality, rounded down, per file."""
    bins = compute_mean_qualities(reads).groupBy(
        *FILE_KEYS, expr("CAST(floor(mean_quality) AS INT) AS mean_quality")
    )
    return bins.agg(*named(n_reads="count(*)")).withColumn(
        "share_pct", _pct_of_file("n_reads")
    )


def gc_histogram(reads: DataFrame) -> DataFrame:
    """Count reads per file and GC percentage from 0 to 100, rounding half up."""
    gc_counts = filter_valid_reads(reads).select(
        *FILE_KEYS, *named(n_gc=count_bases("seq", "GC"), length="octet_length(seq)")
    )
    bins = gc_counts.groupBy(
        *FILE_KEYS, expr("CAST((200 * n_gc + length) DIV (2L * length) AS INT) AS gc")
    )
    return fill_missing_bins(
        bins.agg(*named(n_reads="count(*)")),
        FILE_KEYS,
        "gc",
        "sequence(0, 100)",
        "n_reads",
    )


def length_histogram(reads: DataFrame) -> DataFrame:
    """Count reads per file and length, with the percentage of reads that are at least that long."""
    bins = (
        filter_valid_reads(reads)
        .groupBy(*FILE_KEYS, expr("octet_length(seq) AS length"))
        .agg(*named(n_reads="count(*)"))
    )
    cumulative_reads = (
        "sum(n_reads) OVER (PARTITION BY sample_id, mate ORDER BY length DESC)"
    )
    return bins.withColumn(
        "at_least_pct",
        share_pct(cumulative_reads, "sum(n_reads) OVER (PARTITION BY sample_id, mate)"),
    )


def _count_sequences(reads: DataFrame) -> DataFrame:
    return (
        filter_valid_reads(reads)
        .groupBy(*FILE_KEYS, expr("upper(seq) AS sequence"))
        .agg(*named(n_reads="count(*)"))
    )


def duplication_levels(reads: DataFrame) -> DataFrame:
    """Count distinct sequences and their reads per file and `DUPLICATION_LEVELS` bucket."""
    level_cases = " ".join(
        f"WHEN n_reads >= {level} THEN {level}"
        for level in reversed(DUPLICATION_LEVELS)
    )
    levels = _count_sequences(reads).groupBy(
        *FILE_KEYS, expr(f"CASE {level_cases} END AS level")
    )
    return levels.agg(
        *named(n_sequences="count(*)", n_reads="sum(n_reads)")
    ).withColumns(
        {
            "sequences_pct": _pct_of_file("n_sequences"),
            "reads_pct": _pct_of_file("n_reads"),
        }
    )


def _get_adapter_probes(libraries: DataFrame) -> DataFrame:
    adapters = libraries.selectExpr(
        "sample_id", "stack(2, 1, adapter_1, 2, adapter_2) AS (mate, adapter)"
    )
    return broadcast_if_small(
        adapters.filter("adapter != ''").selectExpr(
            *FILE_KEYS, f"upper(left(adapter, {ADAPTER_PROBE_LENGTH})) AS probe"
        )
    )


def find_overrepresented_sequences(reads: DataFrame, libraries: DataFrame) -> DataFrame:
    """Find duplicated sequences that make up over 0.1% of a file's reads, and flag those containing the adapter."""
    totals = filter_valid_reads(reads).groupBy(*FILE_KEYS).agg(*named(total="count(*)"))
    duplicated = _count_sequences(reads).filter("n_reads >= 2")
    overrepresented = duplicated.join(
        broadcast_if_small(totals), list(FILE_KEYS)
    ).filter("1000 * n_reads > total")
    return overrepresented.join(
        _get_adapter_probes(libraries), list(FILE_KEYS), "left"
    ).select(
        *FILE_KEYS,
        "sequence",
        "n_reads",
        *named(
            share_pct=share_pct("n_reads", "total"),
            has_adapter="coalesce(contains(sequence, probe), false)",
        ),
    )


def adapter_content(reads: DataFrame, libraries: DataFrame) -> DataFrame:
    """Count the reads whose adapter starts at each position, per file, with the cumulative percentage of reads."""
    start_counts = (
        filter_valid_reads(reads)
        .join(_get_adapter_probes(libraries), list(FILE_KEYS))
        .groupBy(*FILE_KEYS, expr("instr(upper(seq), probe) AS start"))
        .agg(*named(n="count(*)", longest="max(octet_length(seq))"))
    )
    file_stats = start_counts.groupBy(*FILE_KEYS).agg(
        *named(
            starts="map_from_entries(collect_list(struct(start, n)))",
            total="sum(n)",
            longest="max(longest)",
        )
    )
    positions = file_stats.selectExpr(
        "*", "explode(sequence(1, longest)) AS position"
    ).selectExpr(
        *FILE_KEYS, "position", "coalesce(starts[position], 0) AS n_starts", "total"
    )
    cumulative_starts = (
        "sum(n_starts) OVER (PARTITION BY sample_id, mate ORDER BY position)"
    )
    return positions.withColumn(
        "cumulative_pct", share_pct(cumulative_starts, "total")
    ).drop("total")


def _prefilter_sample_candidates(hashed_reads: DataFrame, size: int) -> DataFrame:
    """Keep at least the `size` reads with the smallest `digest` per file, and at most a few times that many.

    A first pass scans only the read names. It truncates each digest to a few significant digits, which bounds the
    number of distinct prefixes regardless of sequencing depth, and keeps each file's `size` smallest prefixes.
    """
    prefix_sql = (
        f"left(digest, 32 - length(trim(LEADING '0' FROM digest)) + {len(f'{size:x}')})"
    )
    cutoffs = (
        hashed_reads.selectExpr(*FILE_KEYS, f"{prefix_sql} AS prefix")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy(*FILE_KEYS).orderBy("prefix"))
        )
        .filter(f"place <= {size}")
        .groupBy(*FILE_KEYS)
        .agg(F.max("prefix").alias("cutoff"))
    )
    return (
        hashed_reads.join(broadcast_if_small(cutoffs), list(FILE_KEYS))
        .filter(f"{prefix_sql} <= cutoff")
        .drop("cutoff")
    )


def _fits_broadcast_limit(reads: DataFrame) -> bool:
    return (
        estimate_source_bytes(reads)
        <= get_broadcast_limit(reads.sparkSession) // _DECOMPRESSION_FACTOR
    )


def subsample_reads(
    reads: DataFrame, size: int, columns: Sequence[str] = ("seq", "qual")
) -> DataFrame:
    """Sample the `size` distinct valid reads per file whose names have the smallest MD5, ranked by `draw_no`.

    A single task ranks each file's reads, so candidates are prefiltered unless the whole input is small.
    """
    hashed_reads = filter_valid_reads(reads).selectExpr(
        *READ_KEYS, *columns, "md5(read_name) AS digest"
    )
    candidates = (
        repartition_across_cores(hashed_reads, *FILE_KEYS)
        if _fits_broadcast_limit(reads)
        else _prefilter_sample_candidates(hashed_reads, size)
    )
    draw_no = row_number().over(
        Window.partitionBy(*FILE_KEYS).orderBy("digest", "read_name")
    )
    return (
        candidates.distinct()
        .select(*READ_KEYS, draw_no.alias("draw_no"), *columns)
        .filter(f"draw_no <= {size}")
    )


def subsample_reads_unranked(
    reads: DataFrame, size: int, columns: Sequence[str]
) -> DataFrame:
    """Return `subsample_reads` without `draw_no`. For large inputs, files with at most `size` reads skip ranking."""
    if _fits_broadcast_limit(reads):
        return subsample_reads(reads, size, columns).drop("draw_no")
    files = materialize(
        reads.groupBy(*FILE_KEYS).agg(*named(is_deep=f"count(*) > {size}"))
    )
    large_file_reads, small_file_reads = (
        reads.join(broadcast_if_small(files.filter(condition)), list(FILE_KEYS))
        for condition in ("is_deep", "NOT is_deep")
    )
    sampled_reads = subsample_reads(large_file_reads, size, columns).drop("draw_no")
    return (
        filter_valid_reads(small_file_reads)
        .select(sampled_reads.columns)
        .distinct()
        .union(sampled_reads)
    )


def file_figures(reads: DataFrame) -> DataFrame:
    """Compute per-file valid and rejected read counts, and the valid reads' length stats and distinct sequence count."""
    sequence_counts = reads.groupBy(
        *FILE_KEYS, expr(f"IF({IS_VALID_READ}, upper(seq), NULL) AS sequence")
    ).count()
    return sequence_counts.groupBy(*FILE_KEYS).agg(
        *named(
            n_reads="sum(IF(sequence IS NULL, 0, count))",
            n_rejected="sum(IF(sequence IS NULL, count, 0))",
            n_bases="sum(count * octet_length(sequence))",
            min_length="min(octet_length(sequence))",
            max_length="max(octet_length(sequence))",
            n_sequences="count(sequence)",
        )
    )


def _verdict_sql(fail_condition: str, warn_condition: str) -> str:
    return f"CASE WHEN n_reads = 0 THEN NULL WHEN {fail_condition} THEN 'fail' WHEN {warn_condition} THEN 'warn' ELSE 'pass' END"


def overall_gc_pct() -> Column:
    """Return an aggregate over `read_positions.base_content` rows for the GC percentage of called bases."""
    return share_pct("sum(n_g + n_c)", "sum(n_a + n_c + n_g + n_t)")


def build_qc_report(
    file_stats: DataFrame, base_quality: DataFrame, base_content: DataFrame
) -> DataFrame:
    """Build a per-file report of basic statistics, with verdicts on base quality, uncalled bases and duplication."""
    quality_stats = base_quality.groupBy(*FILE_KEYS).agg(
        *named(p25="min(p25)", median="min(median)")
    )
    content_stats = base_content.groupBy(*FILE_KEYS).agg(
        *named(gc_pct=overall_gc_pct(), n_pct="max(n_pct)")
    )
    joined_stats = file_stats.join(quality_stats, list(FILE_KEYS), "left").join(
        content_stats, list(FILE_KEYS), "left"
    )
    verdicts = named(
        quality_verdict=_verdict_sql(
            "p25 < 5 OR median < 20", "p25 < 10 OR median < 25"
        ),
        n_verdict=_verdict_sql("n_pct > 20", "n_pct > 5"),
        duplication_verdict=_verdict_sql(
            "100 * n_sequences < 50 * n_reads", "100 * n_sequences < 70 * n_reads"
        ),
    )
    return joined_stats.select(
        *FILE_KEYS,
        "n_reads",
        "n_rejected",
        "n_bases",
        "min_length",
        "max_length",
        "gc_pct",
        *verdicts,
    )


def compute_sample_metrics(reads: DataFrame) -> DataFrame:
    """Compute the valid read count and GC percentage per sample, across both mates."""
    base_counts = filter_valid_reads(reads).select(
        "sample_id", *named(gc=count_bases("seq", "GC"), at=count_bases("seq", "AT"))
    )
    return base_counts.groupBy("sample_id").agg(
        *named(n_reads="count(*)", gc_pct=share_pct("sum(gc)", "sum(gc + at)"))
    )


def compute_hourly_yield(reads: DataFrame) -> DataFrame:
    """Count reads, bases and Q30+ bases per sample and UTC hour. Redelivered reads are deduplicated."""
    read_metrics = reads.select(
        *READ_KEYS,
        *named(
            hour_start="timestamp_seconds(unix_seconds(sequenced_at) - pmod(unix_seconds(sequenced_at), 3600))",
            sound=IS_VALID_READ,
            length="octet_length(seq)",
            q30=count_bases_with_min_quality(30),
        ),
    )
    grouped_by_hour = read_metrics.dropDuplicates(list(READ_KEYS)).groupBy(
        "sample_id", "hour_start"
    )
    return grouped_by_hour.agg(
        *named(
            n_reads="count_if(sound)",
            n_rejected="count_if(NOT sound)",
            n_bases="sum(IF(sound, length, 0))",
            n_q30_bases="sum(IF(sound, q30, 0))",
        )
    )
