"""Approximate read statistics from mergeable sketches, in a single pass with memory independent of sequencing depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, lit, percentile_approx, upper

from txlake.functions.common import named
from txlake.operators.reads import FILE_KEYS, compute_mean_qualities, filter_valid_reads
from txlake.operators.scaling import broadcast_if_small

# Quantile rank error is 0.1%, HyperLogLog standard error is 0.8%, and top-k count error is about 0.01% of all reads.
QUANTILE_ACCURACY = 1000
HLL_LOG_REGISTERS = 14
MAX_TRACKED_SEQUENCES = 20_000

TASKS_PER_MERGE = 256


def estimate_quality_quantiles(reads: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of mean read quality per file."""
    quantiles = percentile_approx("mean_quality", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    file_stats = (
        compute_mean_qualities(reads)
        .groupBy(*FILE_KEYS)
        .agg(*named(n_reads="count(*)", q=quantiles))
    )
    return file_stats.selectExpr(
        *FILE_KEYS, "n_reads", "q[0] AS p10", "q[1] AS median", "q[2] AS p90"
    )


def estimate_distinct_sequences(reads: DataFrame, libraries: DataFrame) -> DataFrame:
    """Estimate distinct sequence counts per sample, per project and overall by merging per-sample HLL sketches."""
    sketch = hll_sketch_agg(upper("seq"), HLL_LOG_REGISTERS)
    sample_sketches = (
        filter_valid_reads(reads)
        .groupBy("sample_id")
        .agg(*named(n_reads="count(*)", sketch=sketch))
    )
    scoped_sketches = sample_sketches.join(
        broadcast_if_small(libraries.select("sample_id", "project_id")),
        "sample_id",
        "left",
    ).selectExpr(
        "stack(3, 'sample', sample_id, 'project', project_id, 'all', 'all') AS (scope, name)",
        "n_reads",
        "sketch",
    )
    agg_exprs = named(
        n_reads="sum(n_reads)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        scoped_sketches.filter("name IS NOT NULL")
        .groupBy("scope", "name")
        .agg(*agg_exprs)
    )


def estimate_frequent_sequences(reads: DataFrame, prefix_length: int = 50) -> DataFrame:
    """Return frequent sequences with estimated counts, including all above 0.1% of reads and none below 0.05%.

    Reads are compared on their first `prefix_length` bases so that runs with different read lengths match. Partial
    sketches are merged in two stages, so no single task receives all of them.
    """
    sequences = filter_valid_reads(reads).selectExpr(
        f"upper(left(seq, {prefix_length})) AS sequence",
        f"spark_partition_id() DIV {TASKS_PER_MERGE} AS merge_group",
    )
    partial_sketches = sequences.groupBy("merge_group").agg(
        *named(
            n_reads="count(*)",
            sketch=f"approx_top_k_accumulate(sequence, {MAX_TRACKED_SEQUENCES})",
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on zero sketches.
    agg_exprs = named(
        total_reads="sum(n_reads)",
        sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_SEQUENCES})",
    )
    estimates = (
        partial_sketches.groupBy(lit("lab"))
        .agg(*agg_exprs)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_SEQUENCES})) AS (sequence, approx_count)",
            "total_reads",
        )
    )
    return estimates.filter("approx_count > 0.00075D * total_reads")
