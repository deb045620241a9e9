"""Pass/warn/fail verdicts for a FASTQ file's GC curve, base content, tiles, adapters and overrepresented sequences."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from txlake.functions.bases import count_bases
from txlake.functions.common import named, share_pct, sql_list
from txlake.operators.read_positions import base_content, per_tile_quality
from txlake.operators.reads import (
    FILE_KEYS,
    adapter_content,
    find_overrepresented_sequences,
    filter_valid_reads,
)

# (warn, fail) thresholds per QC module. A value must exceed a threshold to trigger it.
MODULE_THRESHOLDS = {
    "base_content": (10, 20),
    "tile": (5, 10),
    "adapter": (5, 10),
    "overrepresented": (0.1, 1),
    "gc": (15, 30),
}

# Round to this many decimals before comparing, so floating-point error can't push a value at a threshold over it.
_DECIMALS = 11
_FILE_WINDOW = "OVER (PARTITION BY sample_id, mate)"


def gc_curves(reads: DataFrame) -> DataFrame:
    """Compute the `observed_pct` of reads and the `fitted_pct` of a normal curve per file and `gc` percentage (0-100).

    Each read is spread over all percentages that would round to its GC count, so short reads leave no gaps. The
    fitted curve uses the reads' mean and variance, with the variance clamped to a minimum of 1.
    """
    gc_counts = filter_valid_reads(reads).select(
        *FILE_KEYS, *named(n_gc=count_bases("seq", "GC"), length="octet_length(seq)")
    )
    gc_groups = (
        gc_counts.groupBy(gc_counts.columns)
        .agg(*named(n="count(*)", centre="100 * n_gc / length", reach="50 / length"))
        .selectExpr(
            "*", f"sum(n * centre) {_FILE_WINDOW} / sum(n) {_FILE_WINDOW} AS mean"
        )
        .selectExpr(
            "*",
            f"greatest(sum(n * pow(centre - mean, 2)) {_FILE_WINDOW} / sum(n) {_FILE_WINDOW}, 1) AS variance",
        )
    )
    overlap_start = "greatest(centre - reach, IF(gc > 0, gc - 0.5D, NULL))"
    overlap_end = "least(centre + reach, IF(gc < 100, gc + 0.5D, NULL))"
    points = (
        gc_groups.selectExpr("*", "explode(sequence(0, 100)) AS gc")
        .groupBy(*FILE_KEYS, "gc")
        .agg(
            *named(
                observed=f"sum(n * greatest({overlap_end} - {overlap_start}, 0) / (2 * reach))",
                fitted="exp(-pow(gc - first(mean), 2) / (2 * first(variance)))",
            )
        )
    )
    pct_columns = {
        f"{curve}_pct": share_pct(curve, f"sum({curve}) {_FILE_WINDOW}")
        for curve in ("observed", "fitted")
    }
    return points.select(*FILE_KEYS, "gc", *named(**pct_columns))


def compute_module_verdicts(
    reads: DataFrame, libraries: DataFrame, curves: DataFrame
) -> DataFrame:
    """Compute the worst `value` and its `verdict` per file with valid reads and `module` in `MODULE_THRESHOLDS`.

    `curves` is the output of `gc_curves`. Both `value` and `verdict` are null if there is nothing to measure, e.g.
    when the library has no adapter or the read names have no tiles.
    """
    module_metrics = {
        "base_content": (
            base_content(reads),
            "max(greatest(abs(a_pct - t_pct), abs(g_pct - c_pct)))",
        ),
        "tile": (per_tile_quality(reads), "max(baseline - mean)"),
        "adapter": (adapter_content(reads, libraries), "max(cumulative_pct)"),
        "overrepresented": (
            find_overrepresented_sequences(reads, libraries),
            "max(share_pct)",
        ),
        "gc": (curves, "sum(abs(observed_pct - fitted_pct))"),
    }
    metric_dfs = (
        df.groupBy(*FILE_KEYS).agg(*named(module=lit(module), value=agg_sql))
        for module, (df, agg_sql) in module_metrics.items()
    )
    grouped_by_file = reduce(DataFrame.union, metric_dfs).groupBy(*FILE_KEYS)
    file_modules = grouped_by_file.agg(
        *named(values="map_from_entries(collect_list(struct(module, value)))")
    ).selectExpr("*", f"explode(array({sql_list(MODULE_THRESHOLDS)})) AS module")
    threshold_cases = " ".join(
        f"WHEN module = '{module}' AND round(value, {_DECIMALS}) > {threshold}D THEN '{verdict}'"
        for module, thresholds in MODULE_THRESHOLDS.items()
        for verdict, threshold in zip(("fail", "warn"), reversed(thresholds))
    )
    module_values = file_modules.selectExpr(
        *FILE_KEYS,
        "module",
        "nvl(values[module], IF(module = 'overrepresented', 0, NULL)) value",
    )
    return module_values.withColumn(
        "verdict",
        expr(f"CASE {threshold_cases} WHEN value IS NOT NULL THEN 'pass' END"),
    )
