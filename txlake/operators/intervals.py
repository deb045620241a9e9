"""Operations on genomic ranges. Positions are 1-based and ranges are inclusive at both ends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    desc,
    desc_nulls_last,
    explode,
    expr,
    last,
    struct,
)

from txlake.operators.scaling import broadcast_if_small

CHROM_KEYS = ("species", "chrom")

# 512-base bins span a few read lengths, so few ranges cross a bin boundary and each bin contains few features.
BIN_BITS = 9

OVERLAP_LENGTH_SQL = "(shared_end - shared_start + 1)"


def split_ranges_by_bin(ranges: DataFrame, bin_bits: int = BIN_BITS) -> DataFrame:
    """Split each range (`start_pos` to `end_pos`) into one segment per `bin`. Null or empty ranges get a null bin."""
    bins_sql = f"IF(start_pos <= end_pos, sequence(start_pos >> {bin_bits}, end_pos >> {bin_bits}), NULL)"
    return ranges.selectExpr("*", f"explode_outer({bins_sql}) AS bin").withColumns(
        {
            "start_pos": expr(f"greatest(start_pos, bin << {bin_bits})"),
            "end_pos": expr(f"least(end_pos, ((bin + 1) << {bin_bits}) - 1)"),
        }
    )


def overlap_join(
    ranges: DataFrame, features: DataFrame, how: str = "inner", bin_bits: int = BIN_BITS
) -> DataFrame:
    """Join ranges to overlapping features on the same species and chromosome.

    Both sides are split at bin boundaries and joined on the bin, so a range is only compared with nearby features.
    Each output row is the part of an overlap within one bin, from `shared_start` to `shared_end`; every overlapping
    position appears in exactly one row. A left join also keeps unmatched segments.
    """
    binned_features = split_ranges_by_bin(features, bin_bits)
    rename_map = {
        name: f"feature_{name}" for name in (*CHROM_KEYS, "bin", "start_pos", "end_pos")
    }
    same_bin = " AND ".join(f"{name} = feature_{name}" for name in (*CHROM_KEYS, "bin"))
    join_condition = expr(
        f"{same_bin} AND start_pos <= feature_end_pos AND feature_start_pos <= end_pos"
    )
    joined = split_ranges_by_bin(ranges, bin_bits).join(
        broadcast_if_small(binned_features.withColumnsRenamed(rename_map)),
        join_condition,
        how,
    )
    return joined.selectExpr(
        "*",
        "IF(feature_start_pos < start_pos, start_pos, feature_start_pos) AS shared_start",
        "IF(feature_end_pos > end_pos, end_pos, feature_end_pos) AS shared_end",
    ).drop(*rename_map.values())


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_pos: str,
    right_pos: str,
) -> DataFrame:
    """Join each `left` row to the nearest `right` row in each direction with the same keys.

    Positions are given by the SQL expressions `left_pos` and `right_pos`. The inputs are unioned and sorted together,
    so the cost scales with the sum of their sizes rather than the product.
    """
    left_struct, right_struct = (
        struct(*df.drop(*keys).columns) for df in (left, right)
    )
    combined = left.select(
        *keys, expr(left_pos).alias("at"), left_struct.alias("own")
    ).unionByName(
        right.select(*keys, expr(right_pos).alias("at"), right_struct.alias("other")),
        allowMissingColumns=True,
    )
    windows = (
        Window.partitionBy(*keys).orderBy(sort_order("at"), desc_nulls_last("other"))
        for sort_order in (asc, desc)
    )
    nearest = array(
        *(last("other", ignorenulls=True).over(window) for window in windows)
    )
    matches = combined.withColumn("nearest", nearest).filter("own IS NOT NULL")
    matches = matches.withColumn(
        "other", explode(array_distinct(array_compact("nearest")))
    )
    return matches.select(*keys, "own.*", "other.*")


def merge_ranges_sql(ranges: str) -> str:
    """Return SQL that merges overlapping and adjacent elements of a sorted, non-empty array of ranges."""
    return f"""
        aggregate({ranges}, slice({ranges}, 1, 1), (merged, next) ->
            IF(next.start_pos > element_at(merged, -1).end_pos + 1,
               merged || array(next),
               slice(merged, 1, size(merged) - 1) || array(struct(
                   element_at(merged, -1).start_pos AS start_pos,
                   greatest(element_at(merged, -1).end_pos, next.end_pos) AS end_pos))))"""


def flatten_layers(
    ranges: DataFrame, layers: Sequence[str], bin_bits: int
) -> DataFrame:
    """Flatten overlapping ranges into disjoint ones, each labelled with the highest-priority `layer` covering it.

    `layers` is in descending order of priority. The sweep line runs per bin and gaps within a bin get a null layer,
    so each bin is either fully covered or absent from the result.
    """
    boundaries = split_ranges_by_bin(ranges, bin_bits).selectExpr(
        "*",
        f"""stack(4, start_pos, 1, end_pos + 1, -1,
                     bin << {bin_bits}, 0, (bin + 1) << {bin_bits}, 0) AS (border, change)""",
    )
    window_sql = "OVER (PARTITION BY bin, species, chrom ORDER BY border)"
    layer_cases = " ".join(
        f"WHEN sum(IF(layer = '{layer}', change, 0)) {window_sql} > 0 THEN '{layer}'"
        for layer in layers
    )
    return (
        boundaries.selectExpr(
            *CHROM_KEYS, "bin", "border", f"CASE {layer_cases} END AS layer"
        )
        .selectExpr(
            "*",
            f"layer IS DISTINCT FROM lag(layer, 1, 'start of bin') {window_sql} AS changes",
        )
        .filter(f"changes AND border >> {bin_bits} = bin")
        .selectExpr(
            *CHROM_KEYS,
            "border AS start_pos",
            f"coalesce(lead(border) {window_sql}, (bin + 1) << {bin_bits}) - 1 AS end_pos",
            "layer",
        )
    )
