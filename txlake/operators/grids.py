"""Build dense results that include zeros, such as every histogram bin or every model feature for every sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from txlake.operators.scaling import broadcast_if_small

PANEL_SALT_BUCKETS = 256


def fill_missing_bins(
    counts: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    all_bins_sql: str,
    value_col: str,
) -> DataFrame:
    """Return one row per key and element of the SQL array `all_bins_sql`, filling missing values with 0.

    `counts` must have at most one row per key and bin. A row with a null bin keeps its key in the result but
    contributes no value.
    """
    bin_map_sql = f"map_from_entries(collect_list(struct({bin_col}, {value_col})) FILTER (WHERE {bin_col} IS NOT NULL))"
    return (
        counts.groupBy(*keys)
        .agg(expr(f"{bin_map_sql} AS found"))
        .selectExpr("*", f"explode({all_bins_sql}) AS {bin_col}")
        .selectExpr(*keys, bin_col, f"coalesce(found[{bin_col}], 0) AS {value_col}")
    )


def cross_join_panel(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Cross join `df` with a fixed panel, such as the screened genomes or a model's features.

    The Cartesian product is intentional: every row is needed in the result and none is filtered out afterwards. The
    panel is broadcast if its measured size is small enough.
    """
    return df.crossJoin(broadcast_if_small(panel))


def join_species_genes(samples: DataFrame, genes: DataFrame) -> DataFrame:
    """Join each sample to every gene of its `species`.

    The join key is skewed: there are few species, and one may account for nearly all samples. Salting the join spreads
    the work across tasks even when the gene table is too large to broadcast.
    """
    salted_genes = genes.withColumn(
        "slice", pmod(F.hash("gene_id"), lit(PANEL_SALT_BUCKETS))
    )
    replicated_samples = samples.withColumn(
        "slice", expr(f"explode(sequence(0, {PANEL_SALT_BUCKETS - 1}))")
    )
    return replicated_samples.join(
        broadcast_if_small(salted_genes), ["species", "slice"]
    ).drop("slice")
