"""Expression by gene symbol, the input to both subtype models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.common import named
from txlake.operators.scaling import broadcast_if_small

# Gene IDs have the form <id>_<symbol>. The models use underscores in place of hyphens in symbols.
GENE_SYMBOL_SQL = "nullif(replace(split_part(gene_id, '_', 2), '-', '_'), '')"


def get_first_row_per_symbol(with_symbols: DataFrame) -> DataFrame:
    """Deduplicate by sample and `symbol`, keeping the `row_no` and `tpm` of the first row."""
    return with_symbols.groupBy("sample_id", "symbol").agg(
        *named(row_no="min(row_no)", tpm="min_by(tpm, row_no)")
    )


def get_expression_by_symbol(gene_results: DataFrame) -> DataFrame:
    """Return the first expression value for each sample and symbol, dropping rows without a symbol."""
    return get_first_row_per_symbol(
        gene_results.withColumn("symbol", expr(GENE_SYMBOL_SQL)).filter(
            "symbol IS NOT NULL"
        )
    )


def count_rows_without_symbol(gene_results: DataFrame) -> DataFrame:
    """Count the distinct rows without a symbol in each sample."""
    return gene_results.groupBy("sample_id").agg(
        *named(n_dropped=f"count(DISTINCT IF({GENE_SYMBOL_SQL} IS NULL, row_no, NULL))")
    )


def with_model_symbols(gene_results: DataFrame, gene_pairs: DataFrame) -> DataFrame:
    """Add a `symbol` column that is null unless the symbol appears as `gene_a` or `gene_b` in `gene_pairs`."""
    model_symbols = gene_pairs.selectExpr(
        "explode(array(gene_a, gene_b)) AS symbol"
    ).distinct()
    return gene_results.join(
        broadcast_if_small(model_symbols), expr(f"{GENE_SYMBOL_SQL} = symbol"), "left"
    )


def aggregate_profiles(expression: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate to one row per sample, with a `tpm` map keyed by non-null symbol and any additional `aggregates`."""
    entries = "collect_list(struct(symbol, tpm)) FILTER (WHERE symbol IS NOT NULL)"
    return expression.groupBy("sample_id").agg(
        *named(tpm=f"map_from_entries(sort_array({entries}))", **aggregates)
    )


def build_model_profiles(gene_results: DataFrame, gene_pairs: DataFrame) -> DataFrame:
    """Return one row per sample with a `tpm` map restricted to the model's symbols, which bounds the map's size."""
    return aggregate_profiles(
        get_first_row_per_symbol(with_model_symbols(gene_results, gene_pairs))
    )
