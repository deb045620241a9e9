"""Call subtypes from a stream of gene results, updating a sample's call as more of its rows arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.functions.common import named
from txlake.operators.expression import aggregate_profiles, with_model_symbols
from txlake.operators.scaling import last_per_key, broadcast_if_small
from txlake.operators.subtypes import classify_profiles, model_gene_pairs
from txlake.sources.store import Load, Store, open_store
from txlake.sources.tables import read_tables, stream_table
from txlake.streaming.runner import await_all, start_query

_CALLS_SCHEMA = """
    sample_id string, n_genes bigint, last_written_at timestamp,
    report_main string, report_subtype string, grade string"""


def _compute_symbol_state(gene_results: DataFrame, gene_pairs: DataFrame) -> DataFrame:
    """Deduplicate gene results and aggregate them by sample and model symbol, taking `tpm` from the first row.

    Rows that no model uses are grouped under a null symbol.
    """
    symbol_rows = with_model_symbols(
        gene_results.dropDuplicates(["sample_id", "row_no"]), gene_pairs
    )
    agg_exprs = named(
        tpm="min_by(tpm, row_no)", n_rows="count(*)", written_at="max(written_at)"
    )
    return symbol_rows.groupBy("sample_id", "symbol").agg(*agg_exprs)


def _update_calls(
    rules: DataFrame, nodes: DataFrame, store: Store, load: Load, changes: DataFrame
) -> None:
    changed_rows = load.write("expression", changes)
    changed_samples = broadcast_if_small(changed_rows.select("sample_id").distinct())
    stored_rows = store.all_rows("expression", changed_rows.schema).join(
        changed_samples, "sample_id", "left_semi"
    )
    # A symbol's row count increases monotonically, so the highest count identifies its latest state.
    expression = last_per_key(
        stored_rows.unionByName(changed_rows), ["sample_id", "symbol"], ["n_rows"]
    )
    profiles = aggregate_profiles(
        expression, n_genes="sum(n_rows)", last_written_at="max(written_at)"
    )
    calls = classify_profiles(profiles, rules, nodes)
    load.write(
        "calls",
        calls.select(
            "sample_id",
            "n_genes",
            "last_written_at",
            "report_main",
            "report_subtype",
            "grade",
        ),
    )


def start(
    gene_results: DataFrame,
    rules: DataFrame,
    nodes: DataFrame,
    folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that upserts into `calls`, reclassifying only the samples present in each micro-batch."""
    changes = _compute_symbol_state(gene_results, model_gene_pairs(rules, nodes))
    table_keys = {"expression": ["sample_id", "symbol"], "calls": ["sample_id"]}
    return [
        start_query(
            changes, folder, table_keys, partial(_update_calls, rules, nodes), interval
        )
    ]


@job
def stream_subtype_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the samples that have new gene results, and return the current call for every sample."""
    store = open_store(spark, out_dir)
    rules, nodes = read_tables(spark, data_dir, "pair_rules", "forest_nodes")
    await_all(
        start(stream_table(spark, data_dir, "gene_results"), rules, nodes, store.folder)
    )
    return store.current("calls", ["sample_id"], _CALLS_SCHEMA)
