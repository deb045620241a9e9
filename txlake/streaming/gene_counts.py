"""Incrementally update gene counts as alignment records arrive.

A late mate can change or retract the gene assignment of its counting unit. The streaming state therefore stores each
unit's gene hits with the timestamp of the micro-batch they arrived in. This gives the unit's gene before and after a
micro-batch, and thus count deltas of -1 and +1, without looking up previously processed units.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from txlake.catalog import job
from txlake.functions.common import named
from txlake.operators import annotation
from txlake.operators.counting import (
    group_by_unit,
    top_voted_genes_sql,
    find_unit_gene_hits,
)
from txlake.operators.scaling import broadcast_if_small
from txlake.sources.scratch import materialize
from txlake.sources.store import Load, Store, open_store
from txlake.sources.tables import read_tables, stream_table
from txlake.streaming.runner import await_all, start_query

_COUNT_KEYS = ["sample_id", "gene_id"]
_COUNTS_SCHEMA = "sample_id string, gene_id string, n bigint"
# In a streaming query this is the micro-batch timestamp. Spark checkpoints it, so a replayed batch gets the same value.
_BATCH_TIME_EXPR = "unix_micros(current_timestamp())"


def _assigned_gene_expr(hits: str) -> str:
    def mate_genes_expr(mate_condition: str) -> str:
        return (
            f"filter({hits}, e -> {mate_condition} AND e.gene_id IS NOT NULL).gene_id"
        )

    top_genes = top_voted_genes_sql(
        mate_genes_expr("NOT e.second_mate"), mate_genes_expr("e.second_mate")
    )
    unique_top_gene = f"transform(array({top_genes}), leaders -> IF(size(leaders) = 1, leaders[0], NULL))[0]"
    return f"IF(size({hits}) = 0 OR array_contains({hits}.multi, true), NULL, {unique_top_gene})"


def compute_count_deltas(
    alignments: DataFrame, samples: DataFrame, genes: DataFrame
) -> DataFrame:
    """For each unit updated in a micro-batch, emit `n` = -1 for its previous gene and +1 for its current gene."""
    units = (
        group_by_unit(
            find_unit_gene_hits(alignments, samples, genes).withColumn(
                "batch", expr(_BATCH_TIME_EXPR)
            )
        )
        .agg(*named(seen="collect_set(struct(multi, second_mate, gene_id, batch))"))
        .withColumn("this_batch", expr(_BATCH_TIME_EXPR))
    )
    before_after_expr = "stack(2, filter(seen, e -> e.batch != this_batch), -1L, seen, 1L) AS (evidence, n)"
    return units.selectExpr("sample_id", before_after_expr).selectExpr(
        "sample_id", f"{_assigned_gene_expr('evidence')} AS gene_id", "n"
    )


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(_COUNT_KEYS).agg(*named(n="sum(n)"))


def _apply_count_deltas(store: Store, load: Load, changes: DataFrame) -> None:
    net_deltas = materialize(_sum_counts(changes)).filter(
        "gene_id IS NOT NULL AND n != 0"
    )
    stored_counts = store.current(
        "counts",
        _COUNT_KEYS,
        _COUNTS_SCHEMA,
        only=broadcast_if_small(net_deltas.select(_COUNT_KEYS)),
    )
    load.write("counts", _sum_counts(stored_counts.unionByName(net_deltas)))


def start(
    alignments: DataFrame,
    libraries: DataFrame,
    gtf_rows: DataFrame,
    folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the query that maintains the `counts` table. Fully retracted counts remain in the table as 0."""
    deltas = compute_count_deltas(
        alignments,
        annotation.filter_annotated_samples(libraries, gtf_rows),
        annotation.genes(gtf_rows),
    )
    return [
        start_query(
            deltas, folder, {"counts": _COUNT_KEYS}, _apply_count_deltas, interval
        )
    ]


@job
def stream_gene_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process newly arrived alignment records, and return the non-zero counts per sample and gene."""
    store = open_store(spark, out_dir)
    libraries, gtf_rows = read_tables(spark, data_dir, "libraries", "gtf_rows")
    await_all(
        start(
            stream_table(spark, data_dir, "alignments"),
            libraries,
            gtf_rows,
            store.folder,
        )
    )
    return store.current("counts", _COUNT_KEYS, _COUNTS_SCHEMA).filter("n > 0")
