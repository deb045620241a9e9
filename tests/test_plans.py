"""Tests for predicate pushdown and for spreading skewed keys across partitions."""

import re

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id
from tests.tables import pair, collect_sorted_rows
from txlake.catalog import all_jobs
from txlake.operators.grids import join_species_genes
from txlake.operators.scaling import MAX_IN_LIST_KEYS, filter_by_keys
from txlake.sources.store import Store

JOBS = all_jobs()


def _explain(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_filter_by_keys_uses_pushdown_for_few_keys_and_semi_join_for_many(
    table, capsys
):
    sample_ids = [
        "it's",
        "back\\slash",
        "${spark.master}",
        *map(str, range(MAX_IN_LIST_KEYS)),
    ]
    libraries_df = table(
        "libraries",
        [{"sample_id": sample_id} for sample_id in [*sample_ids, "unwanted"]],
    )
    for keys, expected_plan_text in (
        (sample_ids[:3], "PushedFilters: [In(sample_id"),
        (sample_ids, "LeftSemi"),
        ([], ""),
    ):
        filtered_df = filter_by_keys(
            libraries_df,
            table("libraries", [{"sample_id": sample_id} for sample_id in keys]),
            "sample_id",
        )
        assert expected_plan_text in _explain(filtered_df, capsys)
        assert collect_sorted_rows(filtered_df, "sample_id") == [
            (sample_id,) for sample_id in sorted(keys)
        ]


def test_join_species_genes_spreads_skewed_species_across_partitions_without_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    samples_df = spark.range(20).selectExpr(
        "id AS sample_id", "IF(id = 0, 'mouse', 'human') AS species"
    )
    genes_df = spark.range(1010).selectExpr(
        "id AS gene_id", "IF(id < 10, 'mouse', 'human') AS species"
    )
    joined_df = join_species_genes(samples_df, genes_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 19 * 1000 + 10
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_coordinate_sort_spreads_skewed_position_across_partitions(
    spark, data, settings, out
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        record for i in range(4000) for record in pair(f"r{i}", 100, 100, flag=0)
    ]
    sorted_df = JOBS["coordinate_sort"](spark, data(alignments=records), str(out))
    assert collect_sorted_rows(sorted_df, "aln_id", "sort_no") == [
        (i, i) for i in range(1, 8001)
    ]
    rows_per_file_df = (
        Store(spark, str(out)).latest("alignments").groupBy(input_file_name()).count()
    )
    assert max(n_rows for _, n_rows in rows_per_file_df.collect()) < len(records) / 4
