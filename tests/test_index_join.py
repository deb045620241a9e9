"""Tests for joining reads to a bucketed index without shuffling the index. All sequences are synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tests.tables import exon, random_bases, collect_sorted_rows, write_tables
from txlake.catalog import all_jobs
from txlake.operators import index_join
from txlake.operators.index_join import (
    LARGE_INPUT_BYTES_SETTING,
    apply_bloom_filter,
    join_bucketed_index,
    shard_index_entries,
)
from txlake.sources import genome_index, scratch, store
from txlake.sources.genome_index import INDEX_FOLDER_SETTING, IndexLayout
from txlake.sources.tables import read_table


def _build_position_index(contigs: DataFrame) -> DataFrame:
    """Build an index keyed by position, with the first 1,000 positions sharing key 0 to simulate a repeat."""
    positions_df = contigs.selectExpr(
        "genome", "explode(sequence(1L, length(bases))) AS pos"
    )
    return shard_index_entries(
        positions_df.withColumn("key", expr("IF(pos <= 1000, 0, pos)")), "key"
    )


SCHEMA = "key bigint, shard bigint, n_shards bigint, genome string, pos bigint"
LAYOUT = IndexLayout(
    "numbered", SCHEMA, ["key", "shard"], "bases", _build_position_index
)


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        "contaminant_screen",
        "error_tolerant_screen",
        "spliced_read_alignment",
        "read_transcript_mapping",
        "validated_transcript_mapping",
    ],
)
def test_no_shuffle_or_sort_between_index_scan_and_join(spark, data, monkeypatch, job):
    bases = random_bases(random.Random(1), 300)
    plans = []
    original_store = scratch._store
    original_write = store.Load.write
    data_dir = data(
        genome_contigs=[{"bases": bases}],
        gtf_rows=[exon("A", 1, 300)],
        libraries=[{"sample_id": "S1"}],
        fastq_reads=[{"read_name": "r", "seq": bases[:60], "qual": "F" * 60}],
    )
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, created: plans.append(_get_executed_plan(df))
        or original_store(df, created),
    )
    monkeypatch.setattr(
        store.Load,
        "write",
        lambda load, name, df: plans.append(_get_executed_plan(df))
        or original_write(load, name, df),
    )
    plans.append(_get_executed_plan(all_jobs()[job](spark, data_dir)))
    plan_lines = [
        re.match(r"([ :+-]*)(.*)", line).groups()
        for line in "\n".join(plans).splitlines()
    ]
    scan_line_nos = [
        line_no
        for line_no, (_, node) in enumerate(plan_lines)
        if "txlake_index" in node and "Bucketed: true" in node
    ]
    assert scan_line_nos
    for line_no in scan_line_nos:
        while "ShuffledHashJoin" not in plan_lines[line_no][1]:
            assert re.match("FileScan|Filter|Project", plan_lines[line_no][1])
            line_no = max(
                i
                for i in range(line_no)
                if len(plan_lines[i][0]) < len(plan_lines[line_no][0])
            )


def test_fresh_catalog_discovers_incrementally_indexed_genomes(
    spark, table, settings, tmp_path
):
    settings({INDEX_FOLDER_SETTING: str(tmp_path / "the lab's indexes")})
    contigs = [
        {"genome": "old", "bases": "A" * 1200},
        {"genome": "new", "bases": "A" * 1100},
    ]
    LAYOUT.of(table("genome_contigs", contigs[:1]))
    for row in spark.sql("SHOW TABLES LIKE 'txlake_index_*'").collect():
        spark.sql(f"DROP TABLE {row.tableName}")
    index = LAYOUT.of(table("genome_contigs", contigs))
    hit_counts_df = (
        join_bucketed_index(spark.range(0, 1201, 400).toDF("key"), index)
        .groupBy("key", "genome")
        .count()
    )
    assert len(index.parts) == 2 and collect_sorted_rows(hit_counts_df) == [
        (0, "new", 1000),
        (0, "old", 1000),
        (1200, "old", 1),
    ]


def test_genomes_are_rehashed_only_when_files_change(spark, tmp_path, monkeypatch):
    hash_calls = []
    original_hashed_versions = genome_index._hashed_versions
    monkeypatch.setattr(
        genome_index,
        "_hashed_versions",
        lambda *sources: hash_calls.append(1) or original_hashed_versions(*sources),
    )
    for n_changes, bases in enumerate(("ACGT", "ACGA"), 1):
        data_dir = write_tables(tmp_path, genome_contigs=[{"bases": bases}])
        for _ in range(2):
            index_df = genome_index.get_or_build_index(
                "copy", lambda df: df, read_table(spark, data_dir, "genome_contigs")
            )
            assert index_df.first().bases == bases and len(hash_calls) == n_changes


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries_df = spark.range(100_000)
    probes_df = spark.range(0, 100_000, 100)
    retained_keys = {
        key
        for (key,) in apply_bloom_filter(
            entries_df, probes_df, ["id"], n_blocks=250
        ).collect()
    }
    assert retained_keys >= set(range(0, 100_000, 100)) and len(retained_keys) < 2500


def test_bloom_filter_and_salting_change_plan_but_not_results(
    spark, table, settings, monkeypatch
):
    index = LAYOUT.of(table("genome_contigs", [{"bases": "A" * 3000}]))
    probes_df = scratch.materialize(
        spark.range(6000).selectExpr("id", "IF(id % 3 = 1, 2000, id) AS key")
    )
    baseline_rows = collect_sorted_rows(
        join_bucketed_index(probes_df, index), "id", "pos"
    )
    settings(
        {
            LARGE_INPUT_BYTES_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name, value in (("HOT_ROWS", 50), ("ROWS_PER_DRAW", 5), ("_INDEX_TO_READS", 0)):
        monkeypatch.setattr(index_join, name, value)
    joined_df = join_bucketed_index(probes_df, index)
    assert (
        "bloom_block" in _get_executed_plan(joined_df)
        and collect_sorted_rows(joined_df, "id", "pos") == baseline_rows
    )
    partition_sizes_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 2000")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 700
