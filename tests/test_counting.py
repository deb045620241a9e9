"""Tests for range joins, gene counting, count files and RNA metrics."""

import random
from collections import Counter

import pytest

from tests.tables import (
    HUMAN,
    make_count_file_rows,
    exon,
    read_files_recursively,
    pair,
    collect_sorted_rows,
)
from txlake.operators.counting import pivot_counts
from txlake.operators.intervals import OVERLAP_LENGTH_SQL, overlap_join
from txlake.plans import rna_metrics
from txlake.plans.count_files import count_files_long, fpkm_from_count_files
from txlake.plans.quality import project_qc_table
from txlake.sources.folders import read_count_files
from txlake.sources.store import Store


@pytest.mark.parametrize("bin_bits", [2, 9, 20])
def test_overlap_join_counts_each_overlapping_base_once_at_any_bin_size(
    spark, bin_bits
):
    rng = random.Random(6)
    reads, exons = (
        [
            (
                HUMAN,
                rng.choice("12"),
                n,
                (start := rng.randrange(-20, 1500)),
                start + rng.randrange(-1, 600),
            )
            for n in range(40)
        ]
        for _ in range(2)
    )
    overlap_lengths = Counter(
        {
            (r[2], e[2]): min(r[4], e[4]) - max(r[3], e[3]) + 1
            for r in reads
            for e in exons
            if r[1] == e[1]
        }
    )
    format_schema = (
        "species string, chrom string, {} int, start_pos bigint, end_pos bigint".format
    )
    joined_df = overlap_join(
        spark.createDataFrame(reads, format_schema("r")),
        spark.createDataFrame(exons, format_schema("e")),
        bin_bits=bin_bits,
    )
    overlaps_df = (
        joined_df.selectExpr("r", "e", f"{OVERLAP_LENGTH_SQL} AS n")
        .groupBy("r", "e")
        .sum("n")
    )
    assert collect_sorted_rows(overlaps_df) == sorted(
        (*key, n) for key, n in (+overlap_lengths).items()
    )


def test_pivot_counts_returns_requested_columns_in_order(spark):
    counts_df = spark.createDataFrame(
        [("S1", "A", 1), ("S2", "A", 2)], "sample_id string, gene_id string, n bigint"
    )
    assert collect_sorted_rows(pivot_counts(counts_df, ["S2", "S1", "S3"])) == [
        ("A", 2, 1, None)
    ]


def test_fpkm_files_preserve_input_order_and_leave_undefined_values_empty(
    spark, data, out
):
    genes = {"Z": [1000, 250_000, 0], "bad": [10, "NA", 5], "A": [0, 750_000, 0]}
    data_dir = data(
        count_lines=make_count_file_rows("P1/counts.v2.txt", ["bams/S2", "S,1"], genes)
    )
    fpkm_from_count_files(spark, data_dir, str(out / "fpkm"))
    assert read_files_recursively(out / "fpkm") == {
        "P1/counts.v2.fpkm": b'Geneid,S2_,"S,1_"\nZ,250000.0,\nA,,\n'
    }
    count_files_long(spark, data_dir, str(out / "long"))
    assert collect_sorted_rows(
        Store(spark, str(out / "long")).latest("quarantine"), "line_no", "reason"
    ) == [(4, "count")]


@pytest.fixture
def spliced_pair(data) -> str:
    """Write a dataset with one read pair spanning an intron, each mate 10 exonic bases from its splice site."""
    exons = [
        exon("A", 101, 200),
        exon("A", 1001, 1100),
        exon("A", 186, 200, feature="CDS"),
    ]
    exons[0]["attributes"] += ' tag "housekeeping";'
    return data(
        alignments=pair("r", 181, 1011), libraries=[{"sample_id": "S1"}], gtf_rows=exons
    )


@pytest.mark.parametrize(
    ("measure", "file", "n_lines", "line"),
    [
        (rna_metrics.inner_distance, "S1.inner_distance.tsv", 101, "S1\t20\t1"),
        (
            rna_metrics.gene_body_coverage,
            "S1.gene_body_coverage.tsv",
            101,
            "S1\t41\t1\t1.0",
        ),
        (
            rna_metrics.rna_base_metrics,
            "S1.rna_metrics.tsv",
            2,
            "S1\t20\t5\t15\t0\t0\t\t100.0\t0.0\t0.0",
        ),
        (
            project_qc_table,
            "delivery/P1/qc/P1_qc.tsv",
            2,
            "S1\tP1\t\t\t\t0.0\t100.0\t100.0\t3",
        ),
    ],
)
def test_metric_files_overwrite_previous_output(
    spark, spliced_pair, out, measure, file, n_lines, line
):
    (out / file).parent.mkdir(parents=True)
    (out / file).write_text("left by a failed run\n" * 200)
    measure(spark, spliced_pair, str(out))
    lines = (out / file).read_text().splitlines()
    assert (
        lines[0].startswith("sample_id\t") and len(lines) == n_lines and line in lines
    )
