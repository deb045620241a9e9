"""Tests for the persisted genome and transcript indexes."""

import random

import pytest

from tests.tables import (
    HUMAN,
    exon,
    read_files_recursively,
    other_strand,
    random_bases,
    collect_sorted_rows,
)
from txlake.operators.gapless import find_gapless_alignments
from txlake.plans.alignments import spliced_read_alignment
from txlake.plans.annotation import reference_index_build
from txlake.plans.quantification import (
    read_transcript_mapping,
    validated_transcript_mapping,
)
from txlake.plans.reads import contaminant_screen, error_tolerant_screen
from txlake.sources.genome_index import INDEX_FOLDER_SETTING, get_or_build_index
from txlake.sources.store import Store


def test_index_finds_all_kmer_positions_on_both_strands(spark, table):
    rng = random.Random(1)
    kmer = "A" + random_bases(rng, 29) + "A"
    bases = "N" * 240 + kmer + "N" + other_strand(kmer).lower() + "N" * 300 + kmer
    kmers_df = spark.createDataFrame([(1, kmer)], "sequence_id int, seq string")
    alignments_df = find_gapless_alignments(
        kmers_df, table("genome_contigs", [{"bases": bases}]), max_mismatches=0
    )
    assert collect_sorted_rows(alignments_df, "pos", "strand") == [
        (241, "+"),
        (273, "-"),
        (604, "+"),
    ]


def test_index_build_reports_stats_and_later_jobs_reuse_indexes(
    spark, data, settings, tmp_path, out
):
    settings({INDEX_FOLDER_SETTING: str(tmp_path / "indexes")})
    rng = random.Random(1)
    bases = random_bases(rng, 49) + "A" + "C" * 40 + "A" + random_bases(rng, 49)
    data_dir = data(
        genome_contigs=[
            {"bases": bases},
            {"genome": "phage", "bases": other_strand(bases[:32])},
        ],
        gtf_rows=[
            exon("A", 1, 50),
            exon("A", 91, 100),
            exon("A", 101, 140),
            exon("B", 1, 9),
            exon("B", 130, 141),
        ],
        libraries=[{"sample_id": "S1"}],
        fastq_reads=[{"read_name": "r", "seq": bases[:40], "qual": "F" * 40}],
    )
    # Ten of the 110 positions share the same poly-C k-mer. All 30 k-mers spanning the splice are junction k-mers.
    expected = [
        (HUMAN, 1, 140, 101, 100, 2, 10, 1, 70, 30, 1),
        ("phage", 1, 32, 2, 2, 2, 1, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(reference_index_build(spark, data_dir, str(out)))
        == expected
    )
    assert collect_sorted_rows(
        Store(spark, str(out)).latest("without_sequence"), "transcript_id"
    ) == [("B.1",)]

    index_files = read_files_recursively(tmp_path / "indexes")
    assert (
        collect_sorted_rows(reference_index_build(spark, data_dir, str(out)))
        == expected
    )
    assert collect_sorted_rows(
        read_transcript_mapping(spark, data_dir), "transcript_id", "n_shared"
    ) == [("A.1", 10)]
    assert collect_sorted_rows(contaminant_screen(spark, data_dir), "unmapped_pct") == [
        (0,),
        (0,),
    ]
    assert collect_sorted_rows(
        error_tolerant_screen(spark, data_dir), "genome", "pos"
    ) == [(HUMAN, 1)]
    assert collect_sorted_rows(
        validated_transcript_mapping(spark, data_dir), "transcript_id", "score"
    ) == [("A.1", 80)]
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir), "pos", "cigar"
    ) == [(1, "40M")]
    assert read_files_recursively(tmp_path / "indexes") == index_files


def test_rebuilds_only_changed_genomes_and_keeps_index_on_failure(
    table, settings, tmp_path
):
    settings({INDEX_FOLDER_SETTING: str(tmp_path / "indexes")})
    old_df, new_df = (
        table("genome_contigs", [{"bases": "A"}, {"genome": "phage", "bases": bases}])
        for bases in "CG"
    )
    build_calls = []

    def record_build(contigs_df):
        build_calls.append(collect_sorted_rows(contigs_df, "bases"))
        return contigs_df

    def fail_build(contigs_df):
        return contigs_df.selectExpr(
            "genome", "CAST(raise_error('made-up crash') AS STRING) AS bases"
        )

    get_or_build_index("copy", record_build, old_df)
    with pytest.raises(Exception, match="made-up crash"):
        get_or_build_index("copy", fail_build, new_df)
    assert collect_sorted_rows(
        get_or_build_index("copy", record_build, old_df), "bases"
    ) == [("A",), ("C",)]
    assert collect_sorted_rows(
        get_or_build_index("copy", record_build, new_df), "bases"
    ) == [("A",), ("G",)]
    assert build_calls == [[("A",), ("C",)], [("G",)]]
