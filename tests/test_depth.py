"""Tests for depth tracks and coverage evenness against per-base counts. All alignments are synthetic."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.tables import exon, read_files_recursively, collect_sorted_rows
from txlake.operators.depth import compute_depth_track
from txlake.plans.rna_metrics import transcript_coverage_evenness
from txlake.sources.store import Store

# Reference offsets covered by each CIGAR string, relative to the alignment start.
COVERED_OFFSETS_BY_CIGAR = {
    "10M": range(10),
    "2S5=1X4=": range(10),
    "3M2D3M1I2M": [0, 1, 2, *range(5, 10)],
    "5M100N5M": [*range(5), *range(105, 110)],
    "300M": range(300),
    "*": [],
}


@pytest.mark.parametrize("region_bits", [2, 16])
def test_depth_track_merges_equal_depth_intervals_across_region_boundaries(
    table, region_bits
):
    rng = random.Random(1)
    depths = Counter()
    records = []
    for _ in range(150):
        chrom, pos, cigar = (
            rng.choice(["chr1", "chr2"]),
            rng.randrange(1, 3000, 10),
            rng.choice(list(COVERED_OFFSETS_BY_CIGAR)),
        )
        records.append(
            {
                "chrom": chrom,
                "pos": pos,
                "cigar": cigar,
                "flag": rng.choice([0, 16, 1024, 0, 256, 512]),
            }
        )
        depths.update(
            (chrom, pos + offset)
            for offset in COVERED_OFFSETS_BY_CIGAR[cigar]
            if records[-1]["flag"] not in (256, 512)
        )
    expected = []
    for chrom in ("chr1", "chr2"):
        runs = (
            (depth, list(run))
            for depth, run in groupby(range(4000), lambda pos: depths[chrom, pos])
        )
        expected += [(chrom, run[0], run[-1], depth) for depth, run in runs if depth]
    track_df = compute_depth_track(
        table("alignments", records),
        table("libraries", [{"sample_id": "S1"}]),
        region_bits,
    )
    assert (
        collect_sorted_rows(track_df, "chrom", "start_pos", "end_pos", "depth")
        == expected
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_evenness_matches_hand_computed_values_at_any_depth(spark, data, out, copies):
    records = [
        {"pos": 1, "cigar": "250M100N250M"},
        {"pos": 1001, "cigar": "100M"},
        {"pos": 2001, "cigar": "10M"},
    ]
    data_dir = data(
        libraries=[{"sample_id": "S1"}, {"sample_id": "S2"}],
        gtf_rows=[
            exon("A", 1, 250),
            exon("A", 351, 600),
            exon("B", 1001, 1500),
            exon("C", 2001, 2020),
        ],
        alignments=[*records, {**records[2], "sample_id": "S2"}] * copies,
    )
    assert collect_sorted_rows(
        transcript_coverage_evenness(spark, data_dir, str(out))
    ) == [
        ("S1", "A.1", 500, copies, copies, 100, 0, 1),
        ("S1", "B.1", 500, 0.2 * copies, copies, 20, 2, 1),
        ("S1", "C.1", 20, 0.5 * copies, copies, 50, 1, 1),
        ("S2", "C.1", 20, 0.5 * copies, copies, 50, 1, None),
    ]
    track_df = Store(spark, str(out)).latest("depth")
    assert collect_sorted_rows(track_df.filter("sample_id = 'S2'")) == [
        ("chr1", 2001, 2010, copies, "S2")
    ]
    assert read_files_recursively(out)["S1.coverage_variation.tsv"].endswith(
        b"\nS1\t2\t1.0\n"
    )
