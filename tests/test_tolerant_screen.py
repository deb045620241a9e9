"""Tests for the error-tolerant screen against a brute-force reference. All sequences are synthetic."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.tables import HUMAN, other_strand, random_bases, collect_sorted_rows
from txlake.plans.reads import contaminant_screen, error_tolerant_screen
from txlake.sources.store import Store


def _make_reads(sequences: list[str]) -> list[dict]:
    return [
        {"read_name": f"r{i}", "seq": seq, "qual": "F" * len(seq)}
        for i, seq in enumerate(sequences)
    ]


def _brute_force_alignments(
    seq: str, contigs: list[dict], max_mismatches: int
) -> dict[str, list[tuple]]:
    hits_by_genome = {}
    for contig in (
        contig for contig in contigs if len(contig["bases"]) >= len(seq) >= 31
    ):
        windows = sliding_window_view(
            np.frombuffer(contig["bases"].upper().encode(), "S1"), len(seq)
        )
        for strand, oriented_seq in (("+", seq), ("-", other_strand(seq))):
            mismatches = (
                (windows != np.frombuffer(oriented_seq.upper().encode(), "S1"))
                | (windows == b"N")
            ).sum(axis=1)
            for start in np.flatnonzero(mismatches <= max_mismatches):
                hits_by_genome.setdefault(contig["genome"], []).append(
                    (mismatches[start], contig["chrom"], start + 1, strand)
                )
    return hits_by_genome


@pytest.mark.parametrize("max_mismatches", [0, 2, 4])
def test_alignments_match_brute_force(spark, data, max_mismatches):
    rng = random.Random(4)
    repeat = random_bases(rng, 120)
    palindrome_arm = random_bases(rng, 20)
    edge_case_bases = (
        "G" * 300
        + "NN"
        + "CA" * 200
        + palindrome_arm
        + other_strand(palindrome_arm)
        + repeat.lower()
    )
    contigs = [
        {"genome": HUMAN, "chrom": "chr2", "bases": random_bases(rng, 648) + repeat},
        {
            "genome": HUMAN,
            "chrom": "chr10",
            "bases": other_strand(repeat) + edge_case_bases,
        },
        {"genome": "phage", "chrom": "c", "bases": repeat[:60] + "N" + repeat[61:]},
    ]
    sequences = [
        palindrome_arm + other_strand(palindrome_arm),
        "G" * 40,
        "N" * 40,
        repeat[-40:] + "A",
        "A" + repeat[:40],
        repeat[:30],
    ]
    for _ in range(400):
        bases = rng.choice(contigs)["bases"]
        length = rng.choice([31, 32, 47, 48, 60, 61, 101, 300])
        start = rng.choice(
            [0, len(bases) - length, *rng.choices(range(len(bases)), k=6)]
        )
        read_bases = list(bases[max(start, 0) :][:length])
        for position in rng.choices(
            range(len(read_bases)), k=rng.randrange(max_mismatches + 2)
        ):
            read_bases[position] = rng.choice("ACGTN")
        sequences.append(rng.choice([str, other_strand])("".join(read_bases)))
    expected = []
    for read in _make_reads(sequences):
        hits_by_genome = _brute_force_alignments(read["seq"], contigs, max_mismatches)
        expected += [
            (read["read_name"], genome, len(hits), *min(hits), len(hits_by_genome))
            for genome, hits in hits_by_genome.items()
        ]
    data_dir = data(genome_contigs=contigs, fastq_reads=_make_reads(sequences) * 2)
    result_df = error_tolerant_screen(spark, data_dir, max_mismatches=max_mismatches)
    assert len(expected) > 150 and collect_sorted_rows(
        result_df.drop("sample_id", "mate")
    ) == sorted(expected)


def test_short_read_with_central_mismatch_maps_only_in_tolerant_screen(
    spark, data, out
):
    bases = random_bases(random.Random(1), 200, "ACG")
    reads = _make_reads([bases[20:45] + "T" + bases[46:71], "T" * 51])
    data_dir = data(genome_contigs=[{"bases": bases}], fastq_reads=reads)
    assert collect_sorted_rows(contaminant_screen(spark, data_dir), "unmapped_pct") == [
        (100,)
    ]
    assert collect_sorted_rows(
        error_tolerant_screen(spark, data_dir, str(out)),
        "read_name",
        "pos",
        "mismatches",
    ) == [("r0", 21, 1)]
    assert collect_sorted_rows(Store(spark, str(out)).latest("screen")) == [
        ("S1", 1, HUMAN, 2, 50, 50, 0, 0, 0, 50)
    ]
