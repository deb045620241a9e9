"""Small cases with hand-computed results, for jobs that are otherwise only tested against their reference SQL."""

import pytest

from tests.tables import exon, collect_sorted_rows
from txlake.plans import alignments, quantification, reads, rna_metrics


def test_mapping_summary(spark, data):
    records = [
        {
            "qname": "pair",
            "flag": 99,
            "pos": 1,
            "cigar": "10M50N10M",
            "tags": {"nh": 1, "nm": 1},
        },
        {
            "qname": "pair",
            "flag": 147,
            "pos": 90,
            "cigar": "5S20M",
            "tags": {"nh": 1, "nm": 1},
        },
        {"qname": "untagged", "pos": 1, "cigar": "5M30N5M30N5M"},
        {"qname": "multi", "pos": 1, "cigar": "5M30N5M", "tags": {"nh": 2, "nm": 9}},
        {"qname": "multi", "flag": 256, "pos": 500, "tags": {"nh": 2, "nm": 9}},
        {"qname": "unmapped", "flag": 4, "pos": 0, "cigar": "*"},
    ]
    assert collect_sorted_rows(
        alignments.mapping_summary(spark, data(alignments=records))
    ) == [("S1", 4, 2, 1, 50, 25, 3, 5)]


def test_splice_junctions(spark, data):
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": "AAAAA" + "gtCCCCag" + "TTTTTTT"}],
        gtf_rows=[exon("A", 1, 5), exon("A", 14, 20)],
        alignments=[
            {"qname": "unique", "pos": 1, "cigar": "5M8N5M"},
            {"qname": "multi", "pos": 3, "cigar": "2S3M8N2M", "tags": {"nh": 3}},
            {"qname": "new", "pos": 1, "cigar": "4M10N2M"},
        ],
    )
    assert collect_sorted_rows(alignments.splice_junctions(spark, data_dir)) == [
        ("S1", "chr1", 5, 14, 1, 0, False, "AGGT", False),
        ("S1", "chr1", 6, 13, 1, 1, True, "GTAG", True),
    ]


def test_strand_metrics(spark, data):
    flags_and_positions = [
        (16, 1),
        (83, 1),
        (163, 1),
        (0, 1),
        (0, 95),
        (0, 500),
        (512, 1),
    ]
    data_dir = data(
        libraries=[{"sample_id": "S1", "strandness": "reverse"}],
        gtf_rows=[exon("A", 1, 100), exon("B", 101, 200, strand="-")],
        alignments=[
            {"qname": str(n), "flag": flag, "pos": pos}
            for n, (flag, pos) in enumerate(flags_and_positions)
        ],
    )
    assert collect_sorted_rows(rna_metrics.strand_metrics(spark, data_dir)) == [
        ("S1", "reverse", 1, 3, 75)
    ]


def test_transcript_end_bias(spark, data):
    # Depth is 2 on the last 100 of 500 positions (the 5' end on this strand) and 1 elsewhere, so mean depth is 1.2.
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        gtf_rows=[exon("A", 1, 500, strand="-"), exon("short", 1, 499)],
        alignments=[
            {"qname": "all", "pos": 1, "cigar": "500M"},
            {"qname": "end", "pos": 401, "cigar": "100M"},
        ],
    )
    expected = ("S1", 1, pytest.approx(2 / 1.2), pytest.approx(1 / 1.2))
    assert collect_sorted_rows(rna_metrics.transcript_end_bias(spark, data_dir)) == [
        expected
    ]


def test_adapter_content(spark, data):
    data_dir = data(
        libraries=[{"sample_id": "S1", "adapter_1": "GT"}],
        fastq_reads=[
            {"read_name": seq, "seq": seq, "qual": seq}
            for seq in ("GTGT", "aagt", "AAAG", "CCGT")
        ],
    )
    actual = collect_sorted_rows(
        reads.adapter_content(spark, data_dir), "position", "n_starts", "cumulative_pct"
    )
    assert actual == [(1, 1, 25), (2, 0, 25), (3, 2, 75), (4, 0, 75)]


def test_transcript_abundance(spark, data):
    # One fragment maps only to A and one maps to both, so B's count halves in each of the 20 EM iterations.
    fragment_genes = enumerate(["A", "AB"])
    hits = [
        {"fragment_id": n, "transcript_id": f"{gene}.1"}
        for n, genes in fragment_genes
        for gene in genes
    ]
    data_dir = data(
        gtf_rows=[exon("A", 1, 100), exon("B", 1, 100)], transcript_hits=hits
    )
    actual = collect_sorted_rows(
        quantification.transcript_abundance(spark, data_dir), "expected_count", "tpm"
    )
    assert actual == [
        pytest.approx((count, 500_000 * count), rel=1e-12)
        for count in (2**-20, 2 - 2**-20)
    ]


def test_read_start_distribution(spark, data):
    # Fragment 4 starts in bin 11 of B or bin 20 of C. Nothing favours either, so its weight stays evenly split.
    starts = [
        (1, "A", 1),
        (2, "A", 5),
        (3, "A", 6),
        (3, "A", 90),
        (4, "B", 51),
        (4, "C", 100),
        (5, "A", 101),
    ]
    hits = [
        {"fragment_id": n, "transcript_id": f"{gene}.1", "pos": pos}
        for n, gene, pos in starts
    ]
    data_dir = data(
        gtf_rows=[exon(gene, 1, 100) for gene in "ABC"], transcript_hits=hits
    )
    expected = {bin_no: 0 for bin_no in range(1, 21)} | {
        1: 0.5,
        2: 0.25,
        11: 0.125,
        20: 0.125,
    }
    assert (
        dict(
            collect_sorted_rows(
                quantification.read_start_distribution(spark, data_dir),
                "bin",
                "probability",
            )
        )
        == expected
    )
