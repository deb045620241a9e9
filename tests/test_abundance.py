"""Tests for assigning fragments to transcripts and estimating abundance."""

import random
import shutil
from pathlib import Path

import pytest
from tests.tables import (
    exon,
    read_files_recursively,
    other_strand,
    random_bases,
    collect_sorted_rows,
)
from txlake.operators import annotation
from txlake.plans import quantification
from txlake.plans.importing import import_files
from txlake.plans.subtypes import subtype_consensus
from txlake.sources.tables import read_table


def test_excludes_hits_incompatible_with_inferred_library_type(spark, data):
    hits = [
        {
            "sample_id": sample,
            "fragment_id": n,
            "transcript_id": "A.1",
            "antisense": n < n_antisense,
        }
        for sample, n_antisense in (("reverse", 9), ("unstranded", 5))
        for n in range(10)
    ]
    data_dir = data(gtf_rows=[exon("A", 1, 100)], transcript_hits=hits)
    counts_df = quantification.stranded_transcript_abundance(spark, data_dir)
    assert collect_sorted_rows(counts_df, "sample_id", "expected_count") == [
        ("reverse", 9),
        ("unstranded", 10),
    ]


def test_written_gene_results_can_be_imported_and_classified(spark, data, out):
    hits = [
        {"fragment_id": n, "transcript_id": f"{gene}.1"} for n, gene in enumerate("AAB")
    ]
    data_dir = data(
        gtf_rows=[exon("A", 1, 100), exon("B", 1, 200)],
        transcript_hits=hits,
        pair_rules=[{"classifier": "Basal", "gene_a": "a", "gene_b": "b"}],
        forest_nodes=[{"tree": 1, "node": 1, "probs": [0, 0, 0, 0, 1, 0, 0]}],
    )
    quantification.gene_abundance(spark, data_dir, str(out))
    import_files(spark, "gene_results", f"{out}/gene_results", str(out))
    for model_table in ("pair_rules", "forest_nodes"):
        shutil.copy(f"{data_dir}/{model_table}.parquet", out)
    imported_df = read_table(spark, str(out), "gene_results")
    expected = [
        pytest.approx(row) for row in (("A_a", 100, 800_000), ("B_b", 200, 200_000))
    ]
    assert (
        collect_sorted_rows(imported_df, "gene_id", "effective_length", "tpm")
        == expected
    )
    assert (
        "Basal/Skivepitel-lik" == subtype_consensus(spark, str(out)).first().report_main
    )


def test_rerun_keeps_existing_gene_results_and_adds_missing_samples(spark, data, out):
    special_chars_id = ' S"1/\t'
    gtf_rows = [exon("A", 1, 100), exon("B", 1, 300), exon("C", 1, 70)]
    initial_hits = [
        {
            "sample_id": special_chars_id,
            "fragment_id": n // 2,
            "transcript_id": f"{gene}.1",
        }
        for n, gene in enumerate("ABB")
    ]
    before = collect_sorted_rows(
        quantification.gene_abundance(
            spark, data(gtf_rows=gtf_rows, transcript_hits=initial_hits), str(out)
        )
    )
    initial_files = read_files_recursively(out)

    rerun_hits = [
        {"sample_id": sample, "fragment_id": 1, "transcript_id": "C.1"}
        for sample in (special_chars_id, "_S2")
    ]
    data_dir = data(gtf_rows=gtf_rows, transcript_hits=rerun_hits)
    for _ in range(2):
        after = collect_sorted_rows(
            quantification.gene_abundance(spark, data_dir, str(out))
        )
        assert (
            after[:3] == before
            and len(after) == 6
            and after[5] == ("_S2", "C", 3, "C_c", 1, 1.0, 1e6)
        )
        assert initial_files.items() < read_files_recursively(out).items()


def test_maps_fragments_to_transcript_coordinates(spark, data):
    bases = random_bases(random.Random(1), 600)
    transcript = other_strand(bases[100:250] + bases[400:550])
    reads = {
        ("sense", 1): "N" + transcript[21:80].lower(),
        ("sense", 2): other_strand(transcript[140:200]),
        ("antisense", 1): other_strand(transcript[250:] + "AAAA"),
        ("antisense", 2): transcript[100:150],
        ("one mate fits", 1): "ACGT",
        ("one mate fits", 2): "TTT" + transcript[:40],
    }
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": bases}],
        gtf_rows=[exon("A", 101, 250, strand="-"), exon("A", 401, 550, strand="-")],
        fastq_reads=[
            {"read_name": name, "mate": mate, "seq": seq, "qual": seq}
            for (name, mate), seq in reads.items()
        ],
    )
    hits_df = quantification.transcript_hits_from_reads(spark, data_dir)
    assert (
        hits_df.drop("read_name").dtypes
        == read_table(spark, data_dir, "transcript_hits").dtypes
    )
    assert collect_sorted_rows(
        hits_df, "read_name", "pos", "fragment_length", "antisense"
    ) == [
        ("antisense", 101, 200, True),
        ("one mate fits", 1, None, True),
        ("sense", 21, 180, False),
    ]


def test_maps_reads_correctly_across_repeats_and_n_runs(spark, data):
    bases = list(random_bases(random.Random(2), 600))
    bases[290:330] = bases[50:90]
    bases[119:154] = bases[430:465] = "N" * 35
    transcript = "".join(bases)
    reads = {
        str(start): transcript[start - 1 : start + 89] for start in (51, 120, 291, 431)
    }
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": transcript}],
        gtf_rows=[exon("A", 1, 600)],
        fastq_reads=[
            {"read_name": name, "seq": seq, "qual": seq} for name, seq in reads.items()
        ],
    )
    hits_df = quantification.transcript_hits_from_reads(spark, data_dir)
    assert dict(collect_sorted_rows(hits_df, "read_name", "pos")) == {
        name: int(name) for name in reads
    }


def test_gene_results_use_effective_lengths_round_trip_and_are_unchanged_on_rerun(
    spark, data, out
):
    # The hit on an unknown transcript is not counted, but it brings the mean fragment length to 51 bases.
    hit_specs = [(1, "A.1", 41), (1, "A.1", 90), (2, "B.1", None), (3, "unknown", 61)]
    hits = [
        {"fragment_id": n, "transcript_id": transcript_id, "fragment_length": length}
        for n, transcript_id, length in hit_specs
    ]
    gtf_rows = [
        exon("A", 1, 100),
        exon("B", 1, 200),
        exon("C", 1, 10),
        exon("C", 1, 149, "C.2"),
    ]
    rows = (
        ("S1", 1, "A_a", 50, 1, 750_000),
        ("S1", 2, "B_b", 150, 1, 250_000),
        ("S1", 3, "C_c", 50, 0, 0),
    )
    expected = [pytest.approx(row) for row in rows]
    data_dir = data(gtf_rows=gtf_rows, transcript_hits=hits)
    assert (
        collect_sorted_rows(quantification.gene_results_run(spark, data_dir, str(out)))
        == expected
    )
    initial_files = read_files_recursively(out / "quantified")
    assert sorted(initial_files) == [
        "gene_results/S1.genes.results",
        "transcript_results/S1.isoforms.results",
    ]

    fewer_hits_dir = data(gtf_rows=gtf_rows, transcript_hits=hits[:1])
    assert (
        collect_sorted_rows(
            quantification.gene_results_run(spark, fewer_hits_dir, str(out))
        )
        == expected
    )
    assert read_files_recursively(out / "quantified") == initial_files
    import_files(spark, "gene_results", f"{out}/quantified", str(out))
    assert (
        collect_sorted_rows(
            read_table(spark, str(out), "gene_results").drop("written_at")
        )
        == expected
    )


def test_inferred_library_type_disambiguates_genes_on_opposite_strands(
    spark, data, out
):
    bases = random_bases(random.Random(3), 400)
    reads = {(f"on A {n}", 1): other_strand(bases[n : n + 40]) for n in range(3)}
    reads |= {
        ("on A too", 2): bases[20:60].lower(),
        ("wrong strand", 1): bases[:40],
        ("nowhere", 1): "ACGT",
    }
    reads |= {("on B or C", 1): bases[210:260]}
    data_dir = data(
        libraries=[{"sample_id": "S1", "strandness": "forward"}],
        genome_contigs=[{"bases": bases}],
        gtf_rows=[
            exon("A", 1, 100),
            exon("B", 201, 300),
            exon("C", 201, 300, strand="-"),
        ],
        fastq_reads=[
            {"read_name": name, "mate": mate, "seq": seq, "qual": seq}
            for (name, mate), seq in reads.items()
        ],
    )
    assert collect_sorted_rows(
        quantification.stranded_read_quantification(spark, data_dir, str(out))
    ) == [
        pytest.approx(("S1", "A.1", "A", 100, "reverse", 4, 4, 800_000)),
        pytest.approx(("S1", "C.1", "C", 100, "reverse", 1, 1, 200_000)),
    ]
    fragment_summary = (out / "transcript_results/S1.fragments.tsv").read_text()
    assert (
        fragment_summary
        == "sample_id\tlibrary_type\tn_kept\tn_wrong_strand\tn_unmapped\nS1\treverse\t5\t1\t1\n"
    )
