"""Tests for raw reads: base-level expressions, QC, subsampling and sketches."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array_compact, shiftright, transform

from tests.tables import load_rows, other_strand, random_bases, collect_sorted_rows
from txlake.functions.bases import count_bases, stranded_kmers, quality_sum, super_kmers
from txlake.operators import sketches
from txlake.operators.reads import subsample_reads
from txlake.plans import reads
from txlake.sources.store import Store


def _read(name: object, seq: str, qual: str | None = None, **columns) -> dict:
    return {
        "read_name": str(name),
        "mate": 1,
        "seq": seq,
        "qual": qual or "F" * len(seq),
        **columns,
    }


def _reference_kmers(seq: str, k: int) -> list[int]:
    kmers = [seq[start : start + k].upper() for start in range(len(seq) - k + 1)]
    base_to_digit = str.maketrans("ACGT", "0123")
    return [
        int(min(kmer, other_strand(kmer)).translate(base_to_digit), 4)
        for kmer in kmers
        if set(kmer) <= set("ACGT")
    ]


@pytest.mark.parametrize(
    "texts",
    [
        ["", None],
        [None, "acgtN", "", "FF/0#", "T" * 31, "ACGT" * 9 + "." + "gatc" * 9, ""],
    ],
)
def test_base_expressions_match_python_reference(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    result_df = df.select(
        quality_sum("text", 15),
        count_bases("text", "GC"),
        *(
            transform(
                array_compact(stranded_kmers("text", k, 1)), lambda c: shiftright(c, 1)
            )
            for k in (4, 31)
        ),
    )
    for text, row in zip((text or "" for text in texts), result_df.collect()):
        score = sum(ord(char) - 33 for char in text if ord(char) - 33 >= 15)
        gc_count = sum(char in "GCgc" for char in text)
        assert tuple(row) == (
            score,
            gc_count,
            _reference_kmers(text, 4),
            _reference_kmers(text, 31),
        )
    for text, (kmer_groups,) in zip(texts, df.select(super_kmers("text")).collect()):
        actual_kmers = sorted(kmer for group in kmer_groups for kmer in group.words)
        assert actual_kmers == sorted(set(_reference_kmers(text or "", 31)))


def test_qc_report_persists_detail_and_quarantine_tables(spark, data, out):
    data_dir = data(
        fastq_reads=[
            *(_read(n, "GCAN", "FFF#") for n in range(3)),
            _read("cut", "ACGT", "FF"),
        ]
    )
    report_df = reads.read_qc_report(spark, data_dir, str(out))
    assert collect_sorted_rows(report_df) == [
        ("S1", 1, 3, 1, 12, 4, 4, pytest.approx(200 / 3), "fail", "fail", "fail")
    ]
    store = Store(spark, str(out))
    assert collect_sorted_rows(
        store.latest("per_base_quality"), "position", "median"
    ) == [(1, 37), (2, 37), (3, 37), (4, 2)]
    assert collect_sorted_rows(store.latest("quarantine"), "read_name") == [("cut",)]


def test_smaller_subsample_is_prefix_of_larger_despite_duplicates(table):
    rows = [_read(i, "ACGT") for i in range(3000)]
    duplicated_df = table(
        "fastq_reads", rows + [row for row in rows[::7] for _ in range(20)]
    )
    larger_subsample = collect_sorted_rows(
        subsample_reads(table("fastq_reads", rows[::-1]), 2000), "draw_no", "read_name"
    )
    assert [draw_no for draw_no, _ in larger_subsample] == list(range(1, 2001))
    assert (
        collect_sorted_rows(subsample_reads(duplicated_df, 150), "draw_no", "read_name")
        == larger_subsample[:150]
    )


def test_contaminant_screen_distinguishes_unique_repeated_and_shared_hits(spark, data):
    unique, repeated, shared, unmapped = (
        random_bases(random.Random(seed), 40) for seed in range(4)
    )
    contigs = [
        {
            "genome": "host",
            "bases": "A" * 240
            + "N".join([unique, repeated, other_strand(repeated).lower(), shared]),
        },
        {"genome": "phage", "bases": shared},
    ]
    data_dir = data(
        genome_contigs=contigs,
        fastq_reads=[
            _read(seq, other_strand(seq))
            for seq in (unique, repeated, shared, unmapped)
        ],
    )
    assert collect_sorted_rows(reads.contaminant_screen(spark, data_dir)) == [
        ("S1", 1, "host", 4, 25, 25, 25, 25, 0, 25),
        ("S1", 1, "phage", 4, 75, 0, 0, 25, 0, 25),
    ]


@pytest.fixture(scope="module")
def deep_reads(lab_dir) -> list[dict]:
    """Return the lab dataset's valid reads plus enough synthetic reads to exceed every sketch's capacity."""
    rng = random.Random(2)
    sequences = [random_bases(rng, 24) for _ in range(120_000)]
    sequences += [
        seq.lower()
        for n_copies in range(30, 200, 5)
        for seq in [random_bases(rng, 60)] * n_copies
    ]
    rng.shuffle(sequences)
    rows = [
        _read(n, seq, random_bases(rng, len(seq), "#,7:AF"), sample_id=f"S{n % 3}")
        for n, seq in enumerate(sequences)
    ]
    return rows + [
        row
        for row in load_rows(lab_dir, "fastq_reads")
        if row["seq"] and len(row["seq"]) == len(row["qual"] or "")
    ]


def test_quality_quantiles_are_within_rank_error_bound(table, deep_reads):
    mean_qualities = defaultdict(list)
    for row in deep_reads:
        mean_qualities[row["sample_id"], row["mate"]].append(
            sum(code - 33 for code in row["qual"].encode()) / len(row["qual"])
        )
    estimates = sketches.estimate_quality_quantiles(
        table("fastq_reads", deep_reads).repartition(5)
    ).collect()
    assert {(row.sample_id, row.mate): row.n_reads for row in estimates} == {
        key: len(v) for key, v in mean_qualities.items()
    }
    for row in estimates:
        values = mean_qualities[row.sample_id, row.mate]
        for quantile, estimate in ((0.1, row.p10), (0.5, row.median), (0.9, row.p90)):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * len(values) - 1
            )


def test_distinct_sequences_are_estimated_within_five_percent(table, deep_reads):
    sequences = defaultdict(list)
    for row in deep_reads:
        project_scopes = [("project", "P1")] * (row["sample_id"] in ("S0", "S1"))
        for scope in [("sample", row["sample_id"]), ("all", "all"), *project_scopes]:
            sequences[scope].append(row["seq"].upper())
    libraries_df = table("libraries", [{"sample_id": "S0"}, {"sample_id": "S1"}])
    estimates = sketches.estimate_distinct_sequences(
        table("fastq_reads", deep_reads), libraries_df
    ).collect()
    assert {(row.scope, row.name): row.n_reads for row in estimates} == {
        scope: len(s) for scope, s in sequences.items()
    }
    for row in estimates:
        exact_distinct = len(set(sequences[row.scope, row.name]))
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * exact_distinct + 2


@pytest.mark.parametrize("tasks", [1, 300])
def test_frequent_sequence_estimates_are_within_error_bounds(table, deep_reads, tasks):
    counts = Counter(row["seq"][:50].upper() for row in deep_reads)
    total = len(deep_reads)
    estimates = sketches.estimate_frequent_sequences(
        table("fastq_reads", deep_reads).repartition(tasks)
    ).collect()
    assert {row.sequence for row in estimates} >= {
        sequence for sequence, n in counts.items() if n > 0.001 * total
    }
    for row in estimates:
        assert row.total_reads == total and counts[row.sequence] >= 0.0005 * total
        assert abs(row.approx_count - counts[row.sequence]) <= 0.0005 * total
