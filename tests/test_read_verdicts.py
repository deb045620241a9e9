"""Tests for QC verdicts from a fitted GC curve and for binomial motif enrichment. All reads are synthetic."""

import math
import random
from fractions import Fraction

import pytest

from tests.tables import random_bases, collect_sorted_rows
from txlake.functions.statistics import log_binomial_tail
from txlake.plans.reads import enriched_read_motifs, read_module_verdicts
from txlake.sources.store import Store


def _make_sample_reads(sample_id: str, sequences: list[str]) -> list[dict]:
    return [
        {"sample_id": sample_id, "read_name": f"r{n}", "seq": s, "qual": "F" * len(s)}
        for n, s in enumerate(sequences)
    ]


def test_bimodal_gc_distribution_fails_and_clean_sample_passes(spark, data, out):
    rng = random.Random(1)
    clean_seqs = [random_bases(rng, 51) for _ in range(4000)]
    mixed_seqs = clean_seqs[:2800] + [
        random_bases(rng, 51, "GCGCGCGCGCAT") for _ in range(1200)
    ]
    verdicts_df = read_module_verdicts(
        spark,
        data(
            fastq_reads=_make_sample_reads("clean", clean_seqs)
            + _make_sample_reads("mixed", mixed_seqs)
        ),
        str(out),
    )
    baseline = {
        "gc": "pass",
        "base_content": "pass",
        "overrepresented": "pass",
        "adapter": None,
        "tile": None,
    }
    for sample, expected in (("clean", baseline), ("mixed", baseline | {"gc": "fail"})):
        assert (
            dict(
                collect_sorted_rows(
                    verdicts_df.filter(verdicts_df.sample_id == sample),
                    "module",
                    "verdict",
                )
            )
            == expected
        )
    totals_df = (
        Store(spark, str(out))
        .latest("gc_curves")
        .groupBy("sample_id")
        .sum("observed_pct", "fitted_pct")
    )
    assert [row[1:] for row in totals_df.collect()] == [pytest.approx((100, 100))] * 2


def test_value_equal_to_threshold_passes(spark, data):
    # A and T differ by 3 of 30 bases (10%), which evaluates to 10.000000000000004 in floating point.
    verdicts_df = read_module_verdicts(
        spark,
        data(
            fastq_reads=_make_sample_reads(
                "S1", list("A" * 10 + "T" * 7 + "GC" * 6 + "G")
            )
        ),
    )
    assert collect_sorted_rows(
        verdicts_df.filter("module = 'base_content'"), "value", "verdict"
    ) == [(pytest.approx(10), "pass")]


def test_detects_spiked_in_motif_and_none_in_clean_sample(spark, data):
    rng = random.Random(2)
    clean_seqs = [random_bases(rng, 51) for _ in range(3000)]
    spiked_seqs = [
        seq[:27] + "NgattacaN" + seq[36:] for seq in clean_seqs[:30]
    ] + clean_seqs[30:]
    motifs_df = enriched_read_motifs(
        spark,
        data(
            fastq_reads=_make_sample_reads("clean", clean_seqs)
            + _make_sample_reads("planted", spiked_seqs)
        ),
    )
    assert collect_sorted_rows(
        motifs_df, "sample_id", "word", "position", "observed"
    ) == [("planted", "GATTACA", 29, 30)]


def test_log_binomial_tail_matches_exact_values_without_underflow(spark):
    cases = [
        (1, 1, 9),
        (3, 4, 45),
        (20, 21, 6),
        (21, 40, 10),
        (101, 2000, 100),
        (1500, 2000, 95),
        (2000, 2000, 70),
    ]
    trials_df = spark.createDataFrame(
        cases, "k bigint, n bigint, sides int"
    ).selectExpr("*", "1 / sides AS chance")
    for k, n, n_outcomes, actual in trials_df.selectExpr(
        "k", "n", "sides", log_binomial_tail("k", "n", "chance", 5)
    ).collect():
        exact = Fraction(
            sum(math.comb(n, i) * (n_outcomes - 1) ** (n - i) for i in range(k, n + 1)),
            n_outcomes**n,
        )
        assert actual == pytest.approx(
            math.log(exact.numerator) - math.log(exact.denominator), rel=1e-11
        )
