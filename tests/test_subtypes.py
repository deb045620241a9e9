"""Tests for the two subtype models, their training and the reports. All patient reports here are synthetic."""

import hashlib
import html
import json
import random
import re
from itertools import permutations

import pytest
from tests.tables import make_aligner_log, expression, collect_sorted_rows
from txlake.operators.expression import build_model_profiles
from txlake.operators.forest_training import train_forest
from txlake.plans import subtypes
from txlake.plans.quality import aligner_qc_flags
from txlake.sources.folders import read_stored_files
from txlake.sources.store import Store
from txlake.sources.tables import read_table


def _make_gene_results(tpm_by_sample: dict[str, dict[str, float]]) -> list[dict]:
    return [
        row
        for sample, tpm_by_gene in tpm_by_sample.items()
        for row in expression(sample, **tpm_by_gene)
    ]


def _reference_best_pairs(
    positives: list[dict], negatives: list[dict], n_pairs: int
) -> list[tuple]:
    def count_rule_matches(samples: list[dict], a: str, b: str) -> int:
        return sum(a in tpm and b in tpm and tpm[a] > tpm[b] for tpm in samples)

    genes = {gene for tpm in positives + negatives for gene in tpm}
    margins = [
        (
            count_rule_matches(negatives, a, b) * len(positives)
            - count_rule_matches(positives, a, b) * len(negatives),
            a,
            b,
        )
        for a, b in permutations(genes, 2)
    ]
    ranked_pairs = [
        (a, b, -margin / (len(positives) * len(negatives)))
        for margin, a, b in sorted(margins)
        if margin < 0
    ]
    return [(rule_no, *rule) for rule_no, rule in enumerate(ranked_pairs[:n_pairs], 1)]


def test_single_labelled_sample_has_null_prediction(spark, data):
    data_dir = data(
        libraries=[{"sample_id": "S1", "subtype_label": "GU"}],
        gene_results=[{"gene_id": "nameless", "tpm": 1.0}],
    )
    predictions_df = subtypes.train_subtype_forest(spark, data_dir)
    assert collect_sorted_rows(
        predictions_df, "sample_id", "predicted", "probability"
    ) == [("S1", None, None)]


def test_qc_thresholds_use_values_truncated_to_four_characters_unless_exact(
    spark, data
):
    metrics = {
        "% of reads mapped to multiple loci": "10.04%",
        "Uniquely mapped reads %": "100.00%",
    }
    data_dir = data(
        stored_files=[
            make_aligner_log(
                "P1", "S1", {**metrics, "Mismatch rate per base, %": "-nan%"}
            )
        ]
    )
    columns = ("low_unique", "high_multi", "high_mismatch", "n_failed", "n_unknown")
    assert collect_sorted_rows(aligner_qc_flags(spark, data_dir), *columns) == [
        (False, False, None, 0, 2)
    ]
    assert collect_sorted_rows(
        aligner_qc_flags(spark, data_dir, exact=True), *columns
    ) == [(False, True, None, 1, 2)]
