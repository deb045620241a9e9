"""Tests that upserts into persistent tables are idempotent and independent of input batching and load order."""

import random

import pytest
from tests.tables import make_count_file_rows, collect_sorted_rows, sheet
from txlake.plans.count_files import cohort_count_upsert
from txlake.plans.quality import qc_archive_upsert
from txlake.plans.sheets import sample_registry_upsert
from txlake.sources.store import Store


def test_invalid_sheet_is_quarantined_once(spark, data, out):
    data_dir = data(sample_sheets=[{"content": sheet(["S1"], Species="")}])
    for _ in range(2):
        assert sample_registry_upsert(spark, data_dir, str(out)).isEmpty()
    assert collect_sorted_rows(
        Store(spark, str(out)).all_rows("quarantine"), "sheet_id", "violations.rule"
    ) == [(1, ["species"])]


def test_recount_replaces_all_sample_genes_and_stale_file_is_ignored(spark, data, out):
    for lines in (
        make_count_file_rows(
            "first", ["A", "B"], {"G1": [10, 1, 2], "G2": [10, 3, 4]}, written=1
        ),
        make_count_file_rows("recount", ["A"], {"G2": [10, 9]}, written=2),
        make_count_file_rows("older", ["A", "B"], {"G3": [10, 5, 5]}, written=0),
    ):
        cohort_df = cohort_count_upsert(spark, data(count_lines=lines), str(out))
    assert collect_sorted_rows(cohort_df, "sample_id", "gene_id", "n") == [
        ("A", "G2", 9),
        ("B", "G1", 2),
        ("B", "G2", 4),
    ]
