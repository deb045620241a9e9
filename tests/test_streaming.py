"""Tests that streams converge to the batch result regardless of micro-batch boundaries, arrival order and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.tables import (
    make_arrow_table,
    day,
    exon,
    read_files_recursively,
    collect_sorted_rows,
    sheet,
)
from txlake.sources import store
from txlake.streaming.gene_counts import stream_gene_counts
from txlake.streaming.overdue_fastq import stream_overdue_fastq
from txlake.streaming.read_yield import stream_read_yield
from txlake.streaming.run_readiness import stream_run_readiness
from txlake.streaming.sheet_intake import stream_sheet_intake
from txlake.streaming.subtype_calls import stream_subtype_calls


class IncrementalSource:
    """A copy of a data directory in which one table starts empty and is appended to one file at a time."""

    def __init__(self, data_dir: str, folder: Path, name: str):
        self.data_dir = str(
            shutil.copytree(
                data_dir, folder, ignore=shutil.ignore_patterns(f"{name}.parquet")
            )
        )
        self.name = name
        self.table = folder / f"{name}.parquet"
        self.table.mkdir()

    def add(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.table / f"{len(list(self.table.iterdir()))}.parquet",
        )


@pytest.mark.parametrize("stored_before_the_crash", [False, True])
def test_late_mate_is_processed_exactly_once_after_batch_failure(
    spark, data, tmp_path, out, monkeypatch, stored_before_the_crash
):
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        gtf_rows=[exon("A", 1, 100), exon("B", 201, 300)],
    )
    source = IncrementalSource(data_dir, tmp_path / "live", "alignments")
    source.add([{"aln_id": 1, "qname": "split", "flag": 65, "pos": 1}])
    assert collect_sorted_rows(
        stream_gene_counts(spark, source.data_dir, str(out))
    ) == [("S1", "A", 1)]

    original_create_marker = store.create_marker

    def crash_at_commit(session, path: str) -> None:
        if stored_before_the_crash or not path.endswith(".complete"):
            original_create_marker(session, path)
        if path.endswith(".complete"):
            raise OSError("made-up crash")

    source.add(
        [
            {"aln_id": 2, "qname": "split", "flag": 129, "pos": 201},
            {"aln_id": 3, "qname": "new", "pos": 201},
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(store, "create_marker", crash_at_commit)
        stream_gene_counts(spark, source.data_dir, str(out))
    assert collect_sorted_rows(
        stream_gene_counts(spark, source.data_dir, str(out))
    ) == [("S1", "B", 1)]


def test_ready_marker_is_written_once_when_last_file_arrives(
    spark, data, tmp_path, out
):
    source = IncrementalSource(
        data(sample_sheets=[{"content": sheet(["S1", "S2"])}]),
        tmp_path / "live",
        "stored_files",
    )
    marker_mtimes = []
    for path in (
        "input/P1/S1_R1.fastq.gz",
        "input/P1/S2_R1.fastq.gz",
        "input/P1/again/S2_R1.fastq.gz",
    ):
        source.add([{"path": path}])
        stream_run_readiness(spark, source.data_dir, str(out))
        marker_mtimes.append(
            [
                (out / "ready" / name).stat().st_mtime_ns
                for name in read_files_recursively(out / "ready")
            ]
        )
    assert (
        marker_mtimes[0] == []
        and len(marker_mtimes[1]) == 1
        and marker_mtimes[2] == marker_mtimes[1]
    )


def test_overdue_alert_is_raised_once_and_updated_when_file_arrives(
    spark, data, tmp_path, out
):
    data_dir = data(sample_sheets=[{"content": sheet(["S1", "S2", "S2", "S3"])}])
    source = IncrementalSource(data_dir, tmp_path / "live", "stored_files")
    steps = [
        ({"input/P1/S1_R1.fastq.gz": 1.5}, []),
        ({"delivery/P9/notes.txt": 1.6}, ["missing", "missing"]),
        (
            {"input/P1/S2_R1.fastq.gz": 90, "input/P1/old/S3_R1.fastq.gz": -400},
            ["late"],
        ),
    ]
    for files, expected_statuses in steps:
        source.add(
            [
                {"path": path, "modified_at": day(day_offset)}
                for path, day_offset in files.items()
            ]
        )
        assert [
            row.status
            for row in stream_overdue_fastq(spark, source.data_dir, str(out)).collect()
        ] == expected_statuses
    alerts_df = store.Store(spark, str(out)).all_rows("raised")
    assert collect_sorted_rows(alerts_df, "file_name", "status") == [
        ("S2_R1.fastq.gz", "missing"),
        ("S3_R1.fastq.gz", "missing"),
    ]


def test_rejected_sheets_are_quarantined_with_their_violations(spark, data, out):
    data_dir = data(
        sample_sheets=[{"content": sheet([])}, {"content": sheet([], ProjectID="")}]
    )
    assert collect_sorted_rows(
        stream_sheet_intake(spark, data_dir, str(out)), "project_id", "n_sheets"
    ) == [("P1", 1)]
    quarantined_df = store.Store(spark, f"{out}/quarantine").all_rows("sheets")
    assert collect_sorted_rows(quarantined_df, "sheet_id", "violations.rule") == [
        (2, ["project_missing"])
    ]
