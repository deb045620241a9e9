"""Tests for file delivery and FASTQ ingestion. The malformed files are synthetic."""

import gzip
import hashlib
import re
import zlib

import pytest

from tests.tables import (
    day,
    read_files_recursively,
    load_rows,
    collect_sorted_rows,
    sheet,
)
from txlake.plans import delivery
from txlake.plans.reads import fastq_ingest
from txlake.sources.store import Store

FASTQ_RECORD = b"@r1 note\nACGT\n+\nFFFF\n"


def test_fastq_delivery_is_idempotent_and_skips_incomplete_projects(spark, data, out):
    paths = [
        "input/P1/deep/S1_R1.fastq.gz",
        "delivery/P1/fastq/P1/old/S2_R1.fastq.gz",
        "input/P2/S3_R1.fastq.gz",
    ]
    data_dir = data(
        sample_sheets=[
            {"content": sheet(["S1", "S2"])},
            {"content": sheet(["S3", "S4"], ProjectID="P2")},
        ],
        stored_files=[
            {"path": path, "content": b"\x00\xff" + path.encode()} for path in paths
        ],
    )
    actions = collect_sorted_rows(
        delivery.fastq_delivery(spark, data_dir, str(out)), "file_name", "action"
    )
    assert [action for _, action in actions] == ["move", "keep", "halted", "halted"]
    target = "delivery/P1/fastq/P1/S1_R1.fastq.gz"
    assert read_files_recursively(out) == {target: b"\x00\xff" + paths[0].encode()}

    original_mtime = (out / target).stat().st_mtime_ns
    delivery.fastq_delivery(spark, data_dir, str(out))
    assert (out / target).stat().st_mtime_ns == original_mtime


def _reference_parse_fastq(path: str, content: bytes) -> list[tuple]:
    file_name = path.rpartition("/")[2]
    if not file_name.endswith(".fastq.gz") or file_name.startswith("Undetermined_"):
        return []
    match = re.fullmatch(r"(.+)_S\d+_L\d+_R([12])_001\.fastq\.gz", file_name)
    sample_and_mate = (match[1], int(match[2])) if match else (None, None)
    try:
        lines = gzip.decompress(content or b"?").decode().split("\n")
    except (EOFError, OSError, zlib.error):
        return [(path, 0, *sample_and_mate, "corrupt", None, None, None)]
    lines = lines if lines[-1] else lines[:-1]
    rows = []
    for start in range(0, len(lines), 4):
        record = lines[start : start + 4]
        if len(record) < 4:
            parsed = ("incomplete", None, None, None)
        elif record[0][:1] + record[2][:1] != "@+":
            parsed = ("bad_marker", None, None, None)
        elif len(record[1]) != len(record[3]):
            parsed = ("length_mismatch", None, None, None)
        else:
            parsed = ("ok", record[0][1:].split(" ")[0], record[1], record[3])
        rows.append((path, start // 4 + 1, *sample_and_mate, *parsed))
    return rows


def _make_edge_case_fastq_files() -> list[dict]:
    texts = [
        b"",
        b"\n",
        FASTQ_RECORD * 9,
        FASTQ_RECORD[:-1],
        FASTQ_RECORD + b"\n",
        FASTQ_RECORD + b"@r2\nAC",
        b"@\n\n+\n\n",
        b"r\nA\n+\nF\n",
    ]
    texts += [
        b"@r\nAC\n+\nF\n" + FASTQ_RECORD,
        "@å\nÅ\n+\nF\n".encode(),
        FASTQ_RECORD.replace(b"\n", b"\r\n"),
    ]
    compressed = gzip.compress(FASTQ_RECORD * 9)
    contents = [
        *map(gzip.compress, texts),
        b"",
        b"plain",
        compressed[:-3],
        compressed + b"junk",
        compressed[:-8] + bytes(8),
    ]
    contents.append(gzip.compress(FASTQ_RECORD[:7]) + gzip.compress(FASTQ_RECORD[7:]))
    files = [
        {"path": f"input/P1/a_S{i}_S1_L001_R2_001.fastq.gz", "content": c}
        for i, c in enumerate(contents)
    ]
    return files + [{"path": "input/P1/misnamed +%20.fastq.gz", "content": compressed}]


def test_ingest_matches_reference_parser_on_lab_files(spark, lab_dir):
    files = load_rows(lab_dir, "stored_files")
    expected = sorted(
        record
        for file in files
        for record in _reference_parse_fastq(file["path"], file["content"])
    )
    assert collect_sorted_rows(fastq_ingest(spark, lab_dir)) == expected


def test_ingest_reads_from_directory(spark, tmp_path, out):
    files = _make_edge_case_fastq_files()
    for file in files:
        (tmp_path / "in" / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / file["path"]).write_bytes(file["content"])
    expected = sorted(
        record for file in files for record in _reference_parse_fastq(**file)
    )
    assert (
        collect_sorted_rows(
            fastq_ingest(spark, "unused", str(out), fastq_dir=str(tmp_path / "in"))
        )
        == expected
    )


def test_ingest_is_idempotent_and_releases_repaired_file_from_quarantine(
    spark, data, out
):
    valid_file = {
        "path": "input/P1/A_S1_L001_R1_001.fastq.gz",
        "content": gzip.compress(FASTQ_RECORD),
    }
    truncated_file = {
        "path": "input/P1/B_S2_L001_R1_001.fastq.gz",
        "content": valid_file["content"][:-2],
    }
    data_dir = data(stored_files=[valid_file, truncated_file])
    for _ in range(2):
        assert collect_sorted_rows(
            fastq_ingest(spark, data_dir, str(out)), "sample_id", "status"
        ) == [("A", "ok"), ("B", "corrupt")]
    repaired_dir = data(
        stored_files=[
            {**truncated_file, "content": valid_file["content"], "modified_at": day(1)}
        ]
    )
    assert collect_sorted_rows(
        fastq_ingest(spark, repaired_dir, str(out)), "sample_id", "status"
    ) == [("A", "ok"), ("B", "ok")]
    reads_df = (
        Store(spark, str(out)).current("records", ["path"]).filter("shelf = 'reads'")
    )
    assert collect_sorted_rows(reads_df, "sample_id", "read_name", "seq") == [
        ("A", "r1", "ACGT"),
        ("B", "r1", "ACGT"),
    ]
