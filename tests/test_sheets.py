"""Tests for sample sheets and project setup."""

import json

from tests.tables import read_files_recursively, collect_sorted_rows, sheet
from txlake.plans import sheets


def test_each_invalid_sheet_violates_only_the_expected_rule(spark, data):
    invalid_sheets_by_rule = {
        "project_dot": sheet([], ProjectID="2025.1"),
        "project_space": sheet([], ProjectID="2025 1"),
        "project_missing": sheet([], ProjectID=None),
        "species": sheet([], Species="Rattus norwegicus"),
        "strandness": sheet([], Strandness="none"),
        "profile_unknown": sheet([], PipelineProfile="other"),
        "paired": sheet([]) + "PairedEnd,false\n",
        "header_section": "﻿" + sheet([]),
        "data_section": sheet([]) + "[Data]\n",
    }
    contents = [
        *invalid_sheets_by_rule.values(),
        sheet([], Species="Rattus norvegicus"),
    ]
    violations_df = sheets.sheet_violations(
        spark, data(sample_sheets=[{"content": content} for content in contents])
    )
    assert collect_sorted_rows(violations_df, "sheet_id", "rule") == list(
        enumerate(invalid_sheets_by_rule, 1)
    )


def test_legacy_keys_are_accepted_only_when_enabled(spark, data):
    data_dir = data(
        sample_sheets=[
            {
                "content": sheet([])
                .replace("ProjectID", "ProjectId")
                .replace("PairedEnd", "Paired")
            }
        ]
    )
    assert collect_sorted_rows(sheets.sheet_violations(spark, data_dir), "rule") == [
        ("paired",),
        ("project_missing",),
    ]
    assert sheets.sheet_violations(spark, data_dir, legacy_keys=True).isEmpty()


def test_parses_samples_by_column_name_with_quoted_fields_and_short_rows(spark, data):
    content = '[Data]\r\ncomment,Sample_ID,Sample_ID\r\n"a, ""b""",S1,ignored\r\n,,\r\nonly\r\n'
    samples_df = sheets.sheet_samples(spark, data(sample_sheets=[{"content": content}]))
    assert collect_sorted_rows(samples_df, "line_no", "sample_id", "remark") == [
        (3, "S1", 'a, "b"'),
        (5, None, "only"),
    ]


def test_long_quoted_field_is_not_truncated(spark, data):
    content = '[Data]\ncomment,Sample_ID\n"' + 'x,""' * 100_000 + '",S1\n'
    samples_df = sheets.sheet_samples(spark, data(sample_sheets=[{"content": content}]))
    assert collect_sorted_rows(samples_df, "sample_id", "remark") == [
        ("S1", 'x,"' * 100_000)
    ]


def test_metrics_strand_uses_sample_strandness_when_enabled(spark, data):
    data_dir = data(
        sample_sheets=[
            {"content": "Strandness,forward\n[Data]\nSample_Strandness\nreverse\n"}
        ]
    )
    assert collect_sorted_rows(
        sheets.strand_codes(spark, data_dir), "count_code", "metrics_strand"
    ) == [(1, "NONE")]
    by_sample_df = sheets.strand_codes(spark, data_dir, metrics_by_sample=True)
    assert collect_sorted_rows(by_sample_df, "metrics_strand") == [
        ("SECOND_READ_TRANSCRIPTION_STRAND",)
    ]


def test_data_sections_of_sheet_files_are_written_in_line_order(spark, tmp_path, out):
    content = sheet([f"S{i}" for i in range(30)])
    (tmp_path / "a sheet.csv").write_text(content.replace("\n", "\r\n"))
    lines_df = sheets.sheet_sections(
        spark, "unused", str(out), sheet_files=str(tmp_path)
    )
    assert [
        line for _, line in collect_sorted_rows(lines_df, "line_no", "line")
    ] == content.splitlines()
    assert list(read_files_recursively(out).values()) == [
        content.partition("[Data],,\n")[2].encode()
    ]


def test_splits_multi_project_sheet_by_project(spark, data, out):
    body = "[Data]\nSample_ID,Sample_Project\nA,P1\nB,../P2\nC,P1\nA,P1\n"
    contents = [
        f"[Header]\nDate,x\nProjectID,shared\n{body}",
        f"[Header]\n{body}",
        body,
    ]
    samples_df = sheets.sheet_split_by_project(
        spark, data(sample_sheets=[{"content": c} for c in contents]), str(out)
    )
    actual = collect_sorted_rows(
        samples_df.filter("sheet_id = 1"),
        "sample_id",
        "sheet_sample_no",
        "project_sample_no",
        "n_lines",
    )
    assert actual == [("A", 1, 1, 2), ("B", 2, 1, 1), ("C", 3, 2, 1)]
    output_files = read_files_recursively(out)
    expected_header = (
        b"[Header]\nDate,x\nProjectID,P1\n[Data]\nSample_ID,Sample_Project\n"
    )
    assert output_files["1/P1.csv"] == expected_header + b"A,P1\nC,P1\nA,P1\n"
    assert (
        output_files["2/..%2FP2.csv"]
        == b"[Header]\nProjectID,../P2\n[Data]\nSample_ID,Sample_Project\nB,../P2\n"
    )
    assert output_files["3/P1.csv"].startswith(b"ProjectID,P1\n[Data]\n")
    assert len(output_files) == 6
