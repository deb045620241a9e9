"""Tests for the per-project QC overview report. All samples are synthetic."""

import random
from xml.etree import ElementTree

from tests.tables import exon, read_files_recursively, random_bases, collect_sorted_rows
from txlake.plans.quality import project_qc_overview


def test_reports_show_available_metrics_and_overwrite_previous_output(spark, data, out):
    bases = random_bases(random.Random(1), 200)
    reads_per_sample = {"a<b": 1, "S2": 2, "S3": 4, "S4": 9}
    data_dir = data(
        libraries=[
            *({"sample_id": sample} for sample in reads_per_sample),
            {"sample_id": "idle", "project_id": "P2"},
        ],
        genome_contigs=[{"bases": bases}],
        gtf_rows=[exon("A", 1, 200)],
        fastq_reads=[
            {
                "sample_id": sample,
                "read_name": f"r{n}",
                "seq": bases[n : n + 40],
                "qual": "F" * 40,
            }
            for sample, n_reads in reads_per_sample.items()
            for n in range(n_reads)
        ],
    )
    (out / "delivery/P2/qc").mkdir(parents=True)
    for suffix in ("html", "tsv"):
        (out / f"delivery/P2/qc/P2_qc_overview.{suffix}").write_text(
            "left by an earlier run"
        )
    metrics_df = project_qc_overview(spark, data_dir, str(out))
    assert set(
        collect_sorted_rows(
            metrics_df.filter("point = 'n_reads'"), "n_samples", "project_median"
        )
    ) == {(4, 3)}

    files = read_files_recursively(out / "delivery/P1/qc") | read_files_recursively(
        out / "delivery/P2/qc"
    )
    assert files == read_files_recursively(
        out / "qc_archive/P1"
    ) | read_files_recursively(out / "qc_archive/P2")
    assert [
        files[f"{project}_qc_overview.tsv"].count(b"\n") for project in ("P1", "P2")
    ] == [metrics_df.count() + 1, 1]
    report, empty_report = (
        ElementTree.fromstring(files[f"{project}_qc_overview.html"])
        for project in ("P1", "P2")
    )
    sections = {heading.get("class") for heading in report.iter("h2")}
    assert (
        sections
        == {section for (section,) in collect_sorted_rows(metrics_df, "section")}
        and "inner_distance" not in sections
    )
    labels = [*sorted(reads_per_sample), "Median"]
    assert [
        [title.text for title in plot.iter("title")] for plot in report.iter("svg")
    ] == [labels] * 5
    assert [[row[0].text for row in table[1:]] for table in report.iter("table")] == [
        labels
    ] * 3
    assert not list(empty_report.iter("h2")) and not any(
        {"src", "href"} & set(element.keys()) for element in report.iter()
    )
