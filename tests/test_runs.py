"""Tests for end-to-end project runs and the CLI."""

import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    HUMAN,
    make_count_file_rows,
    exon,
    read_files_recursively,
    pair,
    random_bases,
    collect_sorted_rows,
    sheet,
)
from txlake.cli import main
from txlake.plans import stages
from txlake.sources.store import Store


def _raise_os_error(*_) -> None:
    raise OSError("made-up crash")


def _make_fastq_files(project: str, *samples: str) -> list[dict]:
    return [
        {"path": f"input/{project}/{s}_R{mate}.fastq.gz", "content": s.encode()}
        for s in samples
        for mate in (1, 2)
    ]


def test_run_command_primes_first_and_continues_only_on_resume(
    data, tmp_path, out, capsys
):
    (tmp_path / "new.csv").write_text(sheet(["S1"]))
    (tmp_path / "sequencer/lane 1").mkdir(parents=True)
    (tmp_path / "sequencer/lane 1/S1_R1.fastq.gz").write_bytes(b"made up")
    data_dir = data(alignments=pair("a", 10, 50), gtf_rows=[exon("A", 1, 100)])
    command = [
        "run",
        "--data-dir",
        data_dir,
        "--out-dir",
        str(out),
        "-s",
        f"{tmp_path}/new.csv",
        "-f",
        f"{tmp_path}/sequencer",
    ]

    main([*command, "--prime-only"])
    main([*command, "--prime-only"])
    assert (
        capsys.readouterr().out == "Sheets: 1 primed\nSheets: 1 exists\n"
        and not (out / "delivery").exists()
    )
    main([*command, "--resume", "--full-qc"])
    assert "Expression samples: 1 done" in capsys.readouterr().out
    assert (out / "delivery/P1/fastq/P1/S1_R1.fastq.gz").read_bytes() == b"made up"
    assert {
        "samplesheets/new.csv",
        "qc/S1.inner_distance.tsv",
        "run.done",
    } < read_files_recursively(out / "delivery/P1").keys()


def test_fpkm_command_writes_output_next_to_input_files(spark, tmp_path):
    text = "".join(
        f"{row['line']}\n" for row in make_count_file_rows("", ["S1"], {"A": [1000, 5]})
    )
    files = [tmp_path / "project 1" / "counts.txt", tmp_path / "project 2" / "counts"]
    for file in files:
        file.parent.mkdir()
        file.write_text(text)
    main(["fpkm", *map(str, files)])
    assert [file.with_suffix(".fpkm").read_text() for file in files] == [
        "Geneid,S1_\nA,1000000.0\n"
    ] * 2


def test_job_command_accepts_job_parameters(data, out):
    data_dir = data(
        fastq_reads=[{"read_name": str(n), "seq": "A", "qual": "F"} for n in range(5)]
    )
    main(["read_subsample", "--data-dir", data_dir, "--size", "2", "--save", str(out)])
    assert sorted(pq.read_table(out)["draw_no"].to_pylist()) == [1, 2]


def test_delivered_part_files_are_globally_sorted_by_coordinate(
    spark, data, settings, out
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    starts = random.Random(1).sample(range(1, 5000), 400)
    records = [
        record for start in starts for record in pair(f"r{start}", start, start + 70)
    ]
    run = stages.Run(spark, data(alignments=records), str(out))
    samples_df = spark.sql("SELECT 'P1' AS project_id, 'S1' AS sample_id")
    run.stage("duplicates", stages.duplicate_marking, samples_df)
    run.stage("alignment_delivery", stages.alignment_delivery, samples_df)
    parts = {
        path.name: pq.read_table(path)["pos"].to_pylist()
        for path in sorted(out.glob("delivery/P1/star/S1/*"))
    }
    assert len(parts) > 4 and sum(parts.values(), []) == sorted(
        record["pos"] for record in records
    )
    regions = [
        line.split("\t")[2:]
        for line in (out / "delivery/P1/star/S1.regions.tsv").read_text().splitlines()
    ]
    assert regions[1:] == [
        [name, "chr1", str(positions[0]), str(positions[-1] + 9)]
        for name, positions in parts.items()
    ]


def test_write_sorted_parts_uses_fewer_tasks_than_samples(spark, table, out):
    samples = [f"S{i}" for i in range(150)]
    alignments_df = table(
        "alignments",
        [record for name in samples for record in pair("r", 10, 80, sample_id=name)],
    )
    project_alignments_df = alignments_df.selectExpr("*", "'P1' AS project_id")
    folders_df = project_alignments_df.selectExpr(
        "project_id", "sample_id", "'star/' || sample_id AS folder"
    ).distinct()
    store = stages.Run(spark, "", str(out / "a+b c%20")).store("sorted")
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with store.new_load() as load:
        stages.write_sorted_parts(load, project_alignments_df, folders_df)
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stage_infos = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(info.numTasks for info in stage_infos if info) < len(samples)

    parts_df = store.latest("parts")
    assert collect_sorted_rows(
        parts_df.filter("part_no = 0"), "sample_id", "first_pos"
    ) == [(name, 10) for name in sorted(samples)]
    stages.move_files(
        parts_df.selectExpr("uri", "'moved/' || sample_id || '-' || part_no AS path"),
        str(out),
    )
    moved_df = spark.read.parquet(str(out / "moved"))
    assert moved_df.dtypes == alignments_df.dtypes and collect_sorted_rows(
        moved_df
    ) == collect_sorted_rows(alignments_df)


def _add_species_column(content: str, **species_by_sample: str) -> str:
    """Add a species column to a sample sheet, defaulting to human for samples not in `species_by_sample`."""
    preamble, id_column, remainder = content.partition("Sample_ID")
    other_columns, *lines = remainder.splitlines()
    lines = [
        f"{line},{species_by_sample.get(line.partition(',')[0], HUMAN)}"
        for line in lines
    ]
    return "\n".join([f"{preamble}{id_column}{other_columns},Sample_Species", *lines])


def _make_gzipped_fastq(*reads: tuple[str, str]) -> bytes:
    return gzip.compress(
        "".join(
            f"@{name}\n{seq}\n+\n{'F' * len(seq)}\n" for name, seq in reads
        ).encode()
    )


def test_resume_adds_sample_to_count_matrix_after_corrupt_fastq_is_fixed(
    spark, data, out, capsys
):
    bases = random_bases(random.Random(1), 300)
    files = {
        "S1": _make_gzipped_fastq(("r", bases[:60])),
        "S2": b"made up, and no gzip",
    }
    data_dir = data(
        sample_sheets=[{"content": _add_species_column(sheet(list(files)))}],
        stored_files=[
            {"path": f"input/P1/{name}_R1.fastq.gz", "content": content}
            for name, content in files.items()
        ],
        genome_contigs=[{"bases": bases}],
        gtf_rows=[exon("A", 1, 300)],
    )
    command = [
        "run",
        "--data-dir",
        data_dir,
        "--out-dir",
        str(out),
        "--from-fastq",
        "--resume",
    ]
    main(command)
    assert "Samples: 1 corrupt_fastq, 1 done" in capsys.readouterr().out and not list(
        out.rglob("run.done")
    )
    (out / "delivery/P1/fastq/P1/S2_R1.fastq.gz").write_bytes(
        _make_gzipped_fastq(("a", bases[10:70]), ("b", bases[90:150]))
    )
    main(command)
    delivered_files = read_files_recursively(out / "delivery/P1")
    assert (
        delivered_files["featurecounts/P1_geneid.featureCounts.txt"].endswith(
            b"\t1\t2\n"
        )
        and "run.done" in delivered_files
    )
