"""Tests for raw file readers, the file writer, the store and scratch space."""

import gzip
import struct
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, SparkRuntimeException

from tests.tables import HUMAN, exon, read_files_recursively, collect_sorted_rows
from txlake.cli import main
from txlake.operators.scaling import BROADCAST_LIMIT_SETTING, broadcast_if_small
from txlake.plans import annotation
from txlake.plans.importing import import_files
from txlake.sources import folders
from txlake.sources.files import write_files
from txlake.sources.filesystem import create_marker
from txlake.sources.scratch import materialize, scratch_scope, get_shared_folder
from txlake.sources.store import Store
from txlake.sources.tables import read_table


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(1, 2001)]
    (tmp_path / "a+b c%20.txt").write_text("\n".join(lines) + "\n")
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines_df = folders.read_count_files(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line", "path") == [
        (n, line, "a+b c%20.txt") for n, line in enumerate(lines, 1)
    ]


def test_gtf_reader_skips_comment_lines(spark, tmp_path):
    attributes = 'old_gene_id "X"; note "a; gene_name b"; gene_id "G"; transcript_id "T"; exon_number 3;'
    rows = [
        f"chr1\tmade_up\t{feature}\t5\t9\t.\t-\t.\t{attributes}"
        for feature in ("gene", "exon")
    ]
    (tmp_path / "genes.gtf").write_text(
        "\n".join(["##format: gtf", rows[0], "# between", rows[1]])
    )
    exons_df = annotation.gtf_exons(
        spark, "unused", gtf_file=str(tmp_path / "genes.gtf")
    )
    assert collect_sorted_rows(exons_df) == [
        (HUMAN, 4, "chr1", 5, 9, "-", "G", "T", None, None, 3)
    ]


def test_transcript_models_are_partitioned_by_species(spark, data, out):
    annotation.transcript_models(
        spark,
        data(gtf_rows=[exon("A", 1, 9), exon("B", 1, 9, species="Mus musculus")]),
        str(out),
    )
    assert {path.name for path in out.glob("transcripts/*/species=*")} == {
        f"species={HUMAN}",
        "species=Mus musculus",
    }


def _make_bam_file() -> bytes:
    """Encode the two records used in the test below as a BAM file split across two gzip members."""

    def prefix_with_length(payload: bytes) -> bytes:
        return struct.pack("<i", len(payload)) + payload

    header = (
        b"BAM\1"
        + prefix_with_length(b"@HD")
        + struct.pack("<i", 1)
        + prefix_with_length(b"chr1\0")
        + struct.pack("<i", 100)
    )
    tags = (
        b"RGZNHC\0"
        + b"XBBs"
        + struct.pack("<Ihh", 2, 1, 2)
        + b"XSA+"
        + b"NHC\2"
        + b"HIS\1\0"
        + b"nMi"
        + bytes(4)
    )
    mapped = struct.pack(
        "<iiBBHHHiiii2sII", 0, 4, 2, 255, 0, 2, 99, 3, 0, 8, 6, b"r", 1 << 4 | 4, 2 << 4
    )
    unmapped = struct.pack("<iiBBHHHiiii2s", -1, -1, 2, 0, 0, 0, 4, 2, -1, -1, 0, b"u")
    content = (
        header
        + prefix_with_length(mapped + b"\x12\x10" + bytes([37, 37, 2]) + tags)
        + prefix_with_length(unmapped + b"\x12\xff\xff")
    )
    return gzip.compress(content[:50]) + gzip.compress(content[50:])


def test_sam_and_bam_imports_produce_same_records_with_unique_ids(spark, tmp_path, out):
    lines = [
        "@HD",
        "r 99 chr1 5 255 1S2M = 9 6 ACA FF# NH:i:2 HI:i:1 nM:i:0",
        "u 4 * 0 0 * * 0 0 AC *",
    ]
    files = {
        "S1_Aligned.out.sam": "\n".join(lines).replace(" ", "\t").encode(),
        "S2.bam": _make_bam_file(),
    }
    for name, content in files.items():
        (tmp_path / name[:2]).mkdir()
        (tmp_path / name[:2] / name).write_bytes(content)
        main(["import", "alignments", str(tmp_path / name[:2]), "--data-dir", str(out)])
    imported_df = read_table(spark, str(out), "alignments")
    assert imported_df.select("aln_id").distinct().count() == 4
    records = [
        ("r", 99, "chr1", 5, 255, "1S2M", "chr1", 9, 6, "FF#", (2, 1, 0)),
        ("u", 4, "*", 0, 0, "*", "*", 0, 0, None, (None, None, None)),
    ]
    expected = [(sample, *record) for sample in ("S1", "S2") for record in records]
    assert collect_sorted_rows(imported_df.drop("aln_id", "aligned_at")) == expected


def test_quantifier_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "S.1.genes.results").write_text(
        "gene_id\tTPM\texpected_count\teffective_length\nG_A\t2.50\t7.00\t90.5\n"
    )
    results_df = folders.read_quantifier_files(spark, str(tmp_path))
    assert collect_sorted_rows(results_df.drop("written_at")) == [
        ("S.1", 1, "G_A", 90.5, 7, 2.5)
    ]


def test_write_files_prevents_path_traversal(spark, tmp_path, out):
    paths = ["../up", "/root", "a/./b", "nul\0"]
    write_files(
        spark.createDataFrame(
            [(path, path) for path in paths], "path string, content string"
        ),
        str(out),
    )
    assert sorted(read_files_recursively(out).values()) == sorted(
        path.encode() for path in paths
    )
    assert [path.name for path in tmp_path.iterdir()] == [out.name]


def test_write_files_preserves_valid_names_and_rejects_overlong_names(spark, out):
    def write_file(name: str) -> None:
        write_files(
            spark.createDataFrame([(name, "made up")], "path string, content string"),
            str(out),
        )

    write_file("é" * 125)
    assert read_files_recursively(out) == {"é" * 125: b"made up"}
    with pytest.raises(PythonException, match="too long"):
        write_file("n" * 400)


def test_rejects_quantifier_file_missing_required_column(spark, tmp_path):
    (tmp_path / "S1.genes.results").write_text(
        "gene_id\tTPM\texpected_count\nG_A\t2.50\t7.00\n"
    )
    with pytest.raises(SparkRuntimeException, match="has no column effective_length"):
        folders.read_quantifier_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("table", ["fastq_reads", "alignments", "genome_contigs"])
def test_import_is_idempotent_across_crashes_and_retries(
    spark, tmp_path, out, monkeypatch, table
):
    name, content = {
        "fastq_reads": ("S1_R2.fastq.gz", gzip.compress(b"@r\nAC\n+\nFF\n")),
        "alignments": ("S1.sam", b"u\t4\t*\t0\t0\t*\t*\t0\t0\tAC\t*\n"),
        "genome_contigs": ("genome.fa", b">chr1\nAC\n"),
    }[table]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / name).write_bytes(content)

    def crash_at_commit(session, path: str, committed: bool) -> None:
        if committed or not path.endswith(".complete"):
            create_marker(session, path)
        if path.endswith(".complete"):
            raise OSError("made-up crash")

    for committed in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(
                "txlake.sources.store.create_marker",
                partial(crash_at_commit, committed=committed),
            )
            import_files(spark, table, f"{tmp_path}/raw", str(out), species="S1")
    import_files(spark, table, f"{tmp_path}/raw", str(out), species="S1")
    assert [
        row[0] for row in read_table(spark, str(out), table).drop("aln_id").collect()
    ] == ["S1"]


def test_written_files_are_complete_after_task_retries(spark, settings, out):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    lines_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'files/' || (id DIV 100) AS path", "repeat(id, 999) AS content"
    )
    write_files(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema),
        str(out),
        keep_existing=True,
    )
    expected = {
        str(file): "".join(str(100 * file + line) * 999 for line in range(100)).encode()
        for file in range(40)
    }
    assert read_files_recursively(out / "files") == expected and read_files_recursively(
        out / "_staging"
    )


def test_failed_load_preserves_previous_load(spark, out):
    store = Store(spark, str(out))
    store.add(numbers=spark.range(1))
    with pytest.raises(OSError, match="made-up crash"), store.new_load() as load:
        load.write("numbers", spark.range(2))
        raise OSError("made-up crash")
    assert store.latest("numbers").count() == 1
    store.add(numbers=spark.range(3))
    assert (store.latest("numbers").count(), store.all_rows("numbers").count()) == (
        3,
        4,
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_path = get_first_input_file(materialize(spark.range(1)))
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert get_first_input_file(unscoped_df).exists() and not scoped_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcasts_lookup_only_when_measured_size_is_within_limit(spark, settings):
    def is_broadcast(df) -> bool:
        return (
            "strategy=broadcast"
            in broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
        )

    large_df = spark.range(2_000_000)
    compressible_df = large_df.filter("id < 2000").selectExpr(
        "repeat('A', 1000) AS text"
    )
    settings({BROADCAST_LIMIT_SETTING: "1000000"})
    assert is_broadcast(spark.range(10)) and is_broadcast(large_df.filter("id < 10"))
    assert not is_broadcast(large_df) and not is_broadcast(compressible_df)
    assert not is_broadcast(
        spark.range(10).selectExpr("explode(sequence(0, 10000)) AS n")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not is_broadcast(spark.range(10))
