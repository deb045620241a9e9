"""Test Merkle tree verification against a pure Python reference. All files and corruptions are synthetic."""

import hashlib
import random
from itertools import batched, zip_longest
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.tables import read_files_recursively, collect_sorted_rows
from txlake.cli import main
from txlake.operators import hash_trees
from txlake.plans.verification import delivery_verification, verify_folder
from txlake.sources import digest_lists
from txlake.sources.files import list_files


def split_into_blocks(content: bytes | None, block_size: int) -> list[bytes]:
    return (
        []
        if content is None
        else [
            content[start : start + block_size]
            for start in range(0, len(content) or 1, block_size)
        ]
    )


def root_of(blocks: list[bytes]) -> str | None:
    level = [hashlib.sha256(block).digest() for block in blocks]
    while len(level) > 1:
        level = [
            hashlib.sha256(b"".join(pair)).digest() if len(pair) == 2 else pair[0]
            for pair in batched(level, 2)
        ]
    return level[0].hex() if level else None


def verdicts(
    sent: dict[str, bytes], received: dict[str, bytes], block_size: int
) -> list[tuple]:
    rows = []
    for path in sorted(sent | received):
        block_lists = split_into_blocks(sent.get(path), block_size), split_into_blocks(
            received.get(path), block_size
        )
        bad_blocks = [
            block_no
            for block_no, (expected, actual) in enumerate(zip_longest(*block_lists), 1)
            if expected != actual
        ]
        status = (
            "missing"
            if not block_lists[1]
            else (
                "unexpected"
                if not block_lists[0]
                else "changed" if bad_blocks else "ok"
            )
        )
        rows.append(
            (
                path,
                path.split("/")[1],
                *map(root_of, block_lists),
                status,
                len(bad_blocks),
                min(bad_blocks, default=None),
            )
        )
    return rows


def _write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def _make_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [{"path": path, "content": content} for path, content in files.items()]


@pytest.mark.parametrize("subtree_levels", [1, 2, 10])
def test_merkle_roots_are_independent_of_subtree_size(table, subtree_levels):
    files = {f"{size:02}": random.Random(size).randbytes(size) for size in range(70)}
    roots_df = hash_trees.compute_merkle_roots(
        hash_trees.stored_blocks(table("stored_files", _make_file_rows(files)), 2),
        subtree_levels,
    )
    assert collect_sorted_rows(roots_df, "path", "root") == [
        (path, root_of(split_into_blocks(content, 2)))
        for path, content in files.items()
    ]


def test_hashes_large_file_across_multiple_partitions(spark, tmp_path):
    content = random.Random(1).randbytes(1_000_001)
    blocks_df = hash_trees.file_blocks(
        list_files(spark, _write_files(tmp_path, {"large": content})),
        256,
        range_bytes=10_000,
    )
    assert blocks_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(hash_trees.compute_merkle_roots(blocks_df)) == [
        ("large", 3907, root_of(split_into_blocks(content, 256)))
    ]


def test_verifies_folder_and_locates_corrupt_blocks(spark, data, tmp_path):
    content = random.Random(1).randbytes(100)
    star_dir = "delivery/_P 1/star"
    fastq_dir = "delivery/P2/fastq/P2"
    sent = {
        f"{star_dir}/{name}": content
        for name in ("ok", "flipped", "cut", "grown", "lost", '.a\t"b"')
    }
    sent |= {f"{fastq_dir}/deep/empty": b"", f"{fastq_dir}/emptied": b"x"}
    received = sent | {
        f"{star_dir}/flipped": content[:50] + b"??" + content[52:],
        f"{star_dir}/cut": content[:32],
    }
    received |= {
        f"{star_dir}/grown": content + b"\0",
        f"{fastq_dir}/emptied": b"",
        "delivery/P2/stray": b"x",
    }
    del received[f"{star_dir}/lost"]
    out_dir = tmp_path / "out [1]"
    data_dir = data(stored_files=_make_file_rows(sent | {"input/P2/a": b""}))
    result_df = delivery_verification(
        spark,
        data_dir,
        str(out_dir),
        _write_files(tmp_path / "copy", received),
        block_bytes=16,
    )
    assert collect_sorted_rows(result_df) == verdicts(sent, received, 16)
    assert set(read_files_recursively(out_dir / fastq_dir)) == {
        "md5sum_fastq.txt",
        "sha256_roots.tsv",
        "sha256_blocks_0.tsv",
    }


def test_verifies_copy_against_latest_bundled_digests(spark, data, out, monkeypatch):
    monkeypatch.setattr(digest_lists, "BLOCKS_PER_LIST", 2)
    previously_sent = {
        "delivery/P1/star/a": b"0123456789",
        "delivery/P1/star/b": b"old",
    }
    sent = {"delivery/P1/star/b": b"new"}
    for files in (previously_sent, sent):
        result_df = delivery_verification(
            spark, data(stored_files=_make_file_rows(files)), str(out), block_bytes=1
        )
        assert collect_sorted_rows(result_df) == verdicts(files, files, 1)
    main(["verify", _write_files(out, sent)])
    received = {"delivery/P1/star/b": b"now"}
    assert collect_sorted_rows(
        verify_folder(spark, _write_files(out, received))
    ) == verdicts(sent, received, 1)
    with pytest.raises(SystemExit, match="could not be verified"):
        main(["verify", str(out)])
