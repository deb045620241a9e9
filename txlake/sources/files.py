"""Write, list and checksum files with explicit names on the executors.

Customers receive files with fixed names (`<project>_qc.tsv`, `md5sum_fastq.txt`), which Spark's own writers can't
produce. Here each row carries its target path. Tasks stream each file to a staging path, and a second step moves
it to its final location. A file is therefore either complete or absent, even when tasks fail and are retried.
"""

import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_csv

from txlake.functions.bases import flatten_bytes
from txlake.sources.filesystem import list_names, qualify_path
from txlake.sources.scratch import scratch_folder

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_BUFFER_BYTES = 8 << 20
DISTRIBUTED_LISTING_DEPTH = 2

FileWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]


def _resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Spark path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def _sanitize_path(path: str) -> str:
    """Escape a data-derived path to prevent path traversal. Names that are too long are not checked and fail later."""
    segments = path.replace("\0", "%00").split("/")
    return "/".join(
        ("%2E" * len(segment) or "%") if segment in ("", ".", "..") else segment
        for segment in segments
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores: its rows are small, but the files they refer to are not."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _split_batches_by_path(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the path and the remaining columns for each run of consecutive rows with the same path."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        rows = batch.drop_columns("path")
        run_ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield path, rows.slice(start, end - start)


def move_files(files: DataFrame, folder: str) -> None:
    """Move the staged file at each row's `uri` to its `path` under `folder`. Idempotent, so retries are safe."""
    root_uri = qualify_path(files.sparkSession, folder)

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_arrow_path(root_uri)
        resolve_cached = lru_cache(_resolve_arrow_path)
        for file in (file for batch in batches for file in batch.to_pylist()):
            staging_uri, _, name = file["uri"].rpartition("/")
            source = f"{resolve_cached(staging_uri)[1]}/{name}"
            target = f"{root}/{_sanitize_path(file['path'])}"
            arrow_fs.create_dir(target.rpartition("/")[0])
            try:
                arrow_fs.move(source, target)
            except OSError:
                if (
                    arrow_fs.get_file_info(source).is_file
                    or not arrow_fs.get_file_info(target).is_file
                ):
                    raise
        return iter(())

    _repartition_files(files.select("uri", "path")).mapInArrow(
        move_partition, "path string"
    ).write.format("noop").mode("append").save()


def _write_files_by_path(
    rows: DataFrame, folder: str, write_fn: FileWriter, keep_existing: bool = False
) -> None:
    """Use `write_fn` to write each run of consecutive rows with the same `path` to that path under `folder`."""
    root_uri = qualify_path(rows.sparkSession, folder)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_arrow_path(root_uri)
        arrow_fs.create_dir(f"{root}/_staging")
        staged_files = []
        for path, runs in groupby(_split_batches_by_path(batches), key=itemgetter(0)):
            staging_path = f"_staging/{uuid.uuid4().hex}"
            if not (
                keep_existing
                and arrow_fs.get_file_info(f"{root}/{_sanitize_path(path)}").is_file
            ):
                with arrow_fs.open_output_stream(
                    f"{root}/{staging_path}", compression=None
                ) as stream:
                    write_fn(stream, map(itemgetter(1), runs))
                staged_files.append({"uri": f"{root_uri}/{staging_path}", "path": path})
        yield pa.RecordBatch.from_pylist(
            staged_files, pa.schema({"uri": "string", "path": "string"})
        )

    # A Python worker can't distinguish truncated input from complete input. The shuffle before the move ensures
    # that only files from successful tasks are committed.
    move_files(rows.mapInArrow(stage_partition, "uri string, path string"), folder)


def write_files(
    files: DataFrame, folder: str, keep_existing: bool = False, preamble: str = ""
) -> None:
    """Write each row's `content` to its `path` under `folder`, starting each file with `preamble`.

    Consecutive rows with the same path form one file. With `keep_existing`, existing files are not overwritten.
    """

    def write_content(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        stream.write(preamble.encode())
        for batch in batches:
            stream.write(flatten_bytes(batch["content"])[0].data)

    _write_files_by_path(
        files.selectExpr("path", "CAST(content AS BINARY) AS content"),
        folder,
        write_content,
        keep_existing,
    )


def stage_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Stream the `content` struct of each run of consecutive rows with the same `path` to a Parquet file in `folder`.

    Returns the remaining columns plus the `uri` of each row's staged file, for use with `move_files`. Materialize the
    result: every evaluation writes a new set of files, and lists only those from successful tasks.
    """
    root_uri = qualify_path(rows.sparkSession, folder)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_uri = f"{root_uri}/{uuid.uuid4().hex}"
        arrow_fs, root = _resolve_arrow_path(task_uri)
        arrow_fs.create_dir(root)
        with ExitStack() as stack:
            current_path, n_files = None, 0
            for batch in batches:
                uris = []
                for path, run in _split_batches_by_path(
                    [batch.select(["path", "content"])]
                ):
                    content = pa.RecordBatch.from_struct_array(run["content"])
                    if path != current_path:
                        stack.close()
                        current_path, n_files = path, n_files + 1
                        stream = stack.enter_context(
                            arrow_fs.open_output_stream(f"{root}/{n_files}.parquet")
                        )
                        writer = stack.enter_context(
                            pq.ParquetWriter(stream, content.schema, store_schema=False)
                        )
                    writer.write_batch(content)
                    uris += [f"{task_uri}/{n_files}.parquet"] * len(run)
                yield batch.drop_columns("content").append_column(
                    "uri", pa.array(uris, pa.string())
                )

    return rows.mapInArrow(
        stage_partition, rows.drop("content").withColumn("uri", col("path")).schema
    )


def copy_files(files: DataFrame, folder: str) -> None:
    """Copy the file at each row's `uri` to its `path` under `folder`, skipping targets that already exist."""

    def copy_content(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        with open_file(next(batches)["uri"][0].as_py()) as source:
            shutil.copyfileobj(source, stream, READ_BUFFER_BYTES)

    _write_files_by_path(
        _repartition_files(files.select("path", "uri")),
        folder,
        copy_content,
        keep_existing=True,
    )


def write_lines(
    lines: DataFrame, folder: str, order_by: Sequence[str] = ("line_no",)
) -> None:
    """Write each row's `line` to the text file at its `path`, sorted by `order_by`. No file is held in memory."""
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", *order_by)
    write_files(
        sorted_lines.selectExpr("path", r"concat(line, '\n') AS content"), folder
    )


def to_csv_line(fields: Sequence[str | Column], separator: str = "\t") -> Column:
    """Format the fields as one line of delimited text, quoting where needed."""
    return to_csv(struct(*fields), {**CSV_OPTIONS, "sep": separator})


def write_tsv(
    rows: DataFrame,
    folder: str,
    path: Column,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    header: Sequence[str] | None = None,
) -> None:
    """Write one TSV file, with a header line, for each distinct value of `path`."""
    columns = columns or rows.columns
    lines = rows.select(
        path.alias("path"),
        struct(*order_by).alias("place"),
        to_csv_line(columns).alias("line"),
    )
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", "place")
    contents = sorted_lines.selectExpr("path", r"concat(line, '\n') AS content")
    write_files(contents, folder, preamble="\t".join(header or columns) + "\n")


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by `write_tsv` from a folder or glob pattern."""
    options = {
        **CSV_OPTIONS,
        "sep": "\t",
        "header": "true",
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_single_tsv(
    rows: DataFrame,
    folder: str,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    header: Sequence[str],
) -> None:
    """Write all rows to one TSV file. Range partitions are sorted and written in parallel, then concatenated."""
    spark = rows.sparkSession
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with scratch_folder(spark) as parts_folder:
        sorted_rows.select(to_csv_line(columns)).write.text(
            parts_folder, compression="none"
        )
        part_names = [
            name for name in list_names(spark, parts_folder) if name.startswith("part-")
        ]
        part_names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
        parts_uri = qualify_path(spark, parts_folder)

        def concat_parts(stream: pa.NativeFile, _: Iterator[pa.RecordBatch]) -> None:
            stream.write(("\t".join(header) + "\n").encode())
            for name in part_names:
                with open_file(f"{parts_uri}/{name}") as part:
                    shutil.copyfileobj(part, stream, READ_BUFFER_BYTES)

        _write_files_by_path(
            spark.range(1, numPartitions=1).select(lit(path).alias("path")),
            folder,
            concat_parts,
        )


def _expand_folders(entries: DataFrame, root_uri: str, recursive: bool) -> DataFrame:
    """Replace each folder entry, identified by a null `n_bytes`, with the entries it contains."""
    schema = pa.schema(
        {
            "path": pa.string(),
            "modified_at": pa.timestamp("us", "UTC"),
            "n_bytes": pa.int64(),
        }
    )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _resolve_arrow_path(root_uri)
        for batch in batches:
            yield batch.filter(batch["n_bytes"].is_valid()).cast(schema)
            for folder in batch["path"].filter(batch["n_bytes"].is_null()).to_pylist():
                folder_path = f"{root}/{_sanitize_path(folder)}" if folder else root
                rows = [
                    {
                        "path": entry.path[len(root) + 1 :],
                        "modified_at": entry.mtime,
                        "n_bytes": entry.size,
                    }
                    for entry in arrow_fs.get_file_info(
                        fs.FileSelector(folder_path, True, recursive)
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return entries.mapInArrow(
        expand_partition, "path string, modified_at timestamp, n_bytes bigint"
    )


def list_files(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """Recursively list the files under `root`, or only under the subfolders in the `path` column of `folders`.

    Returns each file's `path` (relative to `root`), `modified_at`, `n_bytes` and `uri`. Subfolders are listed in
    parallel. Unlike Spark's file sources, this includes empty files.
    """
    root_uri = qualify_path(spark, root)
    entries = spark.sql("SELECT '' AS path") if folders is None else folders
    entries = entries.selectExpr(
        "path",
        "CAST(NULL AS TIMESTAMP) AS modified_at",
        "CAST(NULL AS BIGINT) AS n_bytes",
    )
    for _ in range(DISTRIBUTED_LISTING_DEPTH if folders is None else 0):
        entries = _repartition_files(
            _expand_folders(entries, root_uri, recursive=False)
        )
    files = _expand_folders(entries, root_uri, recursive=True).filter(
        "n_bytes IS NOT NULL"
    )
    return files.withColumn("uri", concat(lit(f"{root_uri}/"), "path"))


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a qualified Spark path for reading."""
    arrow_fs, path = _resolve_arrow_path(uri)
    return arrow_fs.open_input_file(path)


def checksum_files(files: DataFrame) -> DataFrame:
    """Compute `md5` and `n_bytes` for each file from `list_files`. Files are streamed, so they can be of any size."""

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums, sizes = [], []
            for uri in batch["uri"].to_pylist():
                with open_file(uri) as file:
                    checksums.append(hashlib.file_digest(file, "md5").hexdigest())
                    sizes.append(file.size())
            yield pa.record_batch(
                {"path": batch["path"], "md5": checksums, "n_bytes": sizes}
            )

    return _repartition_files(files.select("path", "uri")).mapInArrow(
        checksum_partition, "path string, md5 string, n_bytes bigint"
    )
