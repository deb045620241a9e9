"""Readers that load raw files into the lab's table schemas, so that all operators also work on raw input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower, split

from txlake.functions.common import base_name, named, sql_text
from txlake.operators.scaling import broadcast_if_small, number_rows
from txlake.sources.files import list_files
from txlake.sources.filesystem import qualify_path
from txlake.sources.scratch import materialize


def _relative_path_expr(spark: SparkSession, folder: str, path: str) -> str:
    return f"substr({path}, {len(qualify_path(spark, folder).rstrip('/')) + 2})"


def _read_binary_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        .load(path)
    )


def read_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder's `input/` and `delivery/`, including empty ones, as a `stored_files` table."""
    non_empty_files = (
        _read_binary_files(spark, f"{folder}/{{input,delivery}}", "")
        .filter("length > 0")
        .selectExpr(
            f"{_relative_path_expr(spark, folder, 'path')} AS path",
            "modificationTime AS modified_at",
            "content",
        )
    )
    empty_files = list_files(spark, folder).filter(
        "n_bytes = 0 AND path RLIKE '^(input|delivery)/'"
    )
    return non_empty_files.unionByName(
        empty_files.selectExpr("path", "modified_at", "X'' AS content")
    )


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one sheet, or a folder's non-empty `.csv` files, as a `sample_sheets` table. Each revision gets a new ID."""
    return _read_binary_files(spark, path, ".{csv,CSV}").select(
        *named(
            sheet_id="xxhash64(path, content)",
            file_name=base_name(),
            received_at="modificationTime",
            content="make_valid_utf8(CAST(content AS STRING))",
        )
    )


def read_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as rows of `uri`, `line_no`, `line` and `written_at`. Large files are split across tasks."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS uri",
        "value AS line",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS slot",
    )
    return number_rows(materialize(lines), ["uri"], "line_no")


def read_count_files(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the named count matrices in a folder (all files by default) as a `count_lines` table."""
    lines = read_numbered_lines(
        spark, *([f"{folder}/{name}" for name in names] or [folder])
    )
    return lines.selectExpr(
        f"{_relative_path_expr(spark, folder, 'uri')} AS path",
        "line_no",
        "line",
        "written_at",
    )


def read_quantifier_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `<sample>.genes.results` files as a `gene_results` table. Columns are resolved by name; all are required."""

    def field_expr(name: str) -> str:
        position = f"coalesce(nullif(array_position(names, '{name}'), 0), raise_error(uri || ' has no column {name}'))"
        return f"get(fields, CAST({position} AS INT) - 1)"

    lines = read_numbered_lines(spark, path).filter(
        "endswith(uri, '.genes.results') AND line != ''"
    )
    headers = lines.filter("line_no = 1").select(
        "uri", split(lower("line"), "\t").alias("names")
    )
    rows = (
        lines.filter("line_no > 1")
        .join(broadcast_if_small(headers), "uri")
        .withColumn("fields", split("line", "\t"))
    )
    return rows.selectExpr(
        r"regexp_extract(uri, r'([^/]*?)(?:\.rsem)?\.genes\.results\z') AS sample_id",
        "line_no - 1 AS row_no",
        f"{field_expr('gene_id')} AS gene_id",
        *(
            f"CAST({field_expr(name)} AS DOUBLE) AS {name}"
            for name in ("effective_length", "expected_count", "tpm")
        ),
        "written_at",
    )


def read_gtf(spark: SparkSession, path: str, species: str) -> DataFrame:
    """Read one species' tab-separated GTF file as a `gtf_rows` table, skipping comments and blank lines."""
    lines = read_numbered_lines(spark, path).filter(
        "line != '' AND NOT startswith(line, '#')"
    )
    return lines.withColumn("fields", split("line", "\t", 9)).selectExpr(
        f"{sql_text(species)} AS species",
        "line_no",
        "fields[0] AS chrom",
        "fields[1] AS origin",
        "fields[2] AS feature",
        "CAST(fields[3] AS BIGINT) AS start_pos",
        "CAST(fields[4] AS BIGINT) AS end_pos",
        "fields[6] AS strand",
        "try_cast(fields[7] AS INT) AS frame",
        "fields[8] AS attributes",
    )


def read_fasta(
    spark: SparkSession, path: str, genome: str, lines_per_block: int = 4096
) -> DataFrame:
    """Read one genome's FASTA file as a `genome_contigs` table. The contig name is the first word of its header."""
    lines = read_numbered_lines(spark, path).withColumn(
        "block", expr(f"line_no DIV {lines_per_block}")
    )
    header_expr = r"IF(startswith(line, '>'), struct(line_no, regexp_extract(line, r'>(\S*)') AS chrom), NULL)"
    lines = lines.withColumn("title", expr(header_expr))
    preceding_blocks = (
        Window.partitionBy("uri")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_headers = lines.groupBy("uri", "block").agg(F.max("title").alias("title"))
    preceding_headers = last_headers.select(
        "uri", "block", F.max("title").over(preceding_blocks).alias("inherited")
    )
    block_header = F.max("title").over(
        Window.partitionBy("uri", "block").orderBy("line_no")
    )
    contig_lines = lines.join(
        broadcast_if_small(preceding_headers), ["uri", "block"]
    ).withColumn("contig", coalesce(block_header, "inherited"))
    bases_expr = "array_join(sort_array(collect_list(struct(line_no, line)) FILTER (WHERE title IS NULL)).line, '')"
    contigs = (
        contig_lines.filter("contig IS NOT NULL")
        .groupBy("uri", "contig")
        .agg(*named(bases=bases_expr))
    )
    return contigs.selectExpr(f"{sql_text(genome)} AS genome", "contig.chrom", "bases")
