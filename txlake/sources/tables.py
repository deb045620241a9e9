"""Schemas and readers for the lab's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "libraries": """
        sample_id string, project_id string, profile string, species string, strandness string, paired boolean,
        adapter_1 string, adapter_2 string, rin string, dv200 string, concentration string, arrived_on date,
        subtype_label string, grade3_label boolean""",
    "sample_sheets": "sheet_id bigint, file_name string, received_at timestamp, content string",
    "stored_files": "path string, modified_at timestamp, content binary",
    "fastq_reads": "sample_id string, read_name string, mate int, seq string, qual string, sequenced_at timestamp",
    "alignments": """
        aln_id bigint, sample_id string, qname string, flag int, chrom string, pos bigint, mapq int, cigar string,
        mate_chrom string, mate_pos bigint, tlen int, qual string, tags struct<nh: int, hi: int, nm: int>,
        aligned_at timestamp""",
    "transcript_hits": """
        sample_id string, fragment_id bigint, transcript_id string, pos int, fragment_length int, antisense boolean""",
    "gene_results": """
        sample_id string, row_no bigint, gene_id string, effective_length double, expected_count double, tpm double,
        written_at timestamp""",
    "count_lines": "path string, line_no bigint, line string, written_at timestamp",
    "gtf_rows": """
        species string, line_no bigint, chrom string, origin string, feature string, start_pos bigint,
        end_pos bigint, strand string, frame int, attributes string""",
    "genome_contigs": "genome string, chrom string, bases string",
    "pair_rules": "rule_id bigint, classifier string, gene_a string, gene_b string, score double",
    "forest_nodes": """
        tree bigint, node bigint, feature string, gene_a string, gene_b string, left_node bigint, right_node bigint,
        probs array<double>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Never skip files because of their age. The braces make the path a glob, so the table can also be a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS STRUCT<{ddl}>) AS row")
        .select("row.*")
        .filter("false")
    )
