"""Helpers for building small test tables. All samples, sample sheets, logs and sequences are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txlake.sources.tables import SCHEMAS

HUMAN = "Homo sapiens"


def day(offset_days: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


_DEFAULTS = {
    "libraries": {
        "project_id": "P1",
        "profile": "rnaseq_mrna",
        "species": HUMAN,
        "strandness": "none",
        "paired": True,
    },
    "sample_sheets": {"file_name": "sheet.csv", "received_at": day(0)},
    "stored_files": {"modified_at": day(0), "content": b""},
    "fastq_reads": {"sample_id": "S1", "mate": 1, "sequenced_at": day(0)},
    "alignments": {
        **{
            "sample_id": "S1",
            "flag": 0,
            "chrom": "chr1",
            "mapq": 255,
            "cigar": "10M",
            "aligned_at": day(0),
        },
        **{"mate_chrom": "*", "mate_pos": 0, "tlen": 0},
    },
    "transcript_hits": {"sample_id": "S1", "pos": 1, "antisense": False},
    "gene_results": {
        "sample_id": "S1",
        "effective_length": 1.0,
        "expected_count": 1.0,
        "written_at": day(0),
    },
    "count_lines": {"written_at": day(0)},
    "gtf_rows": {"species": HUMAN, "chrom": "chr1", "feature": "exon", "strand": "+"},
    "genome_contigs": {"genome": HUMAN, "chrom": "chr1"},
    "pair_rules": {"score": 1.0},
}
_AUTO_INCREMENT_COLUMNS = ("sheet_id", "aln_id", "line_no", "row_no", "rule_id")


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in defaults. Auto-increment columns default to the row number."""
    filled_rows = [
        {**_DEFAULTS.get(name, {}), **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, i), **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, _arrow_schema(name))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def sheet(samples: list[str], **header: str | None) -> str:
    """Build a valid sample sheet for project P1, with `header` overriding the defaults. A sample may be `<id>:<rin>`."""
    header_fields = {
        **{
            "ProjectID": "P1",
            "PipelineName": "rna",
            "PipelineVersion": "1",
            "PipelineProfile": "rnaseq_mrna",
        },
        **{
            "Species": HUMAN,
            "PairedEnd": "false",
            "Strandness": "forward",
            "SharedFlowCell": "false",
            **header,
        },
    }
    lines = [
        "[Header],,",
        *(
            f"{key},{value},"
            for key, value in header_fields.items()
            if value is not None
        ),
        "[Data],,",
    ]
    lines.append("Sample_ID,Sample_Project,Sample_RIN,fastq_1,fastq_2,bam")
    for sample in samples:
        sample_id, _, rin = sample.partition(":")
        lines.append(
            f"{sample_id},{header_fields['ProjectID']},{rin},{sample_id}_R1.fastq.gz,{sample_id}_R2.fastq.gz,{sample_id}.bam"
        )
    return "\n".join(lines) + "\n"


def make_aligner_log(
    project: str, sample: str, entries: dict[str, str], modified_day: float = 0
) -> dict:
    text = "".join(f"{label:>45} |\t{value}\n" for label, value in entries.items())
    path = f"delivery/{project}/star/{sample}_Log.final.out"
    return {"path": path, "content": text.encode(), "modified_at": day(modified_day)}


def exon(
    gene: str, start: int, end: int, transcript: str | None = None, **columns
) -> dict:
    attributes = f'gene_id "{gene}"; transcript_id "{transcript or gene + ".1"}"; gene_name "{gene.lower()}";'
    return {"start_pos": start, "end_pos": end, "attributes": attributes, **columns}


def pair(qname: str, first_pos: int, second_pos: int, **columns) -> list[dict]:
    return [
        {"qname": qname, "flag": 99, "pos": first_pos, **columns},
        {"qname": qname, "flag": 147, "pos": second_pos, **columns},
    ]


def expression(sample: str, **tpm: float) -> list[dict]:
    return [
        {"sample_id": sample, "gene_id": f"ID_{symbol}", "tpm": float(value)}
        for symbol, value in tpm.items()
    ]


def make_count_file_rows(
    path: str, samples: list[str], genes: dict[str, list], written: float = 0
) -> list[dict]:
    """Build one row per line of a count matrix file. `genes` maps each gene to its length and one count per sample."""
    annotation_columns = [
        "Geneid",
        "Chr",
        "Start",
        "End",
        "Strand",
        "Length",
        "gene_name",
        "gene_type",
    ]
    lines = [
        "# made up",
        "\t".join(
            annotation_columns
            + [f"{sample}_Aligned.sortedByCoord.out.bam" for sample in samples]
        ),
    ]
    for gene, (length, *counts) in genes.items():
        lines.append(
            "\t".join(
                map(
                    str,
                    [
                        gene,
                        "chr1",
                        1,
                        length,
                        "+",
                        length,
                        gene.lower(),
                        "coding",
                        *counts,
                    ],
                )
            )
        )
    return [
        {"path": path, "line_no": i, "line": line, "written_at": day(written)}
        for i, line in enumerate(lines, 1)
    ]


def random_bases(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def other_strand(bases: str) -> str:
    return bases.translate(str.maketrans("ACGTacgt", "TGCAtgca"))[::-1]
