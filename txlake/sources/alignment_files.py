"""Read SAM and BAM files into an `alignments` table. Files are named `<sample>.<ext>` or `<sample>_Aligned*.<ext>`.

Spark splits SAM text across tasks. Each BAM file is decompressed as a stream and split into chunks at record
boundaries, and the chunks are repartitioned across the cluster for decoding.
"""

import gzip
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split

from txlake.operators.scaling import repartition_across_cores, with_row_id
from txlake.sources.files import list_files, open_file

CHUNK_BYTES = 1 << 20

# BAM record layout: fixed-length fields, CIGAR operation codes and numeric tag types.
_FIXED_FIELDS_FORMAT = "<iiBBHHHiiii"
_READ_NAME_OFFSET = struct.calcsize(_FIXED_FIELDS_FORMAT)
_CIGAR_OPERATIONS = "MIDNSHP=X"
_TAG_TYPE_FORMATS = {
    "c": "<b",
    "C": "<B",
    "s": "<h",
    "S": "<H",
    "i": "<i",
    "I": "<I",
    "f": "<f",
    "A": "<c",
}
_PHRED_TO_ASCII = bytes(min(quality + 33, 126) for quality in range(256))


def _read_length_prefixed(stream: BinaryIO) -> bytes:
    """Read the next length-prefixed payload, or return empty bytes at EOF."""
    size = int.from_bytes(stream.read(4), "little")
    payload = stream.read(size)
    if len(payload) < size:
        raise EOFError("The BAM file is cut short.")
    return payload


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with open_file(file["uri"]) as compressed, gzip.GzipFile(
            fileobj=compressed, mode="rb"
        ) as stream:
            if stream.read(4) != b"BAM\1":
                raise ValueError(f"{file['uri']} is no BAM file.")
            _read_length_prefixed(stream)
            chroms = []
            for _ in range(int.from_bytes(stream.read(4), "little")):
                chroms.append(_read_length_prefixed(stream)[:-1].decode())
                stream.read(4)
            records = iter(lambda: _read_length_prefixed(stream), b"")
            while chunk := _take_bytes(records, CHUNK_BYTES):
                yield pa.RecordBatch.from_pylist(
                    [{**file, "chroms": [*chroms, "*"], "records": chunk}]
                )


def _take_bytes(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    chunk = []
    for record in records:
        chunk.append(record)
        if (n_bytes := n_bytes - len(record)) <= 0:
            break
    return chunk


def _parse_integer_tags(data: bytes, offset: int) -> Iterator[str]:
    while offset < len(data):
        name = data[offset : offset + 2].decode()
        tag_type = chr(data[offset + 2])
        offset = offset + 3
        if tag_type in "ZH":
            offset = data.index(0, offset) + 1
        elif tag_type == "B":
            offset += 5 + struct.unpack_from("<I", data, offset + 1)[
                0
            ] * struct.calcsize(_TAG_TYPE_FORMATS[chr(data[offset])])
        else:
            if tag_type not in "fA":
                yield f"{name}:i:{struct.unpack_from(_TAG_TYPE_FORMATS[tag_type], data, offset)[0]}"
            offset += struct.calcsize(_TAG_TYPE_FORMATS[tag_type])


def _to_sam_line(record: bytes, chroms: list[str]) -> str:
    """Convert a BAM record to a SAM line, omitting the sequence and any non-integer tags."""
    fixed_fields = struct.unpack_from(_FIXED_FIELDS_FORMAT, record)
    (
        chrom,
        pos,
        name_size,
        mapq,
        _,
        n_cigar_ops,
        flag,
        n_bases,
        mate_chrom,
        mate_pos,
        tlen,
    ) = fixed_fields
    cigar_offset = _READ_NAME_OFFSET + name_size
    cigar_ops = struct.unpack_from(f"<{n_cigar_ops}I", record, cigar_offset)
    cigar = "".join(f"{op >> 4}{_CIGAR_OPERATIONS[op & 15]}" for op in cigar_ops) or "*"
    qual_offset = cigar_offset + 4 * n_cigar_ops + (n_bases + 1) // 2
    qualities = record[qual_offset : qual_offset + n_bases]
    qual = (
        qualities.translate(_PHRED_TO_ASCII).decode()
        if qualities.strip(b"\xff")
        else "*"
    )
    qname = record[_READ_NAME_OFFSET : cigar_offset - 1].decode()
    fields = (
        qname,
        flag,
        chroms[chrom],
        pos + 1,
        mapq,
        cigar,
        chroms[mate_chrom],
        mate_pos + 1,
        tlen,
        "*",
        qual,
    )
    return "\t".join(
        [*map(str, fields), *_parse_integer_tags(record, qual_offset + n_bases)]
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, (chroms, records) in enumerate(
            zip(batch["chroms"].to_pylist(), batch["records"])
        ):
            lines = pa.array(
                [_to_sam_line(record, chroms) for record in records.as_py()]
            )
            yield batch.select(["uri", "modified_at"]).take(
                [index] * len(lines)
            ).append_column("line", lines)


def _read_bam_lines(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        list_files(spark, folder)
        .filter("endswith(path, '.bam')")
        .select("uri", "modified_at")
    )
    file_schema = "uri string, modified_at timestamp"
    chunks = repartition_across_cores(files, "uri").mapInArrow(
        _split_into_chunks,
        f"{file_schema}, chroms array<string>, records array<binary>",
    )
    return chunks.repartition(expr("records[0]")).mapInArrow(
        _decode_chunks, f"{file_schema}, line string"
    )


def _read_sam_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{sam,sam.gz}"
    )
    return lines.filter("value != '' AND NOT startswith(value, '@')").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS uri",
        "_metadata.file_modification_time AS modified_at",
        "value AS line",
    )


def read_alignment_files(
    spark: SparkSession, folder: str, first_id: int = 0
) -> DataFrame:
    """Read all SAM and BAM files under `folder`, assigning alignment IDs starting at `first_id`."""

    def int_tag_expr(name: str) -> str:
        return rf"try_cast(regexp_extract(get(fields, 11), r'(?:\A|\t){name}:i:([0-9]+)') AS INT)"

    lines = _read_sam_lines(spark, folder).unionByName(_read_bam_lines(spark, folder))
    alignments = lines.withColumn("fields", split("line", "\t", 12)).selectExpr(
        r"regexp_extract(uri, r'([^/]*?)(?:_Aligned[^/]*)?\.(?:bam|sam|sam\.gz)\z') AS sample_id",
        "fields[0] AS qname",
        "CAST(fields[1] AS INT) AS flag",
        "fields[2] AS chrom",
        "CAST(fields[3] AS BIGINT) AS pos",
        "CAST(fields[4] AS INT) AS mapq",
        "fields[5] AS cigar",
        "IF(fields[6] = '=', fields[2], fields[6]) AS mate_chrom",
        "CAST(fields[7] AS BIGINT) AS mate_pos",
        "CAST(fields[8] AS INT) AS tlen",
        "nullif(fields[10], '*') AS qual",
        f"struct({int_tag_expr('NH')} AS nh, {int_tag_expr('HI')} AS hi, coalesce({int_tag_expr('NM')}, {int_tag_expr('nM')}) AS nm) AS tags",
        "modified_at AS aligned_at",
    )
    return with_row_id(alignments, "row_id").selectExpr(
        f"{first_id} + row_id AS aln_id", *alignments.columns
    )
