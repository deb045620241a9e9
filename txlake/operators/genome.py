"""Genome sequence operations. Contigs are split into tiles so that no join carries a whole chromosome in one row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from txlake.functions.bases import reverse_complement
from txlake.functions.common import file_path, named
from txlake.operators.scaling import broadcast_if_small

TILE_SIZE = 256
FASTA_WIDTH = 60


def tile_index_sql(position: str) -> str:
    """Return SQL for the index of the tile that contains `position`."""
    return f"floor(({position} - 1) / {TILE_SIZE})"


def split_into_tiles(contigs: DataFrame, overlap: int = 0) -> DataFrame:
    """Split each contig into numbered tiles of `TILE_SIZE` bases, each extended by the next `overlap` bases."""
    tiles_sql = f"regexp_extract_all(bases, '(?s)(?=(.{{1,{TILE_SIZE + overlap}}})).{{1,{TILE_SIZE}}}')"
    tiles = contigs.selectExpr(
        "genome", "chrom", f"posexplode({tiles_sql}) AS (tile, bases)"
    )
    return tiles.selectExpr(
        "genome AS species", "chrom", "CAST(tile AS BIGINT) AS tile", "bases"
    )


def extract_transcript_sequences(
    transcripts: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Return each transcript's spliced sequence from 5' to 3', or null if any base is missing from the genome."""
    exons = transcripts.selectExpr(
        "transcript_id",
        "gene_id",
        "species",
        "chrom",
        "strand",
        "length",
        "inline(exons)",
    )
    exon_tiles = exons.selectExpr(
        "*",
        f"explode(sequence({tile_index_sql('start_pos')}, {tile_index_sql('end_pos')})) AS tile",
    )
    start_in_tile = f"greatest(start_pos - tile * {TILE_SIZE}, 1)"
    end_in_tile = f"least(end_pos - tile * {TILE_SIZE}, {TILE_SIZE})"
    segments_sql = f"collect_list(struct(start_pos, tile, substr(bases, {start_in_tile}, {end_in_tile} - {start_in_tile} + 1) AS bases))"
    spliced = (
        exon_tiles.join(
            broadcast_if_small(split_into_tiles(contigs)),
            ["species", "chrom", "tile"],
            "left",
        )
        .groupBy("transcript_id", "gene_id", "species", "strand", "length")
        .agg(*named(bases=f"array_join(sort_array({segments_sql}).bases, '')"))
        .withColumn("bases", expr("IF(length(bases) = length, upper(bases), NULL)"))
    )
    sequence = when(expr("strand = '-'"), reverse_complement("bases")).otherwise(
        col("bases")
    )
    return spliced.select(
        "transcript_id", "gene_id", "species", "length", sequence.alias("sequence")
    )


def format_fasta_records(sequences: DataFrame) -> DataFrame:
    """Format transcript sequences as FASTA records, with one output file per species."""
    wrapped_sequence = (
        rf"array_join(regexp_extract_all(sequence, '(?s)(.{{1,{FASTA_WIDTH}}})'), '\n')"
    )
    return sequences.filter("sequence IS NOT NULL").select(
        "transcript_id",
        *named(
            path=file_path("%s.transcripts.fa", "species"),
            line=rf"'>' || transcript_id || ' gene=' || gene_id || '\n' || {wrapped_sequence}",
        ),
    )
