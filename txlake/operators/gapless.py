"""Exhaustive gapless read alignment with a bounded number of mismatches, using only built-in Spark functions.

If a read has at most k mismatches, at least one of any k + 1 non-overlapping *seeds* matches exactly. Seeds from both
strands are joined to an index of every genome position. The index also stores the flanking bases, so spurious hits are
filtered out during the join. The remaining candidates are verified against the packed genome, chunk by chunk.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.bases import KMER_LENGTH, normalize_bases, reverse_complement
from txlake.functions.common import named
from txlake.functions.packed import (
    BASES_PER_CHUNK,
    low_bit_mask,
    mismatches,
    packed,
    extract_window,
)
from txlake.operators.genome import TILE_SIZE, split_into_tiles
from txlake.operators.index_join import join_bucketed_index, shard_index_entries
from txlake.operators.scaling import (
    repartition_across_cores,
    broadcast_if_small,
    repartition_if_small,
)
from txlake.session import run_concurrently
from txlake.sources.genome_index import BucketedIndex, IndexLayout, get_or_build_index
from txlake.sources.scratch import materialize

MAX_MISMATCHES = 2
MIN_READ_LENGTH = KMER_LENGTH

# Gives about one random hit per seed in a mammalian genome. Reads too short for these seeds use a separate index.
LONG_SEED_LENGTH = 16
FLANK_LENGTH = BASES_PER_CHUNK // 2

_CONTIG_KEYS = ["genome", "chrom"]
_SEED_SCHEMA = "seed bigint, shard bigint, n_shards bigint, genome string, chrom string, seed_pos bigint, flanks bigint"


def _pack_tiles(contigs: DataFrame) -> DataFrame:
    tiles = repartition_across_cores(
        split_into_tiles(contigs, overlap=2 * BASES_PER_CHUNK),
        "species",
        "chrom",
        "tile",
    )
    normalized = tiles.withColumn("bases", normalize_bases("bases"))
    return normalized.selectExpr(
        "species AS genome",
        "chrom",
        "tile",
        "length(bases) AS n_bases",
        *packed("bases"),
    )


def pack_genomes(contigs: DataFrame) -> DataFrame:
    """Load or build the bit-packed genome tiles. `n_bases` includes the overlap with the next tile."""
    return get_or_build_index("packed-tiles", _pack_tiles, contigs)


def _seed_exprs(length: int, flanks_alias: str) -> list[str]:
    left_flank = extract_window("codes", f"at - {FLANK_LENGTH}", FLANK_LENGTH)
    right_flank = extract_window("codes", f"at + {length}", FLANK_LENGTH)
    return [
        f"{extract_window('codes', 'at', length)} AS seed",
        f"shiftleft({left_flank}, {2 * FLANK_LENGTH}) | {right_flank} AS {flanks_alias}",
    ]


def _extract_genome_seeds(length: int, contigs: DataFrame) -> DataFrame:
    """Build the sharded seed index entries. Each seed is emitted by the tile that contains its flanks."""
    offsets = f"explode(sequence(IF(tile = 0, 0, {FLANK_LENGTH}), {TILE_SIZE + FLANK_LENGTH - 1})) AS at"
    seeds = repartition_across_cores(
        pack_genomes(contigs), *_CONTIG_KEYS, "tile"
    ).selectExpr("*", offsets)
    valid_seeds = seeds.filter(
        f"at + {length} <= n_bases AND {extract_window('unknown', 'at', length)} = 0"
    )
    return shard_index_entries(
        valid_seeds.selectExpr(
            *_CONTIG_KEYS,
            f"tile * {TILE_SIZE} + at + 1 AS seed_pos",
            *_seed_exprs(length, "flanks"),
        ),
        "seed",
    )


def seed_indexes(
    contigs: DataFrame, max_mismatches: int = MAX_MISMATCHES
) -> dict[int, BucketedIndex]:
    """Load or build the seed indexes required for `max_mismatches`, keyed by seed length."""
    if not 0 <= max_mismatches < MIN_READ_LENGTH:
        raise ValueError(f"There may be 0 to {MIN_READ_LENGTH - 1} mismatches.")
    seed_lengths = sorted(
        {
            min(MIN_READ_LENGTH // (max_mismatches + 1), LONG_SEED_LENGTH),
            LONG_SEED_LENGTH,
        }
    )
    layouts = (
        IndexLayout(
            f"flanked-seeds-{n}",
            _SEED_SCHEMA,
            ["seed", "shard"],
            "bases",
            partial(_extract_genome_seeds, n),
        )
        for n in seed_lengths
    )
    # Persist the packed genomes first so the concurrent index builds don't each recompute them.
    pack_genomes(contigs)
    return dict(
        zip(
            seed_lengths,
            run_concurrently(
                contigs.sparkSession,
                *(partial(layout.of, contigs) for layout in layouts),
            ),
        )
    )


def _pack_both_strands(sequences: DataFrame) -> DataFrame:
    normalized = repartition_if_small(
        sequences.filter(f"length(seq) >= {MIN_READ_LENGTH}")
    ).withColumn("seq", normalize_bases("seq"))
    strands = normalized.withColumn("opposite", reverse_complement("seq")).selectExpr(
        "sequence_id", "stack(2, '+', seq, '-', opposite) AS (strand, bases)"
    )
    return materialize(
        strands.selectExpr(
            "sequence_id", "strand", "length(bases) AS length", *packed("bases")
        )
    )


def _find_candidate_alignments(
    strands: DataFrame, index: BucketedIndex, seed_length: int, max_mismatches: int
) -> DataFrame:
    """Return a candidate position for each seed hit that passes the flank filter, for reads using `seed_length`."""
    n_seeds = max_mismatches + 1
    eligible_strands = strands.filter(
        f"length {'>=' if seed_length == LONG_SEED_LENGTH else '<'} {n_seeds * LONG_SEED_LENGTH}"
    )
    n_before = f"least(at, {FLANK_LENGTH})"
    n_after = f"least(length - at - {seed_length}, {FLANK_LENGTH})"
    flank_mask_sql = f"{low_bit_mask(f'{n_before} + {n_after}', f'{FLANK_LENGTH} - {n_before}')} AS inside"
    seeds = (
        eligible_strands.selectExpr(
            "*", f"explode(sequence(0, {max_mismatches})) AS seed_no"
        )
        .withColumn("at", expr(f"seed_no * int(length DIV {n_seeds})"))
        .filter(f"{extract_window('unknown', 'at', seed_length)} = 0")
        .selectExpr(
            "sequence_id",
            "strand",
            "at",
            flank_mask_sql,
            *_seed_exprs(seed_length, "own_flanks"),
        )
    )
    seed_hits = join_bucketed_index(seeds, index).filter(
        f"{mismatches('own_flanks', 'flanks', 'inside')} <= {max_mismatches}"
    )
    return seed_hits.filter("seed_pos > at").selectExpr(
        "sequence_id", "strand", *_CONTIG_KEYS, "seed_pos - at AS pos"
    )


def find_gapless_alignments(
    sequences: DataFrame, contigs: DataFrame, max_mismatches: int = MAX_MISMATCHES
) -> DataFrame:
    """Align each `seq` end to end, returning `sequence_id`, `genome`, `chrom`, leftmost `pos`, `strand`, `mismatches`.

    Only A, C, G and T match, case-insensitively. Sequences shorter than `MIN_READ_LENGTH` are not aligned. All
    alignments are reported, with no limit per sequence.
    """
    strands, indexes = run_concurrently(
        contigs.sparkSession,
        partial(_pack_both_strands, sequences),
        partial(seed_indexes, contigs, max_mismatches),
    )
    candidate_dfs = (
        _find_candidate_alignments(strands, index, length, max_mismatches)
        for length, index in indexes.items()
    )
    candidates = reduce(DataFrame.union, candidate_dfs).distinct()
    chunks = (
        candidates.join(strands, ["sequence_id", "strand"])
        .selectExpr(
            *candidates.columns,
            "length",
            "posexplode(arrays_zip(codes, unknown)) AS (chunk_no, own)",
        )
        .selectExpr(
            "*",
            f"least(length - chunk_no * {BASES_PER_CHUNK}, {BASES_PER_CHUNK}) AS n",
            f"pos - 1 + chunk_no * {BASES_PER_CHUNK} AS start",
        )
        .selectExpr("*", f"start DIV {TILE_SIZE} AS tile", f"start % {TILE_SIZE} AS at")
        .join(broadcast_if_small(pack_genomes(contigs)), [*_CONTIG_KEYS, "tile"])
    )
    chunk_mismatches = mismatches(
        "own.codes",
        extract_window("codes", "at"),
        low_bit_mask("n"),
        f"own.unknown | {extract_window('unknown', 'at')}",
    )
    scored_candidates = chunks.groupBy(*candidates.columns, "length").agg(
        *named(
            mismatches=f"int(sum({chunk_mismatches}))",
            n_inside="sum(least(n, n_bases - at))",
        )
    )
    return scored_candidates.filter(
        f"n_inside = length AND mismatches <= {max_mismatches}"
    ).drop("length", "n_inside")
