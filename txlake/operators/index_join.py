"""Join reads to a bucketed index. Only the reads are shuffled; the index is neither shuffled nor sorted.

Two optimizations change the query plan but not the result, and are skipped for inputs too small to benefit:

- If the index is much larger than the reads, a Bloom filter on the reads' join keys prunes it during the scan.
- A bucket can't be split across tasks, so the few hot keys shared by a large fraction of the reads (such as adapter
  and poly-A sequences) are handled separately with a salted join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from txlake.functions.common import named
from txlake.operators.scaling import (
    get_broadcast_limit,
    broadcast_if_small,
    hint_sort_merge,
    estimate_source_bytes,
)
from txlake.sources.genome_index import BucketedIndex
from txlake.sources.scratch import materialize

LARGE_INPUT_BYTES_SETTING = "spark.txlake.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 128 << 20

ENTRIES_PER_SHARD = 64
# Approximate row count above which a key is hot, estimated by sampling one in every `ROWS_PER_DRAW` rows.
HOT_ROWS = 1_000_000
ROWS_PER_DRAW = 1000

_INDEX_TO_READS = 16
_BYTES_PER_BLOCK = 32
_BITS_PER_KEY = 3


def shard_index_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Hash each key's entries into `n_shards` shards, so that even highly repeated keys spread over many buckets."""
    shard_counts = (
        entries.groupBy(*keys)
        .agg(*named(n_shards=f"ceil(count(*) / {ENTRIES_PER_SHARD})"))
        .filter("n_shards > 1")
    )
    with_shard_counts = entries.join(
        broadcast_if_small(shard_counts), list(keys), "left"
    ).fillna({"n_shards": 1})
    return with_shard_counts.withColumn(
        "shard", pmod(xxhash64(*entries.columns), "n_shards")
    )


def _replicate_probes_to_shards(probes: DataFrame, index: BucketedIndex) -> DataFrame:
    keys = [key for key in index.keys if key != "shard"]
    shard_counts = broadcast_if_small(
        index.rows().filter("n_shards > 1").select(*keys, "n_shards").distinct()
    )
    shard_sql = "explode(sequence(0L, coalesce(n_shards, 1) - 1)) AS shard"
    return probes.join(shard_counts, keys, "left").selectExpr(
        *probes.columns, shard_sql
    )


def _bloom_bits(keys: Sequence[str], n_blocks: int) -> list[Column]:
    """Return a key's 64-bit block number and bit mask in a blocked Bloom filter (Putze, Sanders and Singler, 2007)."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int({hash_sql} >> {6 * n} & 63))" for n in range(_BITS_PER_KEY)
    )
    return named(
        bloom_block=f"pmod({hash_sql} >> {6 * _BITS_PER_KEY}, {n_blocks})",
        own_bits=mask_sql,
    )


def apply_bloom_filter(
    entries: DataFrame, probes: DataFrame, keys: Sequence[str], n_blocks: int
) -> DataFrame:
    """Keep the entries whose keys occur in `probes`, plus some false positives. Broadcasts at most `n_blocks` rows."""
    bloom_cols = _bloom_bits(keys, n_blocks)
    bloom_filter = (
        probes.select(bloom_cols)
        .groupBy("bloom_block")
        .agg(*named(set_bits="bit_or(own_bits)"))
    )
    with_bloom_bits = entries.select("*", *bloom_cols).join(
        broadcast(materialize(bloom_filter)), "bloom_block"
    )
    return with_bloom_bits.filter("own_bits & set_bits = own_bits").select(
        entries.columns
    )


def _find_hot_keys(probes: DataFrame, keys: list[str]) -> DataFrame:
    sampled_probes = probes.filter(
        pmod(xxhash64(*probes.columns), lit(ROWS_PER_DRAW)) == 0
    )
    salt_counts = sampled_probes.groupBy(keys).agg(
        *named(n_salts=f"ceil(count(*) * {ROWS_PER_DRAW} / {HOT_ROWS})")
    )
    return broadcast_if_small(salt_counts.filter("n_salts > 1"))


def _salted_join(
    probes: DataFrame, entries: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    salted_probes = probes.join(hot_keys, keys).withColumn(
        "salt", pmod(F.hash(*probes.columns), "n_salts")
    )
    replicated_entries = entries.join(hot_keys, keys).withColumn(
        "salt", expr("explode(sequence(0L, n_salts - 1))")
    )
    return salted_probes.join(
        hint_sort_merge(replicated_entries), [*keys, "n_salts", "salt"]
    ).drop("n_salts", "salt")


def join_bucketed_index(probes: DataFrame, index: BucketedIndex) -> DataFrame:
    """Inner join `probes` to the index on its keys.

    If the index was built with `shard_index_entries`, each probe is replicated to every shard of its key. The join
    keys must have the same types as in the index. `probes` may be evaluated more than once, so it should be read
    directly from a materialized table.
    """
    spark, keys, index_parts = probes.sparkSession, index.keys, index.parts
    large_input_bytes = int(
        spark.conf.get(LARGE_INPUT_BYTES_SETTING, str(DEFAULT_LARGE_INPUT_BYTES))
    )
    probe_bytes = estimate_source_bytes(probes)
    if "shard" in keys:
        probes = _replicate_probes_to_shards(probes, index)
    # Stored reads take a few bytes per key, so one block per `_BYTES_PER_BLOCK` bytes keeps the Bloom filter sparse.
    if probe_bytes <= get_broadcast_limit(spark):
        bloom_threshold_bytes = max(large_input_bytes, _INDEX_TO_READS * probe_bytes)
        n_blocks = probe_bytes // _BYTES_PER_BLOCK + 1
        index_parts = [
            (
                apply_bloom_filter(p, probes, keys, n_blocks)
                if estimate_source_bytes(p) > bloom_threshold_bytes
                else p
            )
            for p in index_parts
        ]
    joined_dfs = []
    if (
        probe_bytes > large_input_bytes
        and not (hot_keys := _find_hot_keys(probes, keys)).isEmpty()
    ):
        joined_dfs.append(_salted_join(probes, index.rows(), hot_keys, keys))
        probes = probes.join(hot_keys, keys, "left_anti")
    joined_dfs += [probes.join(part.hint("shuffle_hash"), keys) for part in index_parts]
    return reduce(DataFrame.unionByName, joined_dfs).drop("shard", "n_shards")
