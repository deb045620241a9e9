"""Build a trie of conversation prefixes to measure potential savings from prefix caching or tree-structured training.

Each conversation is encoded as a path of node ids, and the paths are range partitioned into shards using sampled
boundaries. Paths through the same node are adjacent in sort order, so a node can only span shards if it lies on a
boundary path. These *boundary nodes* (flagged `in_skeleton`) are broadcast, and their partial aggregates are merged
across shards. Other nodes are fully aggregated within their shard. Boundaries can also fall between identical paths,
so a very common prefix does not cause skew.

Every statistic is a sum over the conversations through a node, based on each path's common prefix with the previous
path in sort order. A path creates the nodes after that prefix, saves the tokens within it, and adds a leaf if it
branches off (`forks`).

Long conversations are split into *segments* (numbered by the `leg` column), each with its own path starting at the
node where the previous segment ended. This bounds row, task and boundary sizes regardless of conversation length.
Nodes that join two segments are merged across shards along with the boundary nodes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    ntile,
    octet_length,
    posexplode,
    split,
    substring_index,
    xxhash64,
)

from txlake.functions.common import named
from txlake.llm.documents import downsample_by_hash
from txlake.operators.scaling import (
    broadcast_if_small,
    number_rows,
    range_partition_and_sort,
)
from txlake.sources.scratch import materialize, scratch_scope

TURNS_PER_SEGMENT = 64
SEGMENTS_PER_SHARD = 250_000
# A path takes 34 bytes per turn, so this cap keeps the shard boundaries and their nodes under 40 MB.
# Oversized shards spill to disk.
MAX_SHARDS = 16_384
SAMPLES_PER_SHARD = 16

_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A prefix trie: `nodes` has one row per node, and `ends` maps each `conv_id` to the `node` where it ends.

    Columns of `nodes`:

    - `node`, `parent`, `depth`: the node's id, its parent's id and its depth.
    - `n_tokens`: the token count of the node's last turn.
    - `conv_id`, `parent_conv_id`: the smallest id among the conversations through the node, and through its parent.
    - `n_convs`, `n_ends`: the number of conversations that have this prefix, and that end at this node.
    - `n_children`, `n_leaves`: the number of direct children, and of leaves in the subtree.
    - `saved_tokens`: the tokens saved in the subtree, including this node, by processing each node only once rather
      than once per conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth` and `extra_cols`, spreading long conversations across tasks."""
    text_exprs = (
        f"coalesce(CAST({name} AS STRING), '') AS {name}" for name in ("role", "text")
    )
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *text_exprs
    ).filter("conv_id IS NOT NULL")
    partitioned = range_partition_and_sort(normalized, *normalized.columns).select(
        "conv_id", "block", "slot", *extra_cols
    )
    return number_rows(materialize(partitioned), ["conv_id"], "depth")


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column, leg_turns: int
) -> DataFrame:
    """Return one row per segment, with its node `path`, per-turn `tokens` and a sort `key`.

    The path starts at the parent of the segment's first turn. A node's id is the XOR of the 128-bit hashes of the
    turns leading to it, each salted with its depth (Zobrist hashing, 1970).
    """
    digest = "unhex(md5(concat(octet_length(role), ':', role, text)))"
    numbered_turns = number_turns(
        turns, *named(digest=digest, tokens=coalesce(tokens.cast("long"), lit(0)))
    )
    running_window = "OVER (PARTITION BY conv_id, leg ORDER BY depth)"
    hash_exprs = (
        f"bit_xor(xxhash64({salt}, digest)) {running_window} AS {half}"
        for half, salt in (("a", "depth"), ("b", "-depth"))
    )
    segments = (
        numbered_turns.withColumn("leg", expr(f"(depth - 1) DIV {leg_turns}"))
        .selectExpr("*", *hash_exprs)
        .groupBy("conv_id", "leg")
        .agg(*named(steps="sort_array(collect_list(struct(depth, a, b, tokens)))"))
    )
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        segments = (
            segments.join(distinct_ids, "conv_id", "full")
            .fillna(0)
            .withColumn("steps", expr("nvl(steps, array())"))
        )
    window_spec = "PARTITION BY conv_id ORDER BY leg"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    start_hash_exprs = (
        f"nvl(bit_xor(try_element_at(steps, -1).{half}) {preceding_window}, 0) AS top_{half}"
        for half in "ab"
    )
    node_ids_expr = (
        "transform(steps, step -> hex(top_a ^ step.a) || '-' || hex(top_b ^ step.b))"
    )
    paths = segments.selectExpr(
        "*", *start_hash_exprs, f"lead(leg) OVER ({window_spec}) IS NULL AS is_last"
    ).selectExpr(
        "conv_id",
        "leg",
        "is_last",
        "steps.tokens",
        f"array(hex(top_a) || '-' || hex(top_b)) || {node_ids_expr} AS path",
    )
    # Both separators sort before any hex digit, so a path sorts immediately before the paths that extend it.
    return materialize(paths).withColumn(
        "key", expr("array_join(path, '/') || ' ' || conv_id")
    )


def _compute_shard_boundaries(segments: DataFrame, n_shards: int) -> DataFrame:
    """Return, for each `shard` except the first, the `key` and `path` of the last segment in the preceding shard."""
    sample = downsample_by_hash(
        segments, SAMPLES_PER_SHARD * n_shards, xxhash64("conv_id", "leg")
    )
    ranges = sample.select(
        "key",
        ntile(n_shards).over(Window.partitionBy(lit(0)).orderBy("key")).alias("shard"),
    )
    upper_bounds = (
        ranges.groupBy("shard")
        .agg(*named(key="max(key)"))
        .filter(f"shard < {n_shards}")
    )
    return materialize(
        upper_bounds.withColumn("path", split(substring_index("key", " ", 1), "/"))
    )


def _compare_adjacent_segments(
    segments: DataFrame, boundaries: DataFrame, n_shards: int
) -> DataFrame:
    """Assign each segment a `shard` and compare its path with the previous one in sort order.

    `n_shared` is the number of nodes in their common prefix, and `forks` is 1 if the path branches off.
    """
    sorted_keys = sorted(key for (key,) in boundaries.select("key").collect())
    broadcast_keys = segments.sparkSession.sparkContext.broadcast(
        np.array(sorted_keys, object)
    )

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_keys.value, keys.to_numpy(zero_copy_only=False)),
            pa.int32(),
        )

    with_boundaries = segments.withColumn("shard", assign_shard("key")).unionByName(
        boundaries, allowMissingColumns=True
    )
    return materialize(
        with_boundaries.repartitionById(n_shards, "shard")
        .withColumn(
            "previous",
            expr("nvl(lag(path) OVER (PARTITION BY shard ORDER BY key), array())"),
        )
        .filter("conv_id IS NOT NULL")
        .withColumn(
            "n_shared",
            expr(
                "IF(path[0] = get(previous, 0), size(array_intersect(path, previous)), 0)"
            ),
        )
        .withColumn("forks", expr("bigint(n_shared BETWEEN 1 AND size(previous) - 1)"))
        .drop("key", "previous")
    )


def _saved_tokens_sql(step: str) -> str:
    return f"aggregate(slice(tokens, {step}, greatest(n_shared - {step}, 0)), 0L, (total, n) -> total + n)"


def _with_downstream_totals(segments: DataFrame) -> DataFrame:
    """Add the fork and saved-token totals of a conversation's later segments, which descend from all nodes of this one."""
    reverse_window = "OVER (PARTITION BY conv_id ORDER BY leg DESC)"
    totals = named(
        leg="leg - 1",
        later_forks=f"sum(forks) {reverse_window}",
        later_saved=f"sum({_saved_tokens_sql('1')}) {reverse_window}",
    )
    return segments.join(
        broadcast_if_small(segments.filter("leg > 0").select("conv_id", *totals)),
        ["conv_id", "leg"],
        "left",
    ).fillna(0)


def _aggregate_node_stats(stats: DataFrame, *keys: str) -> DataFrame:
    value_cols = (name for name in stats.columns if name not in keys)
    return stats.groupBy(*keys).agg(
        *(
            (F.sum if name in _SUM_COLUMNS else F.min)(name).alias(name)
            for name in value_cols
        )
    )


def _compute_shard_node_stats(
    segments: DataFrame, n_shards: int, leg_turns: int
) -> DataFrame:
    """Aggregate node statistics within each shard, without moving data between shards."""
    exploded = segments.repartitionById(n_shards, "shard").select(
        "*", posexplode("path").alias("step", "node")
    )
    # The previous segment already counted a later segment's start node, so only its child count is added here.
    count_once = "IF(step > 0 OR leg = 0, bigint({}), 0)".format
    stat_cols = named(
        depth=f"leg * {leg_turns} + step",
        parent="get(path, step - 1)",
        n_tokens="IF(leg = 0 AND step = 0, 0, get(tokens, step - 1))",
        n_convs=count_once("1"),
        n_ends=count_once("is_last AND step = size(tokens)"),
        n_children="bigint(step < size(tokens) AND step + 1 >= n_shared)",
        n_leaves=count_once("IF(step >= n_shared, 1, forks) + later_forks"),
        saved_tokens=count_once(
            f"{_saved_tokens_sql('greatest(step, 1)')} + later_saved"
        ),
    )
    nodes = _aggregate_node_stats(
        exploded.select("shard", "node", "conv_id", *stat_cols), "shard", "node"
    )
    # Copy each node into its children's window partition to propagate its minimum conv_id to them.
    stacked = nodes.selectExpr(
        "*", "stack(2, parent, false, node, true) AS (family, is_head)"
    )
    parent_conv_id_expr = "first(IF(is_head, conv_id, NULL)) OVER (PARTITION BY shard, family ORDER BY is_head DESC)"
    with_parent = stacked.selectExpr(
        *nodes.columns, "is_head", f"{parent_conv_id_expr} AS parent_conv_id"
    ).filter("NOT is_head")
    return with_parent.drop("shard", "is_head")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    n_shards: int | None = None,
    leg_turns: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a prefix trie, rooted at depth 0, from rows of `conv_id`, `turn`, `role` and `text`.

    `conv_ids` may list additional conversations with no turns, which end at the root. `tokens` computes a turn's size
    from its `role` and `text`, and defaults to the text's UTF-8 byte length. `n_shards` and `leg_turns` (turns per
    segment) do not affect the result.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and texts are compared by hash regardless of length. Rows with a null
    `conv_id` and extra columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    if not (
        0 < leg_turns <= TURNS_PER_SEGMENT
        and (n_shards is None or 0 < n_shards <= MAX_SHARDS)
    ):
        raise ValueError(
            f"A leg has 1 to {TURNS_PER_SEGMENT} turns, and there are 1 to {MAX_SHARDS} shards."
        )
    with scratch_scope(spark) as retain:
        segments = _build_segments(
            turns,
            conv_ids,
            octet_length("text") if tokens is None else tokens,
            leg_turns,
        )
        min_shards = spark.sparkContext.defaultParallelism
        n_shards = n_shards or min(
            max(math.ceil(segments.count() / SEGMENTS_PER_SHARD), min_shards),
            MAX_SHARDS,
        )
        boundaries = _compute_shard_boundaries(segments, n_shards)
        boundary_nodes = boundaries.select(
            explode("path").alias("node"), lit(True).alias("in_skeleton")
        ).distinct()

        shard_stats = _compute_shard_node_stats(
            _with_downstream_totals(
                _compare_adjacent_segments(segments, boundaries, n_shards)
            ),
            n_shards,
            leg_turns,
        )
        is_partial = expr(f"nvl(in_skeleton, false) OR depth % {leg_turns} = 0")
        shard_stats = materialize(
            shard_stats.join(broadcast(boundary_nodes), "node", "left").withColumn(
                "is_partial", is_partial
            )
        )
        merged_stats = materialize(
            _aggregate_node_stats(shard_stats.filter("is_partial"), "node")
        )
        nodes = (
            shard_stats.filter("NOT is_partial")
            .unionByName(merged_stats, allowMissingColumns=True)
            .join(
                broadcast_if_small(
                    merged_stats.selectExpr(
                        "node AS parent", "conv_id AS combined_conv_id"
                    )
                ),
                "parent",
                "left",
            )
            .withColumn(
                "parent_conv_id", coalesce("combined_conv_id", "parent_conv_id")
            )
            .select(
                "node",
                "parent",
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_tokens",
                *_SUM_COLUMNS,
            )
        )
        ends = segments.filter("is_last").selectExpr(
            "conv_id", "element_at(path, -1) AS node"
        )
        return PrefixTrie(retain(nodes), retain(ends))
