"""Near-duplicate document detection using b-bit MinHash.

1. Compute a signature for every text, and collapse texts with identical shingle sets into one *node*.
2. Group nodes that share a band key into an LSH *bucket*. Point each node at the lowest node in any of its buckets,
   and group nodes that reach the same node in two hops into a *cluster*.
3. Split each cluster into blocks (`part`) of bounded size. A pair of blocks forms a *tile*, in which pairs that share
   a band are screened using their packed bits and verified on their full shingle sets. A tile returns a spanning
   forest rather than all matching pairs.
4. First compare only adjacent blocks, which connects a group of close duplicates in linear time. Then compare each
   node with any other block where one of its buckets has a member not yet known to be in the same component.

No candidate pair is missed. The only superlinear work comes from nodes that resemble a large group without belonging
to it, since each must be compared with the group's members to rule out a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, nvl, struct

from txlake.functions.common import named
from txlake.llm.batches import apply_text_kernel, sanitize_text
from txlake.llm.documents import DOC_KEY_COLUMNS, document_key, deduplicate_by_key
from txlake.llm.minhash import SIGNATURE_TYPE, MinHash
from txlake.operators.components import connected_components
from txlake.operators.scaling import first_per_key, aggregate_per_key, with_row_id
from txlake.sources.scratch import materialize, scratch_scope

SHINGLES_PER_BLOCK = 400_000


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `bucket`, `node` and lowest node (`first`) for each member of a bucket with multiple nodes."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = aggregate_per_key(
        members, "bucket", first="min(node)", last="max(node)"
    ).filter("first < last")
    return materialize(members.join(buckets.drop("last"), "bucket"))


def _assign_blocks(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, nodes_per_part: int
) -> DataFrame:
    """Return the nodes that have candidates, with their text, `cluster`, block (`part`) and the cluster's `n_parts`."""
    min_neighbours = aggregate_per_key(members, "node", mate="min(first)")
    clusters = min_neighbours.join(
        min_neighbours.selectExpr("node AS mate", "mate AS cluster"), "mate"
    )
    clustered = materialize(nodes.join(clusters, "node"))
    block_count_expr = f"ceil(greatest(count(*) / {nodes_per_part}, sum(n_shingles) / {SHINGLES_PER_BLOCK}))"
    with_block_counts = clustered.join(
        aggregate_per_key(clustered, "cluster", n_parts=block_count_expr), "cluster"
    )
    with_text = with_block_counts.join(
        deduplicate_by_key(docs.select("doc_id", "text")), list(DOC_KEY_COLUMNS)
    )
    derived_cols = named(
        part="pmod(xxhash64(digest), n_parts)", text=sanitize_text("row.text")
    )
    return materialize(
        with_text.select("node", "cluster", "n_parts", "bands", "packed", *derived_cols)
    )


def _find_tile_merges(comparisons: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare nodes within each tile (pair of blocks) and map each linked `component` to its `merged` id."""
    block_pair = "(cluster, part), (other_cluster AS cluster, other_part AS part)"
    tile_keys = named(low=f"least({block_pair})", high=f"greatest({block_pair})")
    tiled = comparisons.select(*tile_keys, "component", "bands", "packed", "text")
    edges = tiled.groupBy("low", "high").applyInArrow(
        lambda tile: minhash.link(tile), "a bigint, b bigint"
    )
    return connected_components(edges).selectExpr(
        "node AS component", "component AS merged"
    )


def _relabel_components(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        nodes.join(merges, "component", "left")
        .withColumn("component", nvl("merged", "component"))
        .drop("merged")
    )


def _find_pending_comparisons(members: DataFrame) -> DataFrame:
    """Pair each `node` with the blocks that may contain a node from the same bucket but a different component.

    Members outside their bucket's largest component (`strays`) are compared with all of the bucket's blocks, and the
    rest only with the blocks containing such members. Sets of blocks are encoded as bitmasks, 64 blocks per row.
    """
    component_counts = members.groupBy("bucket", "component").count()
    buckets = aggregate_per_key(
        component_counts,
        "bucket",
        main="max_by(component, (count, component))",
        n="count(*)",
    )
    unresolved_members = materialize(members.join(buckets.filter("n > 1"), "bucket"))
    block_bit = "shiftleft(1L, CAST(part % 64 AS INT))"
    masks = unresolved_members.groupBy(
        "bucket", *named(other_cluster="cluster", first_part="part - part % 64")
    ).agg(
        *named(
            everyone=f"bit_or({block_bit})",
            strays=f"bit_or(IF(component = main, 0L, {block_bit}))",
        )
    )
    return (
        unresolved_members.join(masks, "bucket")
        .groupBy("node", "other_cluster", "first_part")
        .agg(*named(mask="bit_or(IF(component = main, strays, everyone))"))
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1)) AS bit"
        )
        .selectExpr("node", "other_cluster", "first_part + bit AS other_part")
    )


def _find_components(
    blocks: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Label each `node` in the blocks with the lowest node of its connected `component`."""
    blocks = blocks.withColumn("component", col("node"))
    adjacent_blocks = "IF(n_parts = 1, array(part), filter(array(part - 1, part + 1), p -> p BETWEEN 0 AND n_parts - 1))"
    first_pass = blocks.selectExpr(
        "*", "cluster AS other_cluster", f"explode({adjacent_blocks}) AS other_part"
    )
    blocks = _relabel_components(blocks, _find_tile_merges(first_pass, minhash))
    pending = _find_pending_comparisons(
        members.drop("first").join(
            blocks.select("node", "cluster", "part", "component"), "node"
        )
    )
    second_pass = blocks.join(pending, "node").filter(
        "cluster != other_cluster OR abs(part - other_part) > 1"
    )
    return _relabel_components(
        blocks.select("node", "component"), _find_tile_merges(second_pass, minhash)
    )


def _assign_representatives(
    docs: DataFrame, minhash: MinHash, nodes_per_part: int
) -> DataFrame:
    """Return each row's `doc_id`, key and `n_shingles`, plus the key and id of its group's first document (`leader`)."""
    doc_ref = struct(*DOC_KEY_COLUMNS, "doc_id")
    with scratch_scope(docs.sparkSession) as persist_result:
        signatures = docs.select(
            "doc_id",
            *document_key(),
            apply_text_kernel(minhash.sign, SIGNATURE_TYPE).alias("signature"),
        )
        signatures = materialize(
            signatures.select("doc_id", *DOC_KEY_COLUMNS, "signature.*")
        )
        nodes = with_row_id(
            first_per_key(
                signatures.filter("n_shingles > 0"), ["digest"], DOC_KEY_COLUMNS
            ),
            "node",
        )
        members = _find_shared_buckets(nodes)
        components = _find_components(
            _assign_blocks(docs, nodes, members, nodes_per_part), members, minhash
        )
        labelled_nodes = nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled_nodes = materialize(
            labelled_nodes.select("digest", "component", doc_ref.alias("document"))
        )
        representatives = aggregate_per_key(
            labelled_nodes, "component", leader="min(document)"
        )
        assignments = signatures.join(
            labelled_nodes.join(representatives, "component"), "digest", "left"
        )
        return persist_result(
            assignments.select(
                "doc_id",
                *DOC_KEY_COLUMNS,
                "n_shingles",
                coalesce("leader", doc_ref).alias("leader"),
            )
        )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, nodes_per_part: int = 128
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, smallest id in its connected component (`component_id`) and `kept`.

    `minhash` defines a match; the default is a similarity threshold of 0.8 on sets of five-word shingles. Null and
    blank texts have no shingles and match nothing. Texts are compared in full, regardless of length. Duplicate rows
    produce identical output rows. A null id is used as the group id only if the group has no other. Other columns are
    ignored, and empty input returns no rows. `nodes_per_part` affects performance only, never the result.
    """
    return _assign_representatives(
        docs, minhash or MinHash(), nodes_per_part
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, nodes_per_part: int = 128
) -> DataFrame:
    """Keep one row, for the first document, from each group in `near_duplicate_groups`, with all columns unchanged."""
    assignments = _assign_representatives(docs, minhash or MinHash(), nodes_per_part)
    representative_keys = (
        assignments.filter(
            "doc_order = leader.doc_order AND doc_hash = leader.doc_hash"
        )
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return (
        deduplicate_by_key(docs)
        .join(representative_keys, list(DOC_KEY_COLUMNS), "left_semi")
        .select("row.*")
    )
