"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.common import named
from txlake.operators.scaling import aggregate_per_key
from txlake.sources.scratch import materialize, release


def _get_min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return aggregate_per_key(edges, "node", lowest="min(parent)").withColumnRenamed(
        "node", key_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if it has one."""
    joined = edges.join(_get_min_parents(edges, "via"), expr("parent = via"), "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined = edges.join(_get_min_parents(edges, "node"), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_status = endpoints.groupBy("id").agg(
        *named(tangled="bool_or(is_child) AND count(*) > 1")
    )
    return node_status.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `component`, identified by the component's minimum node.

    The minimum node itself has no output row. The number of iterations is logarithmic in the path length, and only
    the latest iteration stays materialized.
    """
    parent_edges = materialize(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
    )
    while not _has_converged(parent_edges):
        previous_edges = parent_edges
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
        release(previous_edges)
    return parent_edges.withColumnRenamed("parent", "component")
