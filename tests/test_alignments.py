"""Tests for sorting, duplicate marking and optical duplicate detection."""

import random
from math import exp

import pytest

from tests.tables import pair, collect_sorted_rows
from txlake.operators.components import connected_components
from txlake.plans import alignments
from txlake.sources.store import Store


def test_mark_duplicates_prefers_pairs_and_uses_unclipped_positions(spark, data, out):
    records = [
        *pair("best", 100, 200, qual="FF"),
        {"qname": "clipped", "flag": 163, "pos": 103, "cigar": "1H2S7M", "qual": "F"},
        {"qname": "clipped", "flag": 83, "pos": 150, "cigar": "3M50N3M4S", "qual": "F"},
        {"qname": "single at a pair's end", "pos": 100, "qual": "FFFFFFFF"},
        {"qname": "stale bit", "flag": 1024, "pos": 101},
        {"qname": "secondary", "flag": 256, "pos": 100},
    ]
    marked_df = alignments.mark_duplicates(spark, data(alignments=records), str(out))
    assert [flag for _, flag in collect_sorted_rows(marked_df, "aln_id", "flag")] == [
        99,
        147,
        1187,
        1107,
        1024,
        0,
        256,
    ]
    store = Store(spark, str(out))
    assert collect_sorted_rows(store.latest("alignments"), "aln_id", "qname") == [
        (i, r["qname"]) for i, r in enumerate(records, 1)
    ]
    assert collect_sorted_rows(store.latest("metrics")) == [
        ("S1", 0, 1, 2, 2, 1, 1, 50.0)
    ]


def test_records_all_sharing_one_qname_count_as_unpaired(spark, data):
    records = [record for n in range(3000) for record in pair("*", 100 + n % 3, 200)]
    metrics_df = alignments.duplication_metrics(spark, data(alignments=records))
    assert collect_sorted_rows(
        metrics_df, "n_singles", "n_pairs", "n_single_duplicates"
    ) == [(6000, 0, 5996)]


def test_long_chain_of_neighbours_forms_one_optical_cluster(spark, data):
    chain = [f"M:1:F:1:1:{100 * step}:{100 * step}" for step in range(400)]
    names = [
        *random.Random(1).sample(chain, len(chain)),
        "M:1:F:1:1:40001:39900",
        "M:1:F:1:2:0:0",
    ]
    data_dir = data(
        alignments=[record for name in names for record in pair(name, 100, 200)]
    )
    tags = dict(
        collect_sorted_rows(alignments.duplicate_tags(spark, data_dir), "qname", "tag")
    )
    assert tags == {**dict.fromkeys(chain[1:], "SQ"), **dict.fromkeys(names[-2:], "LB")}


def test_with_tags_persists_duplicate_tags(spark, data, out):
    names = ["M:1:F:1:1:0:0", "M:1:F:1:1:100:100", "M:1:F:1:1:201:0"]
    data_dir = data(
        alignments=[record for name in names for record in pair(name, 100, 200)]
    )
    alignments.mark_duplicates(spark, data_dir, str(out), with_tags=True)
    first_mates_df = Store(spark, str(out)).latest("alignments").filter("pos = 100")
    assert collect_sorted_rows(first_mates_df, "aln_id", "flag", "duplicate_tag") == [
        (1, 99, None),
        (3, 1123, "SQ"),
        (5, 1123, "LB"),
    ]


def test_library_size_satisfies_lander_waterman_equation(spark, data):
    records = [record for n in range(100) for record in pair(f"r{n}", 1 + n % 80, 200)]
    (estimate,) = alignments.library_size_estimate(
        spark, data(alignments=records)
    ).collect()
    assert (estimate.n_pairs, estimate.n_distinct) == (100, 80)
    assert estimate.library_size * (
        1 - exp(-100 / estimate.library_size)
    ) == pytest.approx(80, rel=1e-12)


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    component_by_node = {node: {node} for node in range(300)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:5], "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
