"""Test the prefix trie against an in-memory reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, size, split

from tests.tables import collect_sorted_rows
from txlake.llm import prefix_trie as trie
from txlake.llm.queries import find_shared_prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each node's `NODE_COLUMNS` values, followed by a digest of the conversation IDs that end at that node."""
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(
                [tuple(turns[: depth + 1])] if depth < len(turns) else []
            )
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(ids_by_node, key=len, reverse=True):
        ids, child_nodes = ids_by_node[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_tokens[node] = sum(map(saved_tokens.get, child_nodes)) + (
            len(node[-1][1].encode()) * (len(ids) - 1) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(rows)


def to_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Generate conversations: a third are identical; the rest branch from or truncate earlier ones, or are empty."""
    rng = random.Random(1)
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("", "hi", "größer")
    ]
    generated = [rng.choices(turns, k=6)] * 60
    for _ in range(120):
        generated.append(
            rng.choice(generated[55:])[: rng.randrange(12)]
            + rng.choices(turns, k=rng.randrange(4))
        )
    return dict(
        zip(rng.sample(range(-5000, 20_000), len(generated) + 1), [*generated, []])
    )


@pytest.mark.parametrize(("n_shards", "leg_turns"), [(1, 64), (7, 64), (40, 3), (5, 1)])
def test_nodes_match_brute_force_for_any_shard_count_and_segment_size(
    frame, conversations, n_shards, leg_turns
):
    turns = frame(to_turn_rows(conversations), SCHEMA)
    ids = frame([(key,) for key in conversations], "conv_id bigint")
    nodes, terminals = trie.build_prefix_trie(
        turns, ids, n_shards=n_shards, leg_turns=leg_turns
    )
    assert collect_sorted_rows(nodes, *NODE_COLUMNS) == [
        row[:-1] for row in brute_force_trie(conversations)
    ]
    nodes_by_id = {row.node: row for row in nodes.collect()}
    assert all(
        nodes_by_id[row.parent].conv_id == row.parent_conv_id
        for row in nodes_by_id.values()
        if row.depth
    )
    depths = {conv_id: len(turns) for conv_id, turns in conversations.items()}
    assert {
        row.conv_id: nodes_by_id[row.node].depth for row in terminals.collect()
    } == depths
    assert sum(row.n_ends for row in nodes_by_id.values()) == len(conversations)


def test_terminal_ids_are_hashed_in_numeric_order(frame, conversations):
    turns = frame(to_turn_rows(conversations), SCHEMA)
    ids = frame([(key,) for key in conversations], "conv_id bigint")
    assert collect_sorted_rows(find_shared_prefixes(turns, ids)) == brute_force_trie(
        conversations
    )


def test_duplicate_conversations_do_not_skew_shards(spark):
    turns = spark.range(4000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    segments = trie._build_segments(turns, None, lit(1), trie.TURNS_PER_SEGMENT)
    shard_sizes = [
        n
        for _, n in trie._compare_adjacent_segments(
            segments, trie._compute_shard_boundaries(segments, 8), 8
        )
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1000


def test_handles_edge_case_rows(frame):
    long_text = "é" * 1_000_000
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (4, 0, "use", "ra"),
            (None, 0, "user", "a"),
        ],
    ]
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("user", "a"), ("user", "b")],
        4: [("use", "ra")],
    }
    turns = frame(
        rows, SCHEMA, clash=("depth", "block", "slot", "node", "tokens", "leg")
    )
    assert collect_sorted_rows(find_shared_prefixes(turns)) == brute_force_trie(
        expected
    )


def test_supports_custom_token_count_expression(frame):
    turns = frame(
        [(conv_id, 0, "user", "one two three") for conv_id in range(3)], SCHEMA
    )
    nodes, _ = trie.build_prefix_trie(turns, tokens=size(split("text", " ")))
    assert collect_sorted_rows(nodes, "depth", "n_tokens", "saved_tokens") == [
        (0, 0, 6),
        (1, 3, 6),
    ]


def test_empty_input_returns_no_nodes(frame):
    assert find_shared_prefixes(frame([], SCHEMA)).isEmpty()
