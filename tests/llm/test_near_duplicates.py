import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from txlake.llm.minhash import MinHash, intersection_sizes
from txlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None, width: int) -> set[tuple]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [shingles(text, 3) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group_ids[a] != group_ids[b] and (
            n_shared := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * n_shared >= 85 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
            ):
                min_id, max_id = sorted((group_ids[a], group_ids[b]))
                group_ids = [
                    min_id if group_id == max_id else group_id for group_id in group_ids
                ]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_groups_match_brute_force_when_clusters_span_many_partitions(frame):
    rng = random.Random(1)
    edited = [
        re.sub(
            r"\w+", lambda match: match[0] + "x" * (rng.random() < 0.03), words(0, 100)
        )
        for _ in range(150)
    ]
    chain = [words(1000 + 7 * step, 1100 + 7 * step) for step in range(25)]
    at_threshold = [
        words(2000, 2022),
        words(2000, 2019),
        words(3000, 3021),
        words(3000, 3018),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b c",
        words(0, 100_000),
        words(1, 100_000),
    ]
    texts = edited + chain + at_threshold + edge_cases + edited[:1] * 100
    rng.shuffle(texts)
    docs = frame(
        list(enumerate(texts)),
        clash=("node", "bands", "digest", "component_id", "doc_hash"),
    )
    groups = near_duplicate_groups(
        docs, MinHash(shingle_words=3, threshold=0.85), nodes_per_part=2
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_groups(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(frame):
    expected_rows = [
        (1, words(0, 80)),
        (1, words(100, 180)),
        (None, words(200, 280)),
        (3, None),
        (4, None),
        (5, ""),
    ]
    duplicate_rows = [(1, words(0, 80)), (2, words(0, 79)), (None, words(100, 181))]
    deduped_df = drop_near_duplicates(
        frame(
            duplicate_rows + expected_rows, clash=("row", "doc_order", "leader", "a.b")
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "row", "doc_order", "leader", "a.b"]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        (row + ("mine",) * 4 for row in expected_rows), key=str
    )


def test_empty_input_returns_no_groups(frame):
    assert near_duplicate_groups(frame([])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_minhash_estimates_correct_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, n_hashes=4096, bits=bits)
    signatures = minhash.sign(
        pa.array([words(0, 900), words(300, 1200), words(5000, 5900)])
    ).field("packed")
    packed = np.stack(
        [np.frombuffer(signature, np.uint64) for signature in signatures.to_pylist()]
    )
    assert packed[0].nbytes == 4096 * bits // 8
    assert minhash.estimate(packed[[0, 0, 0]], packed) == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(5000, size=size).astype(np.uint64))
        for size in (1, 40, 3000, 9000)
    ]
    sizes = intersection_sizes(sets)
    assert all(
        sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(4), 2)
    )
