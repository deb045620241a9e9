import random
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.tables import collect_sorted_rows
from txlake.llm import packing
from txlake.llm.encoders import TOKEN_IDS_TYPE
from txlake.llm.packing import optimal_boundaries, pack_batches, plan_batches
from txlake.llm.token_counts import count_tokens

SCHEMA = "doc_id bigint, text string, n_tokens bigint"


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * (min(b for b in boundaries if b >= length) - length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 4, 12])
def test_optimal_boundaries_minimize_padding(n_buckets):
    rng = random.Random(n_buckets)
    for _ in range(20):
        histogram = {
            length: rng.choice((1, 5, 10**9)) for length in rng.sample(range(1, 99), 9)
        }
        *shorter, longest = sorted(histogram)
        min_padding = min(
            padding(histogram, [*subset, longest])
            for subset in combinations(shorter, min(n_buckets, 9) - 1)
        )
        boundaries = optimal_boundaries(histogram, n_buckets)
        assert (
            len(boundaries) <= n_buckets
            and padding(histogram, boundaries) == min_padding
        )


def test_plan_assigns_each_token_once_and_fills_batches(frame):
    rng = random.Random(5)
    rows = [
        (doc_id, "text", rng.choice((7, rng.randint(1, 150)))) for doc_id in range(900)
    ]
    rows += [
        (900, None, None),
        (901, "", 0),
        (None, "no id", 5),
        (902, "long", 10_000),
    ] + [(903, "again", 70)] * 50
    docs = frame(
        rows, SCHEMA, clash=("length", "bucket", "slot", "block", "start", "copy")
    )
    plan = plan_batches(docs, max_length=64, n_buckets=4, batch_tokens=256).collect()

    expected = Counter(
        (i, start, min(64, n - start))
        for i, _, n in rows
        for start in range(0, n or 0, 64)
    )
    assert Counter((row.doc_id, row.start, row.length) for row in plan) == expected
    assert len({(row.doc_id, row.copy, row.start) for row in plan}) == len(plan)
    histogram = Counter(row.length for row in plan)
    assert sum(row.padded_length - row.length for row in plan) == padding(
        histogram, optimal_boundaries(histogram, 4)
    )
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(256 // length))[: len(slots)]
        for (_, length), slots in batches.items()
    )
    assert (
        sum(len(slots) < 256 // length for (_, length), slots in batches.items()) <= 4
    )
    assert Counter(plan_batches(docs.repartition(5), 64, 4, 256).collect()) == Counter(
        plan
    )


def test_packed_batches_match_plan_and_document_tokens(frame, encoder):
    rows = [(1, "one two three " * 9)] * 2 + [
        (None, "four five"),
        (2, None),
        (3, "six"),
        (4, ""),
        (5, "so é " * 9000),
    ]
    docs = frame(rows, clash=("length", "tokens", "n_rows", "pieces"))
    batch_args = (8, 2, 24)
    encoded = {doc_id: encoder.ids(text or "").tolist() for doc_id, text in rows}
    slots = []
    for batch in pack_batches(docs, encoder, -1, *batch_args).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for slot, (ids, length, origin) in enumerate(
            zip(batch.input_ids, batch.lengths, batch.origins, strict=True)
        ):
            assert ids[:length] == encoded[origin.doc_id][
                origin.start : origin.start + 8
            ] and set(ids[length:]) <= {-1}
            slots.append((batch.batch_id, slot, len(ids), length, *origin))
    plan = plan_batches(count_tokens(docs, encoder), *batch_args)
    assert sorted(slots) == collect_sorted_rows(
        plan, "batch_id", "slot", "padded_length", "length", "doc_id", "copy", "start"
    )
    assert sum(length for _, _, _, length, *_ in slots) == sum(
        len(encoded[doc_id]) for doc_id, _ in rows
    )


def test_preserves_token_ids_larger_than_16_bits(frame):
    def encode_code_points(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(map(ord, text)) for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    stub_encoder = SimpleNamespace(id_lists=encode_code_points)
    (batch,) = pack_batches(
        frame([(1, "a😀"), (2, "b")]), stub_encoder, pad_id=0, n_buckets=1
    ).collect()
    assert sorted(batch.input_ids) == [[97, 0x1F600], [98, 0]]


def test_tokens_per_partition_are_bounded(frame, encoder, monkeypatch):
    docs = frame([(doc_id, " word" * 64) for doc_id in range(500)])
    batch_args = (16, 1, 64)
    expected = collect_sorted_rows(pack_batches(docs, encoder, -1, *batch_args))
    monkeypatch.setattr(packing, "TOKENS_PER_TASK", 2000, raising=False)
    batches = collect_sorted_rows(
        pack_batches(docs, encoder, -1, *batch_args).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert [batch[:-1] for batch in batches] == expected and len(expected) == 500
    assert 64 * max(Counter(batch[-1] for batch in batches).values()) <= 2 * 2000


def test_empty_input_returns_no_batches(frame, encoder):
    assert (
        plan_batches(frame([], SCHEMA)).collect()
        == pack_batches(frame([]), encoder, 0).collect()
        == []
    )
