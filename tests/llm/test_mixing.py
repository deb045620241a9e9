import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, expr, struct

from txlake.llm.mixing import MixConfig, _pivotal_sampling_step, mix_plan, mix_sources

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(weights=(3, 1, 2), total_ratio=1.5, max_copies=2)


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def test_each_source_meets_its_target_within_half_a_document(frame):
    rng = random.Random(3)
    sources = ["hot"] * 10 + ["Z", "a", "a", "é", "Ａ", "😀", "", None, None]
    rows = [
        (doc_id, "word\t" * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [
        (600, None, "a"),
        (601, " \n", "blank"),
        (None, "no id", "hot"),
        (602, "w " * 20_000, "long"),
    ]
    rows += [(603, "the same row", "hot")] * 200
    docs = frame(
        rows, SCHEMA, clash=("size", "target", "copies", "origin", "row", "copy")
    )
    plan = mix_plan(docs, RECIPE, fan_in=8).collect()

    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, len((t or "").split())) for i, t, _ in rows
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in plan
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in targets
    )
    assert all(
        (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        for row in plan
    )

    mixed_df = mix_sources(docs.repartition(5), RECIPE, fan_in=8)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_pivotal_sampling_step_preserves_total_and_expected_values(spark):
    allocations = [
        (size, float(allocation)) for size in (2, 3, 5) for allocation in range(1, size)
    ]
    pairs = [
        (("a", *left), ("b", *right)) for left in allocations for right in allocations
    ]
    candidate_type = "struct<document: string, size: bigint, stake: double>"
    # All probabilities are multiples of 1/60, so 60 evenly spaced draws give the exact expected values.
    trials_df = spark.createDataFrame(
        pairs, f"a {candidate_type}, b {candidate_type}"
    ).selectExpr("*", "explode(sequence(0, 59)) AS n")
    pivot, candidate = (
        col(name).withField("draw", expr("(n + 0.5D) / 60")) for name in "ab"
    )
    state = struct(pivot.alias("open"), array().cast("array<string>").alias("won"))
    totals = defaultdict(Counter)
    for a, b, (undecided, selected) in trials_df.select(
        "a", "b", _pivotal_sampling_step(state, candidate)
    ).collect():
        word_counts = {
            doc.document: doc.size for doc in (a, b) if doc.document in selected
        } | {undecided[0]: undecided.stake}
        assert (
            sum(word_counts.values()) == a.stake + b.stake
            and 0 <= undecided.stake < undecided.size
        )
        totals[a, b].update(word_counts)
    assert all(
        (total["a"], total["b"]) == (60 * a.stake, 60 * b.stake)
        for (a, b), total in totals.items()
    )


def test_sampling_rate_is_independent_of_document_length(frame):
    rows = [
        (doc_id, "w " * (1, 10, 100)[doc_id % 3], "a") for doc_id in range(6000)
    ] + [(-1, "w", "unlisted")]
    copies = defaultdict(list)
    for row in mix_plan(
        frame(rows, SCHEMA), MixConfig({"a": 1}, total_ratio=0.3)
    ).collect():
        copies[row.source, row.size].append(row.copies)
    assert copies.pop(("unlisted", 1)) == [0]
    assert [sum(counts) / len(counts) for counts in copies.values()] == pytest.approx(
        [0.3] * 3, abs=0.035
    )


def test_empty_input_returns_no_rows(frame):
    assert mix_sources(frame([], SCHEMA), RECIPE).collect() == []
