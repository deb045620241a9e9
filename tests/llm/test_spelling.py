"""Test spelling variant grouping against an all-pairs comparison. All words and misspellings are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import collect_sorted_rows
from txlake.llm.spelling import (
    count_words,
    gram_dictionary,
    group_variants,
    extract_letter_runs,
)
from txlake.llm.variable_grams import (
    GramDecomposition,
    GramDictionary,
    count_substrings,
)

SCHEMA = "word string, n bigint"


def is_within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def build_expected_groups(
    counts: dict[str, int], neighbours: dict[str, list[str]]
) -> list[tuple]:
    """Build the expected `group_variants` rows from each word's neighbours at edit distance 1."""
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in sorted(counts.items())
    ]


def build_gram_dictionary(words: list[str], count_threshold: int) -> GramDictionary:
    grams, counts = (
        column.to_numpy() for column in count_substrings(pa.array(words)).columns
    )
    return GramDictionary(
        grams[counts > count_threshold], counts[counts > count_threshold]
    )


def test_grams_are_longer_for_frequent_substrings():
    words = [f"inter{suffix}" for suffix in ("abcdefg", "hijklmo", "pqsuvwx")]
    grams = GramDecomposition(
        pa.array(words[:1]), build_gram_dictionary(words, 2), deleted=0
    )
    assert grams.lengths.tolist() == [7, 6, 5, 4, 3, 2, 2, 2, 2, 2, 2, 2, 2, 0]
    assert grams.affected().tolist() == [7]
    assert GramDecomposition(
        pa.array(["abcdefg"]), build_gram_dictionary(words, 2), deleted=0
    ).affected().tolist() == [2]


@settings(max_examples=300, deadline=None)
@given(
    st.text("abé", min_size=2, max_size=80),
    st.integers(0, 6),
    st.sampled_from(["", "a", "z"]),
)
def test_probes_and_signature_bound_have_no_false_negatives(
    word, count_threshold, replacement
):
    neighbours = [word[:i] + replacement + word[i + 1 :] for i in range(len(word))]
    dictionary = build_gram_dictionary([word, neighbours[0]], count_threshold)
    word_grams = GramDecomposition(
        pa.array([word]), dictionary, deleted=1 - len(replacement)
    )
    neighbour_grams = GramDecomposition(pa.array(neighbours), dictionary, deleted=0)
    assert all(
        set(postings) & set(word_grams.probes()[0].as_py())
        for postings in neighbour_grams.postings().to_pylist()
    )
    assert np.all(
        np.bitwise_count(
            (word_grams.signatures() & ~neighbour_grams.signatures()).view(np.uint64)
        )
        <= word_grams.affected()
    )


@pytest.mark.parametrize(
    ("max_grams", "words_per_slice"), [(1 << 20, 1024), (300, 3), (1, 1024)]
)
def test_groups_match_brute_force_for_any_dictionary_and_slice_size(
    frame, max_grams, words_per_slice
):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abü𝔷", k=rng.choice([1, 2, 3, 5, 8, 30, 31, 70])))
        for _ in range(150)
    ]
    words += ["international" + "".join(rng.choices("abcdef", k=3)) for _ in range(200)]
    for _ in range(400):
        word = rng.choice(words)
        position = rng.randrange(len(word) + 1)
        words.append(
            word[:position]
            + rng.choice(["", "a", "ü"])
            + word[position + rng.randrange(2) :]
            or "a"
        )
    counts = {word: 2 ** rng.randrange(8) for word in words}
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    counts_df = frame(list(counts.items()), SCHEMA)
    assert collect_sorted_rows(
        group_variants(counts_df, max_grams, words_per_slice)
    ) == build_expected_groups(counts, neighbours)
    assert len(gram_dictionary(counts_df, max_grams).grams) <= max_grams


def test_long_variant_chain_resolves_to_single_root(frame):
    result = group_variants(
        frame([("a" * (5 + step), 2**step) for step in range(63)], SCHEMA)
    )
    assert collect_sorted_rows(result.select("root").distinct()) == [("a" * 67,)]


def test_word_extraction_splits_on_non_letters_and_lowercases_only_ascii(frame):
    rows = [
        (1, "ÉCOLE école, Hello-hELLO;tiny 12hello3"),
        (2, None),
        (None, ""),
        *[(3, "HELLOłworld " * 100_000)] * 2,
    ]
    counts_df = count_words(
        extract_letter_runs(frame(rows, clash=("word", "run", "n"))),
        min_length=5,
        min_count=1,
    )
    assert dict(collect_sorted_rows(counts_df)) == Counter(
        {"École": 1, "école": 1, "hello": 200_003, "world": 200_000}
    )


def test_group_variants_handles_edge_case_rows(frame):
    long_word = "ab" * 100_000
    rows = [
        (None, 3),
        ("", 3),
        ("none", None),
        ("nine", 0),
        ("line", 2),
        ("line", 2),
        ("lane", 4),
        ("lone", 2),
    ]
    counts_df = frame(
        [*rows, (long_word, 9), (long_word[:777] + long_word[778:], 4)],
        SCHEMA,
        clash=("form", "root", "other", "own"),
    )
    assert collect_sorted_rows(group_variants(counts_df)) == [
        (long_word[:777] + long_word[778:], long_word, long_word, 4, 1, 9),
        (long_word, None, long_word, 9, 1, None),
        ("lane", None, "lane", 4, 2, None),
        ("line", None, "line", 4, 2, None),
        ("lone", "lane", "lane", 2, 2, 4),
    ]


def test_empty_input_returns_empty_result_with_expected_columns(frame):
    result = group_variants(count_words(extract_letter_runs(frame([]))))
    assert (
        result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result.isEmpty()
    )
