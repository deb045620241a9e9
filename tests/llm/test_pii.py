import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from txlake.llm import pii
from txlake.llm.pii import (
    SpanFinder,
    find_personal_data,
    mask_personal_data,
    train_span_model,
)
from txlake.llm.pii_patterns import Span, find_pattern_spans
from txlake.llm.pii_segments import Segments
from txlake.llm.semi_crf import SemiCrf, viterbi_decode, compute_marginals

# All names, addresses, numbers and credentials in this file are synthetic test data.
ENTITIES = [
    ("You can reach ", "ada dot byron at example dot org", " most days.", "email"),
    ("Send it to ", "bob.stone [at] example [dot] com", ".", "email"),
    ("The office is on ", "(555) 010-4477", ", until noon.", "phone"),
    ("Please call ", "555.010.4477", " today.", "phone"),
    ("We spoke with Dr. ", "Okafor", " about it.", "name"),
    ("Hello, my name is ", "Zed Quill", " and I build boats.", "name"),
    ("A letter from ", "Maria Velasco", " came.", "name"),
    ("hi, my name is ", "john smith", " and i need help", "name"),
    ("They moved to ", "42 Maple Street", " last year.", "address"),
    ("The form says ", "000-12-3456", " in ink.", "national_id"),
    ("Pay into ", "XX12 3456 7890 1234 5678 90", " soon.", "bank_account"),
    ("She was born on ", "12 March 1984", " in a small town.", "birth_date"),
    ("Log in with password=", "0a1b2c3d4e5f6a7b8c", " first.", "secret"),
]
NON_PII_TEXT = (
    "Version 2.10.3 came out on 12 March 1984 and cost $19.99, which is 15% more. See pp. 120-134 and figure 3.",
    "Licensed under CC BY-NC 4.0. Look at the dot above the line. Great Britain won 3 of 12 games at 10:30.",
)


@pytest.fixture(scope="module")
def finder(spark) -> SpanFinder:
    return SpanFinder(
        train_span_model(spark.createDataFrame([(None,), ("",)], "text string"))
    )


def reference_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(11)
    fragments = [
        *"@@..._+-( aé",
        "a.b",
        "1.2",
        "0",
        "255",
        "256",
        "0007",
        "+1",
        "4111 1111 1111 1111",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_pattern_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert (
        find_pattern_spans("a" * 10**6 + "@ " + "1" * 10**6 + " +1" + "(" * 10**6) == []
    )


def test_tokenization_matches_reference_regex():
    rng = random.Random(12)
    passages = [
        "".join(rng.choices("aZé漢7٣²_.@😀\u0301\0 \t\n\x1c\xa0", k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    segments = Segments(passages)
    for passage, start, stop in zip(
        passages, segments.passage_firsts, segments.passage_stops, strict=True
    ):
        token_spans = list(zip(segments.starts[start:stop], segments.ends[start:stop]))
        assert token_spans == [
            token.span() for token in re.finditer(r"[^\W_]+|\S", passage)
        ]


@pytest.mark.parametrize("seed", range(10))
def test_marginals_and_viterbi_match_brute_force(seed):
    segments = Segments(["A 1-2 B"])
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 2, (len(segments.firsts), 2))
    transitions = rng.normal(0, 1, (3, 3))

    def enumerate_paths(token: int) -> list[list[tuple]]:
        if token == segments.passage_stops[0]:
            return [[]]
        steps = [
            (c, label, segments.stops[c])
            for c in np.flatnonzero(segments.firsts == token)
            for label in (1, 2)
        ]
        return [
            [(c, label), *rest]
            for c, label, stop in [(None, 0, token + 1), *steps]
            for rest in enumerate_paths(stop)
        ]

    all_paths = enumerate_paths(segments.passage_firsts[0])
    segment_counts = np.zeros((len(all_paths), *scores.shape))
    transition_counts = np.zeros((len(all_paths), 3, 3))
    for path_idx, path in enumerate(all_paths):
        for candidate, label in filter(lambda step: step[1], path):
            segment_counts[path_idx, candidate, label - 1] = 1
        for prev_label, next_label in pairwise([0, *(label for _, label in path), 0]):
            transition_counts[path_idx, prev_label, next_label] += 1
    path_weights = np.exp(
        (segment_counts * scores).sum(axis=(1, 2))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )
    for marginals, counts in zip(
        compute_marginals(segments, scores, transitions),
        (segment_counts, transition_counts),
    ):
        assert np.allclose(marginals, np.average(counts, axis=0, weights=path_weights))
    best_path = [step for step in all_paths[path_weights.argmax()] if step[1]]
    assert (
        viterbi_decode(segments.firsts, segments.stops, scores, transitions)
        == best_path
    )


@pytest.mark.parametrize("before, entity, after, kind", ENTITIES)
def test_model_detects_entities_missed_by_patterns(finder, before, entity, after, kind):
    assert finder.spans(pa.array([before + entity + after])) == [
        [(kind, len(before), len(before + entity), False)]
    ]


def test_ignores_non_pii_numbers_and_capitalized_words(finder):
    assert finder.spans(pa.array(NON_PII_TEXT)) == [[], []]


def test_default_model_detects_unseen_names_after_cue_with_few_false_positives(finder):
    names = product(
        ("Kevin", "Keisha", "Yusuf", "Ingrid", "Mei"),
        ("Brown", "Okafor", "Lindqvist", "Tanaka"),
    )
    templates = (
        "A letter from {} came.",
        "It was written by {}.",
        "We had lunch with {} on the pier.",
        "I met {} there.",
    )
    positives = [
        template.format(" ".join(name)) for name in names for template in templates
    ]
    negatives = [
        template.format(phrase)
        for phrase in ("New York", "South Wales", "Paris", "a mayor")
        for template in templates[:3]
    ]
    recall, false_positive_rate = (
        np.mean(list(map(bool, finder.spans(pa.array(texts)))))
        for texts in (positives, negatives)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.2


def test_fit_learns_lowercase_entities_and_rejects_misaligned_spans():
    names = ("tariq bello", "ingrid van solheim")
    examples = [
        (f"so this is {name}, hi", [Span("name", 11, 11 + len(name))]) for name in names
    ]
    model = SemiCrf.fit([*examples, ("and so on and so on, hi", [])] * 100)
    assert model.plain_run == 3
    assert SpanFinder(model).spans(pa.array(["so this is keisha okafor, hi"])) == [
        [("name", 11, 24, False)]
    ]
    with pytest.raises(ValueError, match="from a word to a word"):
        SemiCrf.fit([("half a word", [Span("name", 0, 2)])])


def test_viterbi_ties_prefer_no_entity_then_first_candidate():
    starts = np.array([0, 0, 1, 5])
    stops = np.array([2, 3, 3, 6])
    transitions = np.zeros((3, 3))
    assert viterbi_decode(
        starts, stops, np.array([[1.0, 1], [1, 1], [1, 1], [0, 0]]), transitions
    ) == [(0, 1)]


def test_spans_are_independent_of_passage_size(finder, monkeypatch):
    rng = random.Random(5)
    fragments = [
        *("".join(entity[:3]) for entity in ENTITIES),
        *["Maria", "Anna", "Dr.", "555-010-4477"] * 9,
    ]
    line = pa.array([" ".join(rng.choices(fragments, k=300))])
    expected = finder.spans(line)
    monkeypatch.setattr(pii, "_PASSAGE_CHARS", 11)
    assert len(expected[0]) > 100 and finder.spans(line) == expected


@pytest.fixture(scope="module")
def name_finder() -> SpanFinder:
    names = ("Tariq Bello", "Ingrid Solheim", "DR. BELLO")
    examples = [
        (f"A letter from {name} came.", [Span("name", 14, 14 + len(name))])
        for name in names
    ]
    return SpanFinder(SemiCrf.fit([*examples, ("and so on and so on", [])] * 100))


@pytest.mark.parametrize("name", ["Keisha Okafor", "DR. OKAFOR"])
@pytest.mark.parametrize("before", ["", "7 " + "and so on " * 30])
def test_retrained_model_detects_names_without_nearby_digit_or_cue(
    name_finder, before, name
):
    text = f"{before}A letter from {name} came."
    assert name_finder.spans(pa.array([text])) == [
        [("name", text.index(name), text.index(" came"), False)]
    ]


def test_long_line_yields_each_span_once_regardless_of_split_point(name_finder):
    texts = [
        " " * offset + "A letter from Keisha Okafor came. " * 600
        for offset in range(34)
    ]
    expected = [
        [("name", *match.span(), False) for match in re.finditer("Keisha Okafor", text)]
        for text in texts
    ]
    assert name_finder.spans(pa.array([*texts, " \n\t", "?!"])) == [*expected, [], []]


def test_detects_and_masks_pii_in_every_row_without_truncation(frame, finder):
    long_text = "😀 step 7 and\n" * 5000 + "page 12, " * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.io"),
        (None, "é a@b.io"),
        (3, long_text + "call (555) 010-4477 or 10.0.0.1"),
    ]
    docs = frame(rows, clash=("spans", "kind"))
    assert [row.spans for row in find_personal_data(docs, finder).collect()] == [
        [],
        [],
        *[[("email", 2, 8, True)]] * 2,
        [
            ("ip", len(long_text) + 23, len(long_text) + 31, True),
            ("phone", len(long_text) + 5, len(long_text) + 19, False),
        ],
    ]
    masked = [row.text for row in mask_personal_data(docs, finder).collect()]
    assert masked == [
        None,
        "",
        "é <email>",
        "é <email>",
        long_text + "call <phone> or <ip>",
    ]
    assert find_personal_data(frame([]), finder).collect() == []
    assert "name" in train_span_model(frame([]), n_examples=100).kinds
