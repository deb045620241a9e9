import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from txlake.llm import sentence_svm
from txlake.llm.sentences import (
    MAX_SENTENCE_WORDS,
    split_training_sentences,
    split_sentences,
)
from txlake.llm.string_kernel import DECAY, DEGREE, MAX_GAP, SubsequenceKernel
from txlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

# The sentences and insults in this file are synthetic test data.
NEUTRAL_WORDS = "you we are the a good morning idea student garden paths letter river window today thanks for more".split()
INSULTS = ("idiot", "stupid", "pathetic")


def make_labelled_sentences(count: int) -> list[tuple[str, int]]:
    rng, sentences = random.Random(10), []
    for i in range(count):
        words = rng.choices(NEUTRAL_WORDS, k=rng.randint(2, 9)) + [
            rng.choice(INSULTS)
        ] * (i % 3 == 0)
        sentences.append(
            (" ".join(rng.sample(words, len(words))) + ".", int(i % 3 == 0))
        )
    return sentences


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    texts, labels = zip(*make_labelled_sentences(600))
    return ToxicityModel.fit(pa.array(texts), labels)


def test_subsequence_kernel_matches_reference_implementation():
    def extract_features(word: str) -> Counter:
        padded, counts = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            counts[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2) * (
                k - i - 2 <= MAX_GAP
            )
        return counts

    def reference_kernel(a: Counter, b: Counter) -> float:
        return (
            sum(a[key] * b[key] for key in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        ) ** DEGREE

    words = [
        "a",
        "aa",
        "aaaaaa",
        "banana",
        "bananas",
        "bandana",
        "señor",
        "senor",
        "ab",
        "ba",
    ]
    expected = [
        [reference_kernel(extract_features(a), extract_features(b)) for b in words[2:7]]
        for a in words
    ]
    assert np.allclose(SubsequenceKernel(words[2:7]).matrix(words), expected, atol=1e-6)


def test_detects_obfuscated_insults(model):
    obfuscated = [
        "you IDIOT",
        "you idi7ot",
        "you stuupid",
        "you s.t.u.p.i.d",
        "you i d i o t",
        "we are pathqetic",
    ]
    non_toxic = [
        "good idea student",
        "a sympathy letter",
        "the idiom",
        "studio paths",
        "a b c d e",
    ]
    assert min(model.scorer()(pa.array(obfuscated)).to_pylist()) >= 0.7
    assert max(model.scorer()(pa.array(non_toxic)).to_pylist()) < 0.3


def test_long_sentence_margin_is_max_over_sliding_windows():
    rng = random.Random(1)
    word_lists = [
        rng.choices(NEUTRAL_WORDS, k=length) for length in (1, 23, 24, 25, 200, 3, 90)
    ]
    sentences = split_sentences(
        pa.array([" ".join(word * 2 for word in words) for words in word_lists])
    )
    word_margins = {word: rng.gauss() for word in sentences.vocabulary.to_pylist()}
    sentence_windows = [
        [
            words[n:][:MAX_SENTENCE_WORDS]
            for n in range(max(len(words) - MAX_SENTENCE_WORDS, 0) + 1)
        ]
        for words in word_lists
    ]
    expected = [
        max(sum(word_margins[word * 2] for word in set(window)) for window in windows)
        for windows in sentence_windows
    ]
    assert np.allclose(
        sentences.best_runs(np.array(list(word_margins.values()))), expected
    )


def test_score_is_independent_of_insult_offset_in_long_sentence(model):
    texts = [
        "good " * offset + "stupid i d i o t" + " good" * (150 - offset)
        for offset in range(30, 100)
    ]
    (score,) = set(model.scorer()(pa.array(texts)).to_pylist())
    assert score >= 0.7


def test_scores_every_row_without_truncating_text(frame, model):
    prose = "Thanks for the letter. " * 30_000
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "?!"),
        (4, "good"),
        (4, "good"),
        (5, prose),
        (6, "x" * 300_000),
    ]
    toxic_rows = [(7, prose + "You stupid pathetic idiot."), (None, "idiot")]
    docs = frame(clean_rows + toxic_rows, clash=("score", "toxic"))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[4] == scores[5]
        and all(0 <= score <= 1 for score in scores)
    )
    assert list(map(tuple, drop_toxic(docs, model).collect())) == [
        (*row, "mine", "mine") for row in clean_rows
    ]
    assert score_toxicity(frame([]), model).collect() == []


def test_trains_from_document_level_labels(frame):
    sentences = make_labelled_sentences(1500)
    non_toxic = [text for text, label in sentences if not label]
    rows = [
        (n, " ".join([*non_toxic[3 * n : 3 * n + 3], text]))
        for n, (text, _) in enumerate(sentences[:300])
    ]
    labels = [(n, label) for n, (_, label) in enumerate(sentences[:200])]
    docs = frame([*rows, (300, None), (None, "no id")], clash=("toxic", "n_bytes"))
    dirty_labels_df = frame(
        [*labels, labels[0], (300, 1), (None, 1), (1, None), (999, 1)],
        "doc_id bigint, toxic int",
    )
    retained_ids = {
        row.doc_id
        for row in drop_toxic(docs, train_toxicity(docs, dirty_labels_df)).collect()
    }
    assert retained_ids == {
        n for n, (_, label) in enumerate(sentences[:300]) if not label
    } | {300, None}


def test_svm_matches_fit_on_all_sentences(monkeypatch):
    original_fit = sentence_svm._fit_sentences
    fit_calls = []
    monkeypatch.setattr(
        sentence_svm,
        "_fit_sentences",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    texts = [text for text, _ in make_labelled_sentences(12_000)]
    # The labels are independent of the text, so nearly every sentence falls inside the margin.
    is_positive = np.arange(len(texts)) % 4 == 0
    svm = sentence_svm.fit_svm(
        pa.array(texts), is_positive, np.zeros(len(texts), bool), 24, 1.0, 0
    )
    examples, signs, landmarks, cost, _ = fit_calls[-1]
    assert (signs > 0).sum() == 2 * 3000
    all_examples = pa.concat_arrays(
        [
            examples[:6000],
            split_training_sentences(pa.array(texts)).as_lists(
                np.flatnonzero(~is_positive)
            ),
        ]
    )
    reference_svm = original_fit(
        all_examples, np.repeat([1.0, -1.0], [6000, 9000]), landmarks, cost
    )
    assert np.allclose(
        [*svm.coefficients, svm.bias],
        [*reference_svm.coefficients, reference_svm.bias],
        atol=1e-4,
    )


def test_svm_matches_exact_kernel_svm_when_all_words_are_landmarks():
    texts, labels = zip(*make_labelled_sentences(60))
    sentences = [sorted(set(text[:-1].split())) for text in texts]
    words = [*NEUTRAL_WORDS, *INSULTS]
    bag_of_words = np.array([np.isin(words, sentence) for sentence in sentences])
    signs = 2.0 * np.array(labels) - 1
    gram_matrix = (
        bag_of_words @ SubsequenceKernel(words).matrix(words) @ bag_of_words.T + 1
    )
    # Coordinate ascent on the dual of the squared hinge loss.
    hessian = np.outer(signs, signs) * gram_matrix + np.eye(60) / 2
    duals = np.zeros(60)
    for i in list(range(60)) * 3000:
        duals[i] = max(duals[i] + (1 - hessian[i] @ duals) / hessian[i, i], 0)
    svm = sentence_svm._fit_sentences(pa.array(sentences), signs, words, 1.0)
    assert np.allclose(
        bag_of_words @ svm.word_margins(pa.array(words)) + svm.bias,
        gram_matrix @ (duals * signs),
        atol=1e-3,
    )


def test_scores_match_reference_implementation(model):
    def reference_score(sentences: list[str]) -> float:
        margin_sums = [
            model.machine.word_margins(pa.array(list(set(text[:-1].split())))).sum()
            for text in sentences
        ]
        highest, *others = sorted(margin_sums, reverse=True)
        features = [
            1,
            highest + model.machine.bias,
            sum(max(margin_sum, 0) for margin_sum in others[:2]),
            math.log(len(margin_sums)),
        ]
        return 1 / (1 + math.exp(-model.curve @ features))

    documents = [
        [text for text, _ in make_labelled_sentences(90)[start : start + 1 + start % 7]]
        for start in range(80)
    ]
    assert np.allclose(
        model.scorer()(pa.array(map(" ".join, documents))),
        list(map(reference_score, documents)),
        atol=1e-5,
    )


def test_memory_does_not_grow_with_noisy_examples(monkeypatch):
    monkeypatch.setattr(sentence_svm, "FEATURE_BYTES", 1 << 19)
    rng = np.random.default_rng(1)
    words = [f"w{i**3}" for i in range(120)]
    peak_bytes = []
    for count in (2000, 16_000):
        sentences = pa.array(rng.choice(words, (count, 4)).tolist())
        signs = rng.choice([-1.0, 1.0], count)
        tracemalloc.start()
        sentence_svm._fit_sentences(sentences, signs, words, 1.0)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < peak_bytes[0] + (1 << 20)


def test_sentence_limits_are_passed_to_svm(frame):
    texts, labels = zip(*make_labelled_sentences(90))
    training_dfs = frame(list(enumerate(texts))), frame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    )
    toxic_capped_model = train_toxicity(*training_dfs, max_toxic_sentences=1)
    harmless_capped_model = train_toxicity(*training_dfs, max_harmless_sentences=1)
    assert toxic_capped_model.machine.bias < harmless_capped_model.machine.bias
    with pytest.raises(ValueError, match="at least 1"):
        train_toxicity(*training_dfs, max_toxic_sentences=0)


def test_long_document_does_not_exhaust_class_sampling_budget(frame):
    texts, labels = map(list, zip(*make_labelled_sentences(300)))
    labels_df = frame(list(enumerate(labels)), "doc_id bigint, toxic int")
    first_sampled_id = (
        labels_df.filter("toxic = 1")
        .selectExpr("min_by(doc_id, xxhash64(0, doc_id))")
        .first()[0]
    )
    texts[first_sampled_id] = "You idiot. " * 909
    model = train_toxicity(frame(list(enumerate(texts))), labels_df, max_bytes=30_000)
    assert (
        min(
            model.scorer()(
                pa.array([f"we are {insult}" for insult in INSULTS])
            ).to_pylist()
        )
        >= 0.7
    )


def test_model_without_training_data_predicts_non_toxic(frame):
    docs = frame([(1, "you idiot")])
    assert (
        score_toxicity(
            docs, train_toxicity(docs, frame([], "doc_id bigint, toxic int"))
        )
        .first()
        .score
        < 0.05
    )
    model_without_docs = train_toxicity(
        frame([]), frame([(1, 1)], "doc_id bigint, toxic int")
    )
    assert score_toxicity(docs, model_without_docs).first().score < 0.05
