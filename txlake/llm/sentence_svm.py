"""Sentence-level support vector machine with a subsequence string kernel and Nyström approximation.

The kernel of two sentences is the sum of the subsequence kernels of their distinct words. It is approximated in the
span of a few hundred landmark words (Williams and Seeger, 2001), where the model is linear. A sentence's margin is
therefore a sum over its words, and scoring a corpus costs one kernel row per distinct word.

Training takes labelled texts. Labels of multi-sentence texts are propagated as in multiple-instance learning: all
sentences of a negative text are negative. In a positive text, the positive sentences are those containing a word that
is significantly associated with positive texts or, if there are none, the highest-scoring sentence. Each is augmented
with a copy that has a character inserted into that word, so the model generalises to obfuscated spellings.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlake.llm.sentences import Sentences, distinct_pairs, split_training_sentences
from txlake.llm.string_kernel import SubsequenceKernel

STEM_LENGTHS = (5, 4)
# Assumed frequency of a discriminative word in negative texts, relative to any other word.
NOISE_RATE = 0.02
# Hard negatives added per pass, and the number of passes that select landmarks. Later passes add the remaining
# negatives that violate the margin.
NEGATIVES_PER_PASS = 2000
TRAINING_PASSES = 3
FEATURE_BYTES = 64 << 20
_SENTENCES_PER_BLOCK = 500
_INSERTION_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789"


@dataclass(frozen=True)
class SentenceSvm:
    """A trained SVM. A sentence's margin is `bias` plus the kernel expansion of each of its words."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float

    def word_margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of a sentence."""
        return self.kernel.expansion(
            words.to_numpy(zero_copy_only=False), self.coefficients
        )


class _NystromFeatures:
    """Nyström features of sentences plus an intercept column, computed in blocks.

    Blocks are cached up to `FEATURE_BYTES` and the rest are recomputed on each use, so memory usage doesn't grow with
    the number of sentences.
    """

    def __init__(self, sentences: pa.ListArray, landmarks: list[str]):
        self.kernel = SubsequenceKernel(landmarks)
        self._sentences = sentences
        self._remembered = {}
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel.matrix(landmarks).astype(float)
        )
        self.whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _compute(self, sentences: pa.ListArray) -> np.ndarray:
        words = sentences.flatten().dictionary_encode()
        offsets = sentences.offsets.to_numpy()
        kernel_rows = self.kernel.matrix(words.dictionary.to_pylist())[
            words.indices.to_numpy()
        ]
        sums = np.add.reduceat(kernel_rows, offsets[:-1] - offsets[0])
        return np.column_stack([sums @ self.whitening, np.ones(len(sums))]).astype(
            np.float32
        )

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self._sentences), _SENTENCES_PER_BLOCK):
            rows = slice(start, start + _SENTENCES_PER_BLOCK)
            block = (
                self._remembered[start]
                if start in self._remembered
                else self._compute(self._sentences[rows])
            )
            if rows.stop * block[0].nbytes <= FEATURE_BYTES:
                self._remembered[start] = block
            yield rows, block


def _solve_primal_svm(
    features: _NystromFeatures, signs: np.ndarray, cost: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise |w|²/2 + cost * squared hinge loss with Newton steps on the support vectors (Chapelle, 2007)."""

    def compute_newton_step(w: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective and the Newton step at `w`, accumulating the normal equations block by block."""
        objective = w @ w / 2
        hessian = np.eye(len(w)) / (2 * cost)
        rhs = np.zeros(len(w))
        for rows, block in features.blocks():
            slack = np.maximum(1 - signs[rows] * (block @ w), 0)
            support_vectors = block[slack > 0].astype(float)
            objective += cost * slack @ slack
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.T @ signs[rows][slack > 0]
        return objective, np.linalg.solve(hessian, rhs) - w

    best_objective, step = compute_newton_step(weights)
    while np.abs(step).max() >= 1e-6:
        objective, next_step = compute_newton_step(weights + step)
        if objective < best_objective:
            weights = weights + step
            best_objective = objective
            step = next_step
        else:
            step /= 2
    return weights


def _fit_sentences(
    sentences: pa.ListArray,
    signs: np.ndarray,
    landmarks: list[str],
    cost: float,
    near: SentenceSvm | None = None,
) -> SentenceSvm:
    """Fit an SVM on labelled sentences in the span of the landmarks, warm-starting from the model `near` if given."""
    features = _NystromFeatures(sentences, landmarks)
    weights = np.zeros(features.whitening.shape[1] + 1)
    if near:
        weights = np.append(
            near.word_margins(pa.array(landmarks)) @ features.whitening, near.bias
        )
    weights = _solve_primal_svm(features, signs, cost, weights)
    return SentenceSvm(
        features.kernel, features.whitening @ weights[:-1], float(weights[-1])
    )


def _compute_trigram_novelty(
    sentences: Sentences, word_text_ids: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's word trigrams that are first occurrences in the corpus."""
    words = sentences.words.astype(np.int64)
    n_vocab = len(sentences.vocabulary)
    first_idx = np.unique(
        (words * n_vocab + np.roll(words, 1)) * n_vocab + np.roll(words, 2),
        return_index=True,
    )[1]
    word_counts = np.bincount(word_text_ids)
    return np.bincount(
        word_text_ids[first_idx], minlength=len(word_counts)
    ) / np.maximum(word_counts, 1)


def _compute_log_likelihood_ratios(
    sentences: Sentences, is_positive: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio that each word, or its stem, is specific to positive texts.

    Duplicate texts are down-weighted.
    """
    word_text_ids = np.repeat(sentences.texts, sentences.lengths)
    weights = _compute_trigram_novelty(sentences, word_text_ids) ** 3
    ratios = []
    for length in (None, *STEM_LENGTHS):
        word_to_stem = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        text_ids, stem_ids = distinct_pairs(
            word_text_ids, word_to_stem[sentences.words], len(word_to_stem)
        )
        pos_counts = np.bincount(
            stem_ids, weights[text_ids] * is_positive[text_ids], len(word_to_stem)
        )
        neg_counts = np.bincount(
            stem_ids, weights[text_ids] * ~is_positive[text_ids], len(word_to_stem)
        )
        base_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
        alt_rate = 1 - (1 - base_rate) * NOISE_RATE
        ratios.append(
            (
                pos_counts * np.log(alt_rate / base_rate)
                + neg_counts * np.log(NOISE_RATE)
            )[word_to_stem]
        )
    return reduce(
        lambda acc, ratio: np.where(ratio < 0, ratio, np.maximum(acc, ratio)),
        reversed(ratios),
    )


def _insert_random_char(
    words: list[str], word_idx: int, rng: np.random.Generator
) -> list[str]:
    """Return a copy of the sentence with a random character inserted into the word at `word_idx`."""
    word = words[word_idx]
    position = rng.integers(1, max(len(word), 2))
    perturbed = (
        word[:position]
        + _INSERTION_CHARS[rng.integers(len(_INSERTION_CHARS))]
        + word[position:]
    )
    return [*words[:word_idx], perturbed, *words[word_idx + 1 :]]


def _select_top_k(candidates: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _select_positive_examples(
    sentences: Sentences,
    is_positive: np.ndarray,
    rng: np.random.Generator,
    max_sentences: int | None,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the positive sentences with their augmented copies, and their discriminative words by frequency."""
    word_scores = _compute_log_likelihood_ratios(sentences, is_positive)
    sentence_scores = np.maximum.reduceat(
        word_scores[sentences.words], sentences.starts
    )
    is_selected = (sentence_scores > np.log(len(word_scores))) | (
        sentences.ranks(sentence_scores) == 0
    )
    examples, keyword_ids = [], []
    for sentence_id in rng.permutation(
        np.flatnonzero(is_selected & is_positive[sentences.texts])
    )[:max_sentences]:
        words = sentences.spelt(sentence_id)
        start = sentences.starts[sentence_id]
        keyword_position = word_scores[
            sentences.words[start : start + len(words)]
        ].argmax()
        examples += [
            " ".join(words),
            " ".join(_insert_random_char(words, keyword_position, rng)),
        ]
        keyword_ids.append(sentences.words[start + keyword_position])
    counts = np.bincount(keyword_ids)
    return pc.split_pattern(pa.array(examples), " "), _select_top_k(
        np.flatnonzero(counts), counts, len(counts)
    )


def fit_svm(
    texts: pa.Array,
    is_positive: np.ndarray,
    is_held_out: np.ndarray,
    n_landmarks: int,
    cost: float,
    seed: int,
    max_positive_sentences: int | None = None,
    max_negative_sentences: int | None = None,
) -> SentenceSvm:
    """Fit an SVM on labelled texts. If only one class has words, return a constant model biased towards that class.

    Up to half of the landmarks are the discriminative words of the positive sentences. Each initial pass mines hard
    negatives, adding the highest-scoring words of negative texts as landmarks and the highest-scoring sentences as
    examples. Negative texts flagged by `is_held_out` help to select the discriminative words but are not trained on.

    Further passes add the negative sentences that violate the margin, worst first, until none remain. The others have
    zero loss, so the result is the same as training on all of them. `max_positive_sentences` and
    `max_negative_sentences`, if set, limit each class to a random sample of that size.
    """
    sentences = split_training_sentences(texts)
    positive_mask = is_positive[sentences.texts]
    negative_mask = ~(is_positive | is_held_out)[sentences.texts]
    if not (positive_mask.any() and negative_mask.any()):
        return SentenceSvm(
            SubsequenceKernel([]), np.zeros(0), 0.1 if positive_mask.any() else -1.0
        )
    rng = np.random.default_rng(seed)
    examples, keyword_ids = _select_positive_examples(
        sentences, is_positive, rng, max_positive_sentences
    )
    n_positive = len(examples)
    landmarks = keyword_ids[: n_landmarks // 2]
    negative_pool = np.sort(
        rng.permutation(np.flatnonzero(negative_mask))[:max_negative_sentences]
    )
    word_pool = np.flatnonzero(
        np.bincount(sentences.words[np.repeat(negative_mask, sentences.lengths)])
    )
    initial_kernel = SubsequenceKernel(sentences.vocabulary.take(landmarks).to_pylist())
    model = SentenceSvm(initial_kernel, np.ones(len(landmarks)), 0.0)
    for n_passes in itertools.count():
        word_margins = model.word_margins(sentences.vocabulary)
        sentence_scores = sentences.sums(word_margins)
        if n_passes < TRAINING_PASSES:
            word_pool = np.setdiff1d(word_pool, landmarks, assume_unique=True)
            landmarks = np.append(
                landmarks,
                _select_top_k(
                    word_pool, word_margins, n_landmarks // 2 // TRAINING_PASSES
                ),
            )
            hard_negatives = _select_top_k(
                negative_pool, sentence_scores, NEGATIVES_PER_PASS
            )
        elif len(
            margin_violators := negative_pool[
                sentence_scores[negative_pool] + model.bias > -1
            ]
        ):
            hard_negatives = _select_top_k(
                margin_violators, sentence_scores, len(examples) // 2
            )
        else:
            break
        negative_pool = np.setdiff1d(negative_pool, hard_negatives, assume_unique=True)
        examples = pa.concat_arrays([examples, sentences.as_lists(hard_negatives)])
        signs = np.where(np.arange(len(examples)) < n_positive, 1.0, -1.0)
        landmark_words = sentences.vocabulary.take(landmarks).to_pylist()
        model = _fit_sentences(
            examples, signs, landmark_words, cost, model if n_passes else None
        )
    return model
