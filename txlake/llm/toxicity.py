"""Document toxicity scoring with the string-kernel SVM from `sentence_svm`.

The SVM computes a margin for each sentence. Platt scaling (Platt, 1999) maps the top margins and the document length
to a probability. Length is included because a long non-toxic text is more likely to contain a false-positive sentence.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from txlake.functions.common import named
from txlake.llm.batches import (
    MemoizedFunction,
    with_memory_release,
    apply_text_kernel,
    iter_slices,
    sanitize_text,
)
from txlake.llm.documents import downsample_by_hash
from txlake.llm.sentence_svm import SentenceSvm, fit_svm
from txlake.llm.sentences import split_sentences
from txlake.llm.string_kernel import SubsequenceKernel
from txlake.sources.scratch import materialize, scratch_scope

# The prior weights only a text's highest margin. Ordered like the columns of `_compute_margin_features`.
CALIBRATION_PRIOR = np.array([0.0, 4.0, 0.0, 0.0])
PRIOR_STRENGTH = 0.5

# Texts larger than this fraction of their class's byte budget are sampled last, from the remaining budget.
LONG_TEXT_SHARE = 1 / 16

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "weights": _FLOAT_LIST_TYPE,
        "bias": "double",
        "curve": _FLOAT_LIST_TYPE,
    }
)


def _compute_margin_features(
    texts: pa.Array, word_margins: Callable[[pa.Array], np.ndarray], bias: float
) -> np.ndarray:
    """Return the calibration features for each text, or all zeros for a text with no words.

    The columns are an intercept, the highest sentence margin, the sum of the next two sentence scores (excluding
    the bias and clipped at 0), and the log of the sentence count.
    """
    sentences = split_sentences(texts)
    scores = sentences.best_runs(word_margins(sentences.vocabulary))
    ranks = sentences.ranks(scores)
    terms = (
        ranks == 0,
        (ranks == 0) * (scores + bias),
        np.isin(ranks, (1, 2)) * np.maximum(scores, 0),
        ranks > 0,
    )
    has_words, max_margin, next_two_sum, n_other = (
        np.bincount(sentences.texts, term, len(texts)) for term in terms
    )
    return np.column_stack([has_words, max_margin, next_two_sum, np.log1p(n_other)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_calibration_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression regularized towards the prior.

    Uses the variational updates of Jaakkola and Jordan (2000), which decrease the loss monotonically.
    """
    weights = CALIBRATION_PRIOR
    for _ in range(500):
        log_odds = np.maximum(np.abs(features @ weights), 1e-6)
        curvature = (features.T * (np.tanh(log_odds / 2) / (2 * log_odds))) @ features
        rhs = features.T @ (labels - 0.5) + PRIOR_STRENGTH * CALIBRATION_PRIOR
        weights = np.linalg.solve(
            curvature + PRIOR_STRENGTH * np.eye(len(weights)), rhs
        )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and its calibration curve. Model size depends only on the number of landmarks."""

    machine: SentenceSvm
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: Sequence[int],
        n_landmarks: int = 384,
        cost: float = 1.0,
        seed: int = 0,
        max_toxic_sentences: int | None = None,
        max_harmless_sentences: int | None = None,
    ) -> "ToxicityModel":
        """Train on sentences or documents labelled 0 or 1, holding out half of the non-toxic ones for calibration."""
        labels = np.asarray(labels, np.int64)
        holdout_mask = (labels == 0) & (np.cumsum(labels == 0) % 2 == 0)
        sentence_limits = max_toxic_sentences, max_harmless_sentences
        svm = fit_svm(
            texts, labels == 1, holdout_mask, n_landmarks, cost, seed, *sentence_limits
        )
        word_margins = MemoizedFunction(svm.word_margins)
        features = np.vstack(
            [
                _compute_margin_features(batch, word_margins, svm.bias)
                for batch in iter_slices(texts)
            ]
        )
        return cls(svm, _fit_calibration_curve(features, labels))

    def as_row(self) -> dict:
        """Serialize the model to a dict matching `MODEL_SCHEMA`, e.g. to store it in a table."""
        kernel = self.machine.kernel
        weights = self.machine.coefficients.tolist()
        bias = self.machine.bias
        return {
            "landmarks": kernel.landmarks,
            "weights": weights,
            "bias": bias,
            "curve": self.curve.tolist(),
        }

    @classmethod
    def from_row(cls, row: Row | dict) -> "ToxicityModel":
        """Deserialize a model from the output of `as_row`."""
        svm = SentenceSvm(
            SubsequenceKernel(row["landmarks"]), np.array(row["weights"]), row["bias"]
        )
        return cls(svm, np.array(row["curve"]))

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that scores texts and caches word margins across calls."""
        word_margins = MemoizedFunction(self.machine.word_margins)

        def score(texts: pa.Array) -> pa.Array:
            features = _compute_margin_features(texts, word_margins, self.machine.bias)
            return pa.array(features[:, 0] * _sigmoid(features @ self.curve))

        return score


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample whole labelled texts in pseudorandom order, at most `max_texts` per class.

    The toxic class gets one third of the `max_bytes` budget and the non-toxic class gets the rest.
    """
    doc_labels = (
        labels.where("CAST(toxic AS INT) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(toxic="max(int(toxic))"))
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        *named(n_bytes="sum(octet_length(text) + 1)")
    )
    labelled = materialize(
        doc_labels.join(doc_sizes.where(f"n_bytes <= {max_bytes // 3}"), "doc_id")
    )
    sort_keys = (xxhash64(lit(seed), "doc_id"), "doc_id")

    def cumulative_bytes(byte_budget: int) -> Column:
        size_sort_key = greatest("n_bytes", lit(int(byte_budget * LONG_TEXT_SHARE)))
        return F.sum("n_bytes").over(
            Window.partitionBy("toxic").orderBy(size_sort_key, *sort_keys)
        )

    toxic, harmless = (
        downsample_by_hash(labelled.where(f"toxic = {label}"), max_texts, sort_keys[0])
        .orderBy(*sort_keys)
        .limit(max_texts)
        .withColumn("bytes_so_far", cumulative_bytes(byte_budget))
        .where(f"bytes_so_far <= {byte_budget}")
        for label, byte_budget in ((1, max_bytes // 3), (0, max_bytes * 2 // 3))
    )
    sampled_labels = broadcast(toxic.union(harmless).select("doc_id", "toxic"))
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return (
        sample.repartition(1)
        .sortWithinPartitions(*sort_keys, "text")
        .select(sanitize_text().alias("text"), "toxic")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 50_000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
    max_toxic_sentences: int | None = None,
    max_harmless_sentences: int | None = None,
) -> ToxicityModel:
    """Train a model on the texts in `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Training runs in a single task on a deterministic sample of at most `max_texts` texts per class and `max_bytes`
    in total. Null labels, ids and texts are ignored, and conflicting labels resolve to 1. Without toxic examples,
    the model scores every text close to 0.

    Very long texts are sampled last so that they can't displace the rest of their class. The number of training
    sentences has no separate limit unless `max_toxic_sentences` or `max_harmless_sentences` is set.
    """
    sentence_limits = {
        "max_toxic_sentences": max_toxic_sentences,
        "max_harmless_sentences": max_harmless_sentences,
    }
    if any(limit is not None and limit < 1 for limit in sentence_limits.values()):
        raise ValueError("A bound on sentences must be at least 1.")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            texts, toxic = pa.concat_batches(all_batches).columns
            model = ToxicityModel.fit(
                texts, toxic.to_numpy(), seed=seed, **sentence_limits
            )
            yield pa.RecordBatch.from_pylist([model.as_row()], MODEL_SCHEMA)

    with scratch_scope(docs.sparkSession):
        sample = _sample_training_texts(docs, labels, max_texts, max_bytes, seed)
        model_rows = sample.mapInArrow(
            with_memory_release(fit_partition), from_arrow_schema(MODEL_SCHEMA)
        ).collect()
    return (
        ToxicityModel.from_row(model_rows[0])
        if model_rows
        else ToxicityModel.fit(pa.array([], pa.string()), [])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed only from each row's full, untruncated `text`.

    Null and blank texts score 0. All rows, including duplicates, and all other columns are preserved; an existing
    `score` column is replaced. Empty input gives empty output. No shuffle is required.
    """
    return docs.withColumn("score", apply_text_kernel(model.scorer(), "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_toxicity` score is below `threshold`."""
    return docs.where(apply_text_kernel(model.scorer(), "double") < threshold)
