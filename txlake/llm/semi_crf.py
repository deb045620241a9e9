"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the candidate segments of passages.

A segmentation splits a passage into entities of bounded length and single *outside* (non-entity) tokens. Its score
is the sum of each entity's feature weights for its kind, plus a transition weight for each pair of adjacent labels.
Training maximises the likelihood of the gold segmentations. Decoding finds the highest-scoring segmentation,
predicting entity boundaries and kinds jointly.

The number of consecutive plain words (lowercase and not in a gazetteer) in an entity is capped at the maximum seen in
the training spans. Prose consists mostly of plain words, so this cap determines the cost of decoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlake.llm.pii_patterns import Span
from txlake.llm.pii_segments import Segments

OUTSIDE_LABEL = 0
LEARNING_RATE = 0.5
_PASSAGES_PER_BATCH = 100

Example = tuple[str, Sequence[Span]]


def _group_indices(values: np.ndarray, n_groups: int) -> list[np.ndarray]:
    order = np.argsort(values, kind="stable")
    return np.split(order, np.searchsorted(values[order], np.arange(1, n_groups)))


def _log_matmul(log_rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = np.nan_to_num(log_rows.max(axis=1, keepdims=True), neginf=0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(log_rows - row_max) @ matrix) + row_max


def compute_marginals(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (candidate, kind) pair and the expected count of each transition.

    Runs the forward-backward algorithm in log space, vectorized across passages. `alpha[t, p, y]` sums over the
    segmentations of passage p's first t tokens that end in label y, and `alpha_in` sums over those followed by a
    transition into y. `beta` and `beta_out` are their backward counterparts.
    """
    passage = segments.passages[segments.firsts]
    first, stop = (
        positions - segments.passage_firsts[passage]
        for positions in (segments.firsts, segments.stops)
    )
    lengths = segments.passage_stops - segments.passage_firsts
    max_length = lengths.max()
    passage_indices = np.arange(len(lengths))
    exp_transitions = np.exp(transitions)
    alpha, alpha_in, beta, beta_out = np.full(
        (4, max_length + 2, len(lengths), len(transitions)), -np.inf
    )

    for t, candidates in enumerate(_group_indices(stop, max_length + 1)):
        alpha[t, :, OUTSIDE_LABEL] = alpha_in[t - 1, :, OUTSIDE_LABEL] if t else 0
        np.logaddexp.at(
            alpha[t, :, 1:],
            passage[candidates],
            alpha_in[first[candidates], passage[candidates], 1:] + scores[candidates],
        )
        alpha_in[t] = _log_matmul(alpha[t], exp_transitions)
    for t, candidates in reversed(
        list(enumerate(_group_indices(first, max_length + 1)))
    ):
        beta[t, :, OUTSIDE_LABEL] = np.where(
            lengths == t, 0, beta_out[t + 1, :, OUTSIDE_LABEL]
        )
        np.logaddexp.at(
            beta[t, :, 1:],
            passage[candidates],
            beta_out[stop[candidates], passage[candidates], 1:] + scores[candidates],
        )
        beta_out[t] = _log_matmul(beta[t], exp_transitions.T)

    log_z = alpha_in[lengths, passage_indices, OUTSIDE_LABEL]
    marginals = np.exp(
        alpha_in[first, passage, 1:]
        + scores
        + beta_out[stop, passage, 1:]
        - log_z[passage, None]
    )
    alpha_max = np.nan_to_num(alpha.max(axis=2, keepdims=True), neginf=0)
    return marginals, exp_transitions * np.tensordot(
        np.exp(alpha - alpha_max),
        np.exp(beta + alpha_max - log_z[:, None]),
        [(0, 1), (0, 1)],
    )


def viable_candidate_mask(
    scores: np.ndarray, widths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag the (candidate, kind) pairs that could outscore labelling their tokens outside, for some adjacent labels.

    All other pairs can be pruned, as they cannot be part of the best segmentation.
    """
    relative_transitions = transitions - transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
    max_gain = (relative_transitions - relative_transitions[:, [OUTSIDE_LABEL]]).max(
        axis=0
    ) + (relative_transitions - relative_transitions[[OUTSIDE_LABEL]]).max(axis=1)
    return (
        scores + max_gain[1:]
        > (widths - 1)[:, None] * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
    )


def viterbi_decode(
    firsts: np.ndarray, stops: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (candidate, label) pairs of the best segmentation using semi-Markov Viterbi decoding.

    `firsts` must be sorted in ascending order. Scores are relative to labelling every token outside, so runs of
    outside tokens are skipped. Ties favour the outside label, then the entity that starts first, then the shorter
    entity, then the first kind.
    """
    viable_pairs = np.argwhere(
        viable_candidate_mask(scores, stops - firsts, transitions)
    ).tolist()
    scores = (
        scores
        - (stops - firsts - 1)[:, None] * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
    )
    relative_transitions = (
        transitions - transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
    ).tolist()
    # A path is (score, stop, label, candidate, backpointer); the middle three fields describe its last entity.
    best_closed, active_paths = (0.0, -1, OUTSIDE_LABEL, None, None), []

    def close_paths_before(position: float) -> None:
        nonlocal best_closed, active_paths
        for score, stop, label, *rest in active_paths:
            if (
                stop < position
                and score + relative_transitions[label][OUTSIDE_LABEL] > best_closed[0]
            ):
                best_closed = (
                    score + relative_transitions[label][OUTSIDE_LABEL],
                    stop,
                    label,
                    *rest,
                )
        active_paths = [path for path in active_paths if path[1] >= position]

    for candidate, kind in viable_pairs:
        first, label = firsts[candidate], kind + 1
        close_paths_before(first)
        options = [
            (best_closed[0] + relative_transitions[OUTSIDE_LABEL][label], best_closed)
        ]
        options += [
            (path[0] + relative_transitions[path[2]][label], path)
            for path in active_paths
            if path[1] == first
        ]
        score, backpointer = max(options, key=lambda option: option[0])
        active_paths.append(
            (
                score + scores[candidate, kind],
                stops[candidate],
                label,
                candidate,
                backpointer,
            )
        )
    close_paths_before(np.inf)
    entities, path = [], best_closed
    while path[3] is not None:
        entities.append((path[3], path[2]))
        path = path[4]
    return entities[::-1]


def _compute_observed_counts(
    segments: Segments, examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Count gold entities and transitions in the format of `compute_marginals`. Every span must be a candidate."""
    firsts = segments.firsts
    lasts = segments.stops - 1
    span_keys = zip(
        segments.passages[firsts], segments.starts[firsts], segments.ends[lasts]
    )
    candidate_by_span = {
        span_key: candidate for candidate, span_key in enumerate(span_keys)
    }
    entity_counts = np.zeros((len(candidate_by_span), len(kinds)))
    transition_counts = np.zeros((len(kinds) + 1,) * 2)
    for passage, (_, spans) in enumerate(examples):
        labels = [OUTSIDE_LABEL]
        position = segments.passage_firsts[passage]
        for span in sorted(spans, key=lambda span: span.start):
            candidate = candidate_by_span.get((passage, span.start, span.end))
            if candidate is None or segments.firsts[candidate] < position:
                raise ValueError(
                    f"{span} overlaps another, is too long, or doesn't run from a word to a word."
                )
            entity_counts[candidate, kinds.index(span.kind)] = 1
            labels += [OUTSIDE_LABEL] * (segments.firsts[candidate] - position) + [
                kinds.index(span.kind) + 1
            ]
            position = segments.stops[candidate]
        for pair in pairwise(
            labels + [OUTSIDE_LABEL] * (segments.passage_stops[passage] - position + 1)
        ):
            transition_counts[pair] += 1
    return entity_counts, transition_counts


@dataclass(frozen=True)
class SemiCrf:
    """A trained semi-Markov CRF. `weights` has one row per hash in the sorted `features` and one column per kind."""

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    plain_run: int

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 5) -> "SemiCrf":
        """Train with AdaGrad on short passages and their labelled spans, then prune features with near-zero weights."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("At least one example must have a span.")
        entities = Segments(
            [text[span.start : span.end] for text, spans in examples for span in spans]
        )
        minibatches = []
        seen_features = []
        plain_run = int(entities.plain_runs.max())
        for batch in batched(examples, _PASSAGES_PER_BATCH):
            segments = Segments([text for text, _ in batch], plain_run)
            hashes = segments.features()
            batch_features, feature_indices = np.unique(hashes, return_inverse=True)
            minibatches.append(
                (
                    segments,
                    batch_features,
                    feature_indices.reshape(hashes.shape),
                    *_compute_observed_counts(segments, batch, kinds),
                )
            )
            seen_features.append(batch_features)
        features = np.unique(np.concatenate(seen_features), return_counts=True)[0]
        weights = np.zeros((len(features), len(kinds)))
        transitions = np.zeros((len(kinds) + 1,) * 2)
        weight_grad_sq_sum = np.ones_like(weights)
        transition_grad_sq_sum = np.ones_like(transitions)
        for (
            segments,
            batch_features,
            feature_indices,
            observed,
            observed_transitions,
        ) in (
            minibatches * epochs
        ):
            weight_rows = np.searchsorted(features, batch_features)
            expected, expected_transitions = compute_marginals(
                segments, weights[weight_rows][feature_indices].sum(axis=1), transitions
            )
            residuals = np.repeat(
                (observed - expected).T, feature_indices.shape[1], axis=1
            )
            gradient = np.column_stack(
                [
                    np.bincount(
                        feature_indices.ravel(), kind_residuals, len(batch_features)
                    )
                    for kind_residuals in residuals
                ]
            )
            weight_grad_sq_sum[weight_rows] += gradient**2
            weights[weight_rows] += (
                LEARNING_RATE * gradient / np.sqrt(weight_grad_sq_sum[weight_rows])
            )
            transition_grad_sq_sum += (observed_transitions - expected_transitions) ** 2
            transitions += (
                LEARNING_RATE
                * (observed_transitions - expected_transitions)
                / np.sqrt(transition_grad_sq_sum)
            )
        keep_mask = np.abs(weights).max(axis=1) >= min(0.01, np.abs(weights).max())
        return cls(
            kinds,
            features[keep_mask],
            weights[keep_mask].astype(np.float32),
            transitions,
            plain_run,
        )

    def scores(self, segments: Segments) -> np.ndarray:
        """Score each candidate for each entity kind. Unknown features have zero weight."""
        hashes = segments.features().T
        feature_indices = pc.index_in(
            pa.array(hashes.ravel()), pa.array(self.features)
        ).fill_null(len(self.features))
        weights = np.pad(self.weights, ((0, 1), (0, 0)))
        scores = np.zeros((len(segments.firsts), len(self.kinds)), np.float32)
        for weight_rows in feature_indices.to_numpy().reshape(hashes.shape):
            scores += weights.take(weight_rows, axis=0)
        return scores
