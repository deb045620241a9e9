"""Detect and mask PII using regex patterns first, then a semi-Markov conditional random field for the rest.

The model segments every line, so no prefilter limits what it can label as an entity. For long lines, candidates are
scored in overlapping passages, and the best segmentation is then decoded over the whole line.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, split, when, xxhash64

from txlake.llm.batches import flatten, apply_text_kernel, sanitize_text
from txlake.llm.documents import downsample_by_hash
from txlake.llm.pii_examples import generate_surrogate_examples
from txlake.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from txlake.llm.pii_segments import GIVEN_NAMES, MAX_SEGMENT_TOKENS, TITLES, Segments
from txlake.llm.semi_crf import SemiCrf, viterbi_decode, viable_candidate_mask
from txlake.llm.span_models import load_or_fit_model

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Lines matching this pattern may contain PII, so they must not be used as negative training text.
_PII_PREFILTER_PATTERN = (
    r"[0-9@=]|AKIA|[(\[]at[)\]]|\b(?:(?i:dot|name|dear|signed|patient|password|token|bearer)|"
    + "|".join(word.title() for word in (*TITLES, *GIVEN_NAMES))
    + r")\b"
)

# Minimum context on each side of a chunk when a long line is split.
CONTEXT_CHARS = 96
_PASSAGE_CHARS = 8192
_BATCH_CHARS = 65_536
_TOKEN_SUFFIX_PATTERN = re.compile(r"[^\W_]*")
_MAX_ENTITY_PATTERN = re.compile(rf"(?:\s*+(?:[^\W_]++|\S)){{0,{MAX_SEGMENT_TOKENS}}}")


def train_span_model(
    docs: DataFrame, n_lines: int = 1000, n_examples: int = 4000, seed: int = 0
) -> SemiCrf:
    """Train a model on synthetic PII inserted into a deterministic sample of at most `n_lines` lines of plain prose.

    The model is persisted and reused by later calls that draw the same sample. If annotated passages are available,
    pass them to `span_models.load_or_fit_model` instead.
    """
    sampled_docs = downsample_by_hash(docs, n_lines, xxhash64(lit(seed), "text"))
    lines = sampled_docs.select(
        explode(split(sanitize_text(), "\n")).alias("line")
    ).filter("length(line) BETWEEN 40 AND 400")
    shuffled_lines = lines.distinct().orderBy(xxhash64(lit(seed), "line"), "line")
    prose = sorted(
        {
            line
            for (line,) in shuffled_lines.take(n_lines)
            if not re.search(_PII_PREFILTER_PATTERN, line)
        }
    )
    return load_or_fit_model(
        docs.sparkSession, generate_surrogate_examples(prose, n_examples, seed)
    )


def _split_into_passages(
    lines: list[str],
) -> Iterator[tuple[int, int, int, int, int, str]]:
    """Split lines into chunks, yielding (batch index, line index, passage offset, chunk start, chunk end, passage)."""
    total_chars = 0
    for line_index, line in enumerate(lines):
        start = 0
        while start < len(line):
            offset = max(start - CONTEXT_CHARS, 0)
            end = len(line)
            passage_end = len(line)
            if end - start > _PASSAGE_CHARS:
                end = _TOKEN_SUFFIX_PATTERN.match(line, start + _PASSAGE_CHARS).end()
                passage_end = _TOKEN_SUFFIX_PATTERN.match(
                    line, _MAX_ENTITY_PATTERN.match(line, end).end() + CONTEXT_CHARS
                ).end()
            total_chars += passage_end - offset
            yield total_chars // _BATCH_CHARS, line_index, offset, start, end, line[
                offset:passage_end
            ]
            start = end


@dataclass(frozen=True)
class SpanFinder:
    """PII detector that combines the regex patterns with a semi-Markov CRF."""

    model: SemiCrf

    def _contenders(self, lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the scores and positions (line index, character range, global token range) of viable candidates."""
        token_cache, n_tokens = {}, 0
        for _, batch in groupby(_split_into_passages(lines), itemgetter(0)):
            _, *chunk_positions, passages = zip(*batch)
            segments = Segments(passages, self.model.plain_run, token_cache)
            line_indices, offsets, chunk_starts, chunk_ends = np.array(chunk_positions)[
                :, segments.passages
            ]
            starts = offsets + segments.starts
            ends = offsets + segments.ends
            in_chunk = (
                (chunk_starts <= starts) & (starts < chunk_ends) & (starts < ends)
            )
            # Skip one token index per line so that entities on different lines are never adjacent.
            token_indices = n_tokens + np.cumsum(in_chunk) + line_indices
            n_tokens = n_tokens + in_chunk.sum()
            scores = self.model.scores(segments)
            widths = segments.stops - segments.firsts
            is_viable = in_chunk[segments.firsts] & viable_candidate_mask(
                scores, widths, self.model.transitions
            ).any(axis=1)
            first = segments.firsts[is_viable]
            width = widths[is_viable]
            positions = [
                line_indices[first],
                starts[first],
                ends[first + width - 1],
                token_indices[first],
                token_indices[first] + width,
            ]
            yield scores[is_viable], np.column_stack(positions)

    def _modelled(self, lines: list[str]) -> list[list[Span]]:
        spans_by_line = [[] for _ in lines]
        if candidate_batches := list(self._contenders(lines)):
            scores, positions = map(np.concatenate, zip(*candidate_batches))
            for candidate, label in viterbi_decode(
                *positions.T[3:], scores, self.model.transitions
            ):
                line_index, start, end = positions[candidate, :3].tolist()
                spans_by_line[line_index].append(
                    Span(self.model.kinds[label - 1], start, end)
                )
        return spans_by_line

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (kind, start, end, by_pattern) spans, sorted by kind and start. Spans never cross lines."""
        lines, text_indices = flatten(pc.split_pattern(texts, "\n"))
        offsets = np.cumulative_sum(
            pc.utf8_length(lines).to_numpy() + 1, dtype=np.int64, include_initial=True
        )
        offsets = (
            offsets[:-1] - offsets[np.searchsorted(text_indices, text_indices)]
        ).tolist()
        # No pattern can match without a digit or an @.
        can_match = pc.match_substring_regex(lines, "[0-9@]").to_pylist()
        lines = lines.to_pylist()
        spans_by_text = [[] for _ in range(len(texts))]
        for line_index, (line, model_spans) in enumerate(
            zip(lines, self._modelled(lines))
        ):
            pattern_spans = find_pattern_spans(line) if can_match[line_index] else []
            if not (pattern_spans or model_spans):
                continue
            covered = np.zeros(len(line), bool)
            for span in pattern_spans:
                covered[span.start : span.end] = True
            uncovered_spans = [
                span for span in model_spans if not covered[span.start : span.end].all()
            ]
            for spans, by_pattern in ((pattern_spans, True), (uncovered_spans, False)):
                offset = offsets[line_index]
                spans_by_text[text_indices[line_index]] += [
                    (kind, start + offset, end + offset, by_pattern)
                    for kind, start, end in spans
                ]
        kind_order = [*PATTERN_KINDS, *self.model.kinds]
        return [
            sorted(spans, key=lambda span: (kind_order.index(span[0]), *span[1:]))
            for spans in spans_by_text
        ]


def find_personal_data(docs: DataFrame, finder: SpanFinder) -> DataFrame:
    """Add a `spans` column with the PII in `text`: kind, start and exclusive end in code points, and `by_pattern`.

    All pattern spans are kept, even where kinds overlap; model spans are added unless pattern spans fully cover them.
    Null and empty texts have no spans, and long texts are scanned in full. Ties between segmentations favour the one
    without a span, then the one with the earlier span. All rows, including duplicates, and all other columns are
    preserved; an existing `spans` column is replaced. Empty input returns no rows. No shuffle is required.
    """
    fields = [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
    ]
    spans = apply_text_kernel(
        lambda texts: pa.array(finder.spans(texts), pa.list_(pa.struct(fields))),
        SPANS_TYPE,
    )
    return docs.withColumn("spans", spans)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=itemgetter(1)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def mask_personal_data(docs: DataFrame, finder: SpanFinder) -> DataFrame:
    """Replace each `find_personal_data` span with `<kind>`, merging overlapping spans. Null texts stay null."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_mask_spans, texts.to_pylist(), finder.spans(texts))), pa.string()
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_text_kernel(mask, "string"))
    )
