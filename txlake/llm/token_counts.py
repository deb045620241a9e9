"""Compute exact token counts and ids for texts of any length, using overlap resynchronisation.

A tokenizer needs about a hundred times a text's size in memory, so long texts are encoded in overlapping chunks. A
chunk starts and ends at arbitrary characters, so its first and last tokens may be wrong. Adjacent chunks are joined at
a *splice point*, an offset that is proven stable:

- It is a boundary of the left chunk, which is correct from its own splice point onwards, and is far enough from that
  chunk's truncated end that no look-ahead or special string reaches the end. It is thus a boundary of the full text.
- It is also a boundary of the right chunk. A tokenizer resets at a boundary, so that chunk is correct from there on.
- Both chunks have the same tokens from there to their next common boundary.

If an overlap contains no splice point, e.g. inside a very long word, it is doubled until it does or the text ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txlake.llm.batches import MAX_SLICE_BYTES, apply_text_kernel
from txlake.llm.encoders import TOKEN_IDS_TYPE, EncodedText, Encoder

# Safety margin at the end of a chunk: truncation may affect this many characters, plus this many preceding boundaries.
UNSAFE_CHARS = 16
UNSAFE_BOUNDARIES = 2


@dataclass(frozen=True)
class ChunkedEncoder:
    """Encodes text in chunks of `chunk_chars` plus `overlap` characters, matching `encoder`'s full-text output."""

    encoder: Encoder
    chunk_chars: int = 32_768
    overlap: int = 128

    def __post_init__(self):
        if not 0 < self.overlap <= self.chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")

    def _chunk(self, text: str, start: int, end: int) -> EncodedText:
        encoded = self.encoder.encode(text[start:end])
        return encoded._replace(boundaries=encoded.boundaries + start)

    def _seam(
        self, left: EncodedText, left_end: int, right: EncodedText
    ) -> tuple[int, int] | None:
        """Return the token offset of the first splice point in each chunk, or None if there is no splice point."""
        unsafe_chars = UNSAFE_CHARS + max(
            map(len, self.encoder.special_strings), default=0
        )
        n_safe = max(
            np.searchsorted(left.boundaries, left_end - unsafe_chars)
            - UNSAFE_BOUNDARIES,
            0,
        )
        common, left_idx, right_idx = np.intersect1d(
            left.boundaries[:n_safe], right.boundaries, return_indices=True
        )
        left_offsets = left.tokens_before[left_idx]
        right_offsets = right.tokens_before[right_idx]
        for i in range(len(common) - 1):
            expected = left.ids[left_offsets[i] : left_offsets[i + 1]]
            if right_offsets[i] and np.array_equal(
                expected, right.ids[right_offsets[i] : right_offsets[i + 1]]
            ):
                return left_offsets[i], right_offsets[i]
        return None

    def runs(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's token ids in segments delimited by splice points."""
        left_start = 0
        right_start = self.chunk_chars
        overlap = self.overlap
        token_offset = 0
        left = self._chunk(text, left_start, right_start + overlap)
        while right_start + overlap < len(text):
            next_start = right_start + overlap + self.chunk_chars - self.overlap
            right = self._chunk(text, right_start, next_start + self.overlap)
            if splice_point := self._seam(left, right_start + overlap, right):
                left_offset, right_offset = splice_point
                yield left.ids[token_offset:left_offset]
                left = right
                left_start = right_start
                right_start = next_start
                overlap = self.overlap
                token_offset = right_offset
            else:
                overlap *= 2
                left = self._chunk(text, left_start, right_start + overlap)
        yield left.ids[token_offset:]

    def ids(self, text: str) -> np.ndarray:
        """Return all token ids of a text."""
        if len(text) <= self.chunk_chars:
            return self.encoder.id_array(text)
        return np.concatenate(list(self.runs(text)))

    def id_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, encoding each distinct word from `encoder.words` once and chunking long ones."""
        # A word list needs many times the memory of its text, so skip word splitting if any text is oversized.
        has_oversized = (
            pc.binary_length(texts).to_numpy().max(initial=0) > MAX_SLICE_BYTES
        )
        words, word_offsets = (
            (texts, np.arange(len(texts) + 1))
            if has_oversized
            else self.encoder.words(texts)
        )
        encoded = pc.dictionary_encode(words)
        is_long = pc.binary_length(encoded.dictionary).to_numpy() > self.chunk_chars
        short_ids = self.encoder.id_lists(encoded.dictionary.filter(~is_long))
        long_ids = pa.array(
            [self.ids(word) for word in encoded.dictionary.filter(is_long).to_pylist()],
            TOKEN_IDS_TYPE,
        )
        positions = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        ids = pa.concat_arrays([short_ids, long_ids]).take(
            positions[encoded.indices.to_numpy()]
        )
        return pa.LargeListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count. Texts that fit in one chunk need no offsets and are counted as a batch."""
        is_long = pc.utf8_length(texts).to_numpy() > self.chunk_chars
        counts = np.zeros(len(texts), np.int64)
        counts[~is_long] = self.encoder.count(texts.filter(~is_long))
        counts[is_long] = [
            sum(map(len, self.runs(text.as_py()))) for text in texts.filter(is_long)
        ]
        return pa.array(counts)


def count_tokens(docs: DataFrame, encoder: ChunkedEncoder) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full `text`, without a shuffle.

    Null and empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved; an existing
    `n_tokens` column is replaced. Empty input gives empty output.
    """
    return docs.withColumn("n_tokens", apply_text_kernel(encoder.count, "bigint"))


def tokenize(docs: DataFrame, encoder: ChunkedEncoder) -> DataFrame:
    """Add a `token_ids` column with the token ids of each `text`, consistent with `count_tokens`."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encoder.ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    return docs.withColumn("token_ids", apply_text_kernel(encode_batch, "array<int>"))
