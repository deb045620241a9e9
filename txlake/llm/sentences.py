"""Vectorised sentence splitting and word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlake.llm.batches import expand_ranges, flatten, iter_slices, split_words

# Longer sentences are scored by their best sliding window of this many words, and chunked to this size for training.
MAX_SENTENCE_WORDS = 24

_FIXED_POINT_SCALE = 2.0**32


class Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    `words` holds indices into `vocabulary`. For each sentence, `starts` holds the offset of its first word and `texts`
    the index of its source text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.words], self.starts)

    def best_runs(self, word_values: np.ndarray) -> np.ndarray:
        """Return each sentence's maximum sum over the distinct words in any window of `MAX_SENTENCE_WORDS` words."""
        n_words, lengths = len(self.words), self.lengths
        positions = np.arange(n_words)
        sentence_starts = np.repeat(self.starts, lengths)
        words, order = distinct_pairs(
            self.words.astype(np.int64), positions, max(n_words, 1)
        )
        prev_occurrence_ends = np.zeros(n_words, np.int64)
        prev_occurrence_ends[order[1:]] = (order[:-1] + 1) * (words[1:] == words[:-1])
        # A word counts in windows that start between `first_window` and its own position. Fixed point keeps sums exact.
        first_window = np.maximum(
            np.maximum(prev_occurrence_ends, sentence_starts),
            positions - MAX_SENTENCE_WORDS + 1,
        )
        values = np.rint(word_values * _FIXED_POINT_SCALE).astype(np.int64)[self.words]
        deltas = np.append(0, -values)
        np.add.at(deltas, first_window, values)
        is_full = positions - sentence_starts <= np.repeat(
            np.maximum(lengths - MAX_SENTENCE_WORDS, 0), lengths
        )
        return np.maximum.reduceat(
            np.where(is_full, np.cumsum(deltas[:-1]) / _FIXED_POINT_SCALE, -np.inf),
            self.starts,
        )

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Return each sentence's zero-based rank within its text, by descending value."""
        ranks = np.empty(len(values), np.int64)
        ranks[np.lexsort((-values, self.texts))] = np.arange(
            len(values)
        ) - np.searchsorted(self.texts, self.texts)
        return ranks

    def as_lists(self, sentence_ids: np.ndarray) -> pa.ListArray:
        """Return the list of words for each of the given sentences."""
        lengths = self.lengths[sentence_ids]
        words = self.vocabulary.take(
            self.words[expand_ranges(self.starts[sentence_ids], lengths)[0]]
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), words)

    def spelt(self, sentence_id: int) -> list[str]:
        end = (
            self.starts[sentence_id + 1]
            if sentence_id + 1 < len(self.starts)
            else len(self.words)
        )
        return self.vocabulary.take(
            self.words[self.starts[sentence_id] : end]
        ).to_pylist()


def _merge_single_letter_runs(
    vocabulary: pa.Array, words: np.ndarray, lines: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each run of three or more single letters with the concatenated run."""
    is_single = (pc.utf8_length(vocabulary).to_numpy() == 1)[words]
    continues_run = np.concatenate(
        [[False], is_single[:-1] & is_single[1:] & (lines[:-1] == lines[1:]), [False]]
    )
    run_starts, run_ends = (
        np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
    )
    run_lengths = run_ends + 1 - run_starts
    run_starts = run_starts[run_lengths >= 3]
    run_lengths = run_lengths[run_lengths >= 3]
    letters = vocabulary.take(words[expand_ranges(run_starts, run_lengths)[0]])
    merged_words = pc.binary_join(
        pa.ListArray.from_arrays(np.cumsum([0, *run_lengths]), letters), ""
    )
    words[run_starts] = len(vocabulary) + np.arange(len(run_starts))
    encoded = pa.concat_arrays([vocabulary, merged_words]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[words]


def distinct_pairs(
    groups: np.ndarray, items: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group, item) pairs in sorted order."""
    pairs = np.sort(groups * n_items + items)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_items)


def _chunk_long_sentences(sentences: Sentences) -> Sentences:
    chunks, parents = expand_ranges(
        np.zeros_like(sentences.starts), -(-sentences.lengths // MAX_SENTENCE_WORDS)
    )
    return sentences._replace(
        starts=sentences.starts[parents] + chunks * MAX_SENTENCE_WORDS,
        texts=sentences.texts[parents],
    )


def _deduplicate_sentence_words(sentences: Sentences) -> Sentences:
    sentence_ids = np.repeat(np.arange(len(sentences.starts)), sentences.lengths)
    sentence_ids, words = distinct_pairs(
        sentence_ids, sentences.words, len(sentences.vocabulary)
    )
    return sentences._replace(
        words=words, starts=np.flatnonzero(np.diff(sentence_ids, prepend=-1))
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and after . ! ? into sentences of lowercase words, stripping punctuation and symbols."""
    lines, line_to_text = flatten(pc.split_pattern(texts.cast(pa.string()), "\n"))
    tokens, token_to_line = split_words(lines)
    encoded = tokens.dictionary_encode()
    distinct_tokens = encoded.dictionary
    tokens = encoded.indices.to_numpy()
    ends_sentence = pc.match_substring_regex(distinct_tokens, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )[tokens]
    token_to_sentence = np.cumsum(ends_sentence) - ends_sentence + token_to_line

    normalized = pc.utf8_rtrim(pc.utf8_lower(distinct_tokens), ".,")
    needs_cleaning = pc.invert(pc.utf8_is_alnum(normalized))
    cleaned = pc.replace_substring_regex(
        normalized.filter(needs_cleaning), r"[^\pL\pN\pZ]+", ""
    )
    cleaned = pc.replace_substring_regex(cleaned, r"\pZ", " ")
    token_words = pc.split_pattern(
        pc.replace_with_mask(normalized, needs_cleaning, cleaned), " "
    )
    offsets = token_words.offsets.to_numpy()
    words, word_to_token = expand_ranges(offsets[tokens], np.diff(offsets)[tokens])
    vocabulary, words = _merge_single_letter_runs(
        token_words.values, words, token_to_line[word_to_token]
    )

    starts = np.flatnonzero(np.diff(token_to_sentence[word_to_token], prepend=-1))
    return Sentences(
        vocabulary, words, starts, line_to_text[token_to_line[word_to_token[starts]]]
    )


def split_training_sentences(texts: pa.Array) -> Sentences:
    """Split texts into training sentences, chunking long sentences and deduplicating the words of each.

    Splitting needs twenty times the input size in memory, so the texts are processed in slices.
    """
    vocabularies = []
    parts = []
    n_words = 0
    n_texts = 0
    for batch in iter_slices(texts):
        vocabulary, words, starts, text_ids = _deduplicate_sentence_words(
            _chunk_long_sentences(split_sentences(batch))
        )
        parts.append(
            (words + sum(map(len, vocabularies)), starts + n_words, text_ids + n_texts)
        )
        vocabularies.append(vocabulary)
        n_words = n_words + len(words)
        n_texts = n_texts + len(batch)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    words, starts, text_ids = map(np.concatenate, zip(*parts))
    pa.default_memory_pool().release_unused()
    return Sentences(
        encoded.dictionary, encoded.indices.to_numpy()[words], starts, text_ids
    )
