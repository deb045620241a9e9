"""Variable-length grams (VGRAM; Li, Wang and Yang, 2007): short for rare character sequences, long for common ones.

The dictionary is a frequency-pruned trie of all substrings of the words, including their boundary markers: only
frequent grams are extended. A word's gram at an offset is the shortest substring starting there that isn't extended.
A gram therefore depends only on its own characters, and an edit can only affect the grams that overlap it.

Two words are compared at the length of the shorter one, the *comparison length*. Grams are limited to half of that
length, so every word has two grams that a single edit cannot both affect.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlake.llm.batches import expand_ranges

MIN_GRAM_LENGTH = 2
MAX_GRAM_LENGTH = 8
# Longer words are indexed only at evenly spaced offsets. Any two non-overlapping grams find all of a word's neighbours.
LISTED_OFFSETS = 4 * MAX_GRAM_LENGTH

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INFINITE_COST = 1 << 60


class _CodePointBuffer:
    """The concatenated code points of a batch of words, with a boundary marker before and after each word."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.offsets, self.words = expand_ranges(
            np.zeros_like(self.lengths), self.lengths
        )
        text = "\0" + "\0\0".join(words.to_pylist()) + "\0"
        self.points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )

    def longest_grams(self, deleted: int) -> np.ndarray:
        """Return the maximum gram length at each position, for comparison with words `deleted` characters shorter."""
        return np.minimum((self.lengths - deleted) // 2, MAX_GRAM_LENGTH)[self.words]

    def substrings(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the substring hash at every position, and a mask of the substrings within one word."""
        hashes = np.ones(len(self.points), np.uint64)
        remaining = self.lengths[self.words] - self.offsets
        for length in range(1, MAX_GRAM_LENGTH + 1):
            hashes = (
                (hashes ^ hashes >> np.uint64(29)) + np.roll(self.points, 1 - length)
            ) * _HASH_MULTIPLIER
            yield length, hashes.view(np.int64), remaining >= length


def _hash_to_bitmask(hashes: np.ndarray) -> np.ndarray:
    return np.int64(1) << (hashes >> 58 & 63)


def count_substrings(words: pa.Array) -> pa.RecordBatch:
    """Return the hash (`gram`) and occurrence count (`n`) of each candidate gram in the words."""
    buffer = _CodePointBuffer(words)
    max_lengths = buffer.longest_grams(0)
    grams = [
        hashes[in_bounds & (max_lengths >= length)]
        for length, hashes, in_bounds in buffer.substrings()
        if length >= MIN_GRAM_LENGTH
    ]
    return pa.record_batch(
        list(np.unique(np.concatenate(grams), return_counts=True)), ["gram", "n"]
    )


@dataclass(frozen=True)
class GramDictionary:
    """The sorted hashes of the `grams` that are frequent enough to be extended, and their `counts`."""

    grams: np.ndarray
    counts: np.ndarray

    def frequency(self, grams: np.ndarray) -> np.ndarray:
        """Look up the count of each gram, returning 0 for grams that aren't in the dictionary."""
        if not len(self.grams):
            return np.zeros_like(grams)
        indices = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[indices] == grams, self.counts[indices], 0)


class GramDecomposition:
    """Words decomposed into grams, for comparison with words that are `deleted` (0 or 1) characters shorter."""

    def __init__(self, words: pa.Array, dictionary: GramDictionary, deleted: int):
        buffer = self._symbols = _CodePointBuffer(words)
        self._deleted = deleted
        max_lengths = buffer.longest_grams(deleted)
        # A length of 0 means that the word ends before the gram at that position is complete.
        self.lengths, self._hashes, self._frequencies = np.zeros(
            (3, len(max_lengths)), np.int64
        )
        for length, hashes, in_bounds in buffer.substrings():
            pending = np.flatnonzero(
                in_bounds
                & (self.lengths == 0)
                & (length >= np.minimum(max_lengths, MIN_GRAM_LENGTH))
            )
            frequencies = dictionary.frequency(hashes[pending])
            is_done = (frequencies == 0) | (max_lengths[pending] == length)
            done = pending[is_done]
            self.lengths[done], self._hashes[done], self._frequencies[done] = (
                length,
                hashes[done],
                frequencies[is_done],
            )

    def affected(self) -> np.ndarray:
        """Return the maximum number of grams that one edit can affect, per word. A neighbour shares all other grams."""
        starts = np.flatnonzero(self.lengths)
        size = len(self.lengths) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + self.lengths[starts], minlength=size
        )
        return np.maximum.reduceat(np.cumsum(deltas), self._symbols.starts)

    def signatures(self) -> np.ndarray:
        """Return a 64-bit Bloom filter per word, with one bit set per gram. An unset bit proves a gram is absent."""
        return np.bitwise_or.reduceat(
            _hash_to_bitmask(self._hashes) * (self.lengths > 0), self._symbols.starts
        )

    def parities(self) -> np.ndarray:
        """Return a 64-bit parity mask per word, in which each character toggles one bit."""
        return np.bitwise_xor.reduceat(
            np.int64(1) << self._symbols.points.view(np.int64) % 64,
            self._symbols.starts,
        )

    def _is_listed(self, shift: int) -> np.ndarray:
        strides = -((self._symbols.lengths - self._deleted) // -LISTED_OFFSETS)
        return (self.lengths > 0) & (
            (self._symbols.offsets - shift) % strides[self._symbols.words] == 0
        )

    def _list_ids(self, positions: np.ndarray, shift: int) -> np.ndarray:
        """Return the posting list ids for `positions`. Lists are keyed by comparison length, gram and offset."""
        comparison_lengths = (
            self._symbols.lengths[self._symbols.words[positions]] - self._deleted
        )
        return self._hashes[positions] ^ (
            comparison_lengths << 32 | self._symbols.offsets[positions] - shift
        )

    def postings(self) -> pa.ListArray:
        """Return the ids of the posting lists that each word belongs to."""
        positions = np.flatnonzero(self._is_listed(0))
        list_offsets = np.searchsorted(
            self._symbols.words[positions], np.arange(len(self._symbols.starts) + 1)
        )
        return pa.ListArray.from_arrays(list_offsets, self._list_ids(positions, 0))

    def probes(self) -> pa.ListArray:
        """Return the posting list ids of each word's rarest pair of non-overlapping grams.

        Every neighbour is in at least one of the two lists. An edit after the first gram leaves that gram in place.
        Any other edit leaves the second gram intact, shifted left if the edit is a deletion.
        """
        word_ids = self._symbols.words
        starts = self._symbols.starts
        first_costs, second_costs = (
            np.where(self._is_listed(shift), self._frequencies, _INFINITE_COST)
            for shift in (0, self._deleted)
        )
        cost_order = np.lexsort((second_costs, word_ids))
        suffix_argmin = cost_order[
            np.minimum.accumulate(np.argsort(cost_order)[::-1])[::-1]
        ]
        ends = np.arange(len(word_ids)) + self.lengths
        second_pos = suffix_argmin[np.minimum(ends, len(word_ids) - 1)]
        pair_costs = np.where(
            (second_pos >= ends) & (word_ids[second_pos] == word_ids),
            first_costs + second_costs[second_pos],
            _INFINITE_COST,
        )
        first_pos = np.lexsort((pair_costs, word_ids))[starts]
        pairs = np.column_stack(
            [
                self._list_ids(first_pos, 0),
                self._list_ids(second_pos[first_pos], self._deleted),
            ]
        )
        return pa.ListArray.from_arrays(np.arange(0, pairs.size + 1, 2), pairs.ravel())
