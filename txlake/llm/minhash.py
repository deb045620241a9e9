"""Executor-side routines for b-bit MinHash (Li and König, 2010) over word shingles."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txlake.llm.batches import split_words

SIGNATURE_TYPE = (
    "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, packed: binary>"
)

# Maximum probability that a pair exactly at the threshold shares no LSH band; it is far lower for more similar pairs.
MISS_PROBABILITY = 1e-5
# A candidate is verified exactly unless its estimated similarity is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.0
_SHINGLES_PER_CHUNK = 1024
_PAIRS_PER_CHUNK = 1 << 16


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of `width` word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[offset : offset + n_shingles]
    return hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, as a matrix product over the shared members."""
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    members, set_indices = members[order], set_indices[order]
    equals_previous = np.concatenate([[False], members[1:] == members[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_offsets = np.flatnonzero(np.diff(columns // _SHINGLES_PER_CHUNK)) + 1
    for start, end in pairwise([0, *chunk_offsets, len(columns)]):
        incidence = np.zeros((len(sets), _SHINGLES_PER_CHUNK), np.float32)
        incidence[set_indices[start:end], columns[start:end] % _SHINGLES_PER_CHUNK] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


class MinHash:
    """Computes MinHash signatures and finds near-duplicates within a bounded batch of texts.

    A text's shingle set holds the 64-bit hashes of its distinct `shingle_words`-word n-grams, with A-Z lowercased. A
    shorter text produces one shingle, and a text with no words an empty set. Two sets match if their Jaccard similarity
    is at least `threshold`. The signature keeps the low `bits` bits of each of `n_hashes` minima. LSH bands use as many
    rows as the threshold allows.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_hashes: int = 256,
        bits: int = 2,
        seed: int = 0,
    ):
        if not (
            shingle_words >= 1
            and 0 < threshold <= 1
            and n_hashes > 0
            and n_hashes % 64 == 0
            and 1 <= bits <= 32
        ):
            raise ValueError(
                "Use a threshold in (0, 1], a multiple of 64 hashes, 1 to 32 bits and 1 word or more."
            )
        self.shingle_words = shingle_words
        self.n_hashes = n_hashes
        self.bits = bits
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        band_sizes = range(1, n_hashes + 1)
        valid_sizes = [
            size
            for size in band_sizes
            if (1 - threshold**size) ** (n_hashes // size) <= MISS_PROBABILITY
        ]
        band_size = max(valid_sizes, default=1)
        rng = np.random.default_rng(seed)
        self._permutations = (
            rng.integers(1 << 32, size=(n_hashes, 1), dtype=np.uint32) | 1
        )
        self._band_factors = (
            rng.integers(
                1 << 64, size=(n_hashes // band_size, band_size), dtype=np.uint64
            )
            | 1
        )
        self._chance = 2.0**-bits
        match_rate = self._chance + (1 - self._chance) * threshold
        standard_error = math.sqrt(match_rate * (1 - match_rate) / n_hashes) / (
            1 - self._chance
        )
        self._lowest_estimate = threshold - ESTIMATE_MARGIN * standard_error

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        shingles = _hash_shingles(hashes, self.shingle_words)
        return [
            (
                _sorted_unique(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else _hash_shingles(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        ]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        minima = np.full((len(sets), self.n_hashes), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
                permuted = (
                    self._permutations * odd_hashes[start : start + _SHINGLES_PER_CHUNK]
                )
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
        # A product's low bits depend on few bits of its factors, so mix in the high bits. Equal minima stay equal.
        minima = (minima ^ (minima >> 16)) * np.uint32(0x9E3779B1)
        return minima ^ (minima >> 16)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature: shingle count, set digest (null if empty), band keys and packed low bits."""
        sets = self.shingle_sets(texts)
        minima = self._minima(sets)
        n_bands, band_size = self._band_factors.shape
        bands = (
            minima[:, : n_bands * band_size].reshape(-1, n_bands, band_size)
            * self._band_factors
        ).sum(axis=2)
        bit_planes = np.hstack(
            [np.packbits((minima >> bit) & 1, axis=1) for bit in range(self.bits)]
        )
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * n_bands, bands.view(np.int64).ravel()
            ),
            "packed": pa.array([row.tobytes() for row in bit_planes], pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), names=list(columns))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of packed signatures, correcting for chance low-bit collisions."""
        diff_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.n_hashes // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(axis=1)
            / self.n_hashes
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def _likely_pairs(
        self, tile: pa.Table, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs from different components that share a band and pass the estimated similarity cutoff."""
        shares_band = np.zeros((len(tile), len(tile)), bool)
        for band_keys in (
            pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1).T
        ):
            shares_band |= band_keys[:, None] == band_keys
        left, right = np.nonzero(shares_band & (labels[:, None] < labels))
        packed = np.frombuffer(b"".join(tile["packed"].to_pylist()), np.uint64).reshape(
            len(tile), -1
        )
        is_candidate = np.zeros(len(left), bool)
        for start in range(0, len(left), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            is_candidate[chunk] = (
                self.estimate(packed[left[chunk]], packed[right[chunk]])
                >= self._lowest_estimate
            )
        return left[is_candidate], right[is_candidate]

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the fewest edges that connect matching components, given `component`, `bands`, `packed` and `text`."""
        components, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        left, right = self._likely_pairs(tile, labels)
        if len(left):
            sets = self.shingle_sets(tile["text"].combine_chunks())
            sizes = np.array([len(shingles) for shingles in sets])
            intersection = intersection_sizes(sets)[left, right]
            union = sizes[left] + sizes[right] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            left, right = left[is_match], right[is_match]
        roots = components[
            _label_components(len(components), labels[left], labels[right])
        ]
        return pa.table(
            {"a": components[roots != components], "b": roots[roots != components]}
        )
