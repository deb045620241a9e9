"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed list of landmark words.

A word's features are its three-character subsequences, including start and end markers. An occurrence that skips g
characters has weight DECAY ** g, for g up to MAX_GAP, which makes the kernel robust to inserted characters.
The kernel is the cosine similarity of two words' feature vectors, raised to the power DEGREE.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from txlake.llm.batches import expand_ranges

DECAY = 0.75
MAX_GAP = 3
DEGREE = 3
_CODE_BITS = 22
_GAP_BITS = 32 - _CODE_BITS
_CHARS_PER_BATCH = 8192


def _extract_subsequence_features(
    words: Sequence[str], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, subsequence hash and L2-normalised weight of each feature, for words of equal length."""
    text = "".join(f"^{word}$" for word in words)
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(
        len(words), length + 2
    )
    hashes = []
    for _ in range(3):
        characters = (characters ^ (characters >> 15)) * np.uint32(0x9E3779B1)
        characters = (characters ^ (characters >> 13)) * np.uint32(0x85EBCA6B)
        hashes.append(characters >> _GAP_BITS << _GAP_BITS)
    first, second, third = hashes
    occurrences = np.hstack(
        [
            first[:, : length - gap]
            + second[:, offset : length - gap + offset]
            + third[:, gap + 2 :]
            + np.uint32(gap)
            for gap in range(min(MAX_GAP, length) + 1)
            for offset in range(1, gap + 2)
        ]
    )
    occurrences.sort(axis=1)
    codes = occurrences >> _GAP_BITS
    is_first = np.ones(codes.shape, bool)
    is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    decays = (DECAY ** np.arange(MAX_GAP + 1))[occurrences.ravel() & (2**_GAP_BITS - 1)]
    weights = np.bincount(np.cumsum(is_first) - 1, decays)
    rows = np.repeat(np.arange(len(words)), is_first.sum(axis=1))
    return rows, codes[is_first], weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _iter_feature_batches(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and features of each batch of equal-length words."""
    words = np.asarray(words, object)
    lengths = np.fromiter(map(len, words), np.int64)
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        for batch_idx in np.array_split(
            indices, min(len(indices), 1 + len(indices) * length // _CHARS_PER_BATCH)
        ):
            yield batch_idx, *_extract_subsequence_features(words[batch_idx], length)


class SubsequenceKernel:
    """Computes the kernel between words and landmarks using an inverted index of the landmarks' subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        postings = [(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0))]
        postings += [
            (codes, idx[rows], weights)
            for idx, rows, codes, weights in _iter_feature_batches(self.landmarks)
        ]
        codes, landmark_ids, weights = map(np.concatenate, zip(*postings))
        order = np.argsort(codes, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._codes, self._starts, self._counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code_to_entry = np.zeros(1 << _CODE_BITS, np.int32)
        code_to_entry[self._codes] = np.arange(1, len(self._codes) + 1)
        n_landmarks = len(self.landmarks)
        for idx, rows, codes, weights in _iter_feature_batches(words):
            entries = code_to_entry[codes]
            matched = np.flatnonzero(entries)
            entries = entries[matched] - 1
            postings, features = expand_ranges(
                self._starts[entries], self._counts[entries]
            )
            cells = (rows[matched] * n_landmarks)[features] + self._owners[postings]
            cosines = np.bincount(
                cells,
                weights[matched][features] * self._weights[postings],
                len(idx) * n_landmarks,
            )
            cosines = cosines.astype(np.float32).reshape(len(idx), n_landmarks)
            kernel_values = cosines.copy()
            for _ in range(DEGREE - 1):
                kernel_values *= cosines
            yield idx, kernel_values

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks. Empty words get all-zero rows."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for idx, block in self._blocks(words):
            values[idx] = block
        return values

    def expansion(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ coefficients` without materializing the full matrix."""
        values = np.zeros(len(words))
        for idx, block in self._blocks(words):
            values[idx] = np.einsum("ij,j->i", block, coefficients.astype(np.float32))
        return values
