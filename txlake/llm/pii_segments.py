"""Candidate segment generation and segment-level feature extraction for PII detection."""

import struct
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txlake.functions.bases import flatten_bytes
from txlake.llm.batches import expand_ranges
from txlake.llm.pii_patterns import LUHN_DOUBLED

MAX_SEGMENT_TOKENS = 16

# Gazetteers. The words in each list share a word class and are matched case-insensitively.
GIVEN_NAMES = (
    "ahmed alice anna carlos charles daniel david elena elizabeth emma fatima hans james jane jean jennifer john "
    "jose joseph juan julia karen laura linda maria marie mary michael mohammed olivia patricia paul peter pierre "
    "priya richard robert sarah sofia susan thomas william"
).split()
TITLES = "mr mrs ms miss dr prof herr frau madame monsieur señor señora".split()
STREET_WORDS = "street road avenue lane drive boulevard square".split()
REGION_WORDS = "new north south east west great united lake".split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info".split()
MONTHS = "january february march april may june july august september october november december".split()

_WORD_CLASSES = {
    "given": GIVEN_NAMES,
    "title": TITLES,
    "street": STREET_WORDS,
    "region": REGION_WORDS,
    "domain": TOP_LEVEL_DOMAINS,
    "month": MONTHS,
}
_CLASS_BY_WORD = {
    word: name for name, words in _WORD_CLASSES.items() for word in words
} | {"at": "at", "dot": "dot"}
_SPACE, _SIGN, _LETTER_OR_DIGIT = 0, 1, 2
_LONG_WORD_CHARS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TOKEN_CACHE_SIZE = 1 << 17


def _token_shapes(token: str) -> tuple[str, str]:
    """Return the fine and coarse word shapes of a token."""
    if token.isdigit():
        return f"digits {min(len(token), 20)}", "digits"
    if token.isalpha():
        case = (
            "title"
            if token.istitle()
            else "upper" if token.isupper() else "lower" if token.islower() else "other"
        )
        word_class = _CLASS_BY_WORD.get(
            token.lower(),
            "long" if case != "lower" and len(token) >= _LONG_WORD_CHARS else "",
        )
        return f"{case} {word_class}", (
            word_class if word_class in ("at", "dot", "domain") else case
        )
    if token.isalnum():
        return f"mixed {min(len(token) // 4, 8)} {token.isupper()}", "mixed"
    return token, token


def _token_features(token: str) -> bytes:
    """Pack a token's two shape hashes and four flags: alphanumeric, plain word, `+` or `(`, and number over 255."""
    fine, coarse = _token_shapes(token)
    hashes = xxhash.xxh3_64_intdigest(fine.encode()), xxhash.xxh3_64_intdigest(
        coarse.encode()
    )
    is_large = coarse == "digits" and (len(token), token) > (3, "255")
    return struct.pack(
        "6Q", *hashes, token.isalnum(), fine == "lower ", token in "+(", is_large
    )


def _hashes(texts: pa.Array) -> np.ndarray:
    """Compute a polynomial hash of the bytes of each string."""
    byte_values, bounds = flatten_bytes(texts)
    offsets = np.arange(len(byte_values)) - np.repeat(bounds[:-1], np.diff(bounds))
    powers = np.cumprod(
        np.full(offsets.max(initial=0) + 1, _HASH_MULTIPLIER, np.uint64)
    )
    return np.diff(_prefix_sums((byte_values + np.uint64(1)) * powers[offsets])[bounds])


def _build_feature_table(tokens: pa.Array, token_cache: dict[str, bytes]) -> np.ndarray:
    """Build a matrix with one column per token: its lowercase hash, its prefix hash, then its `_token_features`.

    All plain words have the same `_token_features`, as do short capitalised words that are not in a gazetteer.
    The features of all other tokens are cached in `token_cache` across calls.
    """
    lowered = pc.utf8_lower(tokens)
    is_unlisted = pc.and_not(
        pc.utf8_is_alpha(tokens), pc.is_in(lowered, pa.array(list(_CLASS_BY_WORD)))
    )
    is_plain = np.asarray(pc.and_(is_unlisted, pc.utf8_is_lower(tokens)))
    is_short = pc.utf8_length(tokens).to_numpy() < _LONG_WORD_CHARS
    is_capitalised = (
        np.asarray(pc.and_(is_unlisted, pc.utf8_is_title(tokens))) & is_short
    )
    other_indices = np.flatnonzero(~(is_plain | is_capitalised))
    if len(token_cache) > _TOKEN_CACHE_SIZE:
        token_cache.clear()
    lookup_tokens = (
        "plain",
        "Capitalised",
        *tokens.take(other_indices).to_numpy(zero_copy_only=False),
    )
    packed = b"".join(
        [
            token_cache.get(token)
            or token_cache.setdefault(token, _token_features(token))
            for token in lookup_tokens
        ]
    )
    lookup_indices = is_capitalised.astype(np.int64)
    lookup_indices[other_indices] = np.arange(2, len(lookup_tokens))
    features = (
        np.frombuffer(packed, np.uint64)
        .reshape(len(lookup_tokens), -1)
        .T.take(lookup_indices, axis=1)
    )
    return np.vstack(
        [_hashes(lowered), _hashes(pc.utf8_slice_codeunits(tokens, 0, 3)), features]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(all_chars), _SIGN, np.uint8)
    (
        char_classes[np.strings.isspace(all_chars)],
        char_classes[np.strings.isalnum(all_chars)],
    ) = (_SPACE, _LETTER_OR_DIGIT)
    return char_classes


def _tokenize_with_offsets(
    text: str, separators: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tokens of `text` and their start and end offsets, with two empty padding tokens at each separator.

    `separators` must be offsets of whitespace characters and must include the first and last character of `text`.
    """
    char_classes = _build_char_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    is_boundary = char_classes[:-1] & char_classes[1:] != _LETTER_OR_DIGIT
    starts, ends = (
        np.flatnonzero(is_boundary & (side != _SPACE)) + 1
        for side in (char_classes[1:], char_classes[:-1])
    )
    pad_offsets = np.repeat(separators, 2)
    starts, ends = (
        np.insert(offsets, np.searchsorted(starts, pad_offsets), pad_offsets)
        for offsets in (starts, ends)
    )
    utf8_bytes = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[
        np.column_stack([starts, ends]).ravel()
    ].astype(np.int32)
    tokens_and_gaps = pa.StringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
    )
    return tokens_and_gaps.take(np.arange(0, len(byte_offsets), 2)), starts, ends


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.uint64(0)
    for part in parts:
        combined = combined + part.astype(np.uint64, copy=False)
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined ^= combined >> 31
    return combined


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, include_initial=True)


class Segments:
    """A batch of tokenized passages and their candidate segments.

    Tokens are stored in one flat array, with two empty padding tokens on either side of each passage. A token is an
    alphanumeric run (a word) or any other single non-whitespace character.

    A candidate is a token range from `firsts` (inclusive) to `stops` (exclusive) that starts with a word, `+` or `(`,
    ends with a word, and has at most `plain_run` consecutive *plain* words: lowercase words not in any gazetteer.
    Share one `token_cache` across batches to avoid recomputing the features of repeated tokens.
    """

    def __init__(
        self,
        passages: Sequence[str],
        plain_run: int = MAX_SEGMENT_TOKENS,
        token_cache: dict | None = None,
    ):
        separators = _prefix_sums(np.array([len(passage) + 1 for passage in passages]))
        self._tokens, starts, ends = _tokenize_with_offsets(
            "\n".join(["", *passages, ""]), separators
        )
        bounds = np.searchsorted(starts, separators)
        lengths = ends - starts
        self.passage_firsts = bounds[:-1] + 2
        self.passage_stops = bounds[1:]
        self.passages = np.append(
            [0, 0], np.repeat(np.arange(len(passages)), np.diff(bounds))
        )
        self.starts = starts - separators[self.passages] - 1
        self.ends = self.starts + lengths
        self._spaced = (starts > np.roll(ends, 1)) | (lengths == 0)

        encoded = self._tokens.dictionary_encode()
        feature_table = _build_feature_table(
            encoded.dictionary, {} if token_cache is None else token_cache
        )
        feature_table = feature_table.take(encoded.indices.to_numpy(), axis=1)
        self._words, self._beginnings, self._fine, self._coarse = feature_table[:4]
        self._is_word, is_plain, is_start_symbol, self._is_large = feature_table[
            4:
        ].astype(bool)

        positions = np.arange(len(lengths))
        self.plain_runs = positions - np.maximum.accumulate(positions * ~is_plain)
        run_violations = np.append(
            np.flatnonzero(self.plain_runs > plain_run), len(lengths) + plain_run
        )
        valid_firsts = np.flatnonzero((self._is_word | is_start_symbol) & (lengths > 0))
        max_stops = run_violations[
            np.searchsorted(run_violations, valid_firsts + plain_run)
        ]
        max_stops = np.minimum(
            max_stops, self.passage_stops[self.passages[valid_firsts]]
        )
        max_widths = np.minimum(max_stops - valid_firsts, MAX_SEGMENT_TOKENS)
        lasts, range_indices = expand_ranges(valid_firsts, max_widths)
        self.firsts, self.stops = (
            valid_firsts[range_indices][self._is_word[lasts]],
            lasts[self._is_word[lasts]] + 1,
        )

    def _total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = _prefix_sums(values)
        return prefix_sums[self.stops] - prefix_sums[self.firsts]

    def _occurrences(self, *tokens: str) -> np.ndarray:
        return np.minimum(
            self._total(np.isin(self._words, _hashes(pa.array(tokens)))), 3
        )

    def _outline(self, shapes: np.ndarray) -> np.ndarray:
        """Hash each candidate's sequence of token shapes and spacing with a polynomial rolling hash."""
        powers, inverses = (
            np.cumprod(np.full(len(shapes), x, np.uint64))
            for x in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )
        prefix_hashes = _prefix_sums(_combine_hashes(shapes, self._spaced) * powers)
        return _combine_hashes(
            shapes[self.firsts],
            (prefix_hashes[self.stops] - prefix_hashes[self.firsts + 1])
            * inverses[self.firsts],
        )

    def _digits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's digit count over its numeric tokens (capped at 24) and its Luhn check result."""
        is_number = pc.ascii_is_decimal(self._tokens).to_numpy(zero_copy_only=False)
        numbers = self._tokens.filter(is_number).to_pylist()
        digits = np.frombuffer("".join(numbers).encode(), np.uint8).astype(
            np.int64
        ) - ord("0")
        digit_offsets = _prefix_sums((self.ends - self.starts) * is_number)
        first = digit_offsets[self.firsts]
        stop = digit_offsets[self.stops]
        is_even = np.arange(len(digits)) % 2 == 0
        doubled = np.array(LUHN_DOUBLED)[digits]
        sums = np.stack(
            [
                _prefix_sums(np.where(is_even, doubled, digits)),
                _prefix_sums(np.where(is_even, digits, doubled)),
            ]
        )
        return (
            np.minimum(stop - first, 24),
            (sums[stop % 2, stop] - sums[stop % 2, first]) % 10 == 0,
        )

    def features(self) -> np.ndarray:
        """Return hashed features, with one row per candidate and one column per feature template."""
        first = self.firsts
        stop = self.stops
        last = self.stops - 1
        words = self._words
        fine = self._fine
        coarse = self._coarse
        spaced = self._spaced
        coarse_pattern = self._outline(coarse)
        fine_pattern = self._outline(fine)
        n_digits, passes_luhn = self._digits()
        prev_word_idx = np.roll(
            np.maximum.accumulate(np.where(self._is_word, np.arange(len(words)), 0)), 1
        )
        prev_word_idx[self.passages[prev_word_idx] != self.passages] = prev_word_idx[
            0
        ] = 0
        prev_word = words[prev_word_idx[first]]
        second_prev_word = words[prev_word_idx[prev_word_idx[first]]]
        left_context = _combine_hashes(
            spaced[first],
            np.where(spaced[first], 0, coarse[first - 1]),
            spaced[first] | spaced[first - 1],
        )
        right_context = _combine_hashes(
            spaced[stop],
            np.where(spaced[stop], 0, coarse[stop]),
            spaced[stop] | spaced[stop + 1],
        )
        templates = (
            (np.zeros_like(first),),
            (stop - first,),
            (np.minimum((self.ends[last] - self.starts[first]) // 4, 16),),
            (coarse_pattern,),
            (fine_pattern,),
            (n_digits, passes_luhn & (n_digits >= 13)),
            (coarse_pattern, self._total(self._is_large) > 0),
            (self._occurrences("at", "@"), self._occurrences("dot", "."), coarse[last]),
            (fine[first], fine[last]),
            (
                coarse[first],
                coarse[np.minimum(first + 1, last)],
                spaced[np.minimum(first + 1, last)],
            ),
            (coarse[last], coarse[np.maximum(last - 1, first)], spaced[last]),
            (self._beginnings[first], coarse[first]),
            (left_context,),
            (right_context,),
            (fine[first - 1], coarse[first]),
            (fine[stop], coarse[last]),
            (prev_word, coarse[first]),
            (fine[prev_word_idx[first]], coarse_pattern),
            (prev_word, second_prev_word),
            (prev_word, fine_pattern),
        )
        return np.stack(
            [
                _combine_hashes(np.full(1, n + 1), *parts)
                for n, parts in enumerate(templates)
            ]
        ).T
