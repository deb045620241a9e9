"""Column expressions for bases and base qualities.

Per-base operations are vectorized with numpy over Arrow batches. Native Spark would split each read into
single-character strings and interpret a lambda on each, which is about ten times slower.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    octet_length,
    regexp_replace,
    reverse,
    translate,
    upper,
)

PHRED_OFFSET = 33
KMER_LENGTH = 31
IS_VALID_READ = (
    "coalesce(octet_length(seq) > 0 AND octet_length(seq) = octet_length(qual), false)"
)

# instrument:run:flowcell:lane:tile:x:y
SPOT_NAME_PATTERN = r"\A[^:]*:[^:]*:[^:]*(:[0-9]{1,9}){4}\z"

# Number of bases that `flanked_kmers` keeps on each side of a k-mer, and the bit width of the encoded context.
FLANK_LENGTH = 3
CONTEXT_BITS = 6 * FLANK_LENGTH + (FLANK_LENGTH + 1) + 1

_BASES_PER_SLICE = 100_000
_MINIMIZER_LENGTH = 19
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_INVALID_BASE_CODE = 4
_BASE_CODES = np.full(256, _INVALID_BASE_CODE, np.uint8)
_BASE_CODES[list(b"ACGTacgt")] = [0, 1, 2, 3, 0, 1, 2, 3]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _weighted_char_sum(text: str | Column, weights: np.ndarray) -> Column:
    def sum_weights(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        non_empty = np.diff(offsets) > 0
        sums = np.zeros(len(values), np.int64)
        sums[non_empty] = np.add.reduceat(
            weights.take(data), offsets[:-1][non_empty], dtype=np.int64
        )
        return pa.array(sums)

    return arrow_udf(sum_weights, "bigint")(text)


def quality_sum(
    qual: str | Column = "qual", min_quality: int = -PHRED_OFFSET
) -> Column:
    """Sum a read's base qualities, excluding those below `min_quality`. Returns 0 for null."""
    qualities = np.arange(256, dtype=np.int16) - PHRED_OFFSET
    return _weighted_char_sum(qual, np.where(qualities >= min_quality, qualities, 0))


def count_bases_with_min_quality(min_quality: int, qual: str = "qual") -> Column:
    """Count the bases with a quality of at least `min_quality`."""
    return octet_length(
        regexp_replace(qual, rf"[\x00-\x{min_quality + PHRED_OFFSET - 1:02x}]+", "")
    )


def count_bases(seq: str | Column, bases: str) -> Column:
    """Count the bases of a read that are in `bases`, ignoring case."""
    weights = np.zeros(256, np.int8)
    weights[list((bases.upper() + bases.lower()).encode())] = 1
    return _weighted_char_sum(seq, weights)


def normalize_bases(seq: str | Column, replacement: str = "N") -> Column:
    """Uppercase a sequence, substituting `replacement` for anything other than A, C, G or T."""
    return upper(regexp_replace(seq, "[^ACGTacgt]", replacement))


def reverse_complement(seq: str | Column) -> Column:
    """Reverse-complement an uppercase sequence. Characters other than A, C, G and T are not complemented."""
    return reverse(translate(seq, "ACGT", "TGCA"))


def _pack_kmers(codes: np.ndarray, k: int) -> np.ndarray:
    """Pack the `k` two-bit codes at each start position into one integer, doubling the width at each step."""
    if k == 1:
        return codes
    half = k // 2
    halves = _pack_kmers(codes, half).astype(np.min_scalar_type(4**k - 1), copy=False)
    packed = halves[:-half] << 2 * half | halves[half:]
    return packed[:-1] << 2 | codes[k - 1 :] if k % 2 else packed


def _scan_kmers(
    values: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the k-mer at each position, its reverse complement, a validity mask, and the read boundary offsets."""
    data, offsets = flatten_bytes(values)
    codes = np.concatenate(
        [_BASE_CODES.take(data), np.full(k - 1, _INVALID_BASE_CODE, np.uint8)]
    )
    # A k-mer is valid if it contains no unknown base and does not cross a read boundary.
    is_unknown = codes == _INVALID_BASE_CODE
    breaks = is_unknown.copy()
    breaks[offsets[:-1]] = True
    cumulative_breaks = np.cumsum(breaks, dtype=np.uint8)
    is_valid = (
        cumulative_breaks[k - 1 :] == cumulative_breaks[: len(data)]
    ) & ~is_unknown[: len(data)]
    forward = _pack_kmers(codes & 3, k)
    backward = _pack_kmers(~codes[::-1] & 3, k)[::-1]
    return forward.astype(np.int64), backward.astype(np.int64), is_valid, offsets


def _encode_with_strand(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.minimum(forward, backward) << 1 | (backward < forward)


def locate_kmers(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each valid k-mer's row index, its offset within that sequence, and its code as in `stranded_kmers`."""
    forward, backward, is_valid, offsets = _scan_kmers(values, KMER_LENGTH)
    starts = np.flatnonzero(is_valid)
    rows = np.repeat(np.arange(len(values)), np.diff(offsets))[starts]
    return (
        rows,
        starts - offsets[rows],
        _encode_with_strand(forward[starts], backward[starts]),
    )


def _apply_chunked_udf(
    encode: Callable[[pa.Array], pa.Array], result_type: str, seq: str | Column
) -> Column:
    """Apply `encode` to about `_BASES_PER_SLICE` bases at a time, since it uses a lot of memory per base."""

    def encode_slices(values: pa.Array) -> pa.Array:
        _, offsets = flatten_bytes(values)
        slice_bounds = [
            0,
            *np.flatnonzero(np.diff(offsets[:-1] // _BASES_PER_SLICE)) + 1,
            len(values),
        ]
        return pa.concat_arrays(
            [encode(values[start:end]) for start, end in pairwise(slice_bounds)]
        )

    return arrow_udf(encode_slices, result_type)(seq)


def super_kmers(
    seq: str | Column, distinct: bool = True, directed: bool = False
) -> Column:
    """Group a sequence's k-mers into an array of super-k-mers: consecutive k-mers (`words`) sharing a `minimizer`.

    A k-mer is `KMER_LENGTH` bases, all A, C, G or T in either case, stored as an exact canonical code that its reverse
    complement shares. Its minimizer is the smallest hash of the shorter k-mers within it (Roberts et al., 2004).
    Adjacent k-mers usually share a minimizer and equal k-mers always do, so super-k-mers can be joined instead of
    individual k-mers.

    With `distinct`, k-mers are deduplicated within each sequence. With `directed`, they are encoded as in
    `stranded_kmers`, where the lowest bit distinguishes a k-mer from its reverse complement.
    """

    def group_by_minimizer(values: pa.Array) -> pa.Array:
        forward, backward, is_valid, offsets = _scan_kmers(values, KMER_LENGTH)
        starts = np.flatnonzero(is_valid)
        codes = (_encode_with_strand if directed else np.minimum)(
            forward[starts], backward[starts]
        )
        kmers_pdf = pd.DataFrame(
            {"row": np.searchsorted(offsets, starts, "right"), "word": codes},
            index=starts,
        )
        kmers_pdf = kmers_pdf.drop_duplicates() if distinct else kmers_pdf
        starts, rows, kmers = (
            kmers_pdf.index.to_numpy(),
            kmers_pdf["row"].to_numpy(),
            kmers_pdf["word"].to_numpy(),
        )
        hashes = (
            np.minimum(*_scan_kmers(values, _MINIMIZER_LENGTH)[:2]) * _HASH_MULTIPLIER
        )
        minimizers = reduce(
            np.minimum,
            (hashes[i:][starts] for i in range(KMER_LENGTH - _MINIMIZER_LENGTH + 1)),
        )
        group_starts = np.flatnonzero(
            np.diff(rows, prepend=0) | np.diff(minimizers, prepend=0)
        )
        kmer_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(kmers)).astype(np.int32), kmers
        )
        groups = pa.StructArray.from_arrays(
            [minimizers[group_starts], kmer_lists], ["minimizer", "words"]
        )
        list_offsets = np.searchsorted(
            rows[group_starts], np.arange(len(offsets)), "right"
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), groups)

    return _apply_chunked_udf(
        group_by_minimizer,
        "array<struct<minimizer: bigint, words: array<bigint>>>",
        seq,
    )


def _strided_positions(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every `stride`-th position of each sequence, starting at its first base, and per-sequence list offsets."""
    counts = -(np.diff(offsets) // -stride)
    list_offsets = np.concatenate([[0], np.cumsum(counts)])
    return (
        stride * np.arange(list_offsets[-1])
        + np.repeat(offsets[:-1] - stride * list_offsets[:-1], counts),
        list_offsets,
    )


def stranded_kmers(seq: str | Column, k: int, stride: int) -> Column:
    """Encode the k-mer at every `stride`-th base, starting at the first. Invalid k-mers become null elements.

    The code is twice the k-mer's canonical code, plus 1 if the canonical form is its reverse complement.
    """

    def encode(values: pa.Array) -> pa.Array:
        forward, backward, is_valid, offsets = _scan_kmers(values, k)
        starts, list_offsets = _strided_positions(offsets, stride)
        codes = _encode_with_strand(forward[starts], backward[starts])
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.array(codes, mask=~is_valid[starts])
        )

    return _apply_chunked_udf(encode, "array<bigint>", seq)


def flanked_kmers(seq: str | Column, k: int, stride: int) -> Column:
    """Encode k-mers like `stranded_kmers`, but with `CONTEXT_BITS` of context below each canonical code.

    `k` must be odd. The context describes the extended k-mers, `FLANK_LENGTH` bases longer, that contain the k-mer.
    Starting at its lowest bit and following the canonical strand, it has three bits per flanking base, then one bit per
    extended k-mer, set if that is palindromic (its own reverse complement). The highest bit is the strand.
    """

    def encode(values: pa.Array) -> pa.Array:
        forward, backward, is_valid, offsets = _scan_kmers(values, k)
        starts, list_offsets = _strided_positions(offsets, stride)
        codes = _encode_with_strand(forward[starts], backward[starts])
        seq_start, seq_end = (
            np.repeat(boundary, np.diff(list_offsets))
            for boundary in (offsets[:-1], offsets[1:])
        )
        flank_positions = starts + np.r_[-FLANK_LENGTH:0, k : k + FLANK_LENGTH][:, None]
        flanks = _BASE_CODES.take(
            flatten_bytes(values)[0].take(flank_positions, mode="clip")
        )
        flanks[(flank_positions < seq_start) | (flank_positions >= seq_end)] = (
            _INVALID_BASE_CODE
        )
        is_palindrome = np.equal(*_scan_kmers(values, k + FLANK_LENGTH)[:2])
        palindrome_flags = is_palindrome.take(
            starts + np.arange(-FLANK_LENGTH, 1)[:, None], mode="clip"
        )
        is_reverse = codes & 1 == 1
        for fields, width in (
            (palindrome_flags, 1),
            (np.where(is_reverse, flanks ^ 3, flanks), 3),
        ):
            for field in np.where(is_reverse, fields, fields[::-1]):
                codes = codes << width | field
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.array(codes, mask=~is_valid[starts])
        )

    return _apply_chunked_udf(encode, "array<bigint>", seq)


def on_opposite_strands(left: str, right: str) -> str:
    """Build a SQL predicate for whether two `flanked_kmers` contexts of the same k-mer are on opposite strands."""
    return f"(({left} ^ {right}) >= {1 << CONTEXT_BITS - 1})"


def share_extended_kmer(left: str, right: str) -> str:
    """Build a SQL predicate for whether two contexts share an extended k-mer. Palindromes must be on the same strand."""
    flank_mask = int("7" * FLANK_LENGTH, 8)
    unknown_mask = int(str(_INVALID_BASE_CODE) * 2 * FLANK_LENGTH, 8)
    palindrome_mask = (1 << FLANK_LENGTH + 1) - 1 << 6 * FLANK_LENGTH
    mismatch_bits = f"({left} ^ {right}) | ({left} & IF({on_opposite_strands(left, right)}, {unknown_mask | palindrome_mask}, {unknown_mask}))"
    return " OR ".join(
        f"(({mismatch_bits}) & {flank_mask << 3 * n | 1 << 6 * FLANK_LENGTH + n}) = 0"
        for n in range(FLANK_LENGTH + 1)
    )
