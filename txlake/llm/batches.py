"""Helpers for running NumPy and Arrow kernels over text columns in bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MAX_SLICE_BYTES = 2 << 20
MAX_CACHE_BYTES = 12 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Make a text column safe to read in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of `texts`, each at most `MAX_SLICE_BYTES` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // MAX_SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def with_memory_release(
    func: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap `func` to return freed memory to the OS after a task's last batch, since the idle worker stays alive."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, col_name: str = "text"
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF, one slice at a time. Other columns stay in the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(text_slice) for text_slice in iter_slices(texts)]
            )

    return arrow_udf(with_memory_release(apply), result_type)(sanitize_text(col_name))


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Group rows by `keys` into (key, batch iterator) pairs. The input must be sorted by `keys`, with no null keys."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack(
                [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            )
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(key_values[start]), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_by_key(), itemgetter(0))
    )


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its elements and the index of each element's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and the index of each word's source text."""
    words, text_indices = flatten(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if non_empty.all()
        else (words.filter(non_empty), text_indices[non_empty])
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges, returning every position and the index of the range it belongs to."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
        range_indices,
    )


class MemoizedFunction:
    """Memoizes a vectorized string-to-number function. The cache stops growing once it reaches `MAX_CACHE_BYTES`."""

    def __init__(self, compute: Callable[[pa.Array], np.ndarray]):
        self._compute = compute
        self._strings = pa.array([], pa.large_string())
        self._values = np.zeros(0)

    def __call__(self, strings: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(strings)
        distinct = encoded.dictionary.cast(pa.large_string())
        hit_indices = pc.index_in(self._strings, distinct).fill_null(-1).to_numpy()
        values = np.full(len(distinct), np.nan)
        values[hit_indices[hit_indices >= 0]] = self._values[hit_indices >= 0]
        is_miss = np.isnan(values)
        uncached = distinct.filter(is_miss)
        values[is_miss] = self._compute(uncached)
        if self._strings.nbytes < MAX_CACHE_BYTES:
            self._strings = pa.concat_arrays([self._strings, uncached])
            self._values = np.concatenate([self._values, values[is_miss]])
        return values[encoded.indices.to_numpy()]
