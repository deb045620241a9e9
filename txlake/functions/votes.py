"""Read placement on a given transcript by k-mer voting, vectorized over Arrow batches."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from txlake.functions.bases import KMER_LENGTH, flatten_bytes, locate_kmers

_BASES_PER_CHUNK = 200_000
_VOTES_PER_CHUNK = 1_000_000
_PLACEMENT_TYPE = "struct<start_pos: int, end_pos: int, reverse: boolean>"


def _chunk_by_cost(costs: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into contiguous (start, end) ranges, each costing less than `limit` excluding its last row."""
    return list(
        pairwise(
            [
                0,
                *np.flatnonzero(np.diff((np.cumsum(costs) - costs) // limit)) + 1,
                len(costs),
            ]
        )
    )


class _TargetKmerIndex:
    """K-mer index of target sequences. The offsets (`at`) and `codes` are grouped by k-mer and target."""

    def __init__(self, texts: pa.Array):
        target_ids, offsets, codes = locate_kmers(texts)
        kmer_ids, kmers = pd.factorize(codes >> 1)
        key_ids, keys = pd.factorize(kmer_ids << 32 | target_ids)
        order = np.argsort(key_ids, kind="stable")
        self.at = offsets[order]
        self.codes = codes[order]
        self._words = pd.Index(kmers)
        self._keys = pd.Index(keys)
        # The extra trailing zero is the count for missing k-mers, which are looked up at index -1.
        self._counts = np.bincount(key_ids, minlength=len(keys) + 1)

    def find(
        self, texts: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each k-mer's first index entry and match count in its target. `texts` holds the target indices."""
        key_ids = self._keys.get_indexer(
            self._words.get_indexer(codes >> 1) << 32 | texts
        )
        return (np.cumsum(self._counts) - self._counts)[key_ids], self._counts[key_ids]


def _vote_on_placements(
    reads: pa.Array,
    read_ids: np.ndarray,
    texts: np.ndarray,
    kmer_index: _TargetKmerIndex,
) -> pa.Array:
    """Return the top-voted placement of each read. Read `read_ids[i]` is compared with target `texts[i]`."""
    lengths = np.diff(flatten_bytes(reads)[1])
    pair_ids, offsets, codes = locate_kmers(reads.take(read_ids))
    rows, (first_entries, counts) = read_ids[pair_ids], kmer_index.find(
        texts[pair_ids], codes
    )
    n_votes = np.bincount(rows, counts, len(reads))
    best_keys = np.zeros(len(reads), np.int64)
    for chunk in _chunk_by_cost(n_votes, _VOTES_PER_CHUNK):
        kmer_ids = np.arange(*np.searchsorted(rows, chunk))
        n = counts[kmer_ids]
        read_kmer = np.repeat(kmer_ids, n)
        target_kmer = np.arange(n.sum()) + np.repeat(
            first_entries[kmer_ids] - np.cumsum(n) + n, n
        )
        reverse = codes[read_kmer] != kmer_index.codes[target_kmer]
        start = (
            kmer_index.at[target_kmer]
            + 1
            - np.where(
                reverse,
                lengths[rows[read_kmer]] - KMER_LENGTH - offsets[read_kmer],
                offsets[read_kmer],
            )
        )
        # Pack each vote into one integer key that sorts by read, start and strand.
        vote_keys, vote_counts = np.unique(
            rows[read_kmer] << 33 | (start + 2**31) << 1 | reverse, return_counts=True
        )
        ranked_keys = vote_keys[np.lexsort((-vote_counts, vote_keys >> 33))]
        placed_reads, best_indices = np.unique(ranked_keys >> 33, return_index=True)
        best_keys[placed_reads] = ranked_keys[best_indices]
    starts = (best_keys >> 1 & 2**32 - 1) - 2**31
    fields = [
        starts.astype(np.int32),
        (starts + lengths - 1).astype(np.int32),
        best_keys & 1 == 1,
    ]
    return pa.StructArray.from_arrays(
        fields, ["start_pos", "end_pos", "reverse"], mask=pa.array(n_votes == 0)
    )


def place_mates_by_vote(
    mate1: str | Column, mate2: str | Column, sequences: str | Column
) -> Column:
    """Place both mates on a transcript, given as an array of `sequences`, returning a struct of `one` and `two`.

    Each k-mer that a mate shares with the sequences votes for a `start_pos` and a strand (`reverse`). The placement
    with the most votes wins; ties go to the lowest start, then the forward strand. A mate with no votes is null.
    Adjacent rows with identical sequences reuse the same k-mer index.
    """

    def place_mates(
        mate1_reads: pa.Array, mate2_reads: pa.Array, sequence_lists: pa.Array
    ) -> pa.Array:
        encoded = sequence_lists.flatten().dictionary_encode()
        row_ids = np.repeat(
            np.arange(len(sequence_lists)), sequence_lists.value_lengths()
        )
        target_ids = encoded.indices.to_numpy()
        new_bases = np.diff(flatten_bytes(encoded.dictionary)[1])[target_ids] * (
            np.diff(target_ids, prepend=-1) != 0
        )
        costs = np.diff(
            flatten_bytes(mate1_reads)[1] + flatten_bytes(mate2_reads)[1]
        ) + np.bincount(row_ids, new_bases, len(sequence_lists))
        results = []
        for start, end in _chunk_by_cost(costs, _BASES_PER_CHUNK):
            pair_slice = slice(*np.searchsorted(row_ids, (start, end)))
            distinct_ids, local_ids = np.unique(
                target_ids[pair_slice], return_inverse=True
            )
            kmer_index = _TargetKmerIndex(encoded.dictionary.take(distinct_ids))
            placements = [
                _vote_on_placements(
                    reads[start:end], row_ids[pair_slice] - start, local_ids, kmer_index
                )
                for reads in (mate1_reads, mate2_reads)
            ]
            results.append(pa.StructArray.from_arrays(placements, ["one", "two"]))
        return pa.concat_arrays(results)

    return arrow_udf(
        place_mates, f"struct<one: {_PLACEMENT_TYPE}, two: {_PLACEMENT_TYPE}>"
    )(mate1, mate2, sequences)
