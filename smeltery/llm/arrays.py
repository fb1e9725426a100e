"""NumPy and Arrow helpers for processing record batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# SplitMix64 constants: the odd increment and the two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudo-random permutation of uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


class RollingHash:
    """Polynomial rolling hash that gives a 64-bit hash of any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers(GOLDEN_GAMMA, len(values)) * values, out=self._sums[1:])
        self._inverses = self._powers(pow(GOLDEN_GAMMA, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most misses in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._mask = 2 ** max(18, len(sorted_hashes).bit_length() + 3) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[sorted_hashes & self._mask] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching queries and the first position of each in `hashes`."""
        candidates = np.flatnonzero(self._flags[queries & self._mask])
        positions = np.searchsorted(self.hashes[:-1], queries[candidates])
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


def build_list_array(
    counts: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over Arrow columns as row tuples, much faster than `to_pylist`.

    Numeric columns must not contain nulls. List values become NumPy arrays.
    """
    return zip(
        *[values.to_numpy(zero_copy_only=False).tolist() for values in columns],
        strict=True
    )


def iter_struct_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of structs as a list of tuples, treating null lists as empty."""
    records = list(iter_rows(lists.flatten().flatten()))
    for start, end in pairwise(
        counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ):
        yield records[start:end]


def iter_sorted_groups(batches: Batches, num_key_columns: int) -> Iterator[list[tuple]]:
    """Yield the rows of each group in a partition, without the key columns.

    The partition must be sorted by its first `num_key_columns` columns.
    """
    rows = (row for batch in batches for row in iter_rows(batch.columns))
    for _, group in groupby(rows, lambda row: row[:num_key_columns]):
        yield [row[num_key_columns:] for row in group]
