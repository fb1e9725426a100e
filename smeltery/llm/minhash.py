"""Shingling, circulant MinHash signatures and exact Jaccard clustering within a block of sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    build_list_array,
    mix64,
    counts_to_offsets,
    expand_runs,
)
from smeltery.llm.texts import LOWER_CASE, Words, slice_batches, to_utf8_bytes

# The multipliers of MurmurHash3's 32-bit finaliser.
_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection over shingles of `shingle_words` words.

    Documents are near-duplicates if their shingle sets have a Jaccard similarity of at least
    `min_percent` percent. Text is split on ASCII whitespace, A-Z is lowercased, and each shingle is
    represented by its 64-bit hash. A pair with similarity s collides in no band with probability
    (1 - s ** rows) ** bands: with the defaults, about 1e-6 at the threshold and 6e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 36
    rows: int = 4

    def signatures(self, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute C-MinHash (Li and Li, 2021) signatures for concatenated shingle sets.

        The result has one row per coordinate. An initial permutation, sigma, is applied to the
        shingles. Coordinate k is their minimum under a second permutation, pi, circularly shifted
        by k positions.
        """
        signatures = np.zeros((self.bands * self.rows, len(sizes)), np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[non_empty]
        sigma = mix64(shingles.view(np.uint64)).astype(np.uint32)
        for shift, coordinate in enumerate(signatures):
            coordinate[non_empty] = np.minimum.reduceat(
                _permute_in_place(sigma - shift), starts
            )
        return signatures

    def sketch(self, batches: Batches) -> Batches:
        """Yield `doc_id`, `n_shingles`, a 128-bit shingle set `digest` and per-band `buckets`."""
        for batch in slice_batches(batches):
            sizes, shingles = self._sets(batch["text"])
            buckets = mix64(np.arange(self.bands, dtype=np.uint64))[:, None]
            for row in self.signatures(sizes, shingles).reshape(
                self.rows, self.bands, -1
            ):
                buckets = mix64(buckets * GOLDEN_GAMMA + row)
            hash_pairs = np.stack(
                [shingles, mix64(shingles.view(np.uint64)).view(np.int64)], axis=1
            )
            prefix_sums = np.cumsum(
                np.vstack([np.zeros(2, np.int64), hash_pairs]), axis=0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        x.tobytes()
                        for x in np.diff(prefix_sums[counts_to_offsets(sizes)], axis=0)
                    ],
                    "buckets": build_list_array(
                        np.full(len(batch), self.bands),
                        buckets.T.ravel().view(np.int64),
                    ),
                }
            )

    def shingle(self, batches: Batches) -> Batches:
        """Replace the `text` column with `shingles`, each row's full shingle set."""
        for batch in slice_batches(batches):
            shingle_sets = build_list_array(*self._sets(batch["text"]))
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    def roots(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the lowest index in each set's connected component, using exact Jaccard edges."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _pairwise_intersection_sizes(
            sizes, np.concatenate(shingle_sets)
        )
        unions = sizes[:, None] + sizes - intersections
        adjacency = (intersections > 0) & (
            100 * intersections >= self.min_percent * unions
        )
        roots = np.arange(len(shingle_sets))
        while True:
            parents = np.where(adjacency, roots, roots[:, None]).min(axis=1)
            if (parents == roots).all():
                return roots
            roots = parents[parents]

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and a flat array of the concatenated sets."""
        words = Words(to_utf8_bytes(texts), LOWER_CASE)
        text_indices, starts, ends = words.windows(self.shingle_words, short_texts=True)
        shingles = words.hashes.of(starts, ends)
        for start, end in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        ):
            shingles[start:end].sort()
        is_first = (np.diff(text_indices, prepend=-1) != 0) | (
            np.diff(shingles, prepend=0) != 0
        )
        return (
            np.bincount(text_indices[is_first], minlength=len(texts)),
            shingles[is_first],
        )


def _permute_in_place(values: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudo-random permutation of the unsigned 32-bit integers in place."""
    values *= _MULTIPLIERS[0]
    values ^= values >> 16
    values *= _MULTIPLIERS[1]
    return values


def _pairwise_intersection_sizes(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Count shared shingles for each pair of sets as the incidence matrix times its transpose."""
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.r_[False, np.diff(shingles[order]) == 0, False]
    is_shared = (is_duplicate[:-1] | is_duplicate[1:])[: len(order)]
    rows = expand_runs(sizes)[0][order[is_shared]]
    columns = np.cumsum(~is_duplicate[: len(order)][is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_columns - offset)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
