"""Represent text batches as flat arrays of words or letters to avoid per-element Python loops."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    RollingHash,
    mix64,
    counts_to_offsets,
    expand_runs,
)

SPACE = ord(" ")
# Small enough for the arrays derived from a slice to fit in the CPU cache.
_SLICE_BYTES = 2**19

# Translation tables for word splitting: each maps a UTF-8 byte to its normalized form or a space.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER_CASE)


def iter_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each, without splitting any text."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def slice_batches(batches: Batches, target_bytes: int = _SLICE_BYTES) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], target_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


class Words:
    """A flat word index over a batch of texts. Text i has `counts[i]` words starting at `first[i]`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._texts = texts
        self._text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(self.data, np.uint8) != SPACE)) + 1
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> RollingHash:
        """Rolling hash over word sequences. Words are read in eight-byte chunks."""
        lengths = self.ends - self.starts
        word_indices, chunk_indices = expand_runs((lengths + 7) // 8)
        remaining_bytes = (lengths[word_indices] - 8 * chunk_indices).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = uint64_view[self.starts[word_indices] + 8 * chunk_indices] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return RollingHash(
            np.add.reduceat(
                mix64(chunks + remaining_bytes * GOLDEN_GAMMA),
                np.flatnonzero(chunk_indices == 0),
            )
        )

    def windows(self, size: int, short_texts: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of every sliding window of `size` words.

        If `short_texts` is true, a text with at least one but fewer than `size` words is one window.
        """
        sizes = np.clip(self.counts, 1 if short_texts else size, size)
        text_indices, offsets = expand_runs(np.maximum(self.counts - sizes + 1, 0))
        starts = self.first[text_indices] + offsets
        return text_indices, starts, starts + sizes[text_indices]

    def passage(self, start: int, end: int) -> bytes:
        """Return the words from `start` to `end` (exclusive), separated by one or more spaces."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def without(self, text_index: int, spans: Iterable[tuple[int, int]]) -> bytes:
        """Return an original text without `spans`: sorted, disjoint word ranges relative to it."""
        first_word = self.first[text_index]
        text_start = self._text_starts[text_index]
        boundaries = [0]
        for start, end in spans:
            boundaries += (
                self.starts[first_word + start] - text_start,
                self.ends[first_word + end - 1] - text_start,
            )
        retained_ranges = zip(boundaries[::2], [*boundaries[1::2], None], strict=True)
        return b"".join(
            self._texts[text_index][start:end] for start, end in retained_ranges
        )


class Letters:
    """A batch of texts as lowercase code points, with non-letters replaced by spaces."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.codes = _case_folding_table().take(code_points, mode="clip")
        # Map each position to its text index. A separator belongs to the text that follows it.
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every run of letters."""
        boundaries = np.flatnonzero(np.diff(self.codes != SPACE)) + 1
        return boundaries[::2], boundaries[1::2]

    def ngrams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (text indices, hashes) for the character n-grams of space-padded words."""
        max_order, chunk_size = max(orders), 2**16
        padded = np.pad(self.codes, (0, max_order), constant_values=SPACE)
        for start in range(0, len(self.owners), chunk_size):
            text_indices = self.owners[start : start + chunk_size]
            count = len(text_indices)
            codes = padded[start : start + count + max_order].astype(np.uint64)
            is_letter = codes != SPACE
            hashes = np.zeros(count, np.uint64)
            within_word = np.ones(count, bool)
            for offset in range(max_order):
                hashes = hashes * GOLDEN_GAMMA + codes[offset : offset + count]
                if offset >= 2:
                    within_word &= is_letter[offset - 1 : offset - 1 + count]
                if offset + 1 in orders:
                    is_valid = (
                        within_word
                        if offset >= 2
                        else is_letter[:count] | is_letter[offset:][:count]
                    )
                    positions = np.flatnonzero(is_valid)
                    yield text_indices[positions], mix64(hashes[positions]).view(
                        np.int64
                    )


@cache
def _case_folding_table() -> np.ndarray:
    """Map letters and marks to lowercase and all else to a space. No letters exist past plane 3."""
    characters = map(chr, range(0x40000))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )
