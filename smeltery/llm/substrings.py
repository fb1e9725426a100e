"""Deduplicate long passages across documents using relative Lempel-Ziv parsing.

Words are split on ASCII whitespace and compared without normalization. A word is removed if it is
in a window of `window` words that also occurs in a document with a smaller `doc_id`.

1. Index. A window's anchor (minimizer) is the minimum hash of its n-grams of `anchor_words` words,
   so equal windows have equal anchors. Adjacent windows with the same anchor form a block. Only
   blocks whose anchor occurs in multiple documents are kept, and they are shuffled as offsets
   rather than text.
2. Parse. Each block is greedily factorized against its reference: the blocks with the same anchor
   in earlier documents. Factors at least one window long are duplicates. A greedy factor can end in
   the middle of a match, so windows that cross a factor boundary are also checked.
3. Remove. The duplicate spans are merged and removed from the texts.

No task processes an unbounded group. Exact duplicate blocks are single factors and are found by
aggregation, so only the first copy is parsed. If more than `max_references` distinct blocks still
share an anchor, they are split into single-window blocks and deduplicated by the same aggregation.
Blocks are considered equal if their anchor and digest match (128 bits in total).
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct

from smeltery.llm.arrays import (
    Batches,
    rows_to_batch,
    iter_struct_lists,
    iter_sorted_groups,
    expand_runs,
)
from smeltery.llm.expressions import SPANS, merge_spans, total_span_length
from smeltery.llm.frames import (
    ROW_KEY,
    null_safe_join,
    select_keyed_texts,
    settle,
    materialize_with_cleanup,
)
from smeltery.llm.texts import PRESERVE_CASE, Words, slice_batches, to_utf8_bytes

_SPAN_SCHEMA = "doc_id bigint, text_key bigint, start int, end int"
_BLOCK_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, digest bigint"
_FACTOR_SCHEMA = pa.schema(
    {"doc_id": "int64", "text_key": "int64", "start": "int32", "end": "int32"}
)
_ROWS_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_words: int = 12, max_references: int = 256
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `spans` (in words) per row.

    Windows are matched against the original input, not the text left after removal. Repeats within
    a document and whitespace around removed spans are preserved. Null text is treated as empty.
    Rows with the same `doc_id` are not deduplicated against each other, and rows with a null
    `doc_id` are neither deduplicated nor used as references.
    """
    texts = select_keyed_texts(docs)
    build_index = partial(_candidate_blocks, texts, window, min(anchor_words, window))
    blocks = materialize_with_cleanup(docs.sparkSession, build_index, "marked")

    originals = blocks.filter("NOT is_copy")
    candidates = settle(
        null_safe_join(originals, _shared(originals, "anchor"), ["anchor"]), "contested"
    )
    is_hot_key = col("blocks") > max_references
    parsed_spans = (
        _with_passages(candidates.filter(~is_hot_key), texts)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(partial(_find_duplicate_spans, window), _SPAN_SCHEMA)
    )
    hot_key_blocks = _with_passages(candidates.filter(is_hot_key), texts)
    windows = _mark_copies(
        hot_key_blocks.mapInArrow(partial(_split_blocks, window), _BLOCK_SCHEMA)
    )

    factors = (
        blocks.union(windows)
        .filter("is_copy")
        .select(parsed_spans.columns)
        .union(parsed_spans)
    )
    spans = factors.groupBy(*ROW_KEY).agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans")
    )
    deduplicated_df = null_safe_join(texts, spans, ROW_KEY, "left").mapInArrow(
        _remove_spans, f"doc_id bigint, text binary, n_words bigint, spans {SPANS}"
    )
    n_removed = total_span_length(col("spans")).alias("n_removed")
    return deduplicated_df.select(
        "doc_id", col("text").cast("string"), "n_words", n_removed, "spans"
    )


def greedy_factors(block: str, reference: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) of the longest substrings of `block` found in `reference`, left to right."""
    start = 0
    while start < len(block):
        end = ref_offset = 0
        for end in range(start, len(block) + 1):
            if (ref_offset := reference.find(block[start : end + 1], ref_offset)) < 0:
                break
        if end > start:
            yield start, end
        start = max(end, start + 1)


def duplicate_spans(
    block: str, reference: str, window: int
) -> Iterator[tuple[int, int]]:
    """Yield spans that together cover exactly the windows of `block` that occur in `reference`.

    A match that starts inside one greedy factor cannot extend past the next factor, or that factor
    would have been longer. Any window missed by the long factors therefore crosses one boundary.
    """
    factors = list(greedy_factors(block, reference))
    yield from ((start, end) for start, end in factors if end - start >= window)
    for (start, boundary), (next_start, end) in pairwise(factors):
        if next_start == boundary:
            crossing_starts = range(
                max(start, boundary - window) + 1, min(boundary, end - window + 1)
            )
            if match_starts := [
                i for i in crossing_starts if block[i : i + window] in reference
            ]:
                yield match_starts[0], match_starts[-1] + window


def _candidate_blocks(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return blocks whose anchor occurs in multiple documents, with an `is_copy` flag."""
    index_blocks = partial(_index_anchor_blocks, window, anchor_words)
    blocks = settle(
        texts.filter("doc_id IS NOT NULL").mapInArrow(index_blocks, _BLOCK_SCHEMA),
        "blocks",
    )
    blocks = settle(
        null_safe_join(blocks, _shared(blocks, "anchor"), ["anchor"], "semi"),
        "candidates",
    )
    return _mark_copies(blocks)


def _shared(blocks: DataFrame, *keys: str) -> DataFrame:
    """Return keys that occur in multiple documents, with their `blocks` count and `first_doc`."""
    key_stats = blocks.groupBy(*keys).agg(
        count("*").alias("blocks"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    return key_stats.filter("first_doc < last_doc").drop("last_doc")


def _mark_copies(blocks: DataFrame) -> DataFrame:
    keys = ["anchor", "digest"]
    is_copy = coalesce(col("doc_id") > col("first_doc"), lit(False)).alias("is_copy")
    return null_safe_join(blocks, _shared(blocks, *keys), keys, "left").select(
        *blocks.columns, is_copy
    )


def _with_passages(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each block's passage as `text`. All joins with `texts` reuse a single shuffle of it."""
    blocks_by_doc = blocks.groupBy(*ROW_KEY).agg(
        collect_set(struct("anchor", "start", "end")).alias("blocks")
    )
    return null_safe_join(texts, blocks_by_doc, ROW_KEY).mapInArrow(
        _extract_passages, f"anchor bigint, {_SPAN_SCHEMA}, text binary"
    )


def _index_anchor_blocks(window: int, anchor_words: int, batches: Batches) -> Batches:
    ngrams_per_window = window - anchor_words + 1
    for batch in slice_batches(batches):
        words = Words(to_utf8_bytes(batch["text"]), PRESERVE_CASE)
        row_indices, starts, _ = words.windows(window)
        if not len(starts):
            continue
        ngram_starts = np.arange(len(words.starts) - anchor_words + 1)
        anchors = _sliding_minimum(
            words.hashes.of(ngram_starts, ngram_starts + anchor_words),
            ngrams_per_window,
        )[starts]
        first_windows = np.flatnonzero(
            np.r_[True, (np.diff(anchors) != 0) | (np.diff(row_indices) != 0)]
        )
        # An anchor can span more than `ngrams_per_window` windows only in repetitive text.
        run_indices, chunk_indices = expand_runs(
            -(-np.diff(first_windows, append=len(starts)) // ngrams_per_window)
        )
        first_windows = first_windows[run_indices] + chunk_indices * ngrams_per_window
        ends = starts[np.append(first_windows[1:], len(starts)) - 1] + window
        yield _build_block_batch(
            batch,
            words,
            row_indices[first_windows],
            starts[first_windows],
            ends,
            anchors[first_windows],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_blocks(window: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words(to_utf8_bytes(batch["text"]), PRESERVE_CASE)
        row_indices, starts, ends = words.windows(window)
        anchors = batch["anchor"].to_numpy()[row_indices]
        word_offsets = batch["start"].to_numpy()[row_indices]
        yield _build_block_batch(
            batch, words, row_indices, starts, ends, anchors, word_offsets
        )


def _build_block_batch(
    batch: pa.RecordBatch,
    words: Words,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    word_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    shift = word_offsets - words.first[row_indices]
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in ROW_KEY},
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "anchor": anchors,
            "digest": words.hashes.of(starts, ends),
        }
    )


def _extract_passages(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words(to_utf8_bytes(batch["text"]), PRESERVE_CASE)
        row_indices, _ = expand_runs(batch["blocks"].value_lengths().to_numpy())
        anchors, starts, ends = batch["blocks"].flatten().flatten()
        word_offsets = words.first[row_indices]
        passages = map(
            words.passage,
            word_offsets + starts.to_numpy(),
            word_offsets + ends.to_numpy(),
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "start": starts,
                "end": ends,
                "text": pa.array(passages, pa.binary()),
            }
        )


def _find_duplicate_spans(window: int, batches: Batches) -> Batches:
    spans = (
        span
        for group in iter_sorted_groups(batches, 1)
        for span in _find_group_duplicate_spans(group, window)
    )
    return (
        rows_to_batch(chunk, _FACTOR_SCHEMA)
        for chunk in batched(spans, _ROWS_PER_BATCH)
    )


def _find_group_duplicate_spans(
    blocks: list[tuple], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Parse one anchor's blocks in document order, encoding each word as a single character."""
    vocab, reference = {}, ""
    for doc_id, doc_blocks in groupby(blocks, lambda block: block[0]):
        encoded_blocks = []
        for _, text_key, offset, _, passage in set(doc_blocks):
            block = "".join(
                [
                    chr(vocab.setdefault(word, len(vocab) + 1))
                    for word in passage.split()
                ]
            )
            encoded_blocks.append(block)
            for start, end in (
                duplicate_spans(block, reference, window) if reference else ()
            ):
                yield doc_id, text_key, offset + start, offset + end
        reference = "\0".join([reference, *encoded_blocks])


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words(to_utf8_bytes(batch["text"]), PRESERVE_CASE)
        spans = batch["spans"].fill_null([])
        cleaned_texts = [
            words.without(i, row_spans)
            for i, row_spans in enumerate(iter_struct_lists(spans))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": cleaned_texts,
                "n_words": words.counts,
                "spans": spans,
            }
        )
