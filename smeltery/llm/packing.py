"""Pack tokenized documents into training sequences of several context lengths (tiers).

1. Documents are split only where they exceed the longest context, and the pieces are
   hash-partitioned into pools of a few million tokens. This single shuffle also mixes the corpus
   and avoids skew from long documents and hot sources. Each pool is packed independently.
2. Each piece belongs to the smallest tier it fits in. Packing starts with the longest tier and the
   longest piece, then fills the window's remaining space with the longest pieces that fit, taken
   from shorter tiers. If none fits, a piece is split, so only a pool's last window is padded.
3. The sequences of each tier are sorted by attention cost and grouped into steps of equal token
   count. Within a step they are assigned to ranks in snake order to avoid stragglers.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from smeltery.llm.arrays import Batches, counts_to_offsets, expand_runs
from smeltery.llm.frames import select_texts
from smeltery.llm.texts import slice_batches
from smeltery.llm.tokens import ID_TYPE, encoder_for
from smeltery.storage import StoragePath

_PIECE_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
)
_PLACEMENT_SCHEMA = (
    "sequence_id bigint, offset bigint, tier bigint, step_id bigint, rank bigint"
)
_LENGTH_KEY = attrgetter("length")
# Number of low bits in a sequence or step id that hold its index within the pool.
_SEQUENCE_NUMBER_BITS = 32


class _PieceSlice(NamedTuple):
    """A slice of `length` tokens from a piece in a pool, starting at token offset `skipped`."""

    length: int
    piece: int
    skipped: int


@dataclass(frozen=True)
class PackingLayout:
    """The context lengths in ascending order, and the shape of a training step."""

    tiers: Sequence[int] = (256, 512, 1024)
    ranks: int = 8
    tokens_per_rank: int = 4096

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and rising, not {self.tiers}")
        if self.ranks < 1 or self.tokens_per_rank < self.tiers[-1]:
            raise ValueError(
                "a step needs a rank, and a rank room for the longest tier"
            )

    def windows(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, list[_PieceSlice]]]:
        """Bin-pack pieces of the given lengths and yield the tier and slices of each sequence."""
        pending = sorted(
            _PieceSlice(length, piece_idx, 0)
            for piece_idx, length in enumerate(lengths)
        )
        while pending:
            remaining = tier = self.tiers[bisect_left(self.tiers, pending[-1].length)]
            parts = []
            while remaining and pending:
                part = pending.pop(
                    max(bisect_right(pending, remaining, key=_LENGTH_KEY) - 1, 0)
                )
                if part.length > remaining:
                    insort(
                        pending,
                        _PieceSlice(
                            part.length - remaining,
                            part.piece,
                            part.skipped + remaining,
                        ),
                    )
                    part = part._replace(length=remaining)
                parts.append(part)
                remaining -= part.length
            yield self.tiers[bisect_left(self.tiers, tier - remaining)], parts

    def steps(
        self, tiers: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training step and rank assigned to each sequence."""
        steps = np.full(len(tiers), -1)
        ranks = np.zeros(len(tiers), np.int64)
        for tier in np.unique(tiers):
            indices = np.flatnonzero(tiers == tier)
            indices = indices[np.argsort(-costs[indices], kind="stable")]
            step, slot = np.divmod(
                np.arange(len(indices)), self.tokens_per_rank // tier * self.ranks
            )
            round_idx, rank = np.divmod(slot, self.ranks)
            steps[indices] = steps.max() + 1 + step
            ranks[indices] = np.where(round_idx % 2, self.ranks - 1 - rank, rank)
        return steps, ranks


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: PackingLayout = PackingLayout(),
    end_id: int = 0,
    pool_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents, appending `end_id` to each, and return one row per piece.

    Columns: `doc_id`, `doc_tokens`, the piece's `start` and `length` in the document, its token
    `ids` (little-endian uint32), its `sequence_id` and `offset` in that sequence, and the
    sequence's `tier`, `step_id` and `rank`. Sequence and step ids are unique but not consecutive.
    Each pool holds about `pool_bytes` of text. `tokenizer_path` is a `tokenizers` file that Spark
    can read.

    A null or empty text yields only `end_id`, and invalid UTF-8 is replaced with U+FFFD. Every row
    is treated as a document, even if its `doc_id` is null or duplicated. Ties in piece length are
    broken by hash, so the result does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    # Add a fixed per-row overhead so that pools of empty texts are bounded too.
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_pools = total_bytes // pool_bytes + 1
    num_partitions = min(num_pools, int(spark.conf.get("spark.sql.shuffle.partitions")))
    definition = spark.sparkContext.broadcast(
        StoragePath(spark, tokenizer_path).read_text()
    )
    return (
        texts.mapInArrow(
            partial(_tokenize, definition, layout.tiers[-1], end_id), _PIECE_SCHEMA
        )
        .withColumn("lot", xxhash64("doc_id", "start", "ids"))
        .withColumn("pool", pmod("lot", num_pools))
        .repartitionById(num_partitions, col("pool").cast("int"))
        .sortWithinPartitions("pool", "lot")
        .mapInArrow(
            partial(_pack_batches, layout, 4 * pool_bytes),
            f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per packed sequence, with its `piece_lengths` and `ids` padded to its `tier`.

    The lengths are needed to build an attention mask that prevents cross-document attention.
    """
    group_keys = ["step_id", "rank", "sequence_id", "tier"]
    sequences = pieces.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padding = unhex(repeat(lit(pad_hex), (col("tier") - col("n_tokens")).cast("int")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        *group_keys,
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        concat(ids, padding).alias("ids"),
    )


def _tokenize(
    definition: Broadcast, context: int, end_id: int, batches: Batches
) -> Batches:
    encoder = encoder_for(definition.value)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in slice_batches(batches, 2**20):
        ids = pc.binary_join_element_wise(encoder.encode(batch["text"]), eos_bytes, b"")
        token_counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        )
        row_idx, piece_idx = expand_runs(-(-token_counts // context))
        lengths = np.minimum(token_counts[row_idx] - piece_idx * context, context)
        byte_offsets = pa.py_buffer(
            (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "doc_tokens": token_counts[row_idx],
                "start": piece_idx * context,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    ids.type, len(row_idx), [None, byte_offsets, ids.buffers()[2]]
                ),
            }
        )


def _pack_batches(layout: PackingLayout, max_bytes: int, batches: Batches) -> Batches:
    next_id_by_pool = {}
    for pool, pieces in _iter_pools(batches, max_bytes):
        first_id = next_id_by_pool.get(pool, pool << _SEQUENCE_NUMBER_BITS)
        packed = _pack_pool(layout, pieces, first_id)
        next_id_by_pool = {pool: packed["sequence_id"][-1].as_py() + 1}
        yield packed


def _iter_pools(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each pool's id and pieces, in several chunks if duplicate rows make it too large."""
    buffer, buffered_bytes, current_pool = [], 0, None
    for batch in batches:
        pools, starts, counts = np.unique(
            batch["pool"], return_index=True, return_counts=True
        )
        for pool, start, count in zip(pools.tolist(), starts, counts, strict=True):
            if buffer and (pool != current_pool or buffered_bytes >= max_bytes):
                yield current_pool, pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, count))
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_pool = pool
    if buffer:
        yield current_pool, pa.concat_batches(buffer)


def _pack_pool(
    layout: PackingLayout, pieces: pa.RecordBatch, first_id: int
) -> pa.RecordBatch:
    tiers, windows = zip(
        *layout.windows(pieces["length"].to_numpy().tolist()), strict=True
    )
    tiers = np.array(tiers)
    parts = [part for window in windows for part in window]
    lengths, piece_idx, slice_starts = np.array(parts).T
    sequence_idx, part_idx = expand_runs(np.array([len(window) for window in windows]))
    steps, ranks = layout.steps(tiers, np.bincount(sequence_idx, lengths**2))
    offsets = counts_to_offsets(lengths)
    ids = pieces["ids"].to_pylist()
    itemsize = ID_TYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "doc_tokens": pieces["doc_tokens"].take(piece_idx),
            "start": pieces["start"].to_numpy()[piece_idx] + slice_starts,
            "length": lengths,
            "ids": [
                ids[i][start * itemsize : (start + n) * itemsize]
                for n, i, start in parts
            ],
            "sequence_id": first_id + sequence_idx,
            "offset": offsets[:-1] - offsets[np.arange(len(parts)) - part_idx],
            "tier": tiers[sequence_idx],
            "step_id": first_id + steps[sequence_idx],
            "rank": ranks[sequence_idx],
        }
    )
