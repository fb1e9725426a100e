"""Find benchmark items in training documents, and remove the passages or the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Every run
of `window` words of an item is looked for; an item of fewer words, but not of none, is looked for
whole. The windows' hashes are broadcast, the corpus is scanned without a shuffle, and each hit is
verified word by word.

No broadcast holds more than `shard_bytes` of item text. A larger benchmark is split into shards
of measured size, and the corpus is scanned once for each, with the same result.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from smeltery.functions.names import column, unique_column_name
from smeltery.llm.arrays import HashSet, iter_struct_lists
from smeltery.llm.expressions import SPANS, merge_spans, total_span_length
from smeltery.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    settle,
    select_texts,
    with_finding,
    with_text,
)
from smeltery.llm.texts import ALPHANUMERIC, Words, iter_slices, to_utf8_bytes

WINDOW = 13
# The index of a shard takes about eight times this much in each Python worker.
SHARD_BYTES = 16 * 2**20
# A document is contaminated from this percentage of hit words on.
MIN_PERCENT = 5

_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_MATCH = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(_SPAN), "items": pa.list_(pa.utf8())}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row for each row of `docs`, held against the `item_id` and `text` of `benchmark`.

    Columns: `doc_id`, `n_words`, `n_hit` (words inside an occurrence of a window), `spans` (their
    ranges, counted in words), `item_ids` (distinct, sorted as strings) and `contaminated`.
    Null and empty texts have no words, so they neither hit nor are hit. Repeated items count once.
    An item without an id hits but is not listed. An empty benchmark leaves every document clean.
    """
    matched, name = _with_matches(select_texts(docs), benchmark, window, shard_bytes)
    match = column(name)
    return matched.select(
        "doc_id",
        match["n_words"].alias("n_words"),
        total_span_length(match["spans"]).alias("n_hit"),
        match["spans"].alias("spans"),
        sort_array(array_compact(match["items"])).alias("item_ids"),
        _is_contaminated(match, min_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the contaminated `documents`, or keep all and cut the hit `spans` out of their texts.

    Everything else stays as it is, null texts and repeated rows included.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove 'documents' or 'spans', not {remove!r}")
    matched, name = _with_matches(docs, benchmark, window, shard_bytes)
    if remove == "documents":
        return matched.filter(~_is_contaminated(column(name), min_percent)).drop(name)
    cut = arrow_udf(_remove_spans, "binary")("text", column(name)["spans"]).cast(
        "string"
    )
    return with_text(matched, when(col("text").isNotNull(), cut)).drop(name)


class WindowIndex:
    """The windows of some benchmark items by their hash, with the words to verify a hit."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(to_utf8_bytes(items["text"].combine_chunks()), ALPHANUMERIC)
        item, starts, ends = words.windows(window, short_texts=True)
        hashes = words.hashes.of(starts, ends)
        order = np.argsort(hashes)
        self._sizes = np.unique(ends - starts).tolist()
        self._known = HashSet(hashes[order])
        self._data = words.data
        self._item_ids = items["item_id"].to_pylist()
        self._windows = np.stack([item, words.starts[starts], words.ends[ends - 1]], 1)[
            order
        ]

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Text, first word, end and item ids of every verified occurrence of a window."""
        verified = {}
        for size in self._sizes:
            texts, starts, ends = words.windows(size)
            for at, place in zip(
                *self._known.find(words.hashes.of(starts, ends)), strict=True
            ):
                passage = words.passage(starts[at], ends[at])
                if passage not in verified:
                    verified[passage] = self._items_with(passage.split(), place)
                if verified[passage]:
                    start = int(starts[at] - words.first[texts[at]])
                    yield texts[at], start, start + size, verified[passage]

    def _items_with(self, wanted: list[bytes], place: int) -> set[str | None]:
        last = self._known.hashes.searchsorted(self._known.hashes[place], "right")
        return {
            self._item_ids[item]
            for item, start, end in self._windows[place:last].tolist()
            if self._data[start:end].split() == wanted
        }


def _is_contaminated(match: Column, min_percent: int) -> Column:
    hit = total_span_length(match["spans"])
    return (hit > 0) & (100 * hit >= min_percent * match["n_words"])


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Documents with a new struct of `n_words`, merged `spans` and `items`, and its name."""
    share = docs.sparkSession.sparkContext.broadcast
    first, *others = _shard_benchmark(benchmark, shard_bytes)
    name = unique_column_name("match", docs.columns)
    matched = docs.withColumn(
        name, _match_windows(share(WindowIndex(first.toArrow(), window)))
    )
    spans = column(name)["spans"]
    items = column(name)["items"]
    for shard in others:
        index = share(WindowIndex(shard.toArrow(), window))
        found = select_keyed_texts(docs).select(
            *ROW_KEY, _match_windows(index).alias("more")
        )
        found = settle(
            found.filter(F.size("more.spans") > 0).dropDuplicates(list(ROW_KEY)), "hits"
        )
        index.destroy()
        matched, more = with_finding(matched, found, "more")
        both = (
            column(name)
            .withField("spans", concat(spans, coalesce(column(more)["spans"], array())))
            .withField(
                "items", array_union(items, coalesce(column(more)["items"], array()))
            )
        )
        matched = matched.withColumn(name, both).drop(more)
    return (
        matched.withColumn(name, column(name).withField("spans", merge_spans(spans))),
        name,
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """The items in parts that, each but for its longest item, have at most `shard_bytes`."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter("text IS NOT NULL").distinct()
    size, count = octet_length(concat_ws(" ", "item_id", "text")), 1
    while True:
        shard = pmod(xxhash64("item_id", "text"), count)
        sizes = items.groupBy(shard).agg((F.sum(size) - F.max(size)).alias("size"))
        largest = sizes.agg(F.max("size")).first()[0] or 0
        if largest <= shard_bytes:
            return [items.filter(shard == number) for number in range(count)]
        count = count * largest // shard_bytes + 1


def _match_windows(index: Broadcast) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        matches = []
        for rows in iter_slices(texts):
            words = Words(to_utf8_bytes(texts[rows]), ALPHANUMERIC)
            found = [(count, [], set()) for count in words.counts.tolist()]
            for text, start, end, item_ids in index.value.hits(words):
                _, spans, items = found[text]
                if spans and spans[-1][0] <= start <= spans[-1][1] <= end:
                    start = spans.pop()[0]
                spans.append((start, end))
                items |= item_ids
            matches += found
        return pa.array(matches, _MATCH)

    kind = f"struct<n_words: bigint, spans: {SPANS}, items: array<string>>"
    # Only a function that counts as nondeterministic is sure not to be copied into a filter.
    return arrow_udf(scan, kind).asNondeterministic()(col("text").cast("string"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for rows in iter_slices(texts):
        words = Words(to_utf8_bytes(texts[rows]), ALPHANUMERIC)
        kept += [
            words.without(text, own)
            for text, own in enumerate(iter_struct_lists(spans[rows]))
        ]
    return pa.array(kept, pa.binary())
