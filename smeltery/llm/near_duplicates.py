"""Cluster near-duplicate documents with circulant MinHash, LSH and exact Jaccard verification.

1. Documents with identical shingle sets are linked by an aggregation and represented by the one
   with the smallest `doc_id`.
2. Each representative's signature is split into bands, and each band maps to an LSH bucket. Buckets
   with the same smallest `doc_id` (`hub`) are merged into one candidate group, so that a pair is
   not verified once per band.
3. Each group is hash-partitioned into bounded blocks that all include its most central member. A
   task verifies a block on the full shingle sets and emits a spanning forest instead of all pairs.
4. Groups that still span several components need their cross-block pairs checked. Prefix and
   positional filters (Xiao et al., 2008) prune most of these without false negatives. The rest are
   verified one pair of blocks at a time, skipping pairs within the group's largest component.

The cost is linear for large clusters of duplicates and for documents that only share a passage. It
is quadratic, in bounded tasks, only for documents that share rare shingles but fall below the
similarity threshold.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.names import column, unique_column_name
from smeltery.llm.arrays import Batches, rows_to_batch, iter_sorted_groups
from smeltery.llm.components import connected_components
from smeltery.llm.frames import (
    null_safe_join,
    join_by_doc_id,
    settle,
    materialize_and_count,
    materialize_with_cleanup,
    text_key,
    select_texts,
)
from smeltery.llm.minhash import MinHash

_LINK_SCHEMA = pa.schema({"doc_id": pa.int64(), "root": pa.int64()})
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for a verification block. They do not affect the clustering."""

    documents: int = 512
    shingles: int = 2**20

    def count(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the rows matching `condition`."""
        load = greatest(col("n_shingles") * self.documents, lit(self.shingles))
        return ceil(F.sum(when(condition, load)) / (self.documents * self.shingles))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the document's connected component.

    A text shorter than the shingle size counts as one shingle. A text that is null or has no words
    matches nothing. Rows sharing a `doc_id` are treated as one document with the links of all its
    texts. A row with a null `doc_id` matches nothing, has no component and is kept.
    """
    sketches, components = _cluster_documents(select_texts(docs), minhash, block)
    return _with_components(
        sketches.select("doc_id", "n_shingles"), components
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated on non-null `doc_id`."""

    def find_duplicate_ids() -> DataFrame:
        _, components = _cluster_documents(select_texts(docs), minhash, block)
        return components.filter("component_id < doc_id").select("doc_id")

    duplicate_ids = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_ids, "copies"
    )
    row_num_col = unique_column_name("number", docs.columns)
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "anti")
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy("doc_id").orderBy(text_key())),
        )
        .filter(column(row_num_col) == 1)
        .select(*map(column, docs.columns))
        .union(docs.filter("doc_id IS NULL"))
    )


def _cluster_documents(
    texts: DataFrame, minhash: MinHash, block: BlockSize
) -> tuple[DataFrame, DataFrame]:
    """Return the MinHash sketches of all rows and the connected components of linked documents."""
    sketches = texts.mapInArrow(
        minhash.sketch,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = settle(sketches, "sketches")
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_links = null_safe_join(
        linkable, _find_shared_keys(linkable, "digest"), ["digest"]
    ).select("doc_id", "hub")

    members = settle(_get_candidate_members(linkable), "members")
    members, multi_block_count = materialize_and_count(
        _assign_blocks(members, block), "blocks", "blocks > 1"
    )
    assignments = members.select(
        "hub", "tile", explode(array("doc_id", "centre")).alias("doc_id")
    )
    components = connected_components(
        exact_links.union(_verify(assignments.distinct(), texts, minhash))
    )
    if multi_block_count:
        unresolved = _filter_cross_component_keys(
            _with_components(members.filter("blocks > 1"), components), "hub"
        )
        components = _merge_across_blocks(components, unresolved, texts, minhash, block)
    return sketches, components


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicated key with its row count (`holders`) and smallest `doc_id` (`hub`)."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("holders")
    )
    return key_stats.filter("holders > 1")


def _get_candidate_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each `hub`, with the total size of their buckets in it (`company`)."""
    representatives = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    banded = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    return (
        null_safe_join(banded, _find_shared_keys(banded, "bucket"), ["bucket"])
        .groupBy("hub", "doc_id", "n_shingles")
        .agg(F.sum("holders").alias("company"))
    )


def _assign_blocks(members: DataFrame, block: BlockSize) -> DataFrame:
    """Add a block id (`tile`), the group's block count (`blocks`) and central member (`centre`)."""
    centrality = F.sum("company").over(Window.partitionBy("doc_id"))
    groups = (
        members.withColumn("rank", struct(centrality, bitwise_not("doc_id")))
        .groupBy("hub")
        .agg(
            block.count(lit(True)).alias("blocks"),
            max_by("doc_id", "rank").alias("centre"),
        )
    )
    return null_safe_join(members, groups, ["hub"]).withColumn(
        "tile", _hash_block_id("blocks")
    )


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("hub", "doc_id"), num_blocks_col)


def _verify(seats: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify the documents assigned to each (`hub`, `tile`) and return spanning forest edges."""
    return (
        join_by_doc_id(seats, texts)
        .select("hub", "tile", "doc_id", "text")
        .repartition("hub", "tile")
        .distinct()
        .sortWithinPartitions("hub", "tile", "doc_id")
        .mapInArrow(
            partial(_find_links_in_tiles, minhash), "doc_id bigint, root bigint"
        )
    )


def _find_links_in_tiles(minhash: MinHash, batches: Batches) -> Batches:
    links = (
        (tile[i][0], tile[root][0])
        for tile in iter_sorted_groups(minhash.shingle(batches), 2)
        for i, root in enumerate(
            minhash.roots([shingles for _, shingles in tile]).tolist()
        )
        if root != i
    )
    return (
        rows_to_batch(rows, _LINK_SCHEMA) for rows in batched(links, _ROWS_PER_BATCH)
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key spans several components, with its smallest `doc_id` as `first`."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"),
        (F.min("component_id") < F.max("component_id")).alias("is_divided"),
    )
    return null_safe_join(
        rows, key_stats.filter("is_divided").drop("is_divided"), [key]
    )


def _merge_across_blocks(
    components: DataFrame,
    unresolved: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block: BlockSize,
) -> DataFrame:
    """Merge components that are linked by any near-duplicate pair of `unresolved` documents."""
    unresolved = join_by_doc_id(
        unresolved.select("doc_id", "component_id").distinct(), texts
    ).distinct()
    unresolved, count = materialize_and_count(unresolved, "undecided")
    if not count:
        return components
    shingle_sets = unresolved.mapInArrow(
        minhash.shingle, "doc_id bigint, component_id bigint, shingles array<bigint>"
    )
    # Force sort-merge joins: near-duplicates compress so well that Spark could underestimate their
    # size from the files and broadcast the shingles.
    prefixes = settle(
        _select_prefix_shingles(shingle_sets.hint("merge"), minhash.min_percent),
        "prefixes",
    ).hint("merge")
    min_set_sizes = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest")
    )
    # Positional filter: if this is a pair's first shared shingle, its overlap is <= `remaining`.
    overlap_threshold = minhash.min_percent * (col("n_shingles") + col("smallest"))
    feasible = null_safe_join(prefixes, min_set_sizes, ["shingle"]).filter(
        (100 + minhash.min_percent) * col("remaining") >= overlap_threshold
    )
    members = _filter_cross_component_keys(
        settle(feasible, "feasible").hint("merge"), "shingle"
    ).select(col("first").alias("hub"), "doc_id", "n_shingles", "component_id")
    members, count = materialize_and_count(members.distinct(), "suspects")
    if not count:
        return components
    links = _verify(_assign_cross_component_tiles(members, block), unresolved, minhash)
    return connected_components(components.union(links))


def _select_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix (its rarest shingles). Prefixes of matching sets always overlap."""
    doc_shingles = shingle_sets.select(
        "doc_id",
        "component_id",
        xxhash64("shingles").alias("set_key"),
        size("shingles").cast("bigint").alias("n_shingles"),
        "shingles",
    ).withColumn("shingle", explode("shingles"))
    # The rarest shingles, those unique to one set, are dropped, so rank from the most frequent.
    frequency_window = Window.partitionBy("doc_id", "set_key").orderBy(
        desc("holders"), "shingle"
    )
    return (
        null_safe_join(
            doc_shingles, _find_shared_keys(doc_shingles, "shingle"), ["shingle"]
        )
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .filter(100 * col("remaining") >= min_percent * col("n_shingles"))
        .select("doc_id", "component_id", "n_shingles", "shingle", "remaining")
    )


def _assign_cross_component_tiles(members: DataFrame, block: BlockSize) -> DataFrame:
    """Assign members to tiles (block pairs) so that every cross-component pair shares a tile.

    A group's largest component fills its `inner` blocks, which need not be compared with each
    other. All other members go in the `outer` blocks, which are numbered first.
    """
    component_sizes = members.groupBy("hub", "component_id").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by("component_id", struct("count", "component_id")).alias("largest")
    )
    members = null_safe_join(members, largest_components, ["hub"])
    is_inner = col("component_id") == col("largest")
    block_counts = members.groupBy("hub").agg(
        block.count(~is_inner).alias("outer"), block.count(is_inner).alias("inner")
    )
    num_blocks = col("outer") + col("inner")
    block_id = when(is_inner, col("outer") + _hash_block_id("inner")).otherwise(
        _hash_block_id("outer")
    )
    partner_ids = sequence(
        lit(0), when(is_inner, col("outer")).otherwise(num_blocks) - 1
    )
    tile_id = least(block_id, "partner") * num_blocks + greatest(block_id, "partner")
    return (
        null_safe_join(members, block_counts, ["hub"])
        .withColumn("partner", explode(partner_ids))
        .filter(block_id != col("partner"))
        .select("hub", tile_id.alias("tile"), "doc_id")
    )
