"""Report consumed offset ranges and missing offsets per topic partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    shiftright,
    try_subtract,
)

# Offsets are compared within blocks of 2**16, the blocks within blocks of 2**40, and those within
# their topic partition. This caps each window at 2**24 rows, regardless of partition skew.
_BLOCK_BITS = (16, 40, None)


def offset_ranges(messages_df: DataFrame) -> DataFrame:
    """Return the `messages` count, `first_offset` and `last_offset` per `msg_partition`."""
    return messages_df.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two messages in a partition.

    Returns `msg_partition`, `first_missing`, `last_missing`, `missing_count` and `resumed_at`, the
    enqueue time of the message after the gap.

    Each block level reduces the data to the gaps found so far and one offset range per block.
    """
    first = col("first")
    last = col("last")
    previous = col("previous")
    ranges_df = messages_df.selectExpr(
        "msg_partition",
        "msg_offset AS first",
        "msg_offset AS last",
        "bigint(NULL) AS previous",
        "msg_timestamp AS resumed_at",
    )
    # Each gap has a unique `previous`, so it gets its own window partition at later levels.
    offset_window = Window.partitionBy("msg_partition", "block", previous).orderBy(
        first
    )
    block_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous": coalesce(previous, lag(last).over(offset_window)),
        "last": F.max(last).over(block_window),
    }
    for bits in _BLOCK_BITS:
        ranges_df = (
            ranges_df.withColumn("block", shiftright(first, bits) if bits else lit(0))
            .withColumns(window_cols)
            .filter(previous.isNull() | (try_subtract(first, lit(1)) > previous))
        )
    return ranges_df.filter(previous.isNotNull()).select(
        "msg_partition",
        (previous + 1).alias("first_missing"),
        (first - 1).alias("last_missing"),
        (first - 1 - previous).alias("missing_count"),
        "resumed_at",
    )
