"""Join a large fact table to a dimension table that has one row per key.

Dimensions get no broadcast hint, since they grow too. Spark broadcasts those it measures to be
under its threshold; otherwise both sides are shuffled and adaptive execution splits skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from smeltery.functions.names import column, unique_column_name

_BITMAP_WORDS = 2**20


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension, with the fact columns first. Null join keys never match."""
    return fact_df.join(dim_df, fact_df[fact_key] == dim_df[dim_key], how)


def find_unmatched_facts(
    fact_df: DataFrame, dim_df: DataFrame, fact_key: str, dim_key: str
) -> DataFrame:
    """Return the facts that an inner `join_dimension` drops due to a null or unmatched join key."""
    keys_df = dim_df.select(col(dim_key).alias("known_key")).dropna()
    # With plain equality, a later groupBy on the key would reuse the join's partitioning, so Spark
    # would not split skewed partitions. Null-safe equality matches the same rows and avoids that.
    return fact_df.join(
        keys_df, fact_df[fact_key].eqNullSafe(keys_df["known_key"]), "left_anti"
    )


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `keys_df`, plus some false positives, without shuffling `df`.

    Key types must match on both sides. The keys in `keys_df` are hashed into a fixed-size bitmap
    that is safe to broadcast; a very large key set only raises the false positive rate.
    """
    key_hash = xxhash64(*map(column, keys))
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    word_col, bits_col = (
        unique_column_name(name, df.columns) for name in ("_word", "_bits")
    )
    bitmap_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    is_set = (word_index == col(word_col)) & (col(bits_col).bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")
