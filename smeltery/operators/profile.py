"""Profile a raw feed in a single pass using fixed-size sketches.

Each task builds a sketch of its own rows. The sketches are merged in two levels, so no single task
has to merge the sketches from every task of a very large scan.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.names import column
from smeltery.operators.reports import create_report

_MERGE_GROUPS = 512
# 2**14 registers give a standard error of 0.8%.
_DISTINCT_LOG_REGISTERS = 14
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_COUNTERS_PER_INVERSE_ERROR = 8
# A KLL sketch of this size has a normalized rank error below 0.1% with 99% confidence.
_RANK_SKETCH_SIZE = 4_096


def distinct_sketch(value: Column) -> Column:
    """Aggregate distinct non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(_hash_non_null(value), _DISTINCT_LOG_REGISTERS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact `row_count` and `null_rows`, plus `approx_distinct`."""
    # Hash in a separate projection to use codegen, which does not apply inside a sketch aggregate.
    hashes = {
        f"hash{i}": _hash_non_null(column(name)) for i, name in enumerate(df.columns)
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(hash_col).alias("filled_rows"),
            hll_sketch_agg(hash_col, _DISTINCT_LOG_REGISTERS).alias("sketch"),
        )
        for name, hash_col in zip(df.columns, hashes, strict=True)
    ]
    partial_df = (
        df.select(_merge_group_id(), *hashes.values())
        .toDF("merge_group", *hashes)
        .groupBy("merge_group")
        .agg(count("*").alias("row_count"), array(*column_stats).alias("columns"))
        .select("row_count", inline("columns"))
    )
    # An empty table has no groups, but still has columns to report.
    zero_counts_df = create_report(
        df.sparkSession,
        [(0, name, 0, None) for name in df.columns],
        "row_count long, column_name string, filled_rows long, sketch binary",
    )
    return (
        partial_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") - F.sum("filled_rows")).alias("null_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def find_hot_keys(df: DataFrame, key_col: str, share: float = 0.01) -> DataFrame:
    """Return non-null keys with at least `share` of all rows, plus `approx_rows` and `total_rows`.

    The estimation error is below `share / 4` of the total row count. Every key that reaches
    `share` is reported, and no key below `share / 2` is.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share of a hot key must lie between 0.0001 and 1")
    num_counters = lit(math.ceil(_COUNTERS_PER_INVERSE_ERROR * 4 / share))
    top_k = lit(math.ceil(2 / share))
    return (
        df.groupBy(_merge_group_id())
        .agg(
            count("*").alias("total_rows"),
            call_function("approx_top_k_accumulate", col(key_col), num_counters).alias(
                "sketch"
            ),
        )
        # Group by a constant so that an empty table, which has no sketch to read, yields no row.
        .groupBy(lit(True))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
                "sketch"
            ),
        )
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_rows",
        )
        .filter(
            col("item").isNotNull() & (col("count") >= col("total_rows") * share * 0.75)
        )
        .toDF(key_col, "approx_rows", "total_rows")
    )


def percentiles_by(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute approximate percentiles of an integer column and exact condition counts per key.

    Each named quantile returns a value present in the data. Rows with a null value are excluded.
    """
    partial_df = (
        df.filter(column(value_col).isNotNull())
        .groupBy(column(key_col).alias("key"), _merge_group_id())
        .agg(
            array(*map(count_if, conditions.values())).alias("counts"),
            kll_sketch_agg_bigint(column(value_col), _RANK_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _RANK_SKETCH_SIZE)
    percentiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(map(float, quantiles.values())))
    )
    return partial_df.groupBy(col("key").alias(key_col)).agg(
        *[F.sum(col("counts")[i]).alias(name) for i, name in enumerate(conditions)],
        *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
    )


def _merge_group_id() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def _hash_non_null(value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(value))
