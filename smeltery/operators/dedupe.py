"""Deduplicate a table by key or keep its latest rows, and report ties and conflicts.

All operators treat null as a regular key value and rank null order values lowest. Key and order
columns may be nested fields. No operator shuffles all rows of a key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, row_number, struct, when

from smeltery.functions.digests import row_digest
from smeltery.functions.names import column, unique_column_name


def deduplicate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, with all its values intact.

    Spark applies the one-row limit in each task before the shuffle, so a hot key shuffles only one
    row per task. On wide rows this is several times faster than `dropDuplicates`, which runs an
    aggregate for every column.
    """
    if not keys:
        raise ValueError("keeping one row per key needs at least one key column")
    key_cols = _make_helper_columns("key", keys, rows)
    row_number_col = unique_column_name("_number", rows.columns)
    return (
        rows.withColumns(key_cols)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col, *key_cols)
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep all rows with the maximum `order` values per key (rank 1, including ties).

    A rank window would send all tied rows of a key to one task. Instead, a narrow aggregate finds
    each key's maximum values and a semi-join selects the matching rows. Adaptive execution splits
    that join's skewed partitions, and later filters are still pushed down to the wide scan.

    `rows` is read twice, so it must be deterministic; otherwise materialize it first.
    """
    if not keys or not order:
        raise ValueError("keeping the latest rows needs key columns and order columns")
    key_cols = _make_helper_columns("key", keys, rows)
    order_cols = _make_helper_columns("order", order, rows)
    max_order_df = (
        rows.select(*_alias_columns(key_cols), *_alias_columns(order_cols))
        .groupBy(*key_cols)
        .agg(_max_struct(list(order_cols)).alias("greatest"))
        .select(*key_cols, "greatest.*")
    )
    return rows.join(
        max_order_df,
        _null_safe_join_conditions({**key_cols, **order_cols}),
        "left_semi",
    )


def keep_newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep exactly one row per key, choosing one with the maximum `order` values.

    The remaining columns break ties, so the result does not depend on input row order.
    """
    row_struct = struct(*map(column, rows.columns)).alias("row")
    sort_key = struct(
        *_alias_columns(_make_helper_columns("order", order, rows)), row_struct
    )
    return (
        rows.groupBy(*_alias_columns(_make_helper_columns("key", keys, rows)))
        .agg(F.max(sort_key).alias("newest"))
        .select("newest.row.*")
    )


def find_latest_row_ties(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Find keys for which `keep_latest` keeps multiple rows. Keys must be top-level columns.

    Returns the keys, the maximum `order` value, `group_rows`, `kept_rows` and
    `distinct_kept_rows`. The rows are read once, and only their digests are shuffled.
    """
    count_cols = ["kept_rows", "distinct_kept_rows"]
    return (
        rows.groupBy(*keys, order, row_digest(rows.schema))
        .agg(count("*").alias("_copies"))
        .groupBy(*keys, order)
        .agg(
            F.sum("_copies").alias("kept_rows"), count("*").alias("distinct_kept_rows")
        )
        .groupBy(*keys)
        .agg(
            F.max(struct(order, *count_cols)).alias("_top"),
            F.sum("kept_rows").alias("group_rows"),
        )
        .select(*keys, "group_rows", "_top.*")
        .filter(col("kept_rows") > 1)
        .select(*keys, order, "group_rows", *count_cols)
    )


def find_key_conflicts(
    rows: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting values, for which `deduplicate` would lose information.

    Keys must be top-level columns. Returns the keys, `row_count`, the number of distinct
    `versions` and `differing_columns`.
    """

    def flag_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        rows.groupBy(*keys, *compare_cols)
        .agg(count("*").alias("row_count"))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *map(flag_conflict, compare_cols)).alias(
                "differing_columns"
            ),
        )
        .filter(col("versions") > 1)
    )


def _make_helper_columns(
    prefix: str, names: Sequence[str], rows: DataFrame
) -> dict[str, Column]:
    """Return the named columns keyed by temporary names that do not collide with `rows`."""
    return {
        unique_column_name(f"_{prefix}{i}", rows.columns): col(name)
        for i, name in enumerate(names)
    }


def _alias_columns(helper_cols: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in helper_cols.items()]


def _null_safe_join_conditions(helper_cols: dict[str, Column]) -> list[Column]:
    return [value.eqNullSafe(col(name)) for name, value in helper_cols.items()]


def _max_struct(names: list[str]) -> Column:
    """Return the lexicographic maximum of the named columns as a struct."""
    if len(names) == 1:
        # A numeric max can use a hash aggregate, whereas a struct max needs a sort aggregate.
        return struct(F.max(names[0]).alias(names[0]))
    return F.max(struct(*names))
