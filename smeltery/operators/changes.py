"""Audit an append-only table for rows that a run duplicated, deleted or modified."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from smeltery.functions.digests import row_digest
from smeltery.operators.reports import aggregate_to_rows
from smeltery.storage import materialize


def take_snapshot(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize the key and checksum of every row currently in the table."""
    # Checksums are only compared within the same key, so half the digest is sufficient.
    checksum = row_digest(df.schema)["low"].alias("checksum")
    return materialize(df.select(*key_cols, checksum), "snapshot")


def compare_snapshots(
    snapshots: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Compare each snapshot with the previous one, using a single shuffle for all snapshots.

    Returns one row per snapshot with `snapshot_number` (starting at 1), `rows_added`, `table_rows`,
    `distinct_keys` and `changed_rows` (previous rows that were deleted or modified).
    """
    snapshot_numbers = range(1, len(snapshots) + 1)
    numbered_dfs = (
        df.withColumn("snapshot", lit(n)) for n, df in zip(snapshot_numbers, snapshots)
    )
    in_snapshot = {n: col("snapshot") == n for n in snapshot_numbers}
    per_key_df = (
        reduce(DataFrame.unionByName, numbered_dfs)
        .groupBy(*key_cols)
        .agg(
            array(lit(0), *[count_if(in_snapshot[n]) for n in snapshot_numbers]).alias(
                "copies"
            ),
            array(
                lit(None),
                *[
                    F.max(when(in_snapshot[n], col("checksum")))
                    for n in snapshot_numbers
                ]
            ).alias("checksums"),
        )
    )
    row_counts = col("copies")
    checksums = col("checksums")
    has_changed = {
        n: ~checksums[n].eqNullSafe(checksums[n - 1]) for n in snapshot_numbers
    }
    snapshot_metrics = [
        {
            "snapshot_number": lit(n),
            "rows_added": F.sum(row_counts[n] - row_counts[n - 1]),
            "table_rows": F.sum(row_counts[n]),
            "distinct_keys": count_if(row_counts[n] > 0),
            "changed_rows": F.sum(when(has_changed[n], row_counts[n - 1])),
        }
        for n in snapshot_numbers
    ]
    return aggregate_to_rows(per_key_df, snapshot_metrics).fillna(0)
