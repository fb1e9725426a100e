"""Tests for offset gap detection, data profiling and snapshot comparison."""

import random
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql.functions import col, lit, unix_seconds

from smeltery.operators.changes import compare_snapshots, take_snapshot
from smeltery.operators.gaps import find_offset_gaps
from smeltery.operators.profile import profile_columns, find_hot_keys, percentiles_by
from tests.support import assert_rows_equal, create_df


def test_finds_offset_gaps_within_and_between_blocks(spark):
    rng = random.Random(3)
    boundaries = [0, *(2**n for n in range(62))]
    boundary_offsets = sorted(
        {boundary + delta for boundary in boundaries for delta in range(-3, 4)}
    )
    sampled_offsets = sorted(rng.sample(boundary_offsets, 200))
    offsets_by_partition = {
        0: boundary_offsets,
        1: sampled_offsets,
        2: [7],
        3: range(65_400, 65_700),
    }
    rows = [
        (partition, offset, datetime.fromtimestamp(offset % 1009, UTC))
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    rng.shuffle(rows)
    messages_df = create_df(
        spark, "msg_partition int, msg_offset long, msg_timestamp timestamp", *rows
    )
    assert_rows_equal(
        find_offset_gaps(messages_df).withColumn(
            "resumed_at", unix_seconds("resumed_at")
        ),
        *[
            (
                partition,
                prev_offset + 1,
                next_offset - 1,
                next_offset - prev_offset - 1,
                next_offset % 1009,
            )
            for partition, offsets in offsets_by_partition.items()
            for prev_offset, next_offset in pairwise(offsets)
            if next_offset - prev_offset > 1
        ],
    )


def test_profile_distinguishes_empty_string_from_null(spark):
    schema = "`a.b` string, unset date"
    df = create_df(spark, schema, *[(text, None) for text in ("", "a", "A", "a", None)])
    assert_rows_equal(profile_columns(df), ("a.b", 5, 1, 3), ("unset", 5, 5, 0))
    assert_rows_equal(
        profile_columns(create_df(spark, schema)), ("a.b", 0, 0, 0), ("unset", 0, 0, 0)
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """
        CASE WHEN id % 1000 < 10 THEN 'hot' WHEN id % 1000 < 14 THEN 'warm'
            WHEN id % 1000 < 700 THEN string(id) END AS key
    """
    df = spark.range(0, 200_000, 1, 16).selectExpr(key_expr)
    [(hot_key, estimate, total)] = find_hot_keys(df, "key").collect()
    assert (hot_key, total) == ("hot", 200_000) and abs(estimate - 2_000) <= 500
    assert_rows_equal(find_hot_keys(df.filter("key = 'absent'"), "key"))


def test_snapshot_comparison_detects_duplicate_deleted_and_updated_rows(spark):
    versions = [
        [(1, "a", None), (2, "b", None), (3, "c", None)],
        [(1, "a", None), (2, None, "b"), (4, "d", None), (4, "d", None)],
        [],
    ]
    version_dfs = [
        create_df(spark, "id int, x string, y string", *rows) for rows in versions
    ]
    audit_df = compare_snapshots(
        [take_snapshot(df, ["id"]) for df in version_dfs], ["id"]
    )
    assert_rows_equal(audit_df, (1, 3, 3, 3, 0), (2, 1, 4, 3, 2), (3, -4, 0, 0, 4))


def test_percentiles_stay_accurate_when_merging_many_full_sketches(spark):
    num_rows = 1_000_000
    quantiles = {"least": 0, "median": 0.5, "p99": 0.99}
    hot_key_df = spark.range(0, num_rows, 1, 24).selectExpr(
        "'hot' AS day", "id - 10 AS lag"
    )
    edge_case_rows = [
        (None, -(2**63)),
        (None, 2**63 - 1),
        (None, 5),
        ("one", 7),
        ("one", None),
        ("no", None),
    ]
    df = hot_key_df.union(create_df(spark, "day string, lag bigint", *edge_case_rows))
    count_conditions = {"rows": lit(True), "negative": col("lag") < 0}
    summary_df = percentiles_by(df, "day", "lag", quantiles, count_conditions)
    stats_by_day = {row.day: row[1:] for row in summary_df.collect()}
    hot_key_stats = stats_by_day.pop("hot")
    assert stats_by_day == {
        None: (3, 1, -(2**63), 5, 2**63 - 1),
        "one": (1, 0, 7, 7, 7),
    }
    assert hot_key_stats[:2] == (num_rows, 10)
    for quantile, lag in zip(quantiles.values(), hot_key_stats[2:], strict=True):
        assert abs(lag - quantile * num_rows) < 0.002 * num_rows
    assert_rows_equal(
        percentiles_by(df.limit(0), "day", "lag", quantiles, count_conditions)
    )
