from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.operators.dedupe import (
    keep_latest,
    keep_newest,
    deduplicate,
    find_key_conflicts,
    find_latest_row_ties,
)
from tests.support import assert_rows_equal, create_df, rows_of

SCHEMA = "key string, day int, time int, rank int"
nullable_int_strategy = st.sampled_from([None, -1, 0, 1])
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", "a "]),
        nullable_int_strategy,
        nullable_int_strategy,
        nullable_int_strategy,
    )
)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def brute_force_latest(rows, order):
    groups = defaultdict(lambda: defaultdict(list))
    for row in rows:
        groups[row[0]][tuple((row[i] is not None, row[i]) for i in order)].append(row)
    return Counter(
        row for versions in groups.values() for row in versions[max(versions)]
    )


@fast_settings
@given(rows_strategy)
def test_keep_latest_returns_all_rows_tied_for_latest(spark, rows):
    df = create_df(spark, SCHEMA, *rows * 2)
    assert rows_of(keep_latest(df, ["key"], ["time"])) == brute_force_latest(
        rows * 2, [2]
    )
    latest_by_day_time_df = keep_latest(df, ["key"], ["day", "time"])
    assert rows_of(latest_by_day_time_df) == brute_force_latest(rows * 2, [1, 2])


@fast_settings
@given(rows_strategy)
def test_deduplication_returns_one_input_row_per_key(spark, rows):
    df = create_df(spark, SCHEMA, *rows)
    expected_key_counts = Counter({row[0] for row in rows})
    deduplicated_rows = rows_of(deduplicate(df, ["key"]))
    newest_rows = rows_of(keep_newest(df, ["key"], ["day"]))
    assert deduplicated_rows <= Counter(rows) and newest_rows <= brute_force_latest(
        rows, [1]
    )
    for result in (deduplicated_rows, newest_rows):
        assert Counter(row[0] for row in result.elements()) == expected_key_counts


def test_keep_latest_groups_null_keys_and_orders_nulls_last(spark):
    expected = [(None, 1, -5, 1), ("", 1, None, 2), ("", 1, None, 3)]
    expected += [("a", None, 0, 4), ("a", 0, -1, 5)]
    df = create_df(spark, SCHEMA, *expected, (None, 1, None, 6), ("a", None, -1, 7))
    assert_rows_equal(keep_latest(df, ["key", "day"], ["time"]), *expected)


def test_nan_sorts_highest_and_signed_zeros_tie(spark):
    rows = [
        (1, float("nan"), "a"),
        (1, float("inf"), "b"),
        (2, 0.0, "c"),
        (2, -0.0, "d"),
    ]
    latest_df = keep_latest(
        create_df(spark, "key int, time double, id string", *rows), ["key"], ["time"]
    )
    assert_rows_equal(latest_df.select("id"), ("a",), ("c",), ("d",))


def test_supports_nested_keys_without_shadowing_user_columns(spark):
    schema = "r struct<`a b`: int>, _key0 int, _ORDER0 int"
    df = create_df(spark, schema, ((1,), 1, 9), ((1,), 2, 8), (None, 3, 7))
    assert_rows_equal(keep_latest(df, ["r.a b"], ["_key0"]), ((1,), 2, 8), (None, 3, 7))
    deduplicated_df = deduplicate(df, ["r.`a b`"])
    assert deduplicated_df.columns == df.columns and deduplicated_df.count() == 2


def test_keep_newest_is_independent_of_input_order(spark):
    rows = [("a", 1, 1, 1), ("a", 1, 2, None), ("a", 0, 9, 9)]
    for input_rows in (rows, rows[::-1]):
        assert_rows_equal(
            keep_newest(create_df(spark, SCHEMA, *input_rows), ["key"], ["day"]),
            rows[1],
        )


def test_key_and_order_columns_are_required(spark):
    with pytest.raises(ValueError):
        deduplicate(spark.range(1), [])
    with pytest.raises(ValueError):
        keep_latest(spark.range(1), ["id"], [])


def test_find_latest_row_ties_counts_tied_and_distinct_rows(spark):
    df = create_df(
        spark,
        SCHEMA,
        *[("tied", 1, 5, None)] * 2,
        ("tied", 1, 5, 0),
        ("tied", 1, 4, 0),
        *[(None, 1, None, 0)] * 2,
        *[("lone", 1, 1, 0)] * 3,
        ("lone", 1, 2, 0),
    )
    ties_df = find_latest_row_ties(df, ["key"], "time")
    assert_rows_equal(ties_df, ("tied", 5, 4, 3, 2), (None, None, 2, 2, 1))


def test_find_key_conflicts_distinguishes_null_from_empty_string(spark):
    df = create_df(
        spark,
        "key int, a string, b string",
        *[(1, None, "x"), (1, "", "x"), (1, "", "x")],
        *[(None, "a", "x"), (None, "A", "x ")],
        *[(2, None, "same")] * 2,
    )
    assert_rows_equal(
        find_key_conflicts(df, ["key"], ["a", "b"]), (1, 3, 2, "a"), (None, 2, 2, "a,b")
    )
