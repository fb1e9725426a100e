"""Helpers to build small inputs and to compare results."""

from collections import Counter
from contextlib import contextmanager

import pyarrow as pa

from smeltery.operators.reports import create_report


def create_df(spark, schema, *rows):
    return create_report(spark, rows, schema)


def to_multiset(result):
    """Return the rows of a DataFrame or Arrow table as a multiset, with timestamps in microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [_to_comparable_values(column) for column in table.columns]
    return Counter(zip(*columns))


def _to_comparable_values(column):
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value:.13g}" for value in column.to_pylist()
        ]
    return column.to_pylist()


def rows_of(result):
    """Collect the rows of a DataFrame into a multiset of plain tuples."""
    return Counter(map(tuple, result.collect()))


def assert_rows_equal(result, *expected):
    assert rows_of(result) == Counter(expected)


def query_multiset(duckdb_conn, sql):
    return to_multiset(duckdb_conn.sql(sql).to_arrow_table())


def assert_matches_sql(result, duckdb_conn, sql):
    expected = duckdb_conn.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    actual = to_multiset(result)
    expected = to_multiset(expected)
    assert (
        not actual - expected
    ), f"unexpected rows, such as {next(iter(actual - expected))}"
    assert (
        not expected - actual
    ), f"missing rows, such as {next(iter(expected - actual))}"


def get_executed_plan(result):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable auto-broadcast and lower AQE thresholds so a few thousand rows get terabyte-scale plans.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
