from datetime import UTC, datetime
from decimal import Decimal

import pytest

from smeltery.jobs import customers, customers_sql, trips, trips_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    create_df,
    query_multiset,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (customers.spec_select_then_drop, customers_sql.PUBLIC_CUSTOMERS),
        (customers.customer_key_conflicts, customers_sql.KEY_CONFLICTS),
        (customers.customer_conform_rejects, customers_sql.STRICT_CUSTOMERS),
        (trips.spec_passthrough_copy, trips_sql.ALL_TRIPS),
        (trips.spec_filter_condition, trips_sql.PLAUSIBLE_TRIPS),
        (trips.trips_conform_schema, trips_sql.REPORTING_TRIPS),
        (trips.trips_row_count_check, trips_sql.ROW_COUNT_CHECK),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_bronze_customers_are_conformed_and_deduplicated_by_key(spark, data_dir, duck):
    bronze_df = customers.customer_bronze_load(spark, data_dir)
    conformed_sql = """
        SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, round(c_acctbal, 2),
            c_mktsegment, c_comment, NULL AS c_dummy, age, NULL AS _rescued_data
        FROM customer_feed
    """
    assert to_multiset(bronze_df) <= query_multiset(duck, conformed_sql)
    expected_keys = query_multiset(duck, "SELECT DISTINCT c_custkey FROM customer_feed")
    assert to_multiset(bronze_df.select("c_custkey")) == expected_keys
    assert ["comment" in field.metadata for field in bronze_df.schema] == [True] * 9 + [
        False
    ] * 2


def test_trips_conform_to_schema_file(spark, data_dir, tmp_path):
    schema_file = tmp_path / "zones.json"
    schema_file.write_text('{"fields": [{"name": "PICKUP_ZIP", "type": "long"}]}')
    conformed_df = trips.trips_conform_schema(spark, data_dir, str(schema_file))
    assert conformed_df.dtypes == [("PICKUP_ZIP", "bigint")]


def test_rejected_write_does_not_block_subsequent_writes(home):
    writes = [
        (mode, home.spark.range(2)) for mode in ("replace", "append", "ignore", "error")
    ]
    assert_rows_equal(
        trips.write_sequentially(home, writes).select("outcome", "row_count"),
        ("refused", None),
        ("written", 2),
        ("skipped", 2),
        ("refused", 2),
    )


def test_preview_returns_five_rows_from_table(spark, data_dir, duck):
    preview_rows = to_multiset(trips.trips_table_preview(spark, data_dir))
    assert preview_rows.total() == 5 and preview_rows <= query_multiset(
        duck, "FROM taxi_trips"
    )


def test_edge_case_values_round_trip_in_every_export_format(home):
    texts = ["a,b", 'say "x"', "back\\", '\\"', "a\nb", "a\r\nb", "\r"]
    texts += [" padded ", "NULL", "#1", "é🙂"]
    timestamp = datetime(2025, 3, 30, 1, 2, 3, 456789, UTC)
    rows = [
        (1, text, text, 2, text, Decimal("-0.0001"), text, text, 3, timestamp)
        for text in texts
    ]
    export_df = create_df(home.spark, customers.EXPORT_SCHEMA, *rows, (None,) * 10)
    export_paths = {fmt: str(home.location / fmt) for fmt in ("csv", "json", "orc")}
    for fmt, path in export_paths.items():
        export_df.write.save(path, fmt, **customers.EXPORT_OPTIONS.get(fmt, {}))
    loaded_df = customers.load_exports(home, export_paths)
    for fmt in export_paths:
        assert to_multiset(
            loaded_df.filter(loaded_df.source_format == fmt).drop("source_format")
        ) == to_multiset(export_df)
