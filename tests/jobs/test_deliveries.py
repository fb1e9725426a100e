"""Tests for incremental load jobs. Files in the second batch are always backdated by a month."""

import os
import time
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.jobs import (
    classifiers,
    customers,
    employees,
    sales,
    sales_sql,
    sensors,
    weather,
)
from smeltery.jobs.inputs import read_raw
from smeltery.jobs.messages_sql import SENSOR_FIELDS, WEATHER_FIELDS
from smeltery.sources.files import FileSource
from smeltery.sources.messages import MessageFiles
from smeltery.streaming.bronze import bronze_table
from tests.jobs.test_employees import read_uploads
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    rows_of,
    query_multiset,
)
from tests.test_payloads import compact, json_type, members

BROKER_COLUMN_NAMES = [
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
]


@pytest.fixture
def waves(spark, data_dir, tmp_path):
    """Return a helper that writes a raw table in two batches, yielding their folder after each."""

    def write_batches(table, split_key, column_names=None):
        for batch in (0, 1):
            batch_df = read_raw(spark, data_dir, table).filter(
                f"pmod(xxhash64({split_key}), 2) = {batch}"
            )
            batch_df.toDF(*column_names or batch_df.columns).write.parquet(
                str(tmp_path / f"wave_{batch}")
            )
            for file in (tmp_path / f"wave_{batch}").iterdir():
                os.utime(file, (time.time() - batch * 30 * 86_400,) * 2)
            yield str(tmp_path)

    return write_batches


def test_sales_files_are_loaded_and_counted_exactly_once(home, waves, duck):
    for folder in waves("sales_feed", "cs_order_number"):
        loaded_df = sales.stream_sales_files(home, folder)
        with pytest.raises(StreamingQueryException):
            sales.stream_checked_sales(home, folder, after_batch=lambda batch_id: 1 / 0)
        totals_df = sales.stream_checked_sales(home, folder)
    large_sales_sql = "FROM sales_feed WHERE cs_quantity > 50"
    assert_matches_sql(
        loaded_df,
        duck,
        f"SELECT * EXCLUDE ({sales_sql.UNUSED_COLUMNS}) {large_sales_sql}",
    )
    assert_matches_sql(home.read("checked_sales_bronze"), duck, large_sales_sql)
    row_count = len(duck.sql(large_sales_sql))
    rules = sales.STREAM_EXPECTATIONS
    pass_counts = {
        name: len(duck.sql(f"{large_sales_sql} AND {rule}"))
        for name, rule in rules.items()
    }
    assert_rows_equal(
        totals_df,
        *[
            (name, count, row_count - count, row_count)
            for name, count in pass_counts.items()
        ],
    )


def test_incremental_sales_merge_matches_full_load(home, data_dir, duck):
    feed_df = read_raw(home.spark, data_dir, "sales_feed")
    for batch in (1, 0, 1):
        batch_df = feed_df.filter(f"pmod(xxhash64(cs_order_number), 2) = {batch}")
        sales.merge_sales_delivery(home, batch_df, str(batch))
    expected_sql = (
        f"SELECT {sales_sql.LINE_SUMMARY} FROM ({sales_sql.LARGE_LATEST_LINES})"
    )
    assert_matches_sql(
        sales.read_merged_sales(home).select(*sales.LINE_SUMMARY), duck, expected_sql
    )


def test_delivery_folders_are_aggregated_by_warehouse(home, waves, duck):
    _, folder = waves("catalog_sales", "cs_order_number")
    expected_sql = """
        SELECT cs_warehouse_sk, count(*) AS row_count, sum(cs_quantity)::BIGINT AS quantity_sum
        FROM catalog_sales GROUP BY ALL
    """
    assert_matches_sql(
        sales.warehouse_totals(home, f"{folder}/wave_*"), duck, expected_sql
    )


def test_merge_keeps_one_latest_record_per_customer(home, data_dir, duck):
    feed_df = read_raw(home.spark, data_dir, "customer_feed")
    target = customers.latest_customers_target(home)
    for batch in (1, 0):
        target.merge(
            feed_df.filter(f"pmod(xxhash64(exported_at), 2) = {batch}"), str(batch)
        )
    latest_predicate = (
        "rank() OVER (PARTITION BY c_custkey ORDER BY exported_at DESC NULLS LAST) = 1"
    )
    assert to_multiset(target.read()) <= query_multiset(
        duck, f"FROM customer_feed QUALIFY {latest_predicate}"
    )
    keys_sql = "SELECT DISTINCT c_custkey FROM customer_feed"
    assert_matches_sql(target.read().select("c_custkey"), duck, keys_sql)


def test_consumer_stores_parsed_rows_and_supports_reprocessing_by_date(
    home, waves, duck
):
    for folder in waves("sensor_messages", "msg_offset"):
        offsets_df = sensors.ingest_and_report_offsets(home, MessageFiles(folder))
    offset_exprs = (
        "'earliest', msg_partition, count(*), min(msg_offset), max(msg_offset)"
    )
    assert to_multiset(offsets_df) == query_multiset(
        duck, f"SELECT {offset_exprs} FROM sensor_messages GROUP BY 2"
    )
    assert {"parsed_records", "etl_rec_uuid"} < set(home.read("sensor_bronze").columns)
    ingestion = sensors.create_sensor_ingestion(home, MessageFiles(folder))
    daily_df = sensors.reprocess_days(
        ingestion, date(2025, 3, 5), date(2025, 3, 6), "humidity"
    )
    daily_exprs = "eh_enqueued_date, count(*), count(humidity), sum(humidity)::BIGINT"
    assert to_multiset(daily_df) == query_multiset(
        duck, f"SELECT {daily_exprs} FROM ({SENSOR_FIELDS}) GROUP BY 1"
    )


def test_restored_broker_dump_matches_strict_parser(home, waves, duck):
    def cast_value(value, type_name):
        if type_name == "string":
            return value if json_type(value) in ("null", "string") else compact(value)
        if type_name == "double":
            return float(value) if json_type(value) in ("integer", "decimal") else None
        is_int64 = json_type(value) == "integer" and -(2**63) <= int(value) < 2**63
        return int(value) if is_int64 else None

    def parse_fields(body):
        payload = members((body or b"").decode(errors="replace").encode()) or {}
        return [
            cast_value(payload.get(f.name), f.dataType.typeName())
            for f in sensors.SENSOR.schema
        ]

    for folder in waves("gateway_messages", "msg_offset", BROKER_COLUMN_NAMES):
        restored_df = sensors.restore_dump(home, folder)
    messages = duck.sql(
        "SELECT msg_partition, msg_offset, msg_value FROM gateway_messages"
    ).fetchall()
    expected = Counter((*key, *parse_fields(body)) for *key, body in messages)
    assert (
        rows_of(
            restored_df.select(
                "msg_partition", "msg_offset", *restored_df.columns[5:20]
            )
        )
        == expected
    )


def test_silver_stays_in_sync_with_bronze_after_compaction(home, waves, duck):
    for folder in waves("weather_messages", "msg_offset"):
        ingestion = weather.create_weather_ingestion(home, folder)
        ingestion.run()
        ingestion.table.compact("true")
        silver_df = weather.refine_to_silver(home, home.qualify("iot_raw"))
    deterministic_df = silver_df.drop("etl_rec_uuid")
    not_null_predicate = (
        "country IS NOT NULL AND city IS NOT NULL AND temperature IS NOT NULL"
    )
    expected_sql = f"SELECT {', '.join(deterministic_df.columns)} FROM ({WEATHER_FIELDS}) WHERE {not_null_predicate}"
    assert_matches_sql(deterministic_df, duck, expected_sql)
    id_columns = ["msg_partition", "msg_offset", "etl_rec_uuid"]
    assert to_multiset(silver_df.select(id_columns)) <= to_multiset(
        ingestion.table.read().select(id_columns)
    )
    topic_counts_sql = (
        "SELECT 'valid_topic', count(topic), count(*) - count(topic), count(*)"
    )
    report_rows = to_multiset(weather.expectation_report(ingestion))
    assert (
        query_multiset(duck, f"{topic_counts_sql} FROM weather_messages") <= report_rows
    )


@pytest.mark.parametrize("allowed", [True, False])
def test_full_refresh_reports_whether_reset_was_allowed(home, data_dir, duck, allowed):
    ingestion = weather.create_weather_ingestion(
        home, f"{data_dir}/weather_messages.parquet"
    )
    ingestion = replace(ingestion, table=bronze_table(home, "t", reset_allowed=allowed))
    expected_sql = f"SELECT 't', eh_enqueued_date, count(*), {allowed} FROM ({WEATHER_FIELDS}) GROUP BY 2"
    assert to_multiset(weather.full_refresh_if_allowed(ingestion)) == query_multiset(
        duck, expected_sql
    )


def test_uploads_are_loaded_exactly_once(home, waves, duck):
    for folder in waves("employee_workbooks", "workbook_id"):
        outcomes_df = employees.ingest_uploads(home, folder)
    expected = [(upload.id, len(upload.rows)) for upload in read_uploads(duck)]
    assert_rows_equal(outcomes_df.select("workbook_id", "rows_loaded"), *expected)


def test_workbook_file_reads_preserve_all_cells_with_a_header(home, duck, tmp_path):
    workbooks = duck.sql(
        "SELECT workbook_id, content FROM employee_workbooks"
    ).fetchall()
    for workbook_id, content in workbooks:
        (tmp_path / f"{workbook_id}.xlsx").write_bytes(content)
    uploads = read_uploads(duck)
    rows = [(upload, cells) for upload in uploads for cells in upload.rows.values()]
    column_stats = employees.describe_workbook_files(home, str(tmp_path)).collect()
    non_null_count = sum(
        position in upload.headers for upload, cells in rows for position in cells
    )
    assert sum(len(rows) - stats.null_rows for stats in column_stats) == non_null_count
    typed_df = employees.load_workbook_pattern(
        home, f"{tmp_path}/*[02468].xlsx", "even"
    )
    expected = [
        upload.values(row)
        for upload in uploads
        if upload.id % 2 == 0
        for row in upload.rows
    ]
    assert_rows_equal(typed_df, *expected)


def test_unlabelled_samples_are_scored_exactly_once(home, data_dir, waves, duck):
    samples_df = read_raw(home.spark, data_dir, "flower_samples")
    job = classifiers.create_species_job(
        home.spark, "flowers", home.catalog, "species", home.schema
    )
    job.run(samples_df)
    for folder in waves("flower_samples", "sample_id"):
        stream_df = FileSource(f"{folder}/*", schema=samples_df.schema).stream(
            home.spark
        )
        scored_df = classifiers.score_unlabelled(home, job.registry.load(), stream_df)
    unlabelled_sql = "SELECT sample_id FROM flower_samples WHERE species IS NULL"
    assert_matches_sql(scored_df.select("sample_id"), duck, unlabelled_sql)
