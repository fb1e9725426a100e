import uuid
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from smeltery.jobs import messages_sql, readings, sensors, weather
from smeltery.jobs.messages_sql import SENSOR_FIELDS
from tests.support import assert_matches_sql, to_multiset, query_multiset


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sensors.sensor_stream_parse, messages_sql.PARSED_SENSOR_MESSAGES),
        (sensors.sensor_stream_lost_offsets, messages_sql.OFFSET_GAPS),
        (sensors.sensor_rescued_data, messages_sql.RESCUED_VALUES),
        (sensors.sensor_stream_quarantine, messages_sql.MESSAGE_DESTINATIONS),
        (sensors.sensor_quarantine_release, messages_sql.RELEASED_MESSAGES),
        (sensors.sensor_conform_nested, messages_sql.SITE_RECORDS),
        (sensors.payload_field_census, messages_sql.FIELD_PROFILE),
        (readings.sensor_stream_dedupe, messages_sql.DISTINCT_READINGS),
        (readings.sensor_stream_device_state, messages_sql.LATEST_DEVICE_READINGS),
        (readings.sensor_stream_hourly_readings, messages_sql.HOURLY_READINGS),
        (readings.sensor_weather_daily_join, messages_sql.DAILY_HUMIDITY),
        (weather.weather_stream_bronze, messages_sql.PARSED_WEATHER_MESSAGES),
        (weather.weather_bronze_date_read, messages_sql.THREE_DAYS_OF_WEATHER),
        (weather.weather_latest_per_city_day, messages_sql.LATEST_CITY_REPORTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_audit_columns_are_persisted_with_unique_uuids(spark, data_dir, duck):
    start_time = datetime.now() - timedelta(milliseconds=1)
    audit_df = sensors.sensor_audit_columns(spark, data_dir)
    end_time = datetime.now()
    rows = audit_df.collect()
    deterministic_df = audit_df.select(audit_df.columns[:4])
    assert_matches_sql(
        deterministic_df,
        duck,
        f"SELECT {', '.join(deterministic_df.columns)} FROM ({SENSOR_FIELDS})",
    )
    assert all(start_time <= row.etl_processed_timestamp <= end_time for row in rows)
    assert all(str(uuid.UUID(row.etl_rec_uuid)) == row.etl_rec_uuid for row in rows)
    assert len({row.etl_rec_uuid for row in rows}) == len(rows)
    assert sorted(audit_df.select("*").collect()) == sorted(rows)


def test_preview_returns_ten_distinct_messages(spark, data_dir, duck):
    preview_df = sensors.sensor_stream_preview(spark, data_dir)
    assert len(to_multiset(preview_df)) == 10
    assert to_multiset(preview_df) <= query_multiset(
        duck, f"SELECT {', '.join(preview_df.columns)} FROM ({SENSOR_FIELDS})"
    )


def test_approx_daily_device_counts_are_within_five_percent(spark, data_dir, duck):
    exact = duck.sql(f"""
        SELECT eh_enqueued_date, count(*), count(DISTINCT device_id)
        FROM ({SENSOR_FIELDS}) GROUP BY 1 ORDER BY 1
        """).fetchall()
    estimated = sorted(readings.sensor_daily_devices_approx(spark, data_dir).collect())
    for row, (day, message_count, device_count) in zip(estimated, exact, strict=True):
        assert row[:2] == (day, message_count)
        assert abs(row.approx_devices - device_count) <= max(0.05 * device_count, 2)


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, data_dir, duck):
    exact = duck.sql(f"""
        SELECT eh_enqueued_date,
            list_sort(list(floor(epoch_us(msg_timestamp) / 1000)::BIGINT - event_ms))
        FROM ({SENSOR_FIELDS}) WHERE iot_event_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
        """).fetchall()
    estimated = sorted(
        readings.sensor_lag_percentiles_approx(spark, data_dir).collect()
    )
    for row, (day, lags) in zip(estimated, exact, strict=True):
        late_count = sum(lag > 3_600_000 for lag in lags)
        future_count = sum(lag < 0 for lag in lags)
        assert row[:4] == (day, len(lags), late_count, future_count)
        for quantile, lag in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = len(lags) / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )
