"""Streaming tables and aggregates of sensor readings that handle arbitrarily late messages.

Each `track_*` function incrementally updates its table in the `home` namespace from a message
stream, and can be called again at any time to resume processing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
    year,
)

from smeltery.catalog import Namespace
from smeltery.functions.digests import bytes_digest
from smeltery.functions.times import event_time, is_valid_epoch_ms, utc_day, utc_hour
from smeltery.jobs.inputs import raw_path
from smeltery.jobs.sensors import SENSOR, sensor_file_source
from smeltery.jobs.weather import WEATHER
from smeltery.operators.merge import MergeTarget
from smeltery.operators.payloads import Payload
from smeltery.operators.profile import distinct_sketch, percentiles_by
from smeltery.parallel import run_in_parallel
from smeltery.sources.messages import MESSAGE_KEY, MessageFiles
from smeltery.streaming.bronze import ENQUEUE_DATE_COLUMN
from smeltery.streaming.dedupe import append_distinct
from smeltery.streaming.tables import StreamTable
from smeltery.streaming.upsert import merge_stream

LATE_AFTER_MS = 3_600_000


def track_distinct_readings(home: Namespace, messages: DataFrame) -> DataFrame:
    """Store deduplicated readings with all their fields and return the main columns.

    Deduplicates on the body hash, since a retry has a byte-identical body but a new offset.
    """
    event_date = utc_day(event_time(col("timestamp")))
    readings = (
        SENSOR.fields(messages, *SENSOR.schema.names)
        .dropna(subset=["device_id", "timestamp"])
        .select(
            *SENSOR.schema.names,
            bytes_digest(col("msg_value")).alias("body_digest"),
            # Retries have the same event time, so they land in the same partition.
            # Out-of-range dates all go to the null partition.
            when(year(event_date).between(2000, 2099), event_date).alias("event_date"),
        )
        .withColumnRenamed("timestamp", "event_ms")
    )
    table = StreamTable(
        home, "sensor_readings", key=["body_digest"], partition_by="event_date"
    )
    value_columns = ["battery_level", "c02_level", "humidity", "temp", "lcd"]
    return append_distinct(readings, table).select(
        "device_id", "event_ms", *value_columns
    )


def track_devices(home: Namespace, messages: DataFrame) -> DataFrame:
    """Upsert each device's latest reading by event time, along with its total message count."""
    value_columns = ["battery_level", "c02_level", "lcd"]

    def aggregate_by_device(df: DataFrame) -> DataFrame:
        latest_reading = F.max(struct("event_ms", *MESSAGE_KEY, *value_columns)).alias(
            "reading"
        )
        devices = df.groupBy("device_id").agg(latest_reading, _sum_column("messages"))
        return devices.select("device_id", "reading.*", "messages")

    readings = (
        SENSOR.fields(messages, "device_id", "timestamp", *value_columns)
        .filter(col("device_id").isNotNull() & is_valid_epoch_ms(col("timestamp")))
        .selectExpr(
            "device_id",
            "timestamp AS event_ms",
            *MESSAGE_KEY,
            *value_columns,
            "1 AS messages",
        )
    )
    return merge_stream(
        readings,
        aggregate_by_device,
        MergeTarget(home, "sensor_devices", aggregate_by_device),
    )


def track_hours(home: Namespace, messages: DataFrame) -> DataFrame:
    """Aggregate readings by event hour and country. Late readings update their original hour."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("hour_start", "cca3").agg(
            count("*").alias("messages"),
            count("c02_level").alias("c02_count"),
            _overflow_safe_sum("c02_level").alias("c02_sum"),
            F.max("c02_level").alias("max_c02_level"),
            F.min("battery_level").alias("min_battery_level"),
        )

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("hour_start", "cca3").agg(
            *map(_sum_column, ["messages", "c02_count", "c02_sum"]),
            F.max("max_c02_level").alias("max_c02_level"),
            F.min("min_battery_level").alias("min_battery_level"),
        )

    columns = ["cca3", "c02_level", "battery_level"]
    readings = (
        SENSOR.fields(messages, "timestamp", *columns)
        .select(utc_hour(event_time(col("timestamp"))).alias("hour_start"), *columns)
        .dropna(subset="hour_start")
    )
    target = MergeTarget(home, "sensor_hours", merge_aggregates)
    return merge_stream(readings, aggregate_batch, target).select(
        "hour_start",
        "cca3",
        "messages",
        _mean("c02_sum", "c02_count").alias("avg_c02_level"),
        "max_c02_level",
        "min_battery_level",
    )


def track_daily_devices(home: Namespace, messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct devices per enqueue date, using daily HLL sketches."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        sketch = distinct_sketch(col("device_id")).alias("sketch")
        return batch_df.groupBy(ENQUEUE_DATE_COLUMN).agg(
            count("*").alias("messages"), sketch
        )

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        sketch = hll_union_agg("sketch").alias("sketch")
        return partial_aggregates.groupBy(ENQUEUE_DATE_COLUMN).agg(
            _sum_column("messages"), sketch
        )

    devices = SENSOR.fields(messages, "device_id").select(_enqueue_day(), "device_id")
    daily_df = merge_stream(
        devices,
        aggregate_batch,
        MergeTarget(home, "sensor_daily_devices", merge_aggregates),
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_devices")
    return daily_df.select(ENQUEUE_DATE_COLUMN, "messages", estimate)


def track_daily_humidity(
    home: Namespace, table: str, messages: DataFrame, payload: Payload
) -> DataFrame:
    """Track the message count and mean humidity per country and enqueue date, for either topic.

    `payload` must contain only the country and humidity fields, in that order.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        humidity_sum = _overflow_safe_sum("humidity").alias("humidity")
        return df.groupBy("country", ENQUEUE_DATE_COLUMN).agg(
            _sum_column("messages"), humidity_sum
        )

    readings = (
        payload.parse(messages)
        .select("parsed_records.*", _enqueue_day(), lit(1))
        .toDF("country", "humidity", ENQUEUE_DATE_COLUMN, "messages")
        .dropna()
    )
    daily_df = merge_stream(
        readings, aggregate_totals, MergeTarget(home, table, aggregate_totals)
    )
    return daily_df.withColumn("humidity", _mean("humidity", "messages"))


def sensor_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor stream to remove producer retries."""
    stream = sensor_file_source(data_dir).stream(spark)
    return track_distinct_readings(Namespace.fresh(spark, "readings"), stream)


def sensor_stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    return track_devices(
        Namespace.fresh(spark, "readings"), sensor_file_source(data_dir).stream(spark)
    )


def sensor_stream_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly CO2 and battery statistics per country."""
    return track_hours(
        Namespace.fresh(spark, "readings"), sensor_file_source(data_dir).stream(spark)
    )


def sensor_daily_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct device count per day."""
    stream = sensor_file_source(data_dir).stream(spark)
    return track_daily_devices(Namespace.fresh(spark, "readings"), stream)


def sensor_weather_daily_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join mean sensor humidity with mean weather report humidity on country and enqueue date.

    Each stream is aggregated into its own daily table first, so neither blocks the other and the
    join cannot fan out.
    """
    namespace = Namespace.fresh(spark, "readings")
    payloads = {
        "sensor": SENSOR.only("cn", "humidity"),
        "weather": WEATHER.only("Country", "Humidity"),
    }

    def aggregate_topic(topic: str) -> DataFrame:
        messages = MessageFiles(raw_path(data_dir, f"{topic}_messages")).stream(spark)
        return track_daily_humidity(
            namespace, f"{topic}_humidity", messages, payloads[topic]
        ).alias(topic)

    sensor_df, weather_df = run_in_parallel(spark, aggregate_topic, payloads)
    return sensor_df.join(weather_df, ["country", ENQUEUE_DATE_COLUMN]).selectExpr(
        "country",
        ENQUEUE_DATE_COLUMN,
        "sensor.messages AS sensor_readings",
        "weather.messages AS weather_reports",
        "sensor.humidity AS sensor_humidity",
        "weather.humidity AS weather_humidity",
    )


def sensor_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts and approximate percentiles of device-to-broker latency."""
    event_ms, lag = col("timestamp"), col("lag")
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    count_conditions = {
        "messages": lit(True),
        "late_messages": lag > LATE_AFTER_MS,
        "ahead_messages": lag < 0,
    }
    lag_df = (
        SENSOR.fields(sensor_file_source(data_dir).read(spark), "timestamp")
        .filter(is_valid_epoch_ms(event_ms))
        .select(_enqueue_day(), (unix_millis("msg_timestamp") - event_ms).alias("lag"))
    )
    return percentiles_by(
        lag_df, ENQUEUE_DATE_COLUMN, "lag", percentiles, count_conditions
    )


def _enqueue_day() -> Column:
    return utc_day(col("msg_timestamp")).alias(ENQUEUE_DATE_COLUMN)


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _overflow_safe_sum(name: str) -> Column:
    """Sum a column as `decimal(38,0)` to avoid overflow from extreme 64-bit values."""
    return F.sum(col(name).cast("decimal(38,0)"))


def _mean(sum_column: str, count_column: str) -> Column:
    return try_divide(col(sum_column).cast("double"), col(count_column))
