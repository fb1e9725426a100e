"""Sensor jobs: ingest the sensor topic and run data quality checks on its messages."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from smeltery.catalog import Namespace
from smeltery.jobs.inputs import raw_path
from smeltery.jobs.weather import WEATHER
from smeltery.operators.conform import conform
from smeltery.operators.gaps import find_offset_gaps, offset_ranges
from smeltery.operators.payloads import Payload
from smeltery.sources.messages import MESSAGE_KEY, MessageFiles, MessageSource
from smeltery.streaming.bronze import ENQUEUE_DATE_COLUMN, Ingestion, bronze_table
from smeltery.streaming.preview import preview_stream
from smeltery.streaming.quarantine import QuarantineIngestion
from smeltery.streaming.tables import StreamTable

TOPIC = "sensor-readings"
# Payload schema of a sensor reading; `timestamp` is the event time from the device's clock.
SENSOR = Payload(
    """
    battery_level bigint, c02_level bigint, cca2 string, cca3 string, cn string,
    device_id bigint, device_name string, humidity bigint, ip string, latitude double,
    lcd string, longitude double, scale string, temp bigint, timestamp bigint
    """,
    clock="timestamp",
)
SITE_SCHEMA = """
    msg_partition int, msg_offset bigint,
    parsed_records struct<CN: string, Device_Id: string, temp: double, site: string>
"""


def sensor_file_source(data_dir: str) -> MessageFiles:
    return MessageFiles(raw_path(data_dir, "sensor_messages"))


def create_sensor_ingestion(
    namespace: Namespace,
    source: MessageSource,
    parse: Callable[[DataFrame], DataFrame] = SENSOR.to_bronze,
) -> Ingestion:
    """Create an ingestion from the sensor topic into `sensor_bronze`."""
    return Ingestion(
        source, parse, bronze_table(namespace, "sensor_bronze", "Sensor messages")
    )


def ingest_and_report_offsets(namespace: Namespace, source: MessageSource) -> DataFrame:
    """Ingest the topic and report the offset ranges consumed so far."""
    bronze_df = create_sensor_ingestion(namespace, source).run()
    return offset_ranges(bronze_df).select(
        lit(source.start).alias("start_position"), "*"
    )


def reprocess_days(
    ingestion: Ingestion, first_day: date, last_day: date, field: str
) -> DataFrame:
    """Backfill a date range and report daily rows and a numeric field's non-null count and sum."""
    ingestion.backfill(first_day, last_day)
    field_col = col("parsed_records")[field]
    return (
        ingestion.table.read()
        .groupBy(ENQUEUE_DATE_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count(field_col).alias(f"{field}_rows"),
            F.sum(field_col).alias(f"{field}_sum"),
        )
    )


def restore_dump(namespace: Namespace, folder: str) -> DataFrame:
    """Ingest unprocessed broker dump files, regardless of age, and return the flattened table.

    The upstream gateways write invalid bytes into strings; these are decoded as U+FFFD.
    """
    parse = replace(SENSOR, replace_invalid_bytes=True).to_bronze
    return _flatten_bronze(
        create_sensor_ingestion(
            namespace, MessageFiles(folder, broker_names=True), parse
        ).run()
    )


def daily_storage_stats(table: StreamTable) -> DataFrame:
    """Count a bronze table's daily rows, distinct messages, humidity values, files and bytes."""
    grouped_by_day = table.read().groupBy(ENQUEUE_DATE_COLUMN)
    return grouped_by_day.agg(
        count("*").alias("row_count"),
        count_distinct(*MESSAGE_KEY).alias("distinct_messages"),
        count("parsed_records.humidity").alias("humidity_rows"),
    ).join(table.file_sizes(), ENQUEUE_DATE_COLUMN)


def sensor_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sensor messages and return the flattened bronze table."""
    return _flatten_bronze(_ingest_messages(spark, data_dir))


def sensor_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested message's event, enqueue and processing timestamps and record ID."""
    return _ingest_messages(spark, data_dir).select(
        *MESSAGE_KEY,
        "iot_event_timestamp",
        "eh_enqueued_timestamp",
        "etl_processed_timestamp",
        "etl_rec_uuid",
    )


def sensor_stream_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available messages and report missing offset ranges."""
    return find_offset_gaps(_ingest_messages(spark, data_dir))


def sensor_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a rescued data column and list the values that do not fit the declared schema."""
    bronze_df = _ingest_messages(spark, data_dir, SENSOR.to_bronze_with_rescue)
    return SENSOR.rescued_values(bronze_df.select(*MESSAGE_KEY, "_rescued_data"))


def sensor_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the clean or quarantine table and report its destination."""
    ingestion = _screen_messages(spark, data_dir)
    clean_df = ingestion.clean.read().selectExpr(
        *MESSAGE_KEY, "'clean' AS destination", "parsed_records.device_id"
    )
    quarantined_df = ingestion.quarantine.read().selectExpr(
        *MESSAGE_KEY,
        "'quarantine' AS destination",
        "reason",
        "bigint(octet_length(msg_value)) AS kept_bytes",
    )
    combined_df = clean_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(
        *MESSAGE_KEY, "destination", "reason", "device_id", "kept_bytes"
    )


def sensor_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing topics and quoted numbers in quarantine, then release the valid messages.

    Returns each quarantined message with its `reason`, a `released` flag and, if released,
    selected fields from the clean table.
    """
    ingestion = _screen_messages(spark, data_dir)
    ingestion.release(lambda df: SENSOR.unquote_numbers(df).fillna(TOPIC, "topic"))
    fields = [
        f"parsed_records.{name}" for name in ("device_id", "humidity", "latitude")
    ]
    clean_df = ingestion.clean.read().select(
        *MESSAGE_KEY, lit(True).alias("released"), *fields
    )
    quarantined_df = ingestion.quarantine.read().select(*MESSAGE_KEY, "reason")
    return quarantined_df.join(clean_df, list(MESSAGE_KEY), "left").fillna(
        False, "released"
    )


def sensor_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten parsed messages from the stream without retaining any output or state."""
    payload = SENSOR.only("device_id", "c02_level", "lcd")
    stream_df = payload.parse(sensor_file_source(data_dir).stream(spark)).select(
        *MESSAGE_KEY,
        "parsed_records.*",
        col("msg_timestamp").alias("eh_enqueued_timestamp"),
    )
    return preview_stream(stream_df, count=10)


def sensor_conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed records with the newer nested `SITE_SCHEMA` and return them flattened."""
    namespace = Namespace.fresh(spark, "sensors")
    parsed_df = SENSOR.parse(sensor_file_source(data_dir).read(spark))
    namespace.save(conform(parsed_df, SITE_SCHEMA), "sensor_sites", "overwrite")
    record = col("parsed_records")
    return namespace.read("sensor_sites").select(
        *MESSAGE_KEY,
        record.isNotNull().alias("has_record"),
        *[record[name].alias(name) for name in ("cn", "device_id", "temp", "site")],
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift on both topics: observed fields, JSON types and first occurrence."""

    def profile_fields(stream_name: str, payload: Payload) -> DataFrame:
        messages_df = MessageFiles(raw_path(data_dir, f"{stream_name}_messages")).read(
            spark
        )
        return payload.census(messages_df).select(
            lit(stream_name).alias("stream_name"), "*"
        )

    return profile_fields("sensor", SENSOR).unionByName(
        profile_fields("weather", WEATHER)
    )


def _flatten_bronze(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.select(
        "topic",
        *MESSAGE_KEY,
        "timestamp_type",
        col("parsed_records").isNotNull().alias("has_record"),
        "parsed_records.*",
        "iot_event_timestamp",
        "eh_enqueued_timestamp",
        ENQUEUE_DATE_COLUMN,
    ).withColumnRenamed("timestamp", "event_ms")


def _ingest_messages(
    spark: SparkSession,
    data_dir: str,
    parse: Callable[[DataFrame], DataFrame] = SENSOR.to_bronze,
) -> DataFrame:
    return create_sensor_ingestion(
        Namespace.fresh(spark, "sensors"), sensor_file_source(data_dir), parse
    ).run()


def _screen_messages(spark: SparkSession, data_dir: str) -> QuarantineIngestion:
    namespace = Namespace.fresh(spark, "sensors")
    clean = bronze_table(namespace, "sensor_clean")
    quarantine = bronze_table(namespace, "sensor_quarantine")
    ingestion = QuarantineIngestion(
        sensor_file_source(data_dir), SENSOR, clean, quarantine
    )
    ingestion.run()
    return ingestion
