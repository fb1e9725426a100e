"""Weather jobs: ingest the weather topic into bronze and build downstream tables and reports."""

import warnings
from datetime import date

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from smeltery.catalog import Namespace
from smeltery.errors import LoadWarning, WriteRejectedError
from smeltery.jobs.inputs import CONFIG_PATH, bundled_specs, raw_path
from smeltery.operators.payloads import Payload
from smeltery.plans.runner import run_named_spec
from smeltery.sources.files import TableSource
from smeltery.sources.messages import MESSAGE_KEY
from smeltery.streaming.bronze import ENQUEUE_DATE_COLUMN, Ingestion, read_date_range
from smeltery.streaming.dedupe import append_distinct
from smeltery.streaming.ingestion_files import load_ingestion
from smeltery.streaming.tables import StreamTable

_INGESTION_FILE = CONFIG_PATH / "weather.ingest.yaml"

WEATHER = Payload(**yaml.safe_load(_INGESTION_FILE.read_text())["payload"])


def create_weather_ingestion(namespace: Namespace, messages_path: str) -> Ingestion:
    """Create the configured ingestion from weather message files into `iot_raw`."""
    return load_ingestion(
        namespace, f"file:{_INGESTION_FILE}", {"messages": messages_path}
    )


def weather_stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all weather messages and return the flattened bronze table."""
    return (
        _run_ingestion(spark, data_dir)
        .table.read()
        .select(
            "topic",
            *MESSAGE_KEY,
            "timestamp_type",
            col("parsed_records").isNotNull().alias("has_record"),
            *map(_flatten_field, WEATHER.schema.names),
            "eh_enqueued_timestamp",
            ENQUEUE_DATE_COLUMN,
        )
    )


def weather_bronze_date_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 8),
    last_day: date = date(2025, 3, 10),
) -> DataFrame:
    """Ingest all weather messages and read an enqueue date range with partition pruning."""
    bronze_df = read_date_range(
        _run_ingestion(spark, data_dir).table, first_day, last_day
    )
    fields = map(_flatten_field, ["City", "Date", "Temperature", "UV Index"])
    return bronze_df.select(*MESSAGE_KEY, ENQUEUE_DATE_COLUMN, *fields)


def weather_latest_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze-to-silver spec that keeps the latest report per city and date."""
    bronze_table = _run_ingestion(spark, data_dir).table
    namespace = bronze_table.namespace
    specs = bundled_specs(spark, messages=namespace.qualify(bronze_table.name))
    return run_named_spec(
        specs, namespace.catalog, namespace.schema, "city_weather"
    ).read()


def refine_to_silver(
    namespace: Namespace, bronze_table: str, trigger_interval: str | None = None
) -> DataFrame:
    """Stream new rows from `bronze_table` (a qualified name) into `weather_silver`.

    Silver holds flattened reports with a non-null country, city and temperature. Messages are
    deduplicated, including those replayed by a compaction or backfill of bronze.
    """
    fields = [
        "Country",
        "City",
        "Date",
        "Temperature",
        "Humidity",
        "Wind Speed",
        "Conditions",
    ]
    reports_df = (
        TableSource(bronze_table)
        .stream(namespace.spark)
        .select(
            *MESSAGE_KEY,
            *map(_flatten_field, fields),
            ENQUEUE_DATE_COLUMN,
            "etl_rec_uuid",
        )
        .dropna(subset=["country", "city", "temperature"])
    )
    silver_table = StreamTable(
        namespace, "weather_silver", MESSAGE_KEY, ENQUEUE_DATE_COLUMN
    )
    return append_distinct(reports_df, silver_table, trigger_interval).select(
        reports_df.columns
    )


def expectation_report(ingestion: Ingestion) -> DataFrame:
    """Return the totals for each expectation along with the table's row count."""
    rows_written = lit(ingestion.table.read().count()).cast("bigint")
    return ingestion.expectation_totals().withColumn("rows_written", rows_written)


def full_refresh_if_allowed(ingestion: Ingestion) -> DataFrame:
    """Attempt a full refresh, then ingest new messages even if the refresh was rejected.

    Returns one row per enqueue date with `table_name`, `row_count` and `was_reset`.
    """
    try:
        ingestion.full_refresh()
        was_reset = True
    except WriteRejectedError as error:
        warnings.warn(str(error), LoadWarning, stacklevel=2)
        was_reset = False
    return (
        ingestion.run()
        .groupBy(lit(ingestion.table.name).alias("table_name"), ENQUEUE_DATE_COLUMN)
        .agg(count("*").alias("row_count"), lit(was_reset).alias("was_reset"))
    )


def _run_ingestion(spark: SparkSession, data_dir: str) -> Ingestion:
    namespace = Namespace.fresh(spark, "weather")
    ingestion = create_weather_ingestion(
        namespace, raw_path(data_dir, "weather_messages")
    )
    ingestion.run()
    return ingestion


def _flatten_field(name: str) -> Column:
    flat_name = "report_date" if name == "Date" else name.lower().replace(" ", "_")
    return col("parsed_records")[name].alias(flat_name)
