"""Taxi trip jobs: load, filter, conform and validate the trips table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from smeltery.catalog import Namespace, check_row_count, preview_table
from smeltery.errors import WriteRejectedError
from smeltery.jobs.inputs import raw_path, read_raw, run_bundled_spec
from smeltery.operators.conform import conform
from smeltery.operators.reports import create_report
from smeltery.plans.spec_files import read_schema_file

REPORTING_SCHEMA = """
    Pickup_Zip string, dropoff_zip bigint, PICKUP_AT date, fare_amount decimal(38,1),
    trip_distance double, driver_note string
"""


def spec_passthrough_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files unchanged into the `trips` table."""
    return run_bundled_spec(spark, "trips", layer=None, raw=data_dir)


def spec_filter_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to plausible trips using the spec's SQL conditions."""
    return run_bundled_spec(spark, "plausible_trips", raw=data_dir)


def trips_conform_schema(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Conform column names, order and types to `schema_file`, or `REPORTING_SCHEMA` by default."""
    declared_schema = (
        read_schema_file(spark, schema_file) if schema_file else REPORTING_SCHEMA
    )
    return conform(read_raw(spark, data_dir, "taxi_trips"), declared_schema)


def trips_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five trips, reading the catalog table by its qualified name."""
    return preview_table(spark, _register_trips_table(spark, data_dir), rows=5)


def trips_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test that the trips table is readable by name and has more than five rows."""
    return check_row_count(spark, _register_trips_table(spark, data_dir), more_than=5)


def write_sequentially(
    namespace: Namespace, writes: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Write each DataFrame to `trips` with its save mode, continuing after rejected writes.

    Returns each write's outcome (`written`, `skipped` or `refused`) and the resulting row count.
    """
    report_rows = []
    for write_number, (mode, df) in enumerate(writes, start=1):
        try:
            outcome = "written" if namespace.save(df, "trips", mode) else "skipped"
        except WriteRejectedError:
            outcome = "refused"
        row_count = namespace.read("trips").count() if namespace.has("trips") else None
        report_rows.append((write_number, mode, outcome, row_count))
    report_schema = (
        "write_number int, save_mode string, outcome string, row_count bigint"
    )
    return create_report(namespace.spark, report_rows, report_schema)


def _register_trips_table(spark: SparkSession, data_dir: str) -> str:
    return Namespace.fresh(spark, "taxi").register_files(
        "trips", raw_path(data_dir, "taxi_trips")
    )
