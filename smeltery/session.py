"""Create a Spark session with the recommended settings for this library.

Results do not depend on these settings: every function works with any session passed to it.
"""

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

from smeltery.storage import StoragePath

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins are written so that adaptive query execution can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each stream has its own session; disabling isolation lets sessions share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
_REGISTRATION_LOCK = threading.Lock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with `settings` overriding the recommended defaults."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("smeltery").config(map=merged).getOrCreate()


def register_format(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a data source with a session, binding it to that session's `working_folder`."""
    bound_source = type(
        source.__name__, (source,), {"working_folder": str(StoragePath(spark, "."))}
    )
    jvm_session_cls = spark._jvm.org.apache.spark.sql.classic.SparkSession
    # Spark resolves the name in the thread's active session and rejects another session's format.
    with _REGISTRATION_LOCK:
        previous = jvm_session_cls.getActiveSession()
        jvm_session_cls.setActiveSession(spark._jsparkSession)
        try:
            spark.dataSource.register(bound_source)
        finally:
            jvm_session_cls.setActiveSession(
                previous.get() if previous.isDefined() else None
            )
