"""Job helpers for reading raw tables and running bundled specs."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from smeltery.catalog import Namespace
from smeltery.plans.runner import run_named_spec
from smeltery.plans.spec_files import SpecFolder
from smeltery.sources.files import FileSource

CONFIG_PATH = Path(__file__).resolve().parent / "config"
CONFIG_FOLDER = f"file:{CONFIG_PATH}"


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return FileSource(raw_path(data_dir, table)).read(spark)


def bundled_specs(
    spark: SparkSession, layer: str | None = "bronze", **variables: str
) -> SpecFolder:
    """Return the specs bundled with the jobs. Most use the `raw` variable as their input path."""
    return SpecFolder(spark, CONFIG_FOLDER, variables, layer)


def run_bundled_spec(
    spark: SparkSession, name: str, layer: str | None = "bronze", **variables: str
) -> DataFrame:
    """Run a bundled spec in a new schema and return its output table."""
    namespace = Namespace.fresh(spark, name)
    specs = bundled_specs(spark, layer, **variables)
    return run_named_spec(specs, namespace.catalog, namespace.schema, name).read()
