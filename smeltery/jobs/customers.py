"""Customer export jobs: deduplication, key conflict detection and schema validation."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltery.catalog import Namespace
from smeltery.jobs.inputs import read_raw, run_bundled_spec
from smeltery.operators.conform import conform_leniently, split_rejects
from smeltery.operators.dedupe import keep_newest, find_key_conflicts
from smeltery.operators.merge import MergeTarget
from smeltery.parallel import run_in_parallel
from smeltery.plans.runner import run_spec
from smeltery.plans.spec import Spec, TableTarget
from smeltery.sources.files import FileSource

EXPORT_SCHEMA = """
    c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string,
    c_acctbal decimal(14,4), c_mktsegment string, c_comment string, age smallint,
    exported_at timestamp
"""
STRICT_SCHEMA = "c_custkey bigint NOT NULL, c_acctbal decimal(7,2), age tinyint"

# Options for lossless exports: preserve line breaks, leading/trailing whitespace and microseconds.
_INSTANTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
EXPORT_OPTIONS = {
    "csv": {
        **_INSTANTS,
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _INSTANTS,
}


def customer_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `customer_bronze` using its spec file: one row per customer, in the declared schema."""
    return run_bundled_spec(spark, "customer", raw=data_dir)


def spec_select_then_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer records without the contact columns."""
    return run_bundled_spec(spark, "customer_public", raw=data_dir)


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer keys with conflicting rows, where deduplication discards differing values."""
    exports = read_raw(spark, data_dir, "customer_feed")
    return find_key_conflicts(
        exports, ["c_custkey"], exports.drop("c_custkey", "exported_at").columns
    )


def customer_conform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with `STRICT_SCHEMA` and quarantine rows that violate it.

    Returns the rows of both tables, cast where possible, with `accepted` and `faults` columns.
    """
    namespace = Namespace.fresh(spark, "customers")
    accepted_df, rejected_df = split_rejects(
        read_raw(spark, data_dir, "customer_feed"), STRICT_SCHEMA
    )
    namespace.save(accepted_df, "customer_strict", "overwrite")
    namespace.save(rejected_df, "customer_strict_quarantine", "overwrite")
    quarantined_df = conform_leniently(
        namespace.read("customer_strict_quarantine"), STRICT_SCHEMA
    )
    return (
        namespace.read("customer_strict")
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select(
            *accepted_df.columns, col("faults").isNull().alias("accepted"), "faults"
        )
    )


def load_exports(
    namespace: Namespace, folders_by_format: Mapping[str, str]
) -> DataFrame:
    """Load each folder of exports into a table, and return all rows with their `source_format`."""

    def load_format(file_format: str) -> DataFrame:
        folder = folders_by_format[file_format]
        options = EXPORT_OPTIONS.get(file_format, {})
        spec = Spec(
            FileSource(folder, file_format, options, EXPORT_SCHEMA),
            TableTarget(f"customer_{file_format}", layer="bronze", mode="overwrite"),
        )
        loaded_df = run_spec(
            namespace.spark, spec, namespace.catalog, namespace.schema
        ).read()
        return loaded_df.select(lit(file_format).alias("source_format"), "*")

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(namespace.spark, load_format, folders_by_format),
    )


def latest_customers_target(namespace: Namespace) -> MergeTarget:
    """Return a merge target that keeps each customer's latest record, regardless of merge order."""
    deduplicate = partial(keep_newest, keys=["c_custkey"], order=["exported_at"])
    return MergeTarget(namespace, "customer_newest", deduplicate)
