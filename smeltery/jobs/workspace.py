"""Workspace jobs: list, summarize and search notebooks in the shared workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
)

from smeltery.functions.text import decode_utf8
from smeltery.jobs.inputs import read_raw
from smeltery.operators.tree import (
    folder_totals,
    list_objects,
    find_matching_lines,
    find_unreachable_objects,
)

# Matches a whole word ending in `_bronze`. Table names are ASCII and case-insensitive.
_BRONZE_TABLE = r"(?i)(?<!\w)\w+_bronze(?!\w)"


def notebook_listing(
    spark: SparkSession,
    data_dir: str,
    root_path: str = "/Users",
    object_type: str = "NOTEBOOK",
) -> DataFrame:
    """Recursively list objects of a type under `root_path`, with path and full source text."""
    objects_df = read_raw(spark, data_dir, "workspace_objects")
    return list_objects(objects_df, root_path, object_type).select(
        "object_id",
        "path",
        "source_language",
        octet_length("content").cast("bigint").alias("size_bytes"),
        decode_utf8(col("content")).alias("source_text"),
    )


def workspace_folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recursive object, notebook and byte counts for each folder."""
    return folder_totals(read_raw(spark, data_dir, "workspace_objects"))


def workspace_unreachable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects unreachable from the root, with the reason. Listings silently omit them."""
    unreachable_df = find_unreachable_objects(
        read_raw(spark, data_dir, "workspace_objects")
    )
    return unreachable_df.select(
        "object_id", "parent_id", "object_name", "object_type", "reason"
    )


def notebook_text_search(
    spark: SparkSession, data_dir: str, text: str = "_bronze"
) -> DataFrame:
    """Find notebook lines that contain `text`. The default matches bronze table references."""
    matches_df = find_matching_lines(_read_notebooks(spark, data_dir), text)
    return matches_df.select("object_id", "line_number", "object_name", "line_text")


def notebook_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referencing notebooks and total mentions per bronze table, for impact analysis."""
    matches_df = find_matching_lines(_read_notebooks(spark, data_dir), "_bronze")
    table_names = regexp_extract_all("line_text", lit(_BRONZE_TABLE), 0)
    return (
        matches_df.withColumn("table_name", explode(table_names))
        .groupBy(lower("table_name").alias("table_name"))
        .agg(
            count_distinct("object_id").alias("notebooks"),
            count("*").alias("mentions"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def _read_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "workspace_objects").filter(
        col("object_type") == "NOTEBOOK"
    )
