"""Operators for a workspace tree with `object_id`, `parent_id`, `object_name` and `object_type`.

An object is reachable if it has no parent or its parent is a reachable folder. Objects under a
missing parent or in a cycle are unreachable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    when,
)

from smeltery.functions.text import contains_ignoring_case, decode_utf8
from smeltery.operators.expectations import RowCounter
from smeltery.operators.joins import join_dimension, find_unmatched_facts
from smeltery.storage import materialize

FOLDER_TYPES = ("DIRECTORY", "REPO")


def find_reachable_folders(objects: DataFrame, start: str = "/") -> DataFrame:
    """Return `folder_id`, `folder_path` and `lineage` for folders at or below the path `start`.

    `lineage` lists the IDs from the root folder down to the folder itself.

    Paths are resolved by pointer doubling: each iteration joins every unresolved folder to its
    farthest known ancestor, so a tree of depth d takes about log2(d) passes over the folders only.
    Resolved folders are materialized once; later iterations write only the paths they extend.
    """
    start_segments = [name for name in start.split("/") if name]
    folders = objects.filter(col("object_type").isin(*FOLDER_TYPES))
    if start_segments:
        is_root = col("parent_id").isNull()
        folders = folders.filter(~is_root | (col("object_name") == start_segments[0]))
    lineages = folders.select(
        col("object_id").alias("folder_id"),
        col("parent_id").alias("above"),
        array("object_id").alias("lineage"),
        array("object_name").alias("names"),
    )
    at_root = col("above").isNull()
    resolved = lineages.limit(0)
    lineages = lineages.filter(at_root).unionByName(
        _extend_lineages(lineages.filter(~at_root), lineages)
    )
    while True:
        counter = RowCounter(lineages, {"finished": at_root})
        staged = materialize(counter.rows, "folder-trails")
        resolved = resolved.unionByName(staged.filter(at_root))
        unresolved = staged.filter(~at_root)
        [progress] = counter.counts
        # If an iteration resolves no folders, the remaining ones can never reach a root.
        if not progress.failed_rows or not progress.passed_rows:
            break
        lineages = _extend_lineages(unresolved, resolved.unionByName(unresolved))
    below_start = F.slice("names", 1, len(start_segments)) == lit(start_segments).cast(
        "array<string>"
    )
    path = concat(lit("/"), array_join("names", "/")).alias("folder_path")
    return resolved.filter(below_start).select("folder_id", path, "lineage")


def list_objects(objects: DataFrame, start: str, object_type: str) -> DataFrame:
    """Recursively list reachable objects of the given type under `start`, with their `path`."""
    folders = find_reachable_folders(objects, start).drop("lineage")
    candidates = objects.filter(col("object_type") == object_type)
    reachable = candidates.join(folders, col("parent_id") == col("folder_id")).drop(
        "folder_id"
    )
    if not start.strip("/"):
        root_objects = candidates.filter(col("parent_id").isNull())
        reachable = reachable.unionByName(
            root_objects.withColumn("folder_path", lit(""))
        )
    path = concat_ws("/", "folder_path", "object_name")
    return reachable.withColumn("path", path).drop("folder_path")


def find_unreachable_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that are unreachable from a root, with a `reason` column.

    The reason is `missing_parent`, `parent_not_a_folder`, or `unreachable_parent` (e.g. a cycle).
    """
    children = objects.filter(col("parent_id").isNotNull())
    unreachable = find_unmatched_facts(
        children, find_reachable_folders(objects), "parent_id", "folder_id"
    )
    parents = objects.selectExpr("object_id AS _parent", "object_type AS _parent_type")
    reason = (
        when(col("_parent").isNull(), "missing_parent")
        .when(col("_parent_type").isin(*FOLDER_TYPES), "unreachable_parent")
        .otherwise("parent_not_a_folder")
    )
    with_parents = join_dimension(unreachable, parents, "parent_id", "_parent", "left")
    return with_parents.withColumn("reason", reason).drop(*parents.columns)


def folder_totals(objects: DataFrame) -> DataFrame:
    """Roll up object count, notebook count, size and last modified time per reachable folder.

    Objects are pre-aggregated by parent, so only one row per folder is exploded to its ancestors.
    """
    folders = find_reachable_folders(objects)
    aggregations = [
        _sum_column("object_count"),
        _sum_column("notebook_count"),
        _sum_column("content_bytes"),
        F.max("last_modified").alias("last_modified"),
    ]
    children = objects.select(
        "parent_id",
        lit(1).alias("object_count"),
        (col("object_type") == "NOTEBOOK").cast("int").alias("notebook_count"),
        octet_length("content").alias("content_bytes"),
        col("modified_at").alias("last_modified"),
    )
    subtree_totals = (
        children.groupBy("parent_id")
        .agg(*aggregations)
        .join(folders, col("parent_id") == col("folder_id"))
        .withColumn("object_id", explode("lineage"))
        .groupBy("object_id")
        .agg(*aggregations)
    )
    folder_exprs = [
        "folder_id AS object_id",
        "folder_path AS path",
        "size(lineage) AS depth",
    ]
    return (
        folders.selectExpr(*folder_exprs)
        .join(subtree_totals, "object_id", "left")
        .fillna(0, ["object_count", "notebook_count", "content_bytes"])
    )


def find_matching_lines(
    files: DataFrame, literal: str, content: str = "content"
) -> DataFrame:
    """Return `line_number`, `line_text` and non-content columns for lines containing `literal`.

    Matching is case-insensitive for ASCII letters. Only files with a match are split into lines.
    """
    text = decode_utf8(col(content))
    return (
        files.filter(contains_ignoring_case(text, literal))
        .select("*", posexplode(split(text, "\n")).alias("line_number", "line_text"))
        .withColumns(
            {
                "line_number": col("line_number") + 1,
                "line_text": regexp_replace("line_text", r"\r\z", ""),
            }
        )
        .filter(contains_ignoring_case(col("line_text"), literal))
        .drop(content)
    )


def _extend_lineages(unresolved: DataFrame, lineages: DataFrame) -> DataFrame:
    """Prepend the ancestor's lineage to each unresolved lineage, dropping unmatched rows."""
    return (
        unresolved.alias("lower")
        .join(lineages.alias("upper"), col("lower.above") == col("upper.folder_id"))
        .select(
            "lower.folder_id",
            "upper.above",
            concat("upper.lineage", "lower.lineage").alias("lineage"),
            concat("upper.names", "lower.names").alias("names"),
        )
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
