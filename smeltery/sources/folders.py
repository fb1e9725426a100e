"""Read whole files from a directory tree containing a large number of small files.

Spark's built-in file sources hold the entire listing in one process, and ignore empty files and
names starting with `_` or `.`. Here the listing is a DataFrame built and read on the executors.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, xxhash64

from smeltery.errors import SourceError
from smeltery.functions.text import decode_utf8
from smeltery.operators.expectations import RowCounter
from smeltery.operators.reports import create_report
from smeltery.sources.file_access import read_contents, walk_folders
from smeltery.sources.patterns import FileFilter
from smeltery.storage import StoragePath, materialize

_BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 32 * 2**10


def list_files(
    spark: SparkSession, root: str, name_pattern: str = "*", path_pattern: str = ""
) -> DataFrame:
    """Recursively list the `relative_path` and `size_bytes` of files matching a `FileFilter`.

    In each pass, tasks traverse a limited part of the tree below the pending folders. Folders
    they do not reach are redistributed across the cluster for the next pass.
    """
    root_path = StoragePath(spark, root)
    if not root_path.exists():
        raise SourceError(f"there is no folder {root}")
    walk = partial(walk_folders, str(root_path), FileFilter(name_pattern, path_pattern))
    is_folder = col("size_bytes").isNull()
    parallelism = spark.sparkContext.defaultParallelism
    pending_df = create_report(spark, [("",)], "relative_path string")
    file_dfs = []
    while True:
        listing_df = pending_df.mapInArrow(
            walk, "relative_path string, size_bytes bigint"
        )
        counter = RowCounter(listing_df, {"open": is_folder})
        entries_df = materialize(counter.rows, "listing")
        file_dfs.append(entries_df.filter(~is_folder))
        if not (num_pending := counter.counts[0].passed_rows):
            return reduce(DataFrame.unionByName, file_dfs)
        pending_df = entries_df.filter(is_folder).repartition(
            min(num_pending, parallelism), "relative_path"
        )


def read_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Return `relative_path` and binary `content` for matching files, without opening others."""
    return read_listed_files(list_files(spark, root, name_pattern), root)


def read_listed_files(
    files_df: DataFrame, root: str, bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """Return `relative_path` and binary `content` for each file in a listing.

    Files are partitioned by path hash, so uneven folder sizes do not cause skew.
    """
    spark = files_df.sparkSession
    num_files, cost_bytes = files_df.agg(
        count("*"), F.sum(col("size_bytes") + _OPEN_COST_BYTES)
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = (
        min(num_files, max(parallelism, cost_bytes // bytes_per_task))
        if num_files
        else 1
    )
    read = partial(read_contents, str(StoragePath(spark, root)))
    paths_df = files_df.select("relative_path").repartitionByRange(
        num_tasks, xxhash64("relative_path")
    )
    return paths_df.mapInArrow(read, "relative_path string, content binary")


def read_folder_tree(
    spark: SparkSession, root: str, name_pattern: str = "*"
) -> DataFrame:
    """Return `relative_path`, `size_bytes` and the full `source_text` for each matching file."""
    return read_files(spark, root, name_pattern).select(
        "relative_path",
        octet_length("content").cast("bigint").alias("size_bytes"),
        decode_utf8(col("content")).alias("source_text"),
    )
