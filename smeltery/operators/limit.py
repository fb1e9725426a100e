"""Take a large, exact number of rows in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def take_rows(parquet_df: DataFrame, num_rows: int) -> DataFrame:
    """Return exactly `num_rows` rows of an unfiltered Parquet scan, or all rows if it has fewer.

    `DataFrame.limit` passes its entire result through a single task. This takes whole files in
    path order plus the first rows of the next, so the rows stay distributed across their files,
    the remaining files are pruned, and a retried task returns the same rows.
    """
    if num_rows < 0:
        raise ValueError(f"cannot take {num_rows} rows")
    path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    row_counts_df = parquet_df.groupBy(path.alias("path")).count().orderBy("path")
    remaining = num_rows
    for last_path, row_count in row_counts_df.toLocalIterator():
        if row_count >= remaining:
            pruned_df = parquet_df.filter(path <= last_path)
            return pruned_df.filter((path < last_path) | (row_index < remaining))
        remaining -= row_count
    return parquet_df
