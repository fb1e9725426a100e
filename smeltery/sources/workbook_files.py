"""Read workbooks by path or glob. Tasks list, read and decode them; the JVM casts cell values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from smeltery.errors import SourceError
from smeltery.functions.names import column
from smeltery.functions.schemas import parse_schema
from smeltery.operators.reports import create_report
from smeltery.sources.excel import ERROR, FILE_PATH, PARTITION_BYTES, SHEET_ROW
from smeltery.sources.folders import list_files, read_listed_files
from smeltery.sources.patterns import split_pattern
from smeltery.sources.workbooks import Workbooks
from smeltery.storage import StoragePath, materialize

# Names starting with ~$ are lock files for open workbooks.
_LOCK_FILE_PATTERN = r"(^|/)~\$[^/]*$"


def read_workbooks(
    spark: SparkSession, path: str, bytes_per_task: int = PARTITION_BYTES
) -> Workbooks:
    """Read the workbooks matching a path or glob pattern, each identified by its `_file_path`.

    Folders are searched recursively for .xlsx files; no other files are opened. A path without
    a scheme uses the default file system. Raises `SourceError` if nothing matches.
    """
    base_path, pattern = split_pattern(str(StoragePath(spark, path)))
    root = StoragePath(spark, base_path)
    files_df = None
    if root.is_file() and not pattern:
        files_df = create_report(
            spark, [(root.name, 0)], "relative_path string, size_bytes bigint"
        )
        root = root.parent
    elif root.exists() and not root.is_file():
        files_df = list_files(spark, str(root), "*.[xX][lL][sS][xX]", pattern)
        files_df = files_df.filter(~col("relative_path").rlike(_LOCK_FILE_PATTERN))
    if files_df is None or files_df.isEmpty():
        raise SourceError(f"no workbook at {path}")
    full_path = concat(lit(f"{root}/"), "relative_path").alias(FILE_PATH)
    contents_df = read_listed_files(files_df, str(root), bytes_per_task)
    return Workbooks.decode_in_place(contents_df.select(full_path, "content"))


def read_workbook_rows(
    spark: SparkSession,
    path: str,
    declared_schema: str | StructType | None,
    options: Mapping[str, object],
) -> DataFrame:
    """Read rows for the `excel` format, which supports the options `bind` and `maxPartitionBytes`."""
    options = {name.lower(): value for name, value in options.items()}
    workbooks = read_workbooks(
        spark, path, int(options.get("maxpartitionbytes", PARTITION_BYTES))
    )
    if declared_schema:
        schema = parse_schema(declared_schema)
    else:
        workbooks = Workbooks(materialize(workbooks.pages, "sheets"))
        schema = workbooks.text_schema()
    data_schema = StructType(
        [field for field in schema if field.name not in (FILE_PATH, SHEET_ROW, ERROR)]
    )
    rows_df = workbooks.rows(data_schema, options.get("bind", "name"))
    rows_df = rows_df.toDF(FILE_PATH, SHEET_ROW, *data_schema.names)
    if ERROR in schema.names:
        errors_df = (
            workbooks.outcomes().select(FILE_PATH, col("error").alias(ERROR)).dropna()
        )
        rows_df = rows_df.unionByName(errors_df, allowMissingColumns=True)
    return rows_df.select(*map(column, schema.names))
