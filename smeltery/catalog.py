"""Utilities for naming, saving, previewing and describing catalog tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from smeltery.errors import SourceError, WriteRejectedError
from smeltery.functions.names import column, quote, sql_string_literal
from smeltery.functions.schemas import declared_lengths, declared_type
from smeltery.operators.reports import aggregate_to_rows, empty_dataframe
from smeltery.storage import StoragePath, get_shared_folder

# The save modes of Spark's DataFrameWriter.
SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")
# Plain file formats. Table formats are excluded because they already provide atomic writes.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")
# Marks the staging table that holds an overwrite's data until it is renamed to the target.
_NEXT_TABLE_MARKER = "__next_"
# Directories where Spark stages uncommitted output files.
_STAGING_FOLDERS = ("_temporary", ".spark-staging")


@dataclass(frozen=True)
class Namespace:
    """A catalog schema that holds a job's tables, progress state and logs."""

    spark: SparkSession
    catalog: str
    schema: str = "default"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Namespace:
        """Create an empty schema with a unique name, stored in the shared folder."""
        name = f"{prefix}_{uuid.uuid4().hex[:16]}"
        namespace = cls(spark, spark.catalog.currentCatalog(), name)
        spark.sql(
            f"CREATE SCHEMA {namespace} LOCATION {sql_string_literal(get_shared_folder(spark) / name)}"
        )
        return namespace

    def __str__(self) -> str:
        return f"{quote(self.catalog)}.{quote(self.schema)}"

    @cached_property
    def location(self) -> StoragePath:
        if not (uri := self.spark.catalog.getDatabase(str(self)).locationUri):
            raise WriteRejectedError(
                f"{self} has no folder in which to keep progress and logs"
            )
        return StoragePath(self.spark, uri)

    def qualify(self, table: str) -> str:
        return f"{self}.{quote(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.qualify(table))

    def register_files(self, table: str, path: str, format: str = "parquet") -> str:
        """Register existing files as an external table and return its qualified name."""
        qualified_name = self.qualify(table)
        self.spark.catalog.createTable(
            qualified_name, str(StoragePath(self.spark, path)), format
        )
        if "# Partition Information" in self._details(table):
            self.spark.catalog.recoverPartitions(qualified_name)
        return qualified_name

    def save(
        self,
        rows: DataFrame,
        table: str,
        mode: str = "errorifexists",
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Save a DataFrame as a table. Return False if mode `ignore` skipped an existing table.

        Raises `WriteRejectedError` before modifying any data if the mode is unknown, the mode
        disallows an existing table, or appended rows do not match the table's columns. A failed
        or killed write preserves the existing rows and is safe to retry. Values longer than a
        declared char(n) or varchar(n) are written without truncation in every mode.
        """
        mode = mode.lower()
        if mode not in SAVE_MODES:
            raise WriteRejectedError(
                f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        is_file_table = self.keeps_plain_files(format)
        exists = self.has(table) or (is_file_table and self._finish_overwrite(table))
        write_options = {"format": format, "partitionBy": list(partition_by) or None}
        try:
            if is_file_table and exists and mode == "overwrite":
                self._overwrite(rows, table, write_options)
            elif (
                is_file_table
                and exists
                and mode == "append"
                and self._declares_lengths(table)
            ):
                self._append_unchecked(rows, table, write_options)
            else:
                if is_file_table and not exists:
                    self._free_folder(table)
                rows.write.saveAsTable(self.qualify(table), mode=mode, **write_options)
        except AnalysisException as error:
            raise WriteRejectedError(
                f"cannot write {table}: {error.getMessage()}"
            ) from error
        return not (exists and mode == "ignore")

    def keeps_plain_files(self, format: str) -> bool:
        """Return whether this catalog stores tables of the given format as plain files."""
        return self.catalog == "spark_catalog" and format.lower() in FILE_FORMATS

    def add_files(self, table: str, source_dir: StoragePath) -> None:
        """Move fully written files into a file-based table. Safe to retry if interrupted."""
        details = self._details(table)
        source_dir.move_files_into(StoragePath(self.spark, details["Location"]))
        if "# Partition Information" in details:
            self.spark.catalog.recoverPartitions(self.qualify(table))
        self.spark.catalog.refreshTable(self.qualify(table))

    def _overwrite(
        self, rows: DataFrame, table: str, write_options: dict[str, object]
    ) -> None:
        """Overwrite through a staging table, because Spark would drop the target before writing."""
        relation = f"relation {self.catalog}.{self.schema}.{table}["
        if relation.lower() in rows._jdf.queryExecution().analyzed().toString().lower():
            raise WriteRejectedError(
                f"cannot overwrite {table} with rows that are read from it"
            )
        staging_table = self.qualify(f"{table}{_NEXT_TABLE_MARKER}{time.time_ns()}")
        rows.write.saveAsTable(staging_table, **write_options)
        self.spark.sql(f"DROP TABLE {self.qualify(table)}")
        self._finish_overwrite(table)

    def _finish_overwrite(self, table: str) -> bool:
        """Rename the latest staging table to the missing target. Return False if there is none."""
        pattern = sql_string_literal(f"{table}{_NEXT_TABLE_MARKER}*")
        staging_tables = self.spark.sql(
            f"SHOW TABLES IN {self} LIKE {pattern}"
        ).collect()
        if staging_tables:
            (self.location / table.lower()).set_aside()
            latest_table = self.qualify(max(row.tableName for row in staging_tables))
            self.spark.sql(
                f"ALTER TABLE {latest_table} RENAME TO {quote(self.schema)}.{quote(table)}"
            )
            if "# Partition Information" in self._details(table):
                self.spark.sql(
                    f"MSCK REPAIR TABLE {self.qualify(table)} SYNC PARTITIONS"
                )
        return bool(staging_tables)

    def _declares_lengths(self, table: str) -> bool:
        return bool(declared_lengths(self.read(table).schema))

    def _append_unchecked(
        self, rows: DataFrame, table: str, write_options: dict[str, object]
    ) -> None:
        """Bypass Spark's append-only length checks, validating columns with an empty append."""
        empty_df = empty_dataframe(self.spark, rows.schema)
        empty_df.write.saveAsTable(self.qualify(table), mode="append", **write_options)
        with self.location.temporary_child("_append") as staging_dir:
            rows.to(self.read(table).schema).write.save(
                str(staging_dir / "rows"), **write_options
            )
            self.add_files(table, staging_dir / "rows")

    def _free_folder(self, table: str) -> None:
        """Move aside a failed write's files in the table directory. Never modify other data."""
        table_dir = self.location / table.lower()
        if not all(name.startswith(_STAGING_FOLDERS) for name in table_dir.names()):
            raise WriteRejectedError(
                f"cannot create {table}: {table_dir} holds data unknown to the catalog, as happens "
                "when the catalog does not outlive its session"
            )
        table_dir.set_aside()

    def _details(self, table: str) -> dict[str, str]:
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualify(table)}")
        return {row.col_name: row.data_type for row in details_df.collect()}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by qualified name. Raises `SourceError` if it does not exist."""
    try:
        return spark.read.table(name)
    except AnalysisException as error:
        raise SourceError(f"cannot read table {name}: {error.getMessage()}") from error


def preview_table(spark: SparkSession, name: str, rows: int = 5) -> DataFrame:
    """Return up to `rows` arbitrary rows of a table. Spark scans only as many files as needed."""
    return read_table(spark, name).limit(rows)


def check_row_count(spark: SparkSession, name: str, more_than: int) -> DataFrame:
    """Return one row with the table's `row_count` and `passed`, true if it exceeds `more_than`."""
    row_count = count("*")
    return read_table(spark, name).agg(
        row_count.alias("row_count"), (row_count > more_than).alias("passed")
    )


def data_dictionary(namespace: Namespace, table: str) -> DataFrame:
    """Return one row per column, with its declared type, comment flag and null count."""
    df = namespace.read(table)
    return aggregate_to_rows(
        df,
        [
            {
                "table_name": lit(table),
                "column_name": lit(field.name),
                "column_position": lit(position),
                "data_type": lit(declared_type(field)),
                "has_comment": lit(bool(field.metadata.get("comment"))),
                "null_rows": count("*") - count(column(field.name)),
            }
            for position, field in enumerate(df.schema, start=1)
        ],
    )
