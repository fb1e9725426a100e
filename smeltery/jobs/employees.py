"""Employee jobs: ingest uploaded Excel workbooks and report data quality issues."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from smeltery.catalog import Namespace, data_dictionary
from smeltery.errors import LoadWarning
from smeltery.functions.digests import bytes_digest
from smeltery.jobs.inputs import read_raw, run_bundled_spec
from smeltery.plans.runner import run_spec
from smeltery.plans.spec import Spec, TableTarget
from smeltery.sources.excel import FILE_PATH
from smeltery.sources.files import FileSource
from smeltery.sources.workbook_files import read_workbooks
from smeltery.sources.workbooks import Workbooks
from smeltery.storage import cached
from smeltery.streaming.workbooks import WorkbookIngestion

# Employee workbook columns, in the same order as the upload template.
EMPLOYEE_SCHEMA = """
    EEID string, FullName string, JobTitle string, Department string, BusinessUnit string,
    Gender string, Ethnicity string, Age int, HireDate string, AnnualSalary int, Bonus float,
    Country string, City string, ExitDate string
"""


def load_workbook_files(
    namespace: Namespace, path: str, table: str = "xls_employee"
) -> DataFrame:
    """Create a table from a workbook, a folder or a glob pattern, and return it.

    If the table exists, raises `WriteRejectedError` without modifying it. Unreadable files do
    not fail the load: they are recorded in `<table>_unreadable` and trigger a warning.
    """
    error_table = f"{table}_unreadable"
    with cached(read_workbooks(namespace.spark, path).pages) as pages:
        workbooks = Workbooks(pages)
        namespace.save(
            workbooks.rows(EMPLOYEE_SCHEMA).drop(FILE_PATH, "sheet_row"), table
        )
        read_results = workbooks.outcomes().withColumnRenamed(FILE_PATH, "file_path")
        unreadable_df = read_results.select("file_path", "error").dropna()
        namespace.save(unreadable_df, error_table, "overwrite")
    if count := namespace.read(error_table).count():
        warnings.warn(
            f"{count} unreadable workbooks; see {error_table}",
            LoadWarning,
            stacklevel=2,
        )
    return namespace.read(table)


def load_workbook_pattern(
    namespace: Namespace, path_pattern: str, table: str
) -> DataFrame:
    """Run a spec that overwrites `table` with the employee workbooks matching `path_pattern`."""
    source = FileSource(path_pattern, "excel", schema=EMPLOYEE_SCHEMA)
    spec = Spec(source, TableTarget(table, mode="overwrite"))
    return run_spec(namespace.spark, spec, namespace.catalog, namespace.schema).read()


def describe_workbook_files(
    namespace: Namespace, path: str, table: str = "xls_untyped"
) -> DataFrame:
    """Load workbooks into a new table without a declared schema and return its data dictionary.

    Each normalized header in any workbook becomes a string column, including duplicate headers.
    """
    namespace.save(
        FileSource(path, "excel").read(namespace.spark), table, "errorifexists"
    )
    return data_dictionary(namespace, table)


def ingest_uploads(
    namespace: Namespace, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally ingest uploads from a folder of Parquet files and report on all uploads so far.

    Returns each `workbook_id` with its `status`, `rows_loaded` and `salary_sum`.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    source = FileSource(
        folder, options=options, schema="workbook_id bigint, content binary"
    )
    ingestion = WorkbookIngestion(
        namespace, "employees", EMPLOYEE_SCHEMA, file_key="workbook_id"
    )
    ingestion.run(source.stream(namespace.spark))
    totals = (
        ingestion.rows.read()
        .groupBy("workbook_id")
        .agg(
            F.count("*").alias("rows_loaded"), F.sum("AnnualSalary").alias("salary_sum")
        )
    )
    files = ingestion.files.read().select("workbook_id", "status")
    return files.join(totals, "workbook_id", "left").fillna(0, "rows_loaded")


def employee_current_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees, based on the latest workbook that lists each employee."""
    return run_bundled_spec(spark, "current_staff", raw=data_dir)


def workbook_untyped_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty cells as strings with normalized headers, for unknown workbook layouts."""
    return _read_uploads(spark, data_dir).cells()


def workbook_positional_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sheet columns A to N to the schema by position, for workbooks with unreliable headers."""
    return _read_uploads(spark, data_dir).rows(EMPLOYEE_SCHEMA, bind="position")


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's read status, row count and header mismatches against the schema."""
    return _read_uploads(spark, data_dir).header_audit(EMPLOYEE_SCHEMA)


def workbook_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that become null when cast to the schema, with their file, row and column."""
    cells = _read_uploads(spark, data_dir, "file_name").rejected_cells(EMPLOYEE_SCHEMA)
    return cells.select(
        "workbook_id", "sheet_row", "column_name", "file_name", "cell_text"
    )


def workbook_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicate uploads, which would be loaded more than once."""
    first_upload = F.min(struct("modified_at", "workbook_id"))
    return (
        read_raw(spark, data_dir, "employee_workbooks")
        .withColumn("size_bytes", octet_length("content").cast("bigint"))
        .groupBy(bytes_digest(col("content")).alias("digest"), "size_bytes")
        .agg(
            first_upload["workbook_id"].alias("first_workbook_id"),
            F.count("*").alias("uploads"),
            F.min("modified_at").alias("first_uploaded"),
            F.max("modified_at").alias("last_uploaded"),
        )
        .filter(col("uploads") > 1)
        .select(
            "first_workbook_id",
            "uploads",
            "size_bytes",
            "first_uploaded",
            "last_uploaded",
        )
    )


def _read_uploads(spark: SparkSession, data_dir: str, *extra_columns: str) -> Workbooks:
    uploads = read_raw(spark, data_dir, "employee_workbooks")
    return Workbooks.decode(uploads.select("workbook_id", *extra_columns, "content"))
