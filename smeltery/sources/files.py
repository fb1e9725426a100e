"""File and catalog table sources for loads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.catalog import read_table
from smeltery.errors import SourceError
from smeltery.functions.schemas import parse_schema, strip_metadata
from smeltery.sources.excel import ExcelFormat
from smeltery.sources.workbook_files import read_workbook_rows

# Default micro-batch size per core for file streams.
_BATCH_BYTES_PER_CORE = 512 * 2**20
# By default, Spark silently skips new files over a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FileSource:
    """All files matching a path or glob pattern, in any format that Spark can read.

    For the `excel` format, folders are searched recursively for workbooks.
    If `schema` (a DDL string or StructType) is omitted, it is inferred from the files.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)
    schema: str | StructType | None = None

    @property
    def rereadable(self) -> bool:
        """Whether the format is columnar, so column pruning makes a second scan cheap."""
        return self.format.lower() in ("parquet", "orc")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format.lower() == ExcelFormat.name():
            return read_workbook_rows(spark, self.path, self.schema, self.options)
        reader = spark.read.format(self.format).options(**self.options)
        if self.schema:
            reader = reader.schema(self._column_types())
        try:
            return reader.load(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise SourceError(
                    f"no {self.format} file matches {self.path}"
                ) from error
            raise SourceError(
                f"cannot read {self.path}: {error.getMessage()}"
            ) from error
        except Py4JJavaError as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error.java_exception):
                raise SourceError(f"unknown file format {self.format!r}") from error
            raise

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files recursively from the path as they arrive, in size-limited micro-batches."""
        if not self.schema:
            raise SourceError("a stream of files needs a declared schema")
        options = _stream_options(spark, {"recursiveFileLookup": True, **self.options})
        try:
            return spark.readStream.load(
                self.path, self.format, self._column_types(), **options
            )
        except AnalysisException as error:
            raise SourceError(
                f"cannot stream {self.path}: {error.getMessage()}"
            ) from error

    def _column_types(self) -> StructType:
        """Return the schema without length limits, so strings are not padded or checked on read."""
        return strip_metadata(parse_schema(self.schema))


@dataclass(frozen=True)
class TableSource:
    """A catalog table or view, identified by its qualified name."""

    name: str
    rereadable: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows as they are appended. Rows in rewritten files are reprocessed."""
        options = _stream_options(spark, {"ignoreMissingFiles": True})
        try:
            return spark.readStream.options(**options).table(self.name)
        except AnalysisException as error:
            raise SourceError(
                f"cannot stream table {self.name}: {error.getMessage()}"
            ) from error


def _stream_options(
    spark: SparkSession, overrides: Mapping[str, object]
) -> dict[str, object]:
    """Merge `overrides` into the default stream options: unlimited file age, bounded batch size."""
    options = {
        "maxfileage": _UNLIMITED_FILE_AGE,
        **{name.lower(): value for name, value in overrides.items()},
    }
    if "maxfilespertrigger" not in options:
        cores = spark.sparkContext.defaultParallelism
        options.setdefault("maxbytespertrigger", cores * _BATCH_BYTES_PER_CORE)
    return options
