"""Read workbooks from a binary column, as in an uploads table or Spark's `binaryFile` format.

Tasks decode each file into cell strings. Column binding, type conversion and auditing are Spark
expressions over those strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    arrays_zip,
    avg,
    col,
    explode,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from smeltery.errors import SourceError
from smeltery.functions.cells import parse_cell
from smeltery.functions.names import column
from smeltery.functions.schemas import parse_schema
from smeltery.operators.reports import record
from smeltery.sources.excel import binds_by_position
from smeltery.sources.sheet_pages import PAGE_SCHEMA, decode_files

if TYPE_CHECKING:
    from smeltery.sources.files import FileSource, TableSource

# Excel's column limit per sheet.
_MAX_COLUMNS = 16_384


@dataclass(frozen=True)
class Workbooks:
    """The decoded first sheet of each workbook. Results start with the file identifier columns."""

    pages: DataFrame

    @classmethod
    def decode(cls, files_df: DataFrame, content_col: str = "content") -> Workbooks:
        """Decode the workbook in each row's `content_col`; the other columns identify the file."""
        # Decoding costs far more than shuffling the bytes, so repartition across all cores first.
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        return cls.decode_in_place(files_df.repartition(parallelism), content_col)

    @classmethod
    def decode_in_place(
        cls, files_df: DataFrame, content_col: str = "content"
    ) -> Workbooks:
        """Like `decode`, but skip the shuffle for files that are already evenly partitioned."""
        page_schema = StructType.fromDDL(PAGE_SCHEMA)
        schema = StructType(list(files_df.drop(content_col).schema)).add(
            "_page", page_schema
        )
        return cls(
            files_df.mapInArrow(
                partial(decode_files, content_col, to_arrow_type(page_schema)), schema
            )
        )

    def text_schema(self) -> StructType:
        """Infer an all-string schema from every file's headers, including duplicates within a file.

        Columns are ordered by average position, so the order does not depend on file names.
        """
        name_positions = arrays_zip(
            col("_page.column_names"), col("_page.headers.sheet_column")
        )
        headers_df = self._first_pages.select(
            inline(name_positions).alias("name", "place")
        )
        columns_df = headers_df.groupBy(lower("name")).agg(avg("place"), F.min("name"))
        columns = columns_df.take(_MAX_COLUMNS + 1)
        if not 0 < len(columns) <= _MAX_COLUMNS:
            raise SourceError(
                f"without a schema, workbooks need 1 to {_MAX_COLUMNS} headers"
            )
        sorted_columns = sorted((position, name) for _, position, name in columns)
        return StructType(
            [StructField(name, StringType()) for _, name in sorted_columns]
        )

    def rows(self, declared_schema: str | StructType, bind: str = "name") -> DataFrame:
        """Return `sheet_row` and the declared columns per data row; empty or invalid cells are null.

        Binding by `name` uses the leftmost sheet column whose cleaned header matches, ignoring
        case. Binding by `position` uses columns A, B, C, ... regardless of the headers.
        """
        schema = parse_schema(declared_schema)
        typed_columns = [
            parse_cell(_bound_cell_text(i), field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
        return self._bound_rows(schema, bind).select(
            *self._identity, "sheet_row", *typed_columns
        )

    def rejected_cells(
        self, declared_schema: str | StructType, bind: str = "name"
    ) -> DataFrame:
        """Return `sheet_row`, `column_name` and `cell_text` for cells that `rows` cannot parse."""
        schema = parse_schema(declared_schema)
        parse_failures = [
            when(
                _bound_cell_text(i).isNotNull()
                & parse_cell(_bound_cell_text(i), field.dataType).isNull(),
                record(
                    {"column_name": lit(field.name), "cell_text": _bound_cell_text(i)}
                ),
            )
            for i, field in enumerate(schema)
            if not isinstance(field.dataType, StringType)
        ]
        failure_array = array(*parse_failures).cast(
            "array<struct<column_name: string, cell_text: string>>"
        )
        return (
            self._bound_rows(schema, bind)
            .select(*self._identity, "sheet_row", inline(failure_array))
            .where(col("column_name").isNotNull())
        )

    def cells(self) -> DataFrame:
        """Return the position, `column_name` and `cell_text` of each non-empty cell with a header."""
        header_map = map_from_entries("_page.headers").alias("_names")
        return (
            self.pages.select(*self._identity, header_map, "_page.rows")
            .select(*self._identity, "_names", inline("rows"))
            .select("*", explode("cells").alias("sheet_column", "cell_text"))
            .withColumn("column_name", col("_names")[col("sheet_column")])
            .where(col("column_name").isNotNull())
            .select(
                *self._identity, "sheet_row", "sheet_column", "column_name", "cell_text"
            )
        )

    def outcomes(self) -> DataFrame:
        """Return one row per file with its `data_rows` count, and the `error` if it is unreadable."""
        return self._first_pages.select(
            *self._identity, "_page.data_rows", "_page.error"
        )

    def header_audit(self, declared_schema: str | StructType) -> DataFrame:
        """Return `status`, `data_rows`, `missing_columns` and `extra_columns` for each file.

        The status is `ok` if the headers match the declared names in order, `differs` if they do
        not, or `unreadable`. A duplicate of an earlier header counts as an extra column.
        """
        names = parse_schema(declared_schema).names
        expected = lit([name.lower() for name in names])
        actual = col("_found")
        missing = F.filter(
            lit(names), lambda _, i: ~array_contains(actual, expected[i])
        )
        extra = F.filter(
            "_page.headers.name",
            lambda _, i: (
                ~array_contains(expected, actual[i])
                | (array_position(actual, actual[i]) <= i)
            ),
        )
        is_readable = col("_page.error").isNull()
        status = (
            when(~is_readable, "unreadable")
            .when(actual == expected, "ok")
            .otherwise("differs")
        )
        return self._first_pages.withColumn("_found", _lower_case_headers()).select(
            *self._identity,
            status.alias("status"),
            when(is_readable, col("_page.data_rows")).alias("data_rows"),
            when(is_readable, array_join(missing, ",")).alias("missing_columns"),
            when(is_readable, array_join(extra, ",")).alias("extra_columns"),
        )

    @property
    def _identity(self) -> list[Column]:
        return [column(name) for name in self.pages.columns if name != "_page"]

    @property
    def _first_pages(self) -> DataFrame:
        return self.pages.where("_page.is_first")

    def _bound_rows(self, schema: StructType, bind: str) -> DataFrame:
        """Explode pages into sheet rows, resolving each field's column position once per page."""
        if binds_by_position(bind):
            positions = sequence(lit(1), lit(len(schema)))
        else:
            column_numbers = col("_page.headers.sheet_column")
            column_names = col("_found")
            positions = transform(
                lit([name.lower() for name in schema.names]),
                lambda name: get(
                    column_numbers, array_position(column_names, name).cast("int") - 1
                ),
            )
        return (
            self.pages.withColumn("_found", transform("_page.column_names", lower))
            .select(*self._identity, positions.alias("_places"), "_page.rows")
            .select(*self._identity, "_places", inline("rows"))
        )


@dataclass(frozen=True)
class UploadSource:
    """A load source that reads sheet rows from workbooks stored in another source."""

    uploads: FileSource | TableSource
    schema: str | StructType
    content: str = "content"
    keep: Sequence[str] = ()
    bind: str = "name"
    rereadable: ClassVar[bool] = False

    def __post_init__(self) -> None:
        binds_by_position(self.bind)

    def read(self, spark: SparkSession) -> DataFrame:
        files_df = self.uploads.read(spark).select(*self.keep, self.content)
        return Workbooks.decode(files_df, self.content).rows(self.schema, self.bind)


def _lower_case_headers() -> Column:
    return transform("_page.headers.name", lower)


def _bound_cell_text(index: int) -> Column:
    return col("cells")[col("_places")[index]]
