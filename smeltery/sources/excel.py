"""The `excel` data source: read the first sheet of a workbook, or of each workbook in a folder.

    ExcelFormat.register(spark)
    spark.read.format("excel").schema("EEID string, Age int").option("path", folder).load()

Without a schema, every normalized header in any workbook becomes a string column, including
duplicate headers. Spark plans the read in a single process, which lists the folder and reads those
headers. For large folders, use `FileSource(path, "excel")`, which distributes both across tasks and
supports glob patterns.

Options:
    path               A workbook, or a folder to search recursively for .xlsx files.
    bind               `name` (default) maps each column to the leftmost sheet column whose
                       normalized header matches, ignoring case; `position` maps to A, B, C, ...
    maxPartitionBytes  Maximum bytes read per task; a workbook is never split.
    minPartitions      Approximate minimum number of partitions, even for a small folder.

Unreadable files are logged and skipped. A schema may include the metadata columns
`_file_path string`, `_sheet_row int` and `_error string`. With `_error`, each unreadable file
produces one row containing the error message.
"""

import logging
import posixpath
from collections import defaultdict
from collections.abc import Iterator, Mapping
from statistics import fmean
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from smeltery.functions.cells import make_cell_parser
from smeltery.session import register_format
from smeltery.sources.file_access import open_storage, read_bytes
from smeltery.sources.xlsx import Sheet, read_first_sheet

FILE_PATH = "_file_path"
SHEET_ROW = "_sheet_row"
ERROR = "_error"

# Workbooks are compressed and decoded in Python, so partitions are much smaller than for Parquet.
PARTITION_BYTES = 32 * 2**20
_OPEN_COST_BYTES = 4 * 2**10
_PARTITIONS = 8


class ExcelFormat(DataSource):
    # Base URI for paths without a scheme: the working directory of the default file system.
    working_folder = "file:/"

    @classmethod
    def name(cls) -> str:
        return "excel"

    @classmethod
    def register(cls, spark: SparkSession) -> None:
        """Register the format with a session. Thread-safe and idempotent."""
        register_format(spark, cls)

    def schema(self) -> StructType:
        filesystem, files = _list_workbooks(self._qualified_options())
        positions, canonical_names = defaultdict(list), {}
        for file in files:
            for index, name in read_first_sheet(
                read_bytes(filesystem, file.path)
            ).column_names.items():
                positions[name.lower()].append(index)
                canonical_names[name.lower()] = min(
                    name, canonical_names.get(name.lower(), name)
                )
        if not positions:
            raise ValueError(
                f"no readable workbook with headers at {self.options['path']}"
            )
        ordered = sorted(
            (fmean(positions[key]), name) for key, name in canonical_names.items()
        )
        return StructType([StructField(name, StringType()) for _, name in ordered])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(schema, self._qualified_options())

    def _qualified_options(self) -> Mapping[str, str]:
        options = self.options.copy()
        base = urlsplit(self.working_folder)
        if (path := options.get("path")) and not urlsplit(path).scheme:
            options["path"] = (
                f"{base.scheme}://{base.netloc}{posixpath.join(base.path, path)}"
            )
        return options


class _WorkbookReader(DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._options = options
        self._schema = to_arrow_schema(schema)
        self._by_position = binds_by_position(options.get("bind", "name"))
        self._readers = {
            field.name: make_cell_parser(field.dataType)
            for field in schema
            if field.name not in (FILE_PATH, SHEET_ROW, ERROR)
        }

    def partitions(self) -> list[InputPartition]:
        _, files = _list_workbooks(self._options)
        total_bytes = sum(file.size + _OPEN_COST_BYTES for file in files)
        target_bytes = min(
            int(self._options.get("maxPartitionBytes", PARTITION_BYTES)),
            total_bytes / int(self._options.get("minPartitions", _PARTITIONS)),
        )
        groups, group_bytes = [], target_bytes
        for file in files:
            if group_bytes >= target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size + _OPEN_COST_BYTES
        return [InputPartition(paths) for paths in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_storage(self._options["path"])
        for path in partition.value:
            sheet = read_first_sheet(read_bytes(filesystem, path))
            if sheet.error:
                logging.getLogger(__name__).warning(
                    "unreadable workbook %s: %s", path, sheet.error
                )
            if sheet.rows:
                yield self._typed_rows(path, sheet)
            elif sheet.error and ERROR in self._schema.names:
                error_row = {FILE_PATH: path, ERROR: sheet.error}
                yield pa.RecordBatch.from_pylist([error_row], self._schema)

    def _typed_rows(self, path: str, sheet: Sheet) -> pa.RecordBatch:
        row_numbers, rows = zip(*sheet.rows, strict=True)
        index_by_name = {
            name.lower(): index for index, name in sheet.column_names.items()
        }
        columns = {
            FILE_PATH: [path] * len(rows),
            SHEET_ROW: row_numbers,
            ERROR: [None] * len(rows),
        }
        for position, (name, parse_cell) in enumerate(self._readers.items(), start=1):
            index = position if self._by_position else index_by_name.get(name.lower())
            columns[name] = [parse_cell(cells.get(index)) for cells in rows]
        return pa.RecordBatch.from_pydict(columns, self._schema)


def binds_by_position(bind: str) -> bool:
    if bind not in ("name", "position"):
        raise ValueError(
            f"sheet columns are bound by 'name' or by 'position', not by {bind!r}"
        )
    return bind == "position"


def _list_workbooks(
    options: Mapping[str, str],
) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    if not options.get("path"):
        raise ValueError("the format excel needs the option path")
    filesystem, root = open_storage(options["path"])
    root_info = filesystem.get_file_info(root)
    if root_info.is_file:
        return filesystem, [root_info]
    listing = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    # Skip the ~$ lock files that Excel creates for open workbooks.
    files = [
        file
        for file in listing
        if file.is_file
        and file.extension.lower() == "xlsx"
        and not file.base_name.startswith("~$")
    ]
    if not files:
        raise FileNotFoundError(f"no workbook at {options['path']}")
    return filesystem, sorted(files, key=lambda file: file.path)
