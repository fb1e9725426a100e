"""Paginate decoded sheets so that the size of a Spark row does not grow with the file size."""

import logging
from collections.abc import Iterator

import pyarrow as pa

from smeltery.sources.file_access import Batches
from smeltery.sources.xlsx import Sheet, read_first_sheet

PAGE_SCHEMA = """
    is_first boolean, error string, data_rows bigint,
    headers array<struct<sheet_column: int, name: string>>, column_names array<string>,
    rows array<struct<sheet_row: int, cells: map<int, string>>>
"""
_ROWS_PER_PAGE = 2_000


def decode_files(content: str, page_type: pa.DataType, files: Batches) -> Batches:
    """Replace the `content` column with a decoded `_page`. Each file yields at least one page."""
    for batch in files:
        file_indices, pages, buffered_rows = [], [], 0
        for index, file in enumerate(batch[content]):
            sheet = read_first_sheet(file.as_py())
            if sheet.error:
                [file_id] = batch.drop_columns(content).slice(index, 1).to_pylist()
                logging.getLogger(__name__).warning(
                    "cannot read %s: %s", file_id, sheet.error
                )
            for page in _paginate_sheet(sheet):
                file_indices.append(index)
                pages.append(page)
            buffered_rows += len(sheet.rows)
            if buffered_rows >= _ROWS_PER_PAGE or index == len(batch) - 1:
                file_ids = batch.drop_columns(content).take(file_indices)
                columns = [*file_ids.columns, pa.array(pages, page_type)]
                yield pa.record_batch(columns, [*file_ids.column_names, "_page"])
                file_indices, pages, buffered_rows = [], [], 0


def _paginate_sheet(sheet: Sheet) -> Iterator[dict[str, object]]:
    for start in range(0, len(sheet.rows) or 1, _ROWS_PER_PAGE):
        yield {
            "is_first": start == 0,
            "error": sheet.error,
            "data_rows": len(sheet.rows),
            "headers": list(sheet.headers.items()),
            "column_names": list(map(sheet.column_names.get, sheet.headers)),
            "rows": sheet.rows[start : start + _ROWS_PER_PAGE],
        }
