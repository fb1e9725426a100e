"""Parse the first sheet of an .xlsx file from raw bytes into cell strings.

This is the only step of reading workbooks that has no Spark expression. It runs on the executors.
"""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache, reduce
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

from smeltery.functions.names import unique_column_name

_CHUNK_BYTES = 2**15
# IDs of the built-in Office Open XML date formats, including East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
# Parts of a format code that are not placeholders: quoted, escaped and bracketed text.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# Errors raised by a corrupt archive, part or relationship. Malformed XML raises a SyntaxError.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


class Sheet(NamedTuple):
    """Cell strings keyed by 1-based column number. Empty cells and rows are omitted."""

    headers: dict[int, str]
    rows: list[tuple[int, dict[int, str]]]
    error: str | None = None

    @property
    def column_names(self) -> dict[int, str]:
        """Case-insensitively unique headers. Duplicates get a numeric suffix, as in `Age_2`."""
        used_names = {name.lower() for name in self.headers.values()}
        counts = {}
        names = {}
        for col_num, header in sorted(self.headers.items()):
            count = counts[header.lower()] = counts.get(header.lower(), 0) + 1
            names[col_num] = (
                header
                if count == 1
                else unique_column_name(f"{header}_{count}", used_names)
            )
            used_names.add(names[col_num].lower())
        return names


def clean_header(header: str) -> str:
    """Remove spaces and % signs from a header, so that `Bonus %` maps to the column `Bonus`."""
    return re.sub("[ %]", "", header)


def read_first_sheet(content: bytes | None) -> Sheet:
    """Return the cleaned row 1 headers and numbered data rows, or only the error if parsing fails."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            rows = _Workbook(archive).rows()
    except _CORRUPT_FILE_ERRORS as error:
        return Sheet({}, [], f"{type(error).__name__}: {error}")
    header_row = sorted(rows.pop(1, {}).items())
    headers = {
        col_num: name for col_num, text in header_row if (name := clean_header(text))
    }
    return Sheet(headers, list(rows.items()))


class _Workbook:
    """An open workbook, with the shared strings and styles needed to decode its cells."""

    def __init__(self, archive: ZipFile):
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        self._archive = archive
        self._space = namespace = workbook.tag.removesuffix("workbook")
        self._value_tag = f"{namespace}v"
        first_sheet = workbook.findall(f"{namespace}sheets/*")[0]
        rel_id = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }["id"]
        self._sheet_part = parts[rel_id]
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in workbook
        )
        self._shared, self._date_styles = [], set()
        if "sharedStrings" in parts:
            strings = ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            self._shared = [
                _join_text_runs(entry, namespace)
                for entry in strings.findall(f"{namespace}si")
            ]
        if "styles" in parts:
            styles = ElementTree.fromstring(archive.read(parts["styles"]))
            self._date_styles = _date_styles(styles, namespace)

    def rows(self) -> dict[int, dict[int, str]]:
        """Return the first sheet's cell strings, keyed by row and column number."""
        rows = {}
        row_num = 0
        parse_column = cache(_column_number)
        for row in self._row_elements():
            row_num = int(row.get("r", row_num + 1))
            col_num = 0
            cells = {}
            if not 0 < row_num < 2**31:
                raise ValueError(f"no sheet has a row {row_num}")
            for cell in row.findall(f"{self._space}c"):
                cell_ref = cell.get("r")
                col_num = (
                    parse_column(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else col_num + 1
                )
                if text := self._cell_text(cell):
                    cells[col_num] = text
            if cells:
                rows[row_num] = cells
        return rows

    def _row_elements(self) -> Iterator[Element]:
        """Yield and release rows as they are parsed, to avoid holding the full XML in memory."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(self._sheet_part) as part:
            while chunk := part.read(_CHUNK_BYTES):
                for rows in root.findall(f"*/{self._space}sheetData"):
                    yield from rows[:-1]
                    del rows[:-1]
                parser.feed(chunk)
        parser.close()
        yield from root.findall(f"*/{self._space}sheetData/*")

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._value_tag)
        if cell_type == "inlineStr":
            inline = cell.find(f"{self._space}is")
            return None if inline is None else _join_text_runs(inline, self._space)
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(value)]
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return _serial_to_iso_date(value, self._from_1904)
        return value.partition("T")[0] if cell_type == "d" else value


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in rels
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _join_text_runs(text: Element, space: str) -> str:
    joined = text.findtext(f"{space}t", "")
    for run in text.findall(f"{space}r"):
        joined += run.findtext(f"{space}t", "")
    return joined


def _date_styles(styles: Element, space: str) -> set[str]:
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall(f"{space}numFmts/*"):
        letters = set(
            _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        )
        has_month = "m" in letters and not letters & set("hs:")
        is_date[int(custom_format.attrib["numFmtId"])] = has_month or bool(
            letters & set("dy")
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall(f"{space}cellXfs/*")
    ]
    return {
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _serial_to_iso_date(serial: str, uses_1904_epoch: bool) -> str:
    try:
        days = math.floor(float(serial))
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            date(1904, 1, 1)
            if uses_1904_epoch
            else date(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial


def _column_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"no sheet has a column {letters}")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
