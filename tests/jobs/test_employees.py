import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from smeltery.jobs import employees, employees_sql
from tests.support import assert_matches_sql, rows_of
from tests.workbook_files import read_sample_sheet

COLUMN_TYPES = dict(field.split() for field in employees.EMPLOYEE_SCHEMA.split(","))


class Upload:
    """A sample workbook, parsed independently of the library under test."""

    def __init__(self, workbook_id, file_name, modified_at, content):
        self.id = workbook_id
        self.file_name = file_name
        self.modified_at = modified_at
        sheet = read_sample_sheet(content)
        self.readable = sheet is not None
        self.rows = sheet or {}
        cleaned_headers = {
            position: re.sub("[ %]", "", text)
            for position, text in self.rows.pop(1, {}).items()
        }
        self.headers = {
            position: name for position, name in cleaned_headers.items() if name
        }

    def text(self, row, column_name):
        positions = [
            position
            for position, header in self.headers.items()
            if header.lower() == column_name.lower()
        ]
        return self.rows[row].get(min(positions, default=None))

    def values(self, row, column_names=tuple(COLUMN_TYPES)):
        return tuple(cast_cell(self.text(row, name), name) for name in column_names)


def cast_cell(text, column_name):
    if text is None or COLUMN_TYPES[column_name] == "string":
        return text
    if COLUMN_TYPES[column_name] == "int":
        is_int32 = re.fullmatch(r"[-+]?\d+", text) and -(2**31) <= int(text) < 2**31
        return int(text) if is_int32 else None
    return (
        float(np.float32(text))
        if re.fullmatch(r"[-+]?[\d.]+([eE][-+]?\d+)?", text)
        else None
    )


def read_uploads(duck):
    return [
        Upload(**row)
        for row in duck.table("employee_workbooks").to_arrow_table().to_pylist()
    ]


@pytest.fixture(scope="module")
def uploads(duck):
    return read_uploads(duck)


def test_untyped_read_returns_all_cells_with_a_header(spark, data_dir, uploads):
    assert rows_of(employees.workbook_untyped_read(spark, data_dir)) == Counter(
        (upload.id, row, position, upload.headers[position], text)
        for upload in uploads
        for row, cells in upload.rows.items()
        for position, text in cells.items()
        if position in upload.headers
    )


def test_positional_read_ignores_headers(spark, data_dir, uploads):
    assert rows_of(employees.workbook_positional_read(spark, data_dir)) == Counter(
        (
            upload.id,
            row,
            *[
                cast_cell(cells.get(position), name)
                for position, name in enumerate(COLUMN_TYPES, start=1)
            ],
        )
        for upload in uploads
        for row, cells in upload.rows.items()
    )


def test_rejects_non_empty_cells_that_cast_to_null(spark, data_dir, uploads):
    assert rows_of(employees.workbook_rejected_cells(spark, data_dir)) == Counter(
        (upload.id, row, name, upload.file_name, text)
        for upload in uploads
        for row in upload.rows
        for name in COLUMN_TYPES
        if (text := upload.text(row, name)) and cast_cell(text, name) is None
    )


def test_header_audit_lists_missing_and_extra_columns(spark, data_dir, uploads):
    def audit_headers(upload):
        if not upload.readable:
            return upload.id, "unreadable", None, None, None
        missing = {name.lower(): name for name in COLUMN_TYPES}
        matches_schema = [name.lower() for name in upload.headers.values()] == list(
            missing
        )
        extra = [
            name
            for name in upload.headers.values()
            if not missing.pop(name.lower(), None)
        ]
        column_diffs = ",".join(missing.values()), ",".join(extra)
        return (
            upload.id,
            "ok" if matches_schema else "differs",
            len(upload.rows),
            *column_diffs,
        )

    assert rows_of(employees.workbook_header_audit(spark, data_dir)) == Counter(
        map(audit_headers, uploads)
    )


def test_current_staff_uses_latest_file_per_employee(spark, data_dir, uploads):
    def try_parse_date(text):
        try:
            return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
        except (TypeError, ValueError):
            return None

    records_by_employee = defaultdict(lambda: defaultdict(list))
    for upload in uploads:
        for row in upload.rows:
            records_by_employee[upload.text(row, "EEID")][upload.modified_at].append(
                (upload, row)
            )
    output_columns = ["FullName", "Department", "AnnualSalary"]
    assert rows_of(employees.employee_current_staff(spark, data_dir)) == Counter(
        (
            employee_id,
            upload.id,
            *upload.values(row, output_columns),
            try_parse_date(upload.text(row, "HireDate")),
        )
        for employee_id, records_by_time in records_by_employee.items()
        for upload, row in records_by_time[max(records_by_time)]
        if employee_id and not upload.text(row, "ExitDate")
    )


def test_duplicate_uploads_match_reference_sql(spark, data_dir, duck):
    duplicates_df = employees.workbook_repeated_uploads(spark, data_dir)
    assert_matches_sql(duplicates_df, duck, employees_sql.REPEATED_UPLOADS)
