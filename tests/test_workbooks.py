"""Tests for Excel ingestion using generated workbooks, some intentionally corrupted."""

import random
from datetime import date
from decimal import Decimal

import pytest

from smeltery.errors import LoadWarning, SourceError, WriteRejectedError
from smeltery.jobs.employees import load_workbook_files
from smeltery.parallel import run_in_parallel
from smeltery.sources.excel import ExcelFormat
from smeltery.sources.files import FileSource
from smeltery.sources.workbooks import Workbooks
from smeltery.sources.xlsx import read_first_sheet
from smeltery.streaming.workbooks import WorkbookIngestion
from tests.support import assert_rows_equal, create_df
from tests.workbook_files import build_workbook, build_workbook_from_xml

MESSY_WORKBOOK = build_workbook(
    [" age ", None, "Full Name", "AGE", " %", "Bonus %"],
    [30, "no header", " Ann ", 99, "no name", 0.5],
    [None, ""],
    ["n/a"],
)


def decode_workbooks(spark, *contents):
    return Workbooks.decode(
        create_df(spark, "id int, content binary", *enumerate(contents))
    )


def read_cell_texts(cells_xml, **options):
    [(_, cell_texts)] = read_first_sheet(
        build_workbook_from_xml(f'<row r="2">{cells_xml}</row>', **options)
    ).rows
    return cell_texts


@pytest.mark.parametrize(
    "space", [{}, {"space": "http://purl.oclc.org/ooxml/spreadsheetml/main"}]
)
def test_reads_each_cell_type_as_text(space):
    shared_strings = (
        "<si><r><t> a</t></r><r><t>b </t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    )
    cells_xml = """
        <c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c>
        <c><f>1+1</f><v>2</v></c><c t="str"><f>X</f><v>x</v></c><c><f>1+1</f></c>
        <c r="AA2"><v>1.50E-3</v></c><c t="d"><v>2025-01-31T10:00:00</v></c>
    """
    expected = {1: " ab ", 3: "FALSE", 5: "2", 6: "x", 27: "1.50E-3", 28: "2025-01-31"}
    assert read_cell_texts(cells_xml, shared=shared_strings, **space) == expected


@pytest.mark.parametrize(
    ("number_format", "serial", "date1904", "text"),
    [
        (14, "45658.9", False, "2025-01-01"),
        (14, "59", False, "1900-02-28"),
        (22, "61", False, "1900-03-01"),
        (14, "0", True, "1904-01-01"),
        (14, "1e99", False, "1e99"),
        ("[$-409]d mmm", "45658", False, "2025-01-01"),
        ('0" days"', "45658", False, "45658"),
        ("[Red]0\\d", "45658", False, "45658"),
        ("h:mm", "0.5", False, "0.5"),
    ],
)
def test_detects_dates_by_number_format(number_format, serial, date1904, text):
    cell_xml = f'<c s="1"><v>{serial}</v></c>'
    assert read_cell_texts(cell_xml, formats=[number_format], date1904=date1904) == {
        1: text
    }


def test_large_sheet_preserves_rows_across_chunk_boundaries():
    sheet = read_first_sheet(
        build_workbook(["n", "text"], *[[n, "é" * (n % 90)] for n in range(3_000)])
    )
    actual = [
        (row_number, cells[1], cells.get(2, "")) for row_number, cells in sheet.rows
    ]
    assert actual == [(n + 2, str(n), "é" * (n % 90)) for n in range(3_000)]


def test_corrupt_file_returns_error_and_no_rows():
    valid_row = '<row r="2"><c><v>1</v></c></row>'
    for content in [
        None,
        b"",
        b"a;b",
        MESSY_WORKBOOK[:-30],
        build_workbook_from_xml(valid_row, without="xl/worksheets/sheet2.xml"),
        build_workbook_from_xml(valid_row + "<row>"),
        build_workbook_from_xml(valid_row + '<row><c t="s"><v>7</v></c></row>'),
    ]:
        sheet = read_first_sheet(content)
        assert sheet.error and not sheet.rows


def test_single_byte_corruption_never_raises_or_alters_values():
    rng = random.Random(1)
    expected = read_first_sheet(MESSY_WORKBOOK)
    for offset in range(len(MESSY_WORKBOOK)):
        sheet = read_first_sheet(
            MESSY_WORKBOOK[:offset]
            + bytes([rng.randrange(256)])
            + MESSY_WORKBOOK[offset + 1 :]
        )
        assert sheet.error or sheet == expected


def test_binds_columns_audits_headers_and_reports_rejected_cells(spark):
    workbooks = decode_workbooks(
        spark,
        MESSY_WORKBOOK,
        b"damaged",
        build_workbook(["fullname", None, "Age", "City"]),
    )
    schema = "FullName string, Age int, City string"
    assert_rows_equal(
        workbooks.rows(schema), (0, 2, " Ann ", 30, None), (0, 4, None, None, None)
    )
    by_position_df = workbooks.rows(schema, "position")
    assert_rows_equal(
        by_position_df, (0, 2, "30", None, " Ann "), (0, 4, "n/a", None, None)
    )
    assert_rows_equal(workbooks.rejected_cells(schema), (0, 4, "Age", "n/a"))
    assert_rows_equal(workbooks.rejected_cells("Age string"))
    assert_rows_equal(
        workbooks.header_audit(schema),
        (0, "differs", 2, "City", "AGE,Bonus"),
        (1, "unreadable", None, None, None),
        (2, "ok", 0, "", ""),
    )
    assert_rows_equal(
        workbooks.cells().drop("id"),
        (2, 1, "age", "30"),
        (2, 3, "FullName", " Ann "),
        (2, 4, "AGE", "99"),
        (2, 6, "Bonus", "0.5"),
        (4, 1, "age", "n/a"),
    )


def test_decodes_all_rows_of_large_sheet(spark):
    workbooks = decode_workbooks(
        spark, build_workbook(["n"], *[[n] for n in range(4_321)])
    )
    assert_rows_equal(workbooks.rows("n int"), *[(0, n + 2, n) for n in range(4_321)])
    assert_rows_equal(workbooks.outcomes(), (0, 4_321, None))


def test_casts_cells_consistently_for_files_and_binary_columns(spark, tmp_path):
    schema = "i int, f float, d decimal(4,1), b boolean, day date"
    cases = {
        "+42": (42, 42.0, Decimal(42), None, None),
        "-2147483648": (-(2**31), -(2.0**31), None, None, None),
        "2147483648": (None, 2.0**31, None, None, None),
        ".25": (None, 0.25, Decimal("0.3"), None, None),
        "5.E-1": (None, 0.5, Decimal("0.5"), None, None),
        "1e99": (None, float("inf"), None, None, None),
        "TRUE": (None, None, None, True, None),
        "2024-02-29": (None, None, None, None, date(2024, 2, 29)),
    }
    invalid_values = [" 1", "1\n", "85,000", "15%", "1f", "NaN", "١", "1_0"]
    invalid_values += ["2025-02-29", "2025-1-1", "0000-01-01"]
    content = build_workbook([], *[[text] * 5 for text in [*cases, *invalid_values]])
    (tmp_path / "one.xlsx").write_bytes(content)
    file_source = FileSource(
        str(tmp_path / "one.xlsx"), "excel", {"bind": "position"}, schema
    )
    decoded_df = (
        decode_workbooks(spark, content)
        .rows(schema, "position")
        .drop("id", "sheet_row")
    )
    ExcelFormat.register(spark)
    excel_format_df = spark.read.load(
        file_source.path, "excel", schema, bind="position"
    )
    for df in (file_source.read(spark), decoded_df, excel_format_df):
        assert_rows_equal(df, *cases.values(), *[(None,) * 5] * len(invalid_values))


def test_reads_folder_in_parallel_with_normalized_headers(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    for name in ("1.xlsx", "a b/2.XLSX", "a b/_3.xlsx", "~$1.xlsx", "4.txt"):
        (tmp_path / name).write_bytes(MESSY_WORKBOOK)
    df = FileSource(f"file:{tmp_path}", "excel", {"maxPartitionBytes": 1}).read(spark)
    assert df.dtypes == [
        (name, "string") for name in ("age", "FullName", "AGE_2", "Bonus")
    ]
    assert df.rdd.getNumPartitions() == 3
    assert_rows_equal(
        df, *[("30", " Ann ", "99", "0.5"), ("n/a", None, None, None)] * 3
    )
    with pytest.raises(SourceError, match="no workbook"):
        FileSource(str(tmp_path / "absent"), "excel").read(spark)


def test_load_reports_unreadable_files_and_never_overwrites_table(home, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(MESSY_WORKBOOK)
    (tmp_path / "bad.xlsx").write_bytes(b"")
    with pytest.warns(LoadWarning, match="1 unreadable"):
        load_workbook_files(home, str(tmp_path))
    assert home.read("xls_employee_unreadable").first().file_path.endswith("bad.xlsx")
    (tmp_path / "bad.xlsx").write_bytes(MESSY_WORKBOOK)
    with pytest.raises(WriteRejectedError):
        load_workbook_files(home, str(tmp_path))
    assert_rows_equal(
        home.read("xls_employee").select("Age", "Bonus"), (30, 0.5), (None, None)
    )


def test_streaming_ingestion_loads_each_workbook_once(home, tmp_path):
    ingestion = WorkbookIngestion(home, "staff", "Age int", file_key="path")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    for name, content in [
        ("a", MESSY_WORKBOOK),
        ("b", b"damaged"),
        ("c", MESSY_WORKBOOK),
    ]:
        (tmp_path / f"{name}.xlsx").write_bytes(content)
        ingestion.run(
            FileSource(str(tmp_path), "binaryFile", schema=schema).stream(home.spark)
        )
    assert_rows_equal(ingestion.rows.read().select("Age"), *[(30,), (None,)] * 2)
    outcomes_df = ingestion.files.read().select("status", "data_rows")
    assert_rows_equal(outcomes_df, ("loaded", 2), ("unreadable", 0), ("loaded", 2))


def test_merges_headers_from_all_files_in_any_session_or_thread(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook(["n"], [1]))
    (tmp_path / "b.xlsx").write_bytes(build_workbook(["N", "a.b", "n"], [2, 3, 4]))
    ExcelFormat.register(spark)

    def read_excel(session):
        ExcelFormat.register(session)
        return session.read.format("excel").load(str(tmp_path))

    dfs = run_in_parallel(spark, read_excel, [spark, spark.newSession(), spark])
    for df in (*dfs, FileSource(str(tmp_path), "excel").read(spark.newSession())):
        assert df.columns == ["N", "a.b", "n_2"]
        assert_rows_equal(df, ("1", None, None), ("2", "3", "4"))


def test_glob_pattern_matches_workbooks_and_folders(spark, tmp_path):
    for number, name in enumerate(
        ["m1/a.xlsx", "m2/b.xlsx", "m2/deep/c.xlsx", "top.xlsx"]
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(build_workbook(["n"], [number]))

    def read_values(pattern):
        source = FileSource(f"{tmp_path}/{pattern}", "excel", schema="n int")
        return sorted(row.n for row in source.read(spark).collect())

    assert [
        read_values("*/*.xlsx"),
        read_values("m[^1]"),
        read_values("{m1,m?/deep}"),
    ] == [[0, 1], [1, 2], [0, 2]]
    with pytest.raises(SourceError, match="no workbook"):
        read_values("m3*")
