"""Build .xlsx files for tests and parse the sample uploads with regular expressions."""

import html
import io
import re
import zipfile
from datetime import date, timedelta
from string import ascii_uppercase

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(*rows):
    """Build a workbook from rows of strings and numbers, omitting cells whose value is None."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return build_workbook_from_xml(
        "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, start=1))
    )


def build_workbook_from_xml(
    rows, shared="", formats=(), date1904=False, space=MAIN, without=None
):
    """Build a workbook with the `rows` XML in its first tab, which is stored as sheet2.xml.

    Style index n uses the nth number format in `formats`, counting from 1.
    """

    def render_relationships(*targets):
        entries = (
            f'<Relationship Id="link{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    format_ids = [
        code if isinstance(code, int) else 200 + n for n, code in enumerate(formats)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{html.escape(code)}"/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids])
    second_tab_rows = '<row r="1"><c><v>1</v></c></row><row r="2"><c><v>2</v></c></row>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{space}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet sheetId="2" r:id="link1"/><sheet sheetId="1" r:id="link0"/></sheets>'
            "</workbook>"
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{space}"><numFmts>{custom_formats}</numFmts>'
            f"<cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{space}">{shared}</sst>',
    }
    for sheet_number, content in [(1, second_tab_rows), (2, rows)]:
        sheet_xml = (
            f'<worksheet xmlns="{space}"><sheetData>{content}</sheetData></worksheet>'
        )
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            if name != without:
                archive.writestr(name, text)
    return buffer.getvalue()


def read_sample_sheet(content):
    """Return a sample upload's cell text by row and column number, or None if it is not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(entry)
        for entry in parts.get("xl/sharedStrings.xml", "").split("</si>")
    ]
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )
    sheet = {}
    cells = re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"], re.S
    )
    for letter, row_number, attributes, body in cells:
        text = "".join(re.findall("<v>(.*?)</v>", body))
        if 't="inlineStr"' in attributes:
            text = extract_text(body)
        elif 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif 't="b"' in attributes:
            text = str(text == "1").upper()
        elif re.search('s="[12]"', attributes):
            text = str(epoch + timedelta(int(text)))
        if text and 't="e"' not in attributes:
            sheet.setdefault(int(row_number), {})[
                ascii_uppercase.index(letter) + 1
            ] = text
    return sheet
