"""Helpers for building minimal ``.xlsx`` files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def row(row_number: int, *values: str | float | None) -> str:
    """Return the XML for a worksheet row of inline strings and numbers, omitting cells whose value is None."""
    cells = []
    for column_letter, value in zip("ABCDEFGH", values):
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            cells.append(
                f'<c r="{column_letter}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
            )
        elif value is not None:
            cells.append(f'<c r="{column_letter}{row_number}"><v>{value}</v></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def build_workbook(*rows: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first tab is stored as ``sheet2.xml``; ``sheet1.xml`` holds a draft sheet."""
    sheet_template = (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    members = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Lines" r:id="b"/><sheet name="Draft" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": sheet_template.format(
            row(1, "StockCode") + row(2, "draft")
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format("".join(rows)),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
