"""The workbook reader on a small hand-written .xlsx file."""

import os
import zipfile

from searchlight.sources.workbook import column_index, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(path):
    # Made-up cells: a title row, a header row, then sparse data rows.
    data_sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3"><v>12.5</v></c><c r="C3" t="b"><v>1</v></c></row>'
        '<row r="5"><c r="C5" t="inlineStr"><is><t>x &amp; y</t></is></c></row>'
        '</sheetData></worksheet>')
    other = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="first" sheetId="1" r:id="rA"/><sheet name="data" sheetId="2" r:id="rB"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rB" Target="worksheets/sheet1.xml" Type="{REL}/worksheet"/>'
                   f'<Relationship Id="rA" Target="/xl/worksheets/sheet2.xml" Type="{REL}/worksheet"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", data_sheet)
        z.writestr("xl/worksheets/sheet2.xml", other)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Code</t></si><si><t>Score</t></si>'
                   '<si><r><t>Fl</t></r><r><t>ag</t></r></si><si><t>Z1</t></si></sst>')


def test_column_letters():
    assert [column_index(c) for c in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_reads_sheet_by_position(spark, scratch):
    write_book(os.path.join(scratch, "one.xlsx"))
    rows = read_workbooks(spark, scratch, sheet=1, skip_rows=1).orderBy("row").collect()
    assert [r.asDict() for r in rows] == [
        {"path": rows[0].path, "row": 3, "Code": "Z1", "Score": "12.5", "Flag": "true"},
        {"path": rows[0].path, "row": 5, "Code": None, "Score": None, "Flag": "x & y"},
    ]
    first = read_workbooks(spark, scratch, sheet=0, skip_rows=0).collect()
    assert first == [] and read_workbooks(spark, scratch, sheet=0).columns == ["path", "row", "99"]
