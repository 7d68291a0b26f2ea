"""Decoding a small hand-written workbook: sheet order, inline and shared strings, sparse
cells, booleans and long numbers kept as text. The cell values are made up for the test."""

from __future__ import annotations

import io
import zipfile

from quillspark.sources.workbook import decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book() -> bytes:
    sheet2 = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Primary ISBN</t></is></c>'
        '<c r="D1" t="inlineStr"><is><t>Flag</t></is></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><r><t>De</t></r><r><t>al</t></r></is></c>'
        '<c r="C3"><v>9781000000001</v></c><c r="D3" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="C4" t="inlineStr"><is><t xml:space="preserve"> 978 </t></is></c></row>'
        "</sheetData></worksheet>"
    )
    sheet1 = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{DOC_REL}"><sheets>'
        '<sheet name="Notes" sheetId="1" r:id="rId7"/><sheet name="January 2019" sheetId="2" r:id="rId3"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{RELS}">'
        '<Relationship Id="rId3" Target="worksheets/b.xml"/><Relationship Id="rId7" Target="/xl/worksheets/a.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Campaign Type</t></si></sst>',
        "xl/worksheets/a.xml": sheet1,
        "xl/worksheets/b.xml": sheet2,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_decode_workbook():
    rows = list(decode_workbook("b.xlsx", _book()))
    assert rows == [
        ("January 2019", 1, 3, {"Campaign Type": "Deal", "Primary ISBN": "9781000000001", "Flag": "TRUE"}),
        ("January 2019", 1, 4, {"Primary ISBN": " 978 "}),
    ]
    assert list(decode_workbook("b.xlsx", _book(), keep_tab=lambda t: t != "January 2019")) == []


def test_read_workbooks(spark, tmp_path):
    folder = tmp_path / "landing" / "promo"
    folder.mkdir(parents=True)
    (folder / "grid.xlsx").write_bytes(_book())
    rows = read_workbooks(spark, str(tmp_path)).collect()
    assert [(r.workbook, r.tab, r.sheet_idx, r.row_idx, r.campaign_type, r.primary_isbn) for r in rows] == [
        ("landing/promo/grid.xlsx", "January 2019", 1, 3, "Deal", "9781000000001"),
        ("landing/promo/grid.xlsx", "January 2019", 1, 4, None, " 978 "),
    ]
