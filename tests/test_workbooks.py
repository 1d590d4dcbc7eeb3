"""Reading cells of a spreadsheet workbook."""

import io
import tracemalloc
import zipfile

from urbanflow.sources.workbooks import NS, read_sheet_cells


def workbook(rows: str, strings: str = "") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets><sheet r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{NS["rel"]}"><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS["m"]}">{strings}</sst>')
        book.writestr("xl/worksheets/s.xml", f'<x:worksheet xmlns:x="{NS["m"]}"><x:sheetData>{rows}</x:sheetData></x:worksheet>')
    return out.getvalue()


def test_cells_of_every_kind():
    rows = """<x:row r="3"><x:c r="A3"><x:v>1.5</x:v></x:c> <x:c r="AB3" t="s"><x:v>1</x:v></x:c><x:c r="C3" t="b"><x:v>1</x:v></x:c>
      <x:c r="D3"/><x:c r="E3"><x:v></x:v></x:c><x:c r="F3" t="str"><x:f>A3</x:f><x:v>a &amp; b</x:v></x:c>
      <x:c r="G3" t="inlineStr"><x:is><x:r><x:t>two </x:t></x:r> <x:r><x:t>parts</x:t></x:r></x:is></x:c></x:row><x:row r="7"/>"""
    strings = "<si><t>no</t></si><si><r><t>y</t></r><r><t>es</t></r></si>"
    assert list(read_sheet_cells(workbook(rows, strings))) == [(3, {0: 1.5, 27: "yes", 2: True, 5: "a & b", 6: "two parts"}), (7, {})]


def test_a_sheet_is_never_held_whole():
    rows = "".join(f'<x:row r="{r}"><x:c r="A{r}" t="str"><x:v>{"x" * 2000}</x:v></x:c></x:row>' for r in range(1, 5001))
    content = workbook(rows)
    tracemalloc.start()
    try:
        assert sum(1 for _ in read_sheet_cells(content)) == 5000
        assert tracemalloc.get_traced_memory()[1] < len(rows) / 3
    finally:
        tracemalloc.stop()
