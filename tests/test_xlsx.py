"""The XLSX decoder reads shared, inline and rich-text strings, numbers,
cached formula values, date styles in both date systems, booleans, errors
and columns past Z. The workbook is written here by hand and made up for
the test."""

import sys
import zipfile

from ledgerflow.sources.xlsx import (_is_date_format, column_number, decode_workbook, decode_workbooks, list_workbooks, plain_decimal,
                                     read_workbook_cells)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SHEET = f"""<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="AB1" t="inlineStr"><is><t xml:space="preserve"> padded </t></is></c></row>
<row r="2"><c r="A2"><v>40123</v></c><c r="B2"><f>1+1</f><v>2.5</v></c><c r="C2"><v>1.5E-3</v></c>
<c r="D2" s="1"><v>45382</v></c><c r="E2" t="e"><v>#REF!</v></c><c r="F2" t="b"><v>1</v></c>
<c r="G2" t="str"><f>"x"</f><v>x</v></c><c r="H2" s="2"><v>0</v></c></row>
</sheetData></worksheet>"""


def write(path, date1904=False):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(date1904)}"/>'
                   f'<sheets><sheet name="TB" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="[$-409]mmm yyyy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs>'
                   '</styleSheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>Acct, "main"</t></si>'
                   '<si><r><t xml:space="preserve">Rich </t></r><r><rPr><b/></rPr><t>text é</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", SHEET)


def test_column_letters():
    assert [column_number(x) for x in ("A", "Z", "AA", "AB", "ZZ")] == [1, 26, 27, 28, 702]


def test_decode_all_cell_kinds(tmp_path):
    p = tmp_path / "a.xlsx"
    write(p)
    cells = {(r, c): (k, v) for _, _, r, c, k, v in decode_workbook("a", p.read_bytes())}
    assert cells[(1, 1)] == ("text", 'Acct, "main"')
    assert cells[(1, 2)] == ("text", "Rich text é")
    assert cells[(1, 28)] == ("text", " padded ")
    assert cells[(2, 1)] == ("number", "40123")
    assert cells[(2, 2)] == ("number", "2.5")
    assert cells[(2, 3)] == ("number", "0.0015")
    assert cells[(2, 4)] == ("date", "2024-03-31")
    assert cells[(2, 5)] == ("error", "#REF!")
    assert cells[(2, 6)] == ("bool", "TRUE")
    assert cells[(2, 7)] == ("text", "x")
    assert cells[(2, 8)] == ("date", "1899-12-30")


def test_1904_date_system(tmp_path):
    p = tmp_path / "b.xlsx"
    write(p, date1904=True)
    cells = {(r, c): (k, v) for _, _, r, c, k, v in decode_workbook("b", p.read_bytes())}
    assert cells[(2, 4)] == ("date", "2028-04-01")


def test_parallel_scan_skips_unreadable_files(spark, tmp_path):
    write(tmp_path / "good.xlsx")
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")  # deliberately corrupt, made up for the test
    cells = read_workbook_cells(spark, str(tmp_path)).collect()
    assert len(cells) == 11 and all(r.path.endswith("good.xlsx") for r in cells)
    listing = {r.file_name: r.sheet_names for r in list_workbooks(spark, str(tmp_path)).collect()}
    assert listing == {"good.xlsx": ["TB"], "bad.xlsx": None}


def _letters(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_grid(path, sheet_name, grid):
    """A one-sheet workbook of ``(row, col, kind, value)`` cells (inline
    strings and numbers), made up for the test."""
    rows = {}
    for r, c, kind, v in grid:
        ref = f"{_letters(c)}{r}"
        cell = (f'<c r="{ref}"><v>{v}</v></c>' if kind == "number"
                else f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
        rows.setdefault(r, []).append(cell)
    body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_workbook_to_long_ledger(spark, tmp_path):
    from ledgerflow.operators.parse import parse_trial_balance
    from ledgerflow.schemas import MANIFEST_SCHEMA
    from tests.test_golden import GRID

    folder = tmp_path / "in"
    folder.mkdir()
    write_grid(folder / "tb q1.xlsx", "TB", GRID)
    cells = read_workbook_cells(spark, str(folder))
    (listed,) = list_workbooks(spark, str(folder)).collect()
    manifest = spark.createDataFrame(
        [(listed.file_path, listed.file_name, "TB", 2, 3, 4, 5, "Account_number", "Account_name", None)],
        MANIFEST_SCHEMA)
    long = parse_trial_balance(manifest, cells).collect()
    assert len(long) == 13
    assert sum(r.Cost for r in long if r.Company_name == "All Locations") == -216.5


def test_formats_with_escaped_letters_are_no_dates():
    assert not any(map(_is_date_format, [r"#,##0.00\ _D_M", '0" days"', "[Red]0.00", "General"]))
    assert all(map(_is_date_format, [r"dd\.mm\.yyyy", "[$-409]mmm yyyy", "m/d/yy"]))


def damage(source, target, keep):
    """A copy of a workbook whose sheet ends early, made up for the test."""
    with zipfile.ZipFile(source) as old, zipfile.ZipFile(target, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[:keep] if "sheet1" in name else data)


def test_numbers_lose_exponents_and_binary_noise():
    assert [plain_decimal(x) for x in ("1.5E3", "1.23450000000E+03", "1234.5599999999999", "-0.00000000005", "12", "1e999999", "0.1")] == [
        "1500", "1234.50000000", "1234.5600000000", "-0.0000000001", "12", "1e999999", "0.1"]


def test_sheets_and_their_outcomes_come_from_one_pass(spark, tmp_path):
    write(tmp_path / "a.xlsx")
    damage(tmp_path / "a.xlsx", tmp_path / "b.xlsx", 500)
    files = [(n, (tmp_path / n).read_bytes()) for n in ("a.xlsx", "b.xlsx")] + [("c.xlsx", b"made up: no workbook")]
    cells, listing = decode_workbooks(spark.createDataFrame(files, "path string, content binary"))
    assert {tuple(r) for r in cells.collect()} == set(decode_workbook("a.xlsx", files[0][1]))
    assert {r.path: r.sheet_names for r in listing.collect()} == {"a.xlsx": ["TB"], "b.xlsx": [], "c.xlsx": None}


def test_decoding_takes_few_calls_for_each_cell(tmp_path):
    rows, columns = 300, "ABCDEFGHIJKLMNOPQRST"
    body = "".join(f'<row r="{r}">' + "".join(f'<c r="{c}{r}"><v>{r}.5</v></c>' for c in columns) + "</row>" for r in range(1, rows + 1))
    p = tmp_path / "long.xlsx"
    write(p)
    with zipfile.ZipFile(p) as made:
        parts = {name: made.read(name) for name in made.namelist()}
    parts["xl/worksheets/sheet1.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    with zipfile.ZipFile(p, "w") as made:
        for name, part in parts.items():
            made.writestr(name, part)
    calls = [0]
    content = p.read_bytes()
    sys.setprofile(lambda frame, event, arg: calls.__setitem__(0, calls[0] + (event in ("call", "c_call"))))
    try:
        cells = list(decode_workbook("long", content))
    finally:
        sys.setprofile(None)
    assert cells == [("long", "TB", r, c, "number", f"{r}.5") for r in range(1, rows + 1) for c in range(1, len(columns) + 1)]
    assert calls[0] < 25 * len(cells)
