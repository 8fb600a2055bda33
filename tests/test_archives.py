"""Archive expansion and member reading, checked against a plain-Python reading.

Every archive, member and ledger row here is made up for the test.
"""

import csv
import io
import zipfile

import pytest

from quarterlake.sources import archives

WORKBOOK_SHEET = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<sheetData>'
    '<row r="1"><c r="A1" t="inlineStr"><is><t>REG_ANS</t></is></c><c r="B1" t="s"><v>0</v></c>'
    '<c r="C1" t="inlineStr"><is><t>VL_SALDO_FINAL</t></is></c></row>'
    '<row r="2"><c r="A2" t="inlineStr"><is><t>310001</t></is></c><c r="B2" t="s"><v>1</v></c>'
    '<c r="C2"><v>1500.25</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>310002</t></is></c><c r="B3" t="inlineStr"><is><t>Receitas</t></is></c>'
    '<c r="C3"><v>99</v></c></row>'
    '</sheetData></worksheet>')


def make_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="P1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>DESCRICAO</t></si><si><r><t>EVENTOS </t></r><r><t>CONHECIDOS</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", WORKBOOK_SHEET)
    return buf.getvalue()


MEMBERS = [
    ("docs/", None),
    ("1T2025.csv", "\ufeffVL_SALDO_FINAL,DATA,REG_ANS,DESCRICAO\r\n"
                   '100.50,2025-01-01,310001,EVENTOS CONHECIDOS\r\n'
                   '"7,5",2025-01-01,310002,"SINISTROS ""A"" LIQUIDAR\nsegunda linha, com virgula"\r\n'
                   '20,2025-01-01,,eventos\r\n'
                   '30,2025-01-01,310003,RECEITAS\r\n'
                   '\r\n'
                   '40,2025-01-01,310001,EVENTOS\r\n'),
    ("2T2025.txt", "DATA; reg_ans ;VALOR_ORIGINAL;vl_saldo_final;Descricao\r\n"
                   "2025-04-01;310001;-5;6;Eventos indenizáveis\r\n"
                   "2025-04-01;310004;7;8;DESPESAS\r\n"),
    ("3T2025.csv", "REG_ANS\tVL_SALDO_FINAL\r\n310005\t11\r\n310006\t\r\n"),
    ("sub/4T2025.csv", "CD_OPERADORA|VL_SALDO_FINAL|DESCRICAO\r\n310007|12|EVENTOS\r\n"),
    ("Leiame.txt", "Arquivo de teste.\r\nSem colunas.\r\n"),
    ("1T2025_planilha.xlsx", make_workbook()),
    ("1T2025_legado.xls", b"\x01\x02not a workbook"),
    ("manual.pdf", b"%PDF-1.4"),
    ("5T2025.CSV", "REG_ANS;VL_SALDO_FINAL;DESCRICAO\r\n310008;9;SINISTROS\r\n"),
    ("vazio.csv", "REG_ANS;VL_SALDO_FINAL;DESCRICAO\r\n"),
]
LATIN1 = {"2T2025.txt"}


def make_archive() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in MEMBERS:
            if content is None:
                z.writestr(zipfile.ZipInfo(name), b"")
            elif isinstance(content, str):
                z.writestr(name, content.encode("latin-1" if name in LATIN1 else "utf-8"))
            else:
                z.writestr(name, content)
    return buf.getvalue()


@pytest.fixture(scope="module")
def fetched(spark):
    data = make_archive()
    return spark.createDataFrame([(7, "1T2025.zip", data), (8, "1T2025.zip", data)],
                                 "archive_id bigint, archive_name string, content binary")


def brute_force_rows():
    """Claims rows of the archive read with the csv module, as (member_index, record, key, amount, desc)."""
    out = []
    for index, (name, content) in enumerate(MEMBERS):
        if not isinstance(content, str) or not name.lower().endswith((".csv", ".txt")):
            continue
        text = content.lstrip("\ufeff")
        header_line = text.split("\r\n")[0]
        sep = next((s for s in [";", ",", "|", "\t"] if s in header_line), None)
        if sep is None:
            continue
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]
        header = [h.strip().upper() for h in records[0]]
        key = next((i for i, h in enumerate(header) if "REG" in h and "ANS" in h), None)
        amount = next((i for i, h in enumerate(header) if "SALDO_FINAL" in h or "VALOR" in h), None)
        desc = next((i for i, h in enumerate(header) if h == "DESCRICAO"), None)
        if key is None or amount is None:
            continue
        for record, row in enumerate(records[1:], start=1):
            def cell(i, row=row):
                return (row[i] or None) if i is not None and i < len(row) else None
            d = cell(desc)
            if desc is not None and not (d and ("EVENTO" in d.upper() or "SINISTRO" in d.upper())):
                continue
            out.append((index, record, cell(key), cell(amount), d))
    return out


def test_members_and_classification(fetched):
    members = archives.archive_members(fetched)
    got = sorted((r.archive_id, r.member_index, r.member_name, r.size) for r in members.collect())
    want = []
    for aid in (7, 8):
        for i, (name, content) in enumerate(MEMBERS):
            if content is None:
                continue
            raw = content.encode("latin-1" if name in LATIN1 else "utf-8") if isinstance(content, str) else content
            want.append((aid, i, name, len(raw)))
    assert got == sorted(want)
    kinds = {(r.member_name, r.kind, r.trimestre, r.ano) for r in archives.classify_members(members).collect()}
    assert ("sub/4T2025.csv", "delimited", "4T", 2025) in kinds
    assert ("5T2025.CSV", "delimited", "5T", 2025) in kinds
    assert ("1T2025_legado.xls", "legacy", "1T", 2025) in kinds
    assert ("vazio.csv", "delimited", None, None) in kinds
    assert not any(k[0] == "manual.pdf" for k in kinds)


def test_dialects(fetched):
    members = archives.archive_members(fetched)
    d = {r.member_index: (r.encoding, r.bom, r.separator, r.num_columns)
         for r in archives.detect_dialects(members).collect()
         if r.archive_id == 7}
    assert d[1] == ("UTF-8", True, ",", 4)
    assert d[2] == ("ISO-8859-1", False, ";", 5)
    assert d[3] == ("UTF-8", False, "\t", 2)
    assert d[5] == ("UTF-8", False, None, 1)


def test_claim_lines_match_plain_reading(fetched):
    members = archives.archive_members(fetched)
    classified = archives.classify_members(members)
    rows, cells = archives.member_rows(members)
    got = sorted((r.member_index, r.record, r.reg_ans, r.valor_texto, r.descricao)
                 for r in archives.claim_lines(classified, rows).collect() if r.archive_id == 7)
    want = brute_force_rows() + [(6, 1, "310001", "1500.25", "EVENTOS CONHECIDOS")]
    assert got == sorted(want)
    # The same archive under another id is expanded separately.
    assert archives.claim_lines(classified, rows).filter("archive_id = 8").count() == len(want)


def test_skipped_members(fetched):
    members = archives.archive_members(fetched)
    classified = archives.classify_members(members)
    rows, cells = archives.member_rows(members)
    got = {(r.member_name, r.reason) for r in
           archives.skipped_members(classified, members, rows, cells).collect() if r.archive_id == 7}
    assert got == {("sub/4T2025.csv", "no key column"), ("Leiame.txt", "unreadable"),
                   ("1T2025_legado.xls", "unreadable"), ("vazio.csv", "no claim rows")}


def test_spreadsheet_cells(fetched):
    members = archives.archive_members(fetched)
    cells = archives.sheet_cells(members)
    got = sorted(tuple(r)[1:] for r in archives.spreadsheet_rows(cells).collect() if r.archive_id == 7)
    assert got == [(6, 2, "DESCRICAO", "EVENTOS CONHECIDOS"), (6, 2, "REG_ANS", "310001"),
                   (6, 2, "VL_SALDO_FINAL", "1500.25"), (6, 3, "DESCRICAO", "Receitas"),
                   (6, 3, "REG_ANS", "310002"), (6, 3, "VL_SALDO_FINAL", "99")]
