"""Reading the first worksheet of an .xlsx workbook with the standard library.

An .xlsx file is a ZIP of XML parts. The first sheet listed in ``xl/workbook.xml``
is located through the workbook relationships; cell text comes from inline
strings, from the shared-string table, or from the stored value as written.
This is a per-file helper run inside Spark tasks, one workbook at a time.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Za-z]+)(\d+)$")


def _text(node) -> str:
    """Concatenated text of every <t> below a node (rich text runs included)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(book.iter(f"{_MAIN}sheet"))
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(rid)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def read_first_sheet(content: bytes) -> list[tuple[int, int, str]]:
    """(row number, column number, text) for every non-empty cell of the first sheet.

    Raises on a workbook that cannot be opened.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    cells = []
    for r_pos, row in enumerate(sheet.iter(f"{_MAIN}row"), start=1):
        row_no = int(row.get("r") or r_pos)
        for c_pos, c in enumerate(row.iter(f"{_MAIN}c"), start=1):
            ref = _REF.match(c.get("r") or "")
            col = _column_number(ref.group(1)) if ref else c_pos
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            else:
                v = c.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is not None and value != "":
                cells.append((row_no, col, value))
    return cells
