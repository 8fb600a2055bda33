"""Claims lines of the stored archives' delimited members, read with zipfile and csv in Python."""

import csv
import io
import re
import zipfile

import duckdb
import pytest

from quarterlake.plans import archive_jobs

SEPARATORS = [";", ",", "|", "\t"]


def plain_reading(path):
    out = []
    con = duckdb.connect()
    for archive_id, content in con.sql(f"select archive_id, content from read_parquet('{path}')").fetchall():
        zf = zipfile.ZipFile(io.BytesIO(content))
        for index, info in enumerate(zf.infolist()):
            name = info.filename
            if name.endswith("/") or not name.lower().endswith((".csv", ".txt")):
                continue
            raw = zf.read(info)
            try:
                text = raw.decode("utf-8")
                text = text[1:] if text.startswith("\ufeff") else text
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            header_line = re.split(r"\r|\n", text, maxsplit=1)[0]
            unquoted = re.sub(r'"[^"]*("|$)', "", header_line)
            sep = next((s for s in SEPARATORS if s in unquoted), None)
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
                out.append((archive_id, index, record, cell(key), cell(amount), d))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delimited_members_match_plain_reading(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = archive_jobs.archive_claim_lines(spark, root)
    members = archive_jobs.classify_members(spark, root).filter("kind = 'delimited'").select(
        "archive_id", "member_index")
    rows = got.join(members, ["archive_id", "member_index"], "left_semi").collect()
    mine = sorted(((r.archive_id, r.member_index, r.record, r.reg_ans, r.valor_texto, r.descricao) for r in rows),
                  key=repr)
    assert mine == plain_reading(f"{root}/ledger_archives.parquet")
