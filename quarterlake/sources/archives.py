"""Fetched quarterly ZIP archives: their members, classification, dialects and claims lines.

A ZIP archive cannot be split, so each archive is expanded by one task
(``mapInPandas`` with ``zipfile``); that decoding and the workbook reader are
the only Python code on executors. Everything after runs as Spark expressions:

* the encoding is UTF-8 when the whole member is valid UTF-8 (``is_valid_utf8``),
  else ISO-8859-1;
* the separator is the first of ';', ',', '|', tab found in the header line
  outside double quotes;
* the key, amount and description columns are resolved per member by header name,
  never by position across files;
* member text is cut into CSV records, and records into fields, by quote-aware regular
  expressions (so quoted separators, doubled quotes and line breaks survive). Of a
  record only the three columns needed are unquoted, however many it has.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.periods import period_from_name
from quarterlake.operators.cleaning import CLAIM_KEYWORDS, is_claim
from quarterlake.sources import workbooks

# The per-archive functions run in Python workers, where this package may not be
# installed: they and the workbook reader are shipped with the job by value.
cloudpickle.register_pickle_by_value(workbooks)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive_id bigint, member_index int, member_name string, size bigint, content binary"
CELL_SCHEMA = "archive_id bigint, member_index int, ok boolean, row_no int, col_no int, value string"

# Ledger-like member suffixes (lower-cased) and the kind of reader each needs.
KINDS = {".csv": "delimited", ".txt": "delimited", ".xlsx": "workbook", ".xls": "legacy"}
# Candidate field separators, in the order they are tried.
SEPARATORS = [";", ",", "|", "\t"]

_BOM = "\ufeff"
# A field: quoted if it begins with a double quote that is closed again (it may then hold
# separators, doubled quotes and line breaks), else everything up to the separator or line
# end, quotes included. Possessive quantifiers keep the matcher from backtracking or
# recursing per character on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^{0}\r\n]*+|[^{0}\r\n]*+)'


def _records(text: Column, separator: Column) -> Column:
    """The CSV records of a text, without empty lines."""
    records = None
    for s in SEPARATORS:
        field = _FIELD.format(re.escape(s))
        found = F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){field}(?:{re.escape(s)}{field})*+"), 0)
        records = F.when(separator == s, found) if records is None else records.when(separator == s, found)
    return records


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io
    import zipfile
    import zlib
    for pdf in batches:
        for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                infos = zf.infolist()
            except zipfile.BadZipFile:
                continue
            rows = []
            for i, info in enumerate(infos):
                if info.filename.endswith("/"):
                    continue
                try:
                    data = zf.read(info)
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                    data = None  # damaged or encrypted: listed without content, and reported as unreadable
                rows.append((archive_id, i, info.filename, info.file_size, data))
            if rows:
                yield pd.DataFrame(rows, columns=["archive_id", "member_index", "member_name", "size", "content"])


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """ZIP files below ``path`` as an archive table; the id is a hash of the file's path.

    Spark's file listing leaves out files of no bytes.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[zZ][iI][pP]").load(path))
    return files.select(F.xxhash64("path").alias("archive_id"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("archive_name"), "content")


def _unopened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io
    import zipfile
    for pdf in batches:
        yield pdf[[not zipfile.is_zipfile(io.BytesIO(content)) for content in pdf["content"]]][["archive_id", "archive_name", "size"]]


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives that cannot be opened, so that none of their members is listed anywhere else."""
    return archives.select("archive_id", "archive_name", F.octet_length("content").cast("bigint").alias("size"),
                           "content").mapInPandas(_unopened, "archive_id bigint, archive_name string, size bigint")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per non-directory member of every archive, with its decompressed bytes.

    ``member_index`` is the entry's position in the archive's central directory,
    directories included.
    """
    return archives.select("archive_id", "content").mapInPandas(_expand, MEMBER_SCHEMA)


def _ledger_like(members: DataFrame) -> DataFrame:
    """Members with a ledger-like suffix and the ``kind`` of reader they need."""
    lower = F.lower("member_name")
    kind = F.coalesce(*[F.when(lower.endswith(suffix), F.lit(k)) for suffix, k in KINDS.items()])
    return members.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def classify_members(members: DataFrame) -> DataFrame:
    """Ledger-like members with their kind and the period in their base name."""
    trimestre, ano = period_from_name(F.regexp_extract("member_name", r"([^/]*)$", 1))
    return _ledger_like(members).select("archive_id", "member_index", "member_name", "kind",
                                        trimestre.alias("trimestre"), ano.alias("ano"))


def _decoded(content: Column) -> tuple[Column, Column, Column]:
    """(encoding, bom, text without the mark) of member bytes."""
    as_utf8 = content.cast("string")
    valid = F.coalesce(F.is_valid_utf8(as_utf8), F.lit(False))
    encoding = F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    bom = valid & as_utf8.startswith(_BOM)
    text = F.when(valid, F.regexp_replace(as_utf8, "^" + _BOM, "")).otherwise(F.decode(content, "ISO-8859-1"))
    return encoding, bom, text


def _separator(header: Column) -> Column:
    unquoted = F.regexp_replace(header, r'"[^"]*("|$)', "")
    sep = None
    for s in SEPARATORS:
        sep = F.when(unquoted.contains(s), F.lit(s)) if sep is None else sep.when(unquoted.contains(s), F.lit(s))
    return sep


def _field_count(header: Column, sep: Column) -> Column:
    unquoted = F.regexp_replace(header, r'"[^"]*("|$)', "")
    return F.when(sep.isNull(), F.lit(1)).otherwise(
        F.length(unquoted) - F.length(F.replace(unquoted, sep)) + 1).cast("int")


def with_dialect(delimited: DataFrame) -> DataFrame:
    """Adds encoding, bom, text, header, separator and num_columns to delimited members."""
    encoding, bom, text = _decoded(F.col("content"))
    d = delimited.withColumn("encoding", encoding).withColumn("bom", bom).withColumn("text", text)
    d = d.withColumn("header", F.regexp_extract("text", r"^([^\r\n]*)", 1))
    d = d.withColumn("separator", _separator(F.col("header")))
    return d.withColumn("num_columns", _field_count(F.col("header"), F.col("separator")))


def detect_dialects(members: DataFrame) -> DataFrame:
    """Encoding, byte-order mark, separator and header width of every delimited member."""
    return with_dialect(_ledger_like(members).filter("kind = 'delimited'")).select(
        "archive_id", "member_index", "encoding", "bom", "separator", "num_columns")


def _first_index(names: Column, test) -> Column:
    """1-based position of the first name passing ``test``; 0 when none does."""
    return F.array_position(F.transform(names, test), True).cast("int")


def _roles(names: Column) -> tuple[Column, Column, Column]:
    """Key, amount and description positions from normalized header names."""
    key = _first_index(names, lambda h: h.contains("REG") & h.contains("ANS"))
    amount = _first_index(names, lambda h: h.contains("SALDO_FINAL") | h.contains("VALOR"))
    desc = _first_index(names, lambda h: h == "DESCRICAO")
    return key, amount, desc


def _normalized(names: Column) -> Column:
    return F.transform(names, lambda h: F.upper(F.regexp_replace(F.coalesce(h, F.lit("")), r"(?U)^\s+|\s+$", "")))


def _fields(record: Column, separator: Column) -> Column:
    """The fields of a CSV record as written, quotes included."""
    fields = None
    for s in SEPARATORS:
        # Every field follows a separator once one is put in front.
        found = F.regexp_extract_all(F.concat(F.lit(s), record), F.lit(f"{re.escape(s)}({_FIELD.format(re.escape(s))})"), 1)
        fields = F.when(separator == s, found) if fields is None else fields.when(separator == s, found)
    return fields


def _unquoted(field: Column) -> Column:
    """A field's value: the quotes around it are gone and doubled quotes are single."""
    quoted = r'^"((?:[^"]++|"")*+)"([^"]*+)'
    inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(quoted), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def delimited_rows(members: DataFrame) -> DataFrame:
    """Data rows of every delimited member that has a separator, with resolved roles.

    Columns: archive_id, member_index, record, reg_ans, valor_texto, descricao,
    passes (description filter), has_key, has_amount.
    """
    d = with_dialect(_ledger_like(members).filter("kind = 'delimited'")).filter(F.col("separator").isNotNull())
    names = F.transform(_fields(F.col("header"), F.col("separator")), _unquoted)
    key, amount, desc = _roles(_normalized(names))
    records = d.select("archive_id", "member_index", "separator", key.alias("key_i"), amount.alias("amount_i"), desc.alias("desc_i"),
                       F.posexplode(_records(F.col("text"), F.col("separator"))).alias("record", "rec")).filter(F.col("record") >= 1)
    return _resolve(records.select("archive_id", "member_index", "record", "key_i", "amount_i", "desc_i",
                                   _fields(F.col("rec"), F.col("separator")).alias("f")))


def _at(index: Column) -> Column:
    value = _unquoted(F.try_element_at(F.col("f"), F.greatest(index, F.lit(1))))
    return F.when((index > 0) & (value != ""), value)


def _resolve(rows: DataFrame) -> DataFrame:
    picked = rows.select("archive_id", "member_index", F.col("record").cast("bigint").alias("record"),
                         _at(F.col("key_i")).alias("reg_ans"), _at(F.col("amount_i")).alias("valor_texto"),
                         _at(F.col("desc_i")).alias("descricao"), "key_i", "amount_i", "desc_i")
    passes = F.when(F.col("desc_i") > 0, is_claim(F.col("descricao"), CLAIM_KEYWORDS)).otherwise(F.lit(True))
    return picked.select("archive_id", "member_index", "record", "reg_ans", "valor_texto", "descricao", passes.alias("passes"),
                         (F.col("key_i") > 0).alias("has_key"), (F.col("amount_i") > 0).alias("has_amount"))


def _sheet_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive_id, member_index, content in zip(pdf["archive_id"], pdf["member_index"], pdf["content"]):
            try:
                cells = workbooks.read_first_sheet(bytes(content))
            except Exception:
                yield pd.DataFrame([(archive_id, member_index, False, None, None, None)],
                                   columns=["archive_id", "member_index", "ok", "row_no", "col_no", "value"])
                continue
            rows = [(archive_id, member_index, True, r, c, v) for r, c, v in cells]
            if not rows:
                rows = [(archive_id, member_index, True, None, None, None)]
            yield pd.DataFrame(rows, columns=["archive_id", "member_index", "ok", "row_no", "col_no", "value"])


def sheet_cells(members: DataFrame) -> DataFrame:
    """Every non-empty cell of each workbook's first sheet, with an ``ok`` flag per workbook.

    A workbook that cannot be opened gives one row with ok = false; an empty one
    gives one row with ok = true and no cell.
    """
    wb = _ledger_like(members).filter("kind = 'workbook'").select("archive_id", "member_index", "content")
    return wb.mapInPandas(_sheet_cells, CELL_SCHEMA)


def _header_rows(cells: DataFrame) -> DataFrame:
    good = cells.filter(F.col("ok") & F.col("row_no").isNotNull())
    return good.groupBy("archive_id", "member_index").agg(F.min("row_no").alias("header_row"))


def spreadsheet_rows(cells: DataFrame) -> DataFrame:
    """One row per non-empty cell below the header, keyed by row and header text."""
    good = cells.filter(F.col("ok") & F.col("row_no").isNotNull())
    first = _header_rows(cells)
    with_first = good.join(first, ["archive_id", "member_index"])
    header = with_first.filter(F.col("row_no") == F.col("header_row")).select(
        "archive_id", "member_index", "col_no", F.col("value").alias("column_name"))
    body = with_first.filter(F.col("row_no") > F.col("header_row"))
    return body.join(header, ["archive_id", "member_index", "col_no"], "left").select(
        "archive_id", "member_index", "row_no", "column_name", "value")


def workbook_rows(cells: DataFrame) -> DataFrame:
    """Data rows of every readable workbook, with resolved roles (as ``delimited_rows``)."""
    good = cells.filter(F.col("ok") & F.col("row_no").isNotNull())
    first = _header_rows(cells)
    with_first = good.join(first, ["archive_id", "member_index"])
    header = with_first.filter(F.col("row_no") == F.col("header_row"))
    width = F.max("col_no")
    # Header names by column number; the array has a slot for every column up to the last.
    names = header.groupBy("archive_id", "member_index").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("m"), width.alias("w"))
    names = names.select("archive_id", "member_index", F.transform(
        F.sequence(F.lit(1), F.col("w")), lambda i: F.element_at(F.col("m"), i)).alias("names"))
    key, amount, desc = _roles(_normalized(F.col("names")))
    roles = names.select("archive_id", "member_index", key.alias("key_i"), amount.alias("amount_i"),
                         desc.alias("desc_i"))
    body = with_first.filter(F.col("row_no") > F.col("header_row")).join(roles, ["archive_id", "member_index"])
    def pick(idx: str) -> Column:
        return F.max(F.when(F.col("col_no") == F.col(idx), F.col("value")))
    rows = body.groupBy("archive_id", "member_index", "row_no", "header_row", "key_i", "amount_i", "desc_i").agg(
        pick("key_i").alias("k"), pick("amount_i").alias("a"), pick("desc_i").alias("d"))
    rows = rows.withColumn("record", F.col("row_no") - F.col("header_row"))
    descricao = F.when(F.col("d") != "", F.col("d"))
    passes = F.when(F.col("desc_i") > 0, is_claim(descricao, CLAIM_KEYWORDS)).otherwise(F.lit(True))
    return rows.select(
        "archive_id", "member_index", F.col("record").cast("bigint").alias("record"),
        F.when(F.col("key_i") > 0, F.col("k")).alias("reg_ans"),
        F.when(F.col("amount_i") > 0, F.col("a")).alias("valor_texto"),
        F.when(F.col("desc_i") > 0, descricao).alias("descricao"), passes.alias("passes"),
        (F.col("key_i") > 0).alias("has_key"), (F.col("amount_i") > 0).alias("has_amount"))


def member_rows(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of every readable member, workbook cells)."""
    cells = sheet_cells(members)
    return delimited_rows(members).unionByName(workbook_rows(cells)), cells


def claim_lines(classified: DataFrame, rows: DataFrame) -> DataFrame:
    """Claims rows of usable members, with the period of their member's name."""
    usable = rows.filter(F.col("passes") & F.col("has_key") & F.col("has_amount"))
    return usable.join(classified.select("archive_id", "member_index", "trimestre", "ano"),
                       ["archive_id", "member_index"]).select(
        "archive_id", "member_index", "record", "reg_ans", "valor_texto", "descricao", "trimestre", "ano")


def skipped_members(classified: DataFrame, members: DataFrame, rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Classified members that give no claims rows, with the first reason that applies."""
    summary = rows.groupBy("archive_id", "member_index").agg(
        F.count_if(F.col("passes")).alias("n_pass"), F.max(F.col("has_key").cast("int")).alias("has_key"),
        F.max(F.col("has_amount").cast("int")).alias("has_amount"))
    seps = with_dialect(_ledger_like(members).filter("kind = 'delimited'")).select(
        "archive_id", "member_index", F.col("separator").isNotNull().alias("sep_ok"))
    opened = cells.groupBy("archive_id", "member_index").agg(F.bool_and("ok").alias("wb_ok"))
    m = (classified.join(seps, ["archive_id", "member_index"], "left")
         .join(opened, ["archive_id", "member_index"], "left")
         .join(summary, ["archive_id", "member_index"], "left"))
    unreadable = ((F.col("kind") == "legacy") | ((F.col("kind") == "workbook") & ~F.coalesce("wb_ok", F.lit(False)))
                  | ((F.col("kind") == "delimited") & ~F.coalesce("sep_ok", F.lit(False))))
    reason = (F.when(unreadable, F.lit("unreadable"))
              .when(F.coalesce("n_pass", F.lit(0)) == 0, F.lit("no claim rows"))
              .when(F.coalesce("has_key", F.lit(0)) == 0, F.lit("no key column"))
              .when(F.coalesce("has_amount", F.lit(0)) == 0, F.lit("no amount column")))
    return m.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "archive_id", "member_index", "member_name", "reason")
