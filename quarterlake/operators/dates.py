"""Quarter of a ledger line's own date, checked against its file's period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.periods import period_from_name
from quarterlake.functions.text import strip
from quarterlake.operators.cleaning import distinct_lines

# Accepted date layouts: (shape of the text, Spark datetime pattern).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
]


def parse_ledger_date(c: Column) -> Column:
    """A real calendar date in one of the accepted layouts, else NULL."""
    s = strip(c)
    out = None
    for shape, pattern in DATE_LAYOUTS:
        branch = F.when(s.rlike(shape), F.to_date(F.try_to_timestamp(s, F.lit(pattern))))
        out = branch if out is None else F.coalesce(out, branch)
    return out


def period_from_date(lines: DataFrame, fallback: str = "Q1", label_prefix: str = "Q") -> DataFrame:
    """Per distinct ledger line: the date's quarter label and year, and whether
    they agree with the period in the file name."""
    d = parse_ledger_date(F.col("data"))
    file_trimestre, file_ano = period_from_name(F.col("file_name"))
    base = distinct_lines(lines.select("file_name", "line_no", "data")).select(
        "file_name", "line_no", d.alias("_d"), file_trimestre.alias("_ft"), file_ano.alias("_fa"))
    agrees = F.when(F.col("_d").isNotNull() & F.col("_fa").isNotNull(),
                    (F.year("_d") == F.col("_fa"))
                    & (F.concat(F.quarter("_d").cast("string"), F.lit("T")) == F.col("_ft")))
    return base.select(
        "file_name", "line_no",
        F.coalesce(F.concat(F.lit(label_prefix), F.quarter("_d").cast("string")), F.lit(fallback))
        .alias("trimestre_data"),
        F.year("_d").cast("int").alias("ano_data"),
        agrees.alias("agrees"))
