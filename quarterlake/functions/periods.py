"""Reporting periods: a year (``ano``) and a quarter label (``trimestre``, 1T..4T).

The period is kept as the two columns, plus an integer ordinal for ordering and
gap arithmetic. Ledger files carry their period in the leading ``nTYYYY`` of the
file name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_LABELS = ["1T", "2T", "3T", "4T"]

_NAME_PERIOD = r"^(\d)T(\d{4})"


def period_from_name(name: Column) -> tuple[Column, Column]:
    """(trimestre, ano) from a name starting with digit, 'T', four digits; else NULLs."""
    ok = F.coalesce(name.rlike(_NAME_PERIOD), F.lit(False))
    trimestre = F.when(ok, F.concat(F.regexp_extract(name, _NAME_PERIOD, 1), F.lit("T")))
    ano = F.when(ok, F.regexp_extract(name, _NAME_PERIOD, 2).cast("int"))
    return trimestre, ano


def quarter_number(trimestre: Column) -> Column:
    """1..4 for a valid quarter label, else NULL."""
    return F.when(trimestre.isin(*QUARTER_LABELS), F.substring(trimestre, 1, 1).cast("int"))


def period_ordinal(ano: Column, trimestre: Column) -> Column:
    """ano * 4 + quarter - 1: consecutive quarters are consecutive integers."""
    return ano * F.lit(4) + quarter_number(trimestre) - F.lit(1)


def ordinal_label(ordinal: Column) -> Column:
    """Inverse of period_ordinal as the label 'YYYYnT'."""
    return F.concat(F.floor(ordinal / 4).cast("string"),
                    (ordinal % 4 + 1).cast("string"), F.lit("T"))


def quarter_end(ordinal: Column) -> Column:
    """Last day of the quarter with this ordinal."""
    return F.last_day(F.make_date(F.floor(ordinal / 4).cast("int"), ((ordinal % 4) + 1) * 3, F.lit(1)))


def period_label(ano: Column, trimestre: Column) -> Column:
    """Period as ano followed by trimestre, for example '20243T'."""
    return F.concat(ano.cast("string"), trimestre)
