"""Display columns for exporting operator profiles.

Formats follow Brazilian conventions: tax ids as NN.NNN.NNN/NNNN-NN, money as
``R$ 1.234,56`` (no-break space after the symbol), short money in thousands
(mil), millions (mi) or billions (bi), names cut to a fixed length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NBSP = "\u00a0"


def format_tax_id(c: Column) -> Column:
    """14 digits as NN.NNN.NNN/NNNN-NN; other values unchanged."""
    return F.regexp_replace(c, r"^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})\z", "$1.$2.$3/$4-$5")


def format_money(c: Column) -> Column:
    """R$ with '.' thousand groups and ',' decimals; NULL or 0 gives 'R$ 0,00'."""
    body = F.translate(F.format_number(F.round(c, 2), 2), ",.", ".,")
    return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit("R$ 0,00")).otherwise(
        F.concat(F.lit("R$" + NBSP), body))


def _two_places(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def format_money_short(c: Column) -> Column:
    """R$ value in bi / mi / mil with 2 places and '.' decimals; NULL or 0 gives 'R$ 0'."""
    v = c.cast("decimal(38,6)")
    # Rounded once, to a hundredth of the unit, before it is divided.
    short = (F.when(v >= 1e9, F.concat(_two_places(F.round(v, -7) / F.lit(1000000000)), F.lit(" bi")))
             .when(v >= 1e6, F.concat(_two_places(F.round(v, -4) / F.lit(1000000)), F.lit(" mi")))
             .when(v >= 1e3, F.concat(_two_places(F.round(v, -1) / F.lit(1000)), F.lit(" mil")))
             .otherwise(_two_places(v)))
    return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit("R$ 0")).otherwise(F.concat(F.lit("R$ "), short))


def truncate_text(c: Column, length: int = 30) -> Column:
    """Cut to ``length`` characters plus '...' when longer; '' for NULL."""
    return (F.when(c.isNull(), F.lit(""))
            .when(F.length(c) > length, F.concat(F.substring(c, 1, length), F.lit("...")))
            .otherwise(c))


def placeholder(c: Column) -> Column:
    """'-' for NULL or empty text."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("-"))


def report_columns(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "cnpj",
        format_tax_id(F.col("cnpj")).alias("cnpj_fmt"),
        format_money(F.col("total_despesas")).alias("total_fmt"),
        format_money_short(F.col("total_despesas")).alias("total_curto"),
        truncate_text(F.col("razao_social")).alias("nome_curto"),
        placeholder(F.col("uf")).alias("uf_fmt"))
