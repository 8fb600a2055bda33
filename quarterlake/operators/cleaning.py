"""From raw ledger lines to operator-quarter claim totals.

A ledger line is a claims expense when its description mentions EVENTO or
SINISTRO. Each kept line gets the operator key in key form, its closing balance
as an exact decimal (unparseable text counts as 0) and the period of its file.
Only positive amounts are kept, and they are filtered before summing, so
reversals are dropped rather than netted.

Ledgers may hold the same captured line twice (same file and line number, same
content). Lines are deduplicated on (file_name, line_no) after the cheap
filters, so the deduplication shuffle carries only claim lines and only the
columns still needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.amounts import AMOUNT_TYPE, amount_or_zero, parse_amount, round_cents
from quarterlake.functions.keys import operator_key
from quarterlake.functions.periods import period_from_name, period_ordinal, quarter_end

# Words whose presence in the upper-cased description marks a claims line.
CLAIM_KEYWORDS = ["EVENTO", "SINISTRO"]

LINE_KEY = ["file_name", "line_no"]


def is_claim(descricao: Column, keywords: list[str] = CLAIM_KEYWORDS) -> Column:
    """Upper-cased description contains one of the keywords; NULL fails."""
    up = F.upper(descricao)
    test = None
    for k in keywords:
        t = up.contains(k)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); captured copies are whole-row equal.

    The shuffle is keyed on the two line columns only, with a partial
    deduplication on the map side.
    """
    return lines.dropDuplicates(LINE_KEY)


def annotate_claims(lines: DataFrame, decimal_comma: bool = False, keep_text: bool = True) -> DataFrame:
    """Claim lines (deduplicated) with key form, parsed amount and file period.

    Keeps every claim line, including blank keys and non-positive amounts, so the
    cleaning counts can be taken from the same rows. ``parsed`` is NULL for text
    that is not a number. With ``keep_text=False`` the account code and the
    description (which may be thousands of characters long) are left out before
    the deduplication shuffle; totals and counts do not need them.
    """
    trimestre, ano = period_from_name(F.col("file_name"))
    text_cols = ["cd_conta_contabil", "descricao"] if keep_text else []
    claims = (lines.filter(F.col("descricao").isNotNull() & is_claim(F.col("descricao")))
              .select("file_name", "line_no", "reg_ans", *text_cols, "vl_saldo_final"))
    return (distinct_lines(claims)
            .select("file_name", "line_no",
                    operator_key(F.col("reg_ans")).alias("reg_ans"),
                    *text_cols,
                    trimestre.alias("trimestre"), ano.alias("ano"),
                    parse_amount(F.col("vl_saldo_final"), decimal_comma).alias("parsed"),
                    amount_or_zero(F.col("vl_saldo_final"), decimal_comma).alias("valor")))


def claim_lines(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Positive claims lines with a usable key, the parsed amount and the file's period."""
    return (annotate_claims(lines, decimal_comma)
            .filter(F.col("reg_ans").isNotNull() & (F.col("valor") > 0))
            .select("file_name", "line_no", "reg_ans", "cd_conta_contabil", "descricao",
                    "trimestre", "ano", F.col("valor").cast(AMOUNT_TYPE).alias("valor")))


def claim_amounts(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Like ``claim_lines`` without the text columns: what totals need."""
    return (annotate_claims(lines, decimal_comma, keep_text=False)
            .filter(F.col("reg_ans").isNotNull() & (F.col("valor") > 0))
            .select("file_name", "line_no", "reg_ans", "trimestre", "ano", "valor"))


def claims_from_rows(rows: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Positive, keyed claims from rows already filtered by description.

    ``rows`` has reg_ans and valor_texto as written plus trimestre and ano; rows
    are kept as they are, duplicates included.
    """
    return (rows.select("*", operator_key(F.col("reg_ans")).alias("_key"),
                        parse_amount(F.col("valor_texto"), decimal_comma).alias("parsed"),
                        amount_or_zero(F.col("valor_texto"), decimal_comma).alias("valor"))
            .drop("reg_ans").withColumnRenamed("_key", "reg_ans"))


def quarterly_totals(claims: DataFrame, by: tuple[str, ...] | list[str] = ("reg_ans", "trimestre", "ano")) -> DataFrame:
    """One total per operator key and period (or ``by``), rounded half-up to cents after summing.

    The aggregation is partial on the map side, so a hot operator key costs one
    partial row per map partition.
    """
    return (claims.groupBy(*by)
            .agg(round_cents(F.sum("valor")).alias("valor_despesas"),
                 F.count(F.lit(1)).alias("num_lines")))


def keep_non_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose given columns all hold a non-blank value."""
    test = F.lit(True)
    for c in cols:
        test = test & F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False))
    return df.filter(test)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no) pairs captured more than once, with the number of copies."""
    return (lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def totals_by_account(claims: DataFrame) -> DataFrame:
    """Claims per account code: total, lines, distinct operators and descriptions."""
    return (claims.groupBy("cd_conta_contabil")
            .agg(round_cents(F.sum("valor")).alias("total"),
                 F.count(F.lit(1)).alias("num_lines"),
                 F.count_distinct("reg_ans").alias("num_operadores"),
                 F.count_distinct("descricao").alias("num_descricoes")))


def approx_operators_by_period(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and a HyperLogLog++ estimate of distinct keys per period."""
    return (claims.groupBy("ano", "trimestre")
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.approx_count_distinct("reg_ans", rsd).cast("double").alias("num_operadores_aprox")))


def reversal_lines(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Keyed claims lines dropped for a zero, negative or unparseable amount, per operator and period.

    Reversals are filtered out before summing, never netted; this keeps them visible.
    """
    dropped = annotate_claims(lines, decimal_comma, keep_text=False).filter(F.col("reg_ans").isNotNull() & (F.col("valor") <= 0))
    return dropped.groupBy("reg_ans", "trimestre", "ano").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if(F.col("parsed").isNull()).alias("num_unparseable"),
        F.count_if(F.col("parsed") < 0).alias("num_negative"),
        round_cents(F.coalesce(F.sum(F.when(F.col("parsed") < 0, F.col("parsed"))), F.lit(0)))
        .alias("total_negative"))


def late_filings(lines: DataFrame, quarters_late: int = 2, decimal_comma: bool = False) -> DataFrame:
    """Files received after the end of the quarter ``quarters_late`` quarters after their own.

    The period comes from the file name; a file's arrival is its earliest received_at.
    ``days_late`` counts days from the end of the file's own quarter.
    """
    trimestre, ano = period_from_name(F.col("file_name"))
    files = (distinct_lines(lines.select("file_name", "line_no", "received_at"))
             .groupBy("file_name").agg(F.min("received_at").alias("received_at"),
                                       F.count(F.lit(1)).alias("num_lines"))
             .select("*", trimestre.alias("trimestre"), ano.alias("ano"))
             .filter(F.col("trimestre").isin("1T", "2T", "3T", "4T")))
    o = period_ordinal(F.col("ano"), F.col("trimestre"))
    late = (files.withColumn("period_end", quarter_end(o))
            .filter(F.to_date("received_at") > quarter_end(o + F.lit(quarters_late))))
    totals = quarterly_file_totals(lines, decimal_comma)
    return late.join(totals, "file_name", "left").select(
        "file_name", "trimestre", "ano", "period_end", "received_at",
        F.datediff(F.to_date("received_at"), F.col("period_end")).alias("days_late"),
        "num_lines", F.coalesce("claim_lines", F.lit(0)).alias("claim_lines"),
        F.coalesce("claims_total", F.lit(0)).cast("decimal(20,2)").alias("claims_total"))


def quarterly_file_totals(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Positive keyed claims lines and their total per file."""
    return claim_amounts(lines, decimal_comma).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("claim_lines"), round_cents(F.sum("valor")).alias("claims_total"))
