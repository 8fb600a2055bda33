"""Checks that find filings and stored expenses worth a second look, and likely repairs."""

from __future__ import annotations

import sys
import unicodedata
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.amounts import amount_or_zero, round_cents
from quarterlake.functions.keys import operator_key
from quarterlake.functions.periods import QUARTER_LABELS, ordinal_label, period_from_name, period_ordinal, quarter_end
from quarterlake.operators.cleaning import distinct_lines, is_claim
from quarterlake.session import ensure_checkpoint_dir


def balance_breaks(lines: DataFrame) -> DataFrame:
    """Accounts whose closing balance is not the opening balance of the next quarter.

    Balances are summed per operator key, account and quarter over all files, whatever the
    account; text that is no number counts as 0. Quarters without a following one are not compared.
    """
    trimestre, ano = period_from_name(F.col("file_name"))
    kept = (lines.select("file_name", "line_no", operator_key(F.col("reg_ans")).alias("reg_ans"), "cd_conta_contabil",
                         "vl_saldo_inicial", "vl_saldo_final")
            .filter(trimestre.isin(*QUARTER_LABELS) & F.col("reg_ans").isNotNull()))
    account = ["reg_ans", "cd_conta_contabil"]
    balances = (distinct_lines(kept).groupBy(*account, ano.alias("ano"), trimestre.alias("trimestre"))
                .agg(round_cents(F.sum(amount_or_zero(F.col("vl_saldo_inicial"), True)), 30).alias("opening"),
                     round_cents(F.sum(amount_or_zero(F.col("vl_saldo_final"), True)), 30).alias("closing")))
    # One row per quarter is left of each account, so a busy operator is no hot key here.
    quarter = period_ordinal(F.col("ano"), F.col("trimestre"))
    later = Window.partitionBy(*account).orderBy(quarter)
    follows = F.lead(quarter).over(later) == quarter + 1
    return (balances.withColumn("next_opening", F.when(follows, F.lead("opening").over(later)))
            .filter(F.col("next_opening") != F.col("closing"))
            .select(*account, "ano", "trimestre", "closing", "next_opening",
                    (F.col("next_opening") - F.col("closing")).cast("decimal(31,2)").alias("difference")))


def _outermost_total(accounts: Column) -> Column:
    """Sum of (account, amount) entries but for accounts below another one; NULL without entries.

    In sorted order the accounts below one follow it directly.
    """
    start = F.struct(F.lit("").alias("top"), F.lit(0).cast("decimal(38,6)").alias("total"))
    step = lambda a, x: F.when((a["top"] != "") & x["account"].startswith(a["top"]), a).otherwise(
        F.struct(x["account"].alias("top"), (a["total"] + x["amount"]).cast("decimal(38,6)").alias("total")))
    return F.when(F.size(accounts) > 0, F.aggregate(F.sort_array(accounts), start, step, lambda a: a["total"]))


def loss_ratios(lines: DataFrame, premium_accounts: str = "311") -> DataFrame:
    """Each operator's claims, premiums and their ratio per quarter.

    Claims lines are told by their description, premium lines by the start of their account
    code. A subtotal already holds its sub-accounts, so accounts below another one of the
    same kind and quarter are left out. Signs stay; text that is no number counts as 0.
    """
    trimestre, ano = period_from_name(F.col("file_name"))
    claim = is_claim(F.col("descricao"))
    kept = (lines.filter(trimestre.isin(*QUARTER_LABELS) & (claim | F.col("cd_conta_contabil").startswith(premium_accounts)))
            .select("file_name", "line_no", operator_key(F.col("reg_ans")).alias("reg_ans"), claim.alias("claim"),
                    F.col("cd_conta_contabil").alias("account"), "vl_saldo_final").filter(F.col("reg_ans").isNotNull()))
    quarter = ["reg_ans", "ano", "trimestre"]
    # Summed by account first, so a busy operator leaves one entry per account of the chart.
    accounts = (distinct_lines(kept).groupBy("reg_ans", ano.alias("ano"), trimestre.alias("trimestre"), "claim", "account")
                .agg(F.sum(amount_or_zero(F.col("vl_saldo_final"), True)).cast("decimal(38,6)").alias("amount")))
    entry = F.struct("account", "amount")
    totals = accounts.groupBy(*quarter).agg(F.collect_list(F.when(F.col("claim"), entry)).alias("claims"),
                                            F.collect_list(F.when(~F.col("claim"), entry)).alias("premiums"))
    rounded = totals.select(*quarter, *[round_cents(_outermost_total(F.col(c)), 30).alias(c) for c in ("claims", "premiums")])
    return rounded.withColumn("ratio", F.when(F.col("premiums") > 0, F.col("claims").cast("double") / F.col("premiums").cast("double")))


def non_filers(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Operators of a quarter's registry file without any ledger line of that quarter.

    A quarter's registry file is the newest one dated on or before its last day, so newer
    files never change earlier quarters. ``last_filed`` is the latest earlier quarter with a line.
    """
    trimestre, ano = period_from_name(F.col("file_name"))
    ensure_checkpoint_dir(lines.sparkSession)
    # Names and keys are parsed once each, not for every line. Storing both small results keeps
    # Spark from moving the conditions on them down to the lines.
    files = (lines.select("file_name").distinct().checkpoint().filter(trimestre.isin(*QUARTER_LABELS))
             .select("file_name", period_ordinal(ano, trimestre).alias("quarter")))
    filed = (lines.select("file_name", "reg_ans").join(F.broadcast(files), "file_name").select("quarter", "reg_ans").distinct()
             .select("quarter", operator_key(F.col("reg_ans")).alias("reg_ans")).distinct().checkpoint())
    # One date per published file and one row per quarter: both stay small.
    dates = snapshots.select(F.col("file_date").alias("published")).distinct()
    quarters = (filed.select("quarter").distinct().join(F.broadcast(dates), F.col("published") <= quarter_end(F.col("quarter")))
                .groupBy("quarter").agg(F.max("published").alias("file_date")))
    listed = (snapshots.select("file_date", "line_id", "razao_social", operator_key(F.col("registro_operadora")).alias("reg_ans"))
              .filter(F.col("reg_ans").isNotNull()).groupBy("file_date", "reg_ans")
              .agg(F.min_by(F.struct("razao_social"), "line_id").alias("row")))
    history = filed.filter(F.col("reg_ans").isNotNull()).groupBy("reg_ans").agg(F.collect_set("quarter").alias("filed"))
    expected = listed.join(F.broadcast(quarters), "file_date").join(history, "reg_ans", "left")
    return (expected.filter(~F.coalesce(F.array_contains("filed", F.col("quarter")), F.lit(False)))
            .select(F.floor(F.col("quarter") / 4).cast("int").alias("ano"),
                    F.concat((F.col("quarter") % 4 + 1).cast("string"), F.lit("T")).alias("trimestre"), "reg_ans", "file_date",
                    "row.razao_social", ordinal_label(F.array_max(F.filter("filed", lambda q: q < F.col("quarter")))).alias("last_filed")))


def suspect_expenses(current: DataFrame, min_quarters: int = 4, factor: float = 3) -> DataFrame:
    """Stored quarters at least ``factor`` times above or below the operator's median.

    The median is exact, over all quarters of operators with at least ``min_quarters`` of
    them; scaling all values of an operator changes neither its rows nor their ratios.
    """
    # Current facts hold one row per operator and quarter, so these lists stay short.
    values = F.sort_array(F.collect_list("valor_despesas").over(Window.partitionBy("cnpj")))
    n = F.size("_values")
    middle = F.element_at("_values", F.floor((n + 1) / 2).cast("int")) + F.element_at("_values", F.floor(n / 2 + 1).cast("int"))
    times = F.lit(Decimal(str(factor)))
    double = F.col("valor_despesas") * 2
    return (current.withColumn("_values", values).filter(n >= min_quarters).withColumn("_middle", middle)
            .filter((double >= F.col("_middle") * times) | (double * times <= F.col("_middle")))
            .withColumn("mediana", (F.col("_middle") / 2).cast("decimal(16,3)"))
            .select("id", "cnpj", "ano", "trimestre", "valor_despesas", "mediana",
                    (F.col("valor_despesas").cast("double") / F.col("mediana").cast("double")).alias("ratio")))


def _unaccented() -> tuple[str, str]:
    """Letters that decompose into one letter and combining marks, and those letters."""
    pairs = []
    for code in range(0xC0, sys.maxunicode):
        plain = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c)]
        if len(plain) == 1 and plain[0] != chr(code):
            pairs.append((chr(code), plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


_ACCENTED, _PLAIN = _unaccented()


def name_key(name: Column) -> Column:
    """A name without accents, case and punctuation; NULL when no letter or digit is left.

    Korean syllables are compared as written.
    """
    plain = F.regexp_replace(F.translate(name, _ACCENTED, _PLAIN), r"\p{M}+", "")
    key = F.trim(F.regexp_replace(F.upper(plain), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(key != "", key)


def orphan_repairs(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """For every stored row whose tax id is not registered, the operator it most likely belongs to.

    The first rule that finds one counts: ``zeros`` (the tax id lost leading zeros),
    ``company`` (the only registered tax id with the same first 8 digits) or ``name`` (the
    only registered tax id with that name, see ``name_key``). Where several operators
    match, a rule finds none.
    """
    known = registry.select("cnpj", "razao_social")

    def only(key: Column, name: str) -> DataFrame:
        return (known.groupBy(key.alias(name)).agg(F.count("*").alias("n"), F.min("cnpj").alias(f"by_{name}"))
                .filter(F.col(name).isNotNull() & (F.col("n") == 1)).drop("n"))

    cnpj = F.col("cnpj")
    lost = facts.join(known.select("cnpj"), "cnpj", "left_anti").select(
        "id", "cnpj", F.when(cnpj.rlike(r"^[0-9]{1,13}\z"), F.lpad(cnpj, 14, "0")).alias("zeros"),
        F.when(cnpj.rlike(r"^[0-9]{14}\z"), F.substring(cnpj, 1, 8)).alias("company"), name_key(F.col("razao_social")).alias("name"))
    found = (lost.join(only(cnpj, "zeros"), "zeros", "left")
             .join(only(F.substring(cnpj, 1, 8), "company"), "company", "left")
             .join(only(name_key(F.col("razao_social")), "name"), "name", "left"))
    rules = ["zeros", "company", "name"]
    return found.select("id", "cnpj", F.coalesce(*[f"by_{r}" for r in rules]).alias("repaired_cnpj"),
                        F.coalesce(*[F.when(F.col(f"by_{r}").isNotNull(), F.lit(r)) for r in rules]).alias("rule"))
