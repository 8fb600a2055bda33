"""The operator registry: tax-id validation, the dimension table and its rejects.

The raw registry may list an operator key twice and share one tax id between two
keys. The dimension keeps one row per 14-digit tax id, the first in file order
(``src_row``); the check digits are reported but not required there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.keys import operator_key
from quarterlake.functions.rules import violations
from quarterlake.functions.taxid import is_fourteen_digits, tax_id_digits, tax_id_reason
from quarterlake.functions.text import strip
from quarterlake.operators.ranking import keep_first

REGISTRY_COLUMNS = ["cnpj", "registro_ans", "razao_social", "modalidade", "uf"]


def with_tax_id(raw: DataFrame) -> DataFrame:
    """Adds cnpj_digits, valid and reason to every registry row."""
    digits = tax_id_digits(F.col("cnpj"))
    return (raw.withColumn("cnpj_digits", digits)
            .withColumn("reason", tax_id_reason(F.col("cnpj_digits")))
            .withColumn("valid", F.col("reason").isNull()))


def tax_id_check(raw: DataFrame) -> DataFrame:
    """One row per registry row: normalized tax id, validity and the first failing rule."""
    return with_tax_id(raw).select("src_row", "registro_operadora", "cnpj_digits", "valid", "reason")


def _fourteen(raw: DataFrame) -> DataFrame:
    return with_tax_id(raw).filter(is_fourteen_digits(F.col("cnpj_digits")))


def operator_registry(raw: DataFrame) -> DataFrame:
    """One row per 14-digit tax id: the row with the smallest src_row."""
    first = keep_first(_fourteen(raw), ["cnpj_digits"], ["src_row"])
    uf = F.upper(strip(F.col("uf")))
    return first.select(
        F.col("cnpj_digits").alias("cnpj"),
        strip(F.col("registro_operadora")).alias("registro_ans"),
        "razao_social", "modalidade",
        F.when(uf == "", F.lit(None).cast("string")).otherwise(uf).alias("uf"),
        "src_row")


def registry_cnpjs(raw: DataFrame) -> DataFrame:
    """The tax ids of the dimension, one column; membership needs no deduplication."""
    return _fourteen(raw).select(F.col("cnpj_digits").alias("cnpj"))


def build_rejects(raw: DataFrame) -> DataFrame:
    """Registry rows that did not become dimension rows, with the reason."""
    checked = with_tax_id(raw)
    fourteen = is_fourteen_digits(F.col("cnpj_digits"))
    short = checked.filter(~fourteen).select(
        "src_row", "registro_operadora", "cnpj_digits",
        F.lit("not 14 digits").alias("reason"), F.lit(None).cast("bigint").alias("kept_src_row"))
    # The kept row per tax id comes from a partial aggregate, so a tax id shared by
    # many rows is no hot spot; the join back is one row per tax id on the right.
    kept = (checked.filter(fourteen).groupBy("cnpj_digits")
            .agg(F.min("src_row").alias("kept_src_row")))
    repeated = (checked.filter(fourteen).join(kept, "cnpj_digits")
                .filter(F.col("src_row") != F.col("kept_src_row"))
                .select("src_row", "registro_operadora", "cnpj_digits",
                        F.lit("repeated tax id").alias("reason"), "kept_src_row"))
    return short.unionByName(repeated)


def first_row_per_key(raw: DataFrame) -> DataFrame:
    """Per operator key (key form), the registry row with the smallest src_row.

    This is taken before any validation, so a bad first row hides a good later one.
    """
    keyed = with_tax_id(raw).withColumn("key", operator_key(F.col("registro_operadora")))
    return keep_first(keyed.filter(F.col("key").isNotNull()), ["key"], ["src_row"])


# Column rules of the stored registry table: (name, test a good row satisfies).
def registry_rules():
    return [
        ("cnpj_formato", F.col("cnpj").rlike(r"^[0-9]{14}$")),
        ("razao_social_not_null", F.col("razao_social").isNotNull()),
        ("uf_formato", F.col("uf").isNull() | (F.length("uf") == 2)),
        ("registro_ans_length", F.length("registro_ans") <= 50),
        ("razao_social_length", F.length("razao_social") <= 255),
        ("modalidade_length", F.length("modalidade") <= 100),
    ]


def rule_violations(registry: DataFrame) -> DataFrame:
    """One row per (cnpj, broken rule) of the dimension."""
    return violations(registry, ["cnpj"], registry_rules())
