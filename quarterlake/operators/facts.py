"""The stored expense table: column rules, the clean current state, and upkeep.

The table is append-only in practice: reruns append a second copy of a
(cnpj, ano, trimestre) with a larger id. ``current_facts`` is the state every
report reads: rows that pass the column rules, belong to a registered operator,
and are the latest load (greatest id) of their operator and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.periods import QUARTER_LABELS, ordinal_label, period_ordinal
from quarterlake.functions.rules import violations
from quarterlake.operators.ranking import keep_first

FACT_KEY = ["cnpj", "ano", "trimestre"]
FACT_COLUMNS = ["id", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas", "created_at"]


def fact_rules():
    """Column rules of the stored expense table: (name, test a good row satisfies)."""
    return [
        ("cnpj_not_null", F.col("cnpj").isNotNull()),
        ("razao_social_not_null", F.col("razao_social").isNotNull()),
        ("trimestre_not_null", F.col("trimestre").isNotNull()),
        ("ano_not_null", F.col("ano").isNotNull()),
        ("valor_not_null", F.col("valor_despesas").isNotNull()),
        ("cnpj_length", F.length("cnpj") <= 14),
        ("razao_social_length", F.length("razao_social") <= 255),
        ("trimestre_valido", F.col("trimestre").isin(*QUARTER_LABELS)),
        ("ano_valido", F.col("ano").between(2020, 2030)),
        ("valor_positivo", F.col("valor_despesas") > 0),
    ]


def rule_violations(facts: DataFrame, id_cols=("id",)) -> DataFrame:
    """One row per (row, broken rule)."""
    return violations(facts, list(id_cols), fact_rules())


def passes_rules(facts: DataFrame) -> DataFrame:
    """Rows that break no rule.

    The NOT NULL rules make every other test non-NULL on the rows they keep, so the
    conjunction of all tests is the same filter, and plain comparisons let the
    scan skip row groups by their statistics.
    """
    keep = None
    for _, test in fact_rules():
        keep = test if keep is None else keep & test
    return facts.filter(keep)


def current_facts(facts: DataFrame, registry_cnpjs: DataFrame) -> DataFrame:
    """Valid, registered rows; per (cnpj, ano, trimestre) the greatest id.

    The latest-load filter runs before the registry semi-join: after it every
    tax id holds at most one row per quarter, so the join has no hot key.
    """
    latest = keep_first(passes_rules(facts), FACT_KEY, [F.col("id").desc()])
    return latest.join(registry_cnpjs, "cnpj", "left_semi").select(*FACT_COLUMNS)


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """(cnpj, ano, trimestre) stored more than once, with the row count and sorted ids."""
    return (facts.groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("num_rows"), F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("num_rows") > 1))


def orphans(facts: DataFrame, registry_cnpjs: DataFrame) -> DataFrame:
    """Stored rows whose tax id matches no registry operator exactly."""
    return facts.join(registry_cnpjs, "cnpj", "left_anti").select("id", "cnpj")


def missing_quarters(current: DataFrame) -> DataFrame:
    """Quarters strictly between an operator's first and last stored quarter with no row."""
    per = (current.withColumn("_o", period_ordinal(F.col("ano"), F.col("trimestre")))
           .groupBy("cnpj")
           .agg(F.min("_o").alias("_lo"), F.max("_o").alias("_hi"), F.collect_set("_o").alias("_have")))
    missing = F.array_except(F.sequence(F.col("_lo"), F.col("_hi")), F.col("_have"))
    return (per.filter(F.col("_hi") - F.col("_lo") + 1 > F.size("_have"))
            .select("cnpj", F.array_sort(missing).alias("_m"))
            .select("cnpj", F.size("_m").cast("bigint").alias("num_missing"),
                    F.transform("_m", lambda o: ordinal_label(o)).alias("missing")))


def delete_operators(facts: DataFrame, registry: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry and facts without the operators in ``deleted`` (a one-column cnpj frame)."""
    d = deleted.select("cnpj")
    return (registry.join(d, "cnpj", "left_anti").select(*registry.columns),
            facts.join(d, "cnpj", "left_anti").select(*facts.columns))


def rekey(df: DataFrame, mapping: DataFrame, col: str = "cnpj") -> DataFrame:
    """Replace ``col`` by the mapping's ``new_cnpj`` where it equals ``old_cnpj``."""
    m = mapping.select(F.col("old_cnpj").alias(col), "new_cnpj")
    cols = [F.coalesce(F.col("new_cnpj"), F.col(col)).alias(col) if c == col else F.col(c) for c in df.columns]
    return df.join(m, col, "left").select(*cols)


def zero_padding_mapping(facts: DataFrame) -> DataFrame:
    """Each distinct tax id of 1 to 13 ASCII digits mapped to itself left-padded to 14."""
    return (facts.select(F.col("cnpj").alias("old_cnpj")).filter(F.col("old_cnpj").rlike(r"^[0-9]{1,13}\z"))
            .distinct().withColumn("new_cnpj", F.lpad("old_cnpj", 14, "0")))


def new_duplicates(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with several rows in ``after`` and more of them than in ``before``."""
    def rows(df, name):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    more = rows(after, "num_rows").filter(F.col("num_rows") > 1).join(rows(before, "_before"), keys, "left")
    return more.filter(F.col("num_rows") > F.coalesce("_before", F.lit(0))).drop("_before")
