"""Preparing rows for the stored tables: serial ids, validation and merges.

These functions are pure: they return the rows to store and the rows to
quarantine. Writing them is left to the jobs in ``quarterlake.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.rules import breaks_any
from quarterlake.operators import facts as facts_ops
from quarterlake.operators import registry as registry_ops
from quarterlake.operators.ranking import dense_ids

def load_order() -> list[Column]:
    """ano, trimestre, cnpj, reg_ans ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in ("ano", "trimestre", "cnpj", "reg_ans")]


def load_time() -> Column:
    """One load time for every row of a load, fixed when the load is planned."""
    return F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def stamp_rows(consolidated: DataFrame, at: Column | None = None) -> DataFrame:
    """Dense ids 1..n in load order and one shared load time."""
    stamped = dense_ids(consolidated, load_order(), id_col="id")
    return stamped.select("id", "reg_ans", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas",
                          (at if at is not None else load_time()).alias("created_at"))


def registry_load(registry: DataFrame, at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(stored rows with ids in src_row order, quarantined rows with their broken rules)."""
    rules = registry_ops.registry_rules()
    good = registry.filter(~breaks_any(rules))
    broken = registry_ops.rule_violations(registry).groupBy(F.col("cnpj").alias("_cnpj")).agg(
        F.array_sort(F.collect_list("rule")).alias("rules"))
    bad = registry.filter(breaks_any(rules)).join(broken, F.col("cnpj").eqNullSafe(F.col("_cnpj"))).drop("_cnpj")
    stored = dense_ids(good, [F.col("src_row")], id_col="id").select(
        "id", "cnpj", "registro_ans", "razao_social", "modalidade", "uf",
        (at if at is not None else load_time()).alias("created_at"))
    return stored, bad


def validate_new_facts(new: DataFrame, registry_cnpjs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts to load, quarantined facts with a reason).

    A new fact is quarantined when it breaks a column rule, shares its
    (cnpj, ano, trimestre) with another new fact, or names an unregistered cnpj.
    """
    key = facts_ops.FACT_KEY
    renamed = [f"_k{i}" for i in range(len(key))]
    dup = (new.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .select(*[F.col(k).alias(r) for k, r in zip(key, renamed)], F.lit(True).alias("_dup")))
    known = registry_cnpjs.distinct().withColumn("_known", F.lit(True))
    checked = (new.join(dup, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(key, renamed)], "left")
               .drop(*renamed).join(known, "cnpj", "left"))
    reason = (F.when(breaks_any(facts_ops.fact_rules()), F.lit("rule"))
              .when(F.col("_dup").isNotNull(), F.lit("repeated key"))
              .when(F.col("_known").isNull(), F.lit("unregistered cnpj")))
    checked = checked.withColumn("reason", reason).drop("_dup", "_known")
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def merge_facts(stored: DataFrame, loaded: DataFrame, first_id: int, at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(table after the merge, the loaded rows with their new ids).

    Stored rows whose (cnpj, ano, trimestre) equals a loaded fact's are replaced;
    every other stored row, duplicates included, stays as it is.
    """
    key = facts_ops.FACT_KEY
    new_rows = dense_ids(loaded, [F.col(k).asc_nulls_last() for k in key] + [F.col("reg_ans")],
                         id_col="id", start=first_id).select(
        "id", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas",
        (at if at is not None else load_time()).alias("created_at"))
    kept = stored.join(new_rows.select(*key), key, "left_anti").select(*facts_ops.FACT_COLUMNS)
    return kept.unionByName(new_rows), new_rows
