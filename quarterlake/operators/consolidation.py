"""Operator-quarter totals to validated facts, and what the step drops.

Each total is matched to the registry by operator key, using the first registry
row of that key in file order. Its tax id must be present and valid; the legal
name is taken as filed. Totals without a key, with an empty tax id or with an
invalid one are returned as rejects with the reason, and so are totals that the
stored table's amount column cannot hold. Kept plus rejected always equals the
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.amounts import round_cents
from quarterlake.functions.keys import operator_key
from quarterlake.operators import cleaning
from quarterlake.operators.registry import first_row_per_key

UNMATCHED = "unmatched"
EMPTY_TAX_ID = "empty tax id"
INVALID_TAX_ID = "invalid tax id"
TOO_LARGE = "total too large"

# The stored table's amount type.
FACT_AMOUNT = "decimal(15,2)"

FACT_COLUMNS = ["reg_ans", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas"]


def resolve(totals: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Totals with the first registry row of their key and a drop reason (NULL = kept)."""
    first = first_row_per_key(raw_registry).select(
        F.col("key").alias("reg_ans"), "cnpj_digits", F.col("reason").alias("_tax_reason"),
        "razao_social", F.lit(True).alias("_matched"))
    joined = totals.join(first, "reg_ans", "left")
    drop = (F.when(F.col("_matched").isNull(), F.lit(UNMATCHED))
            .when(F.col("cnpj_digits") == "", F.lit(EMPTY_TAX_ID))
            .when(F.col("_tax_reason").isNotNull(), F.lit(INVALID_TAX_ID))
            .when(F.col("valor_despesas").try_cast(FACT_AMOUNT).isNull(), F.lit(TOO_LARGE)))
    return joined.withColumn("drop_reason", drop)


def facts_from(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("drop_reason").isNull()).select(
        "reg_ans", F.col("cnpj_digits").alias("cnpj"), "razao_social", "trimestre", "ano",
        F.col("valor_despesas").try_cast(FACT_AMOUNT).alias("valor_despesas"))


def rejects_from(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("drop_reason").isNotNull()).select(
        "reg_ans", "trimestre", "ano", F.col("valor_despesas").cast("decimal(20,2)").alias("valor_despesas"),
        F.col("cnpj_digits").alias("cnpj"), F.col("drop_reason").alias("reason"))


def consolidate(totals: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Valid operator-quarter facts with tax id and legal name."""
    return facts_from(resolve(totals, raw_registry))


def consolidation_rejects(totals: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Operator-quarter totals that consolidation dropped, with the reason."""
    return rejects_from(resolve(totals, raw_registry))


def cleaning_counts(lines: DataFrame, raw_registry: DataFrame, decimal_comma: bool = False,
                    resolved: DataFrame | None = None) -> DataFrame:
    """Rows kept and dropped at each cleaning step, one (metric, n) row each.

    ``resolved`` may pass an already computed ``resolve`` result for the same inputs.
    """
    read = lines.agg(F.count_distinct("file_name", "line_no").alias("lines_read"))
    annotated = cleaning.annotate_claims(lines, decimal_comma, keep_text=False)
    keyed = F.col("reg_ans").isNotNull()
    claims = annotated.agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_if(~keyed).alias("blank_key"),
        F.count_if(keyed & (F.col("valor") <= 0)).alias("not_positive"),
        F.count_if(keyed & F.col("parsed").isNull()).alias("unparseable"))
    if resolved is None:
        resolved = resolve(cleaning.quarterly_totals(cleaning.claim_amounts(lines, decimal_comma)), raw_registry)
    return (counts_to_rows(read).unionByName(counts_to_rows(claims))
            .unionByName(counts_to_rows(resolution_counts(resolved))))


def resolution_counts(resolved: DataFrame) -> DataFrame:
    """One row: operator-quarters, each drop reason, and kept facts."""
    return resolved.agg(
        F.count(F.lit(1)).alias("operator_quarters"),
        F.count_if(F.col("drop_reason") == UNMATCHED).alias("unmatched"),
        F.count_if(F.col("drop_reason") == EMPTY_TAX_ID).alias("empty_tax_id"),
        F.count_if(F.col("drop_reason") == INVALID_TAX_ID).alias("invalid_tax_id"),
        F.count_if(F.col("drop_reason").isNull()).alias("facts"))


def counts_to_rows(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into (metric, n) rows, one per column."""
    metrics = one_row.columns
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("n")) for m in metrics
    ])).alias("r")).select("r.metric", "r.n")


def name_conflicts(facts: DataFrame) -> DataFrame:
    """Tax ids that carry more than one distinct legal name (counted, not merged)."""
    names = facts.filter(F.col("razao_social").isNotNull()).select("cnpj", "razao_social").distinct()
    return (names.groupBy("cnpj")
            .agg(F.count(F.lit(1)).alias("num_names"),
                 F.array_sort(F.collect_list("razao_social")).alias("names"))
            .filter(F.col("num_names") > 1))


def enrich(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Facts with registry key, category and state; facts without a match are kept."""
    dim = registry.select("cnpj", "registro_ans", "modalidade", "uf")
    return facts.join(dim, "cnpj", "left").select(
        "reg_ans", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas",
        "registro_ans", "modalidade", "uf")


def aggregate_by_name_state(enriched: DataFrame) -> DataFrame:
    """Per (razao_social, uf): total, mean, sample deviation (0 for one row), count."""
    keyed = enriched.filter(F.col("razao_social").isNotNull() & F.col("uf").isNotNull())
    agg = keyed.groupBy("razao_social", "uf").agg(
        F.sum("valor_despesas").alias("_sum"),
        F.coalesce(F.stddev_samp("valor_despesas"), F.lit(0.0)).alias("desvio_padrao"),
        F.count(F.lit(1)).alias("num_registros"))
    return (agg.select(
        "razao_social", "uf",
        F.col("_sum").cast("decimal(20,2)").alias("total_despesas"),
        round_cents(F.col("_sum") / F.col("num_registros"), 15).alias("media_despesas"),
        F.col("desvio_padrao").cast("double").alias("desvio_padrao"),
        F.col("num_registros").cast("bigint").alias("num_registros"))
        .orderBy(F.col("total_despesas").desc(), "razao_social", "uf"))


def unmatched_keys(totals: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Ledger keys with claims but no registry entry, with what they carry."""
    keys = raw_registry.select(operator_key(F.col("registro_operadora")).alias("reg_ans")).filter(
        F.col("reg_ans").isNotNull())
    return (totals.join(keys, "reg_ans", "left_anti").groupBy("reg_ans")
            .agg(F.count(F.lit(1)).alias("num_periods"),
                 F.sum("num_lines").cast("bigint").alias("num_lines"),
                 F.sum("valor_despesas").cast("decimal(20,2)").alias("total")))
