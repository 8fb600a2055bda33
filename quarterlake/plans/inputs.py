"""Derived inputs shared by the jobs, built from the stored tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import cleaning, consolidation, facts, registry
from quarterlake.sources import tables


def raw_registry(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.REGISTRY_RAW)


def operator_registry(spark: SparkSession, root: str) -> DataFrame:
    return registry.operator_registry(raw_registry(spark, root))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.LEDGER_LINES)


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.EXPENSE_FACTS)


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.current_facts(stored_facts(spark, root), registry.registry_cnpjs(raw_registry(spark, root)))


def claim_lines(spark: SparkSession, root: str, decimal_comma: bool = False) -> DataFrame:
    return cleaning.claim_lines(ledger(spark, root), decimal_comma)


def quarterly_totals(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.quarterly_totals(cleaning.claim_amounts(ledger(spark, root)))


def consolidated(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidate(quarterly_totals(spark, root), raw_registry(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.enrich(consolidated(spark, root), operator_registry(spark, root))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.SEARCH_REQUESTS)
