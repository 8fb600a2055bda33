"""Jobs over the raw ledger lines and the raw registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import audits, cleaning, consolidation, registry
from quarterlake.operators.dates import period_from_date
from quarterlake.plans import inputs
from quarterlake.sources import tables


def ledger_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    return inputs.claim_lines(spark, root)


def quarterly_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    return inputs.quarterly_totals(spark, root)


def registry_tax_id_check(spark: SparkSession, root: str) -> DataFrame:
    return registry.tax_id_check(inputs.raw_registry(spark, root))


def operator_registry(spark: SparkSession, root: str) -> DataFrame:
    return inputs.operator_registry(spark, root)


def registry_build_rejects(spark: SparkSession, root: str) -> DataFrame:
    return registry.build_rejects(inputs.raw_registry(spark, root))


def consolidate_expenses(spark: SparkSession, root: str) -> DataFrame:
    return inputs.consolidated(spark, root)


def consolidation_rejects(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidation_rejects(inputs.quarterly_totals(spark, root),
                                               inputs.raw_registry(spark, root))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.cleaning_counts(inputs.ledger(spark, root), inputs.raw_registry(spark, root))


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.name_conflicts(inputs.consolidated(spark, root))


def enrich_expenses(spark: SparkSession, root: str) -> DataFrame:
    return inputs.enriched(spark, root)


def aggregate_by_name_state(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.aggregate_by_name_state(inputs.enriched(spark, root))


def repeated_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.repeated_lines(inputs.ledger(spark, root))


def claim_totals_by_account(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.totals_by_account(inputs.claim_lines(spark, root))


def approx_active_operators_by_period(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.approx_operators_by_period(cleaning.claim_amounts(inputs.ledger(spark, root)))


def unmatched_operator_keys(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.unmatched_keys(inputs.quarterly_totals(spark, root), inputs.raw_registry(spark, root))


def ledger_period_from_date(spark: SparkSession, root: str) -> DataFrame:
    return period_from_date(inputs.ledger(spark, root))


def reversal_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.reversal_lines(inputs.ledger(spark, root))


def late_filings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.late_filings(inputs.ledger(spark, root))


def balance_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose closing balance is not the next quarter's opening balance."""
    return audits.balance_breaks(inputs.ledger(spark, root))


def loss_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly claims of every operator as a share of its premiums."""
    return audits.loss_ratios(inputs.ledger(spark, root))


def non_filers(spark: SparkSession, root: str) -> DataFrame:
    """Registered operators that filed nothing for a quarter."""
    return audits.non_filers(inputs.ledger(spark, root), tables.read_table(spark, root, "registry_snapshots"))
