"""Reports over the stored expense table and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import analytics, audits, facts, history, registry
from quarterlake.operators.report import report_columns as _report_columns
from quarterlake.plans.inputs import current_facts as _current
from quarterlake.plans.inputs import operator_registry as _registry
from quarterlake.plans.inputs import raw_registry, stored_facts
from quarterlake.sources.tables import read_table


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Valid, registered, latest-loaded stored facts."""
    return _current(spark, root)


def fact_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return facts.rule_violations(stored_facts(spark, root))


def registry_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return registry.rule_violations(_registry(spark, root))


def duplicate_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return facts.duplicate_keys(stored_facts(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.orphans(stored_facts(spark, root), registry.registry_cnpjs(raw_registry(spark, root)))


def top_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_growth(_current(spark, root))


def growth_all_operators(spark: SparkSession, root: str) -> DataFrame:
    return analytics.growth_all(_current(spark, root))


def top_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_growth_by_state(_current(spark, root), _registry(spark, root))


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.state_distribution(_current(spark, root), _registry(spark, root))


def approx_state_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_state_distribution(_current(spark, root), _registry(spark, root))


def above_average_operators(spark: SparkSession, root: str) -> DataFrame:
    return analytics.above_average_count(_current(spark, root))


def above_average_operator_list(spark: SparkSession, root: str) -> DataFrame:
    return analytics.above_average_list(_current(spark, root))


def top_operators(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_operators(_current(spark, root), _registry(spark, root))


def state_shares(spark: SparkSession, root: str) -> DataFrame:
    return analytics.state_shares(_current(spark, root), _registry(spark, root))


def overview(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overview(_current(spark, root), _registry(spark, root))


def statistics_document(spark: SparkSession, root: str) -> DataFrame:
    return analytics.statistics_document(_current(spark, root), _registry(spark, root))


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.period_totals(_current(spark, root))


def quarterly_state_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.quarterly_state_totals(_current(spark, root), _registry(spark, root))


def modality_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.modality_totals(_current(spark, root), _registry(spark, root))


def operator_rank_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rank_by_quarter(_current(spark, root))


def operator_missing_quarters(spark: SparkSession, root: str) -> DataFrame:
    return facts.missing_quarters(_current(spark, root))


def operator_profiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.operator_profiles(_current(spark, root), _registry(spark, root))


def operator_history_all(spark: SparkSession, root: str) -> DataFrame:
    return analytics.history_positions(_current(spark, root)).select(
        "id", "cnpj", "trimestre", "ano", "valor_despesas", "posicao", "pagina")


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(operator_profiles(spark, root))


def stored_fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """Successive values of everything loaded more than once."""
    return history.fact_versions(stored_facts(spark, root))


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each dated registry file changes against the one before."""
    return history.registry_changes(read_table(spark, root, "registry_snapshots"))


def facts_as_registered(spark: SparkSession, root: str) -> DataFrame:
    """Stored expenses with what the registry said at the end of their quarter."""
    return history.facts_as_registered(_current(spark, root), read_table(spark, root, "registry_snapshots"))


def suspect_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Stored quarters far out of line with the operator's usual expense."""
    return audits.suspect_expenses(_current(spark, root))


def orphan_fact_repairs(spark: SparkSession, root: str) -> DataFrame:
    """The registered operator that each stored row with an unknown tax id most likely belongs to."""
    return audits.orphan_repairs(stored_facts(spark, root), _registry(spark, root))
