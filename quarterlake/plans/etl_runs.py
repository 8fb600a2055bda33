"""The end-to-end consolidation jobs.

* ``run_ledger_etl`` starts from the ledger-lines table (the path that scales).
* ``run_quarterly_etl`` starts from the fetched ZIP archives, and ``run_folder_etl`` from a
  folder of them and a registry file.

All write the consolidated facts (headed CSV plus a gzip copy), the operator
registry, the enriched facts and the per-name-and-state aggregate, quarantine the
rejected operator-quarters, and record the cleaning counts. Every stage is
checked before anything is written, and a run becomes visible only when all of
its outputs exist (see ``quarterlake.sources.outputs``); a rerun publishes an
identical new version and never appends to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators import cleaning, consolidation, registry
from quarterlake.plans import inputs
from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import archives, files, outputs, tables


class EmptyStageError(RuntimeError):
    """A stage of a run produced no rows; nothing was written."""


def _require(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise EmptyStageError(f"no {what}; nothing was written")


def _write_consolidation(spark: SparkSession, folder: str, resolved: DataFrame, raw_registry: DataFrame,
                         counts: DataFrame) -> None:
    facts = consolidation.facts_from(resolved)
    dim = registry.operator_registry(raw_registry)
    outputs.write_csv(facts, f"{folder}/consolidated")
    outputs.write_csv(facts, f"{folder}/consolidated_gzip", compression="gzip")
    outputs.write_csv(dim, f"{folder}/registry")
    # CSV is an output only: readers of the run get its rows, exact in every character, from Parquet.
    outputs.write_parquet(facts, f"{folder}/consolidated_rows")
    enriched = consolidation.enrich(spark.read.parquet(f"{folder}/consolidated_rows"), dim)
    outputs.write_csv(enriched, f"{folder}/enriched")
    outputs.write_parquet(consolidation.aggregate_by_name_state(enriched), f"{folder}/aggregated_rows")
    outputs.write_csv(spark.read.parquet(f"{folder}/aggregated_rows"), f"{folder}/aggregated")
    outputs.write_parquet(consolidation.rejects_from(resolved), f"{folder}/rejected_operator_quarters")
    outputs.write_parquet(counts, f"{folder}/cleaning_counts")


def run_ledger_etl(spark: SparkSession, lines: DataFrame, raw_registry: DataFrame, out: str,
                   decimal_comma: bool = False) -> str:
    """Consolidate ledger lines against the registry; returns the published run folder."""
    ensure_checkpoint_dir(spark)
    totals = cleaning.quarterly_totals(cleaning.claim_amounts(lines, decimal_comma))
    resolved = consolidation.resolve(totals, raw_registry).checkpoint()
    _require(consolidation.facts_from(resolved), "valid facts")
    counts = consolidation.cleaning_counts(lines, raw_registry, decimal_comma, resolved=resolved)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    _write_consolidation(spark, folder, resolved, raw_registry, counts)
    outputs.publish(spark, out, run_id)
    return folder


def read_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/consolidated_rows")


def ledger_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated facts of a full run over the ledger-lines table."""
    folder = run_ledger_etl(spark, inputs.ledger(spark, root), inputs.raw_registry(spark, root),
                            new_run_dir(spark, "ledger_etl"))
    return read_consolidated(spark, folder)


def run_quarterly_etl(spark: SparkSession, fetched: DataFrame, raw_registry: DataFrame, out: str,
                      decimal_comma: bool = False) -> str:
    """Consolidate the claims lines of fetched archives; returns the published run folder."""
    ensure_checkpoint_dir(spark)
    _require(fetched, "archives")
    members = archives.archive_members(fetched).checkpoint()
    classified = archives.classify_members(members).checkpoint()
    _require(classified, "classified members")
    rows, cells = archives.member_rows(members)
    rows = rows.checkpoint()
    lines = archives.claim_lines(classified, rows)
    _require(lines, "claim lines")
    claims = cleaning.claims_from_rows(lines, decimal_comma)
    kept = claims.filter(F.col("reg_ans").isNotNull() & (F.col("valor") > 0))
    resolved = consolidation.resolve(cleaning.quarterly_totals(kept), raw_registry).checkpoint()
    _require(consolidation.facts_from(resolved), "valid facts")
    keyed = F.col("reg_ans").isNotNull()
    line_counts = claims.agg(
        F.count(F.lit(1)).alias("claim_lines"), F.count_if(~keyed).alias("blank_key"),
        F.count_if(keyed & (F.col("valor") <= 0)).alias("not_positive"),
        F.count_if(keyed & F.col("parsed").isNull()).alias("unparseable"))
    stage_counts = members.agg(F.count(F.lit(1)).alias("members")).select(
        "members", F.lit(classified.count()).cast("bigint").alias("classified_members"))
    counts = (consolidation.counts_to_rows(stage_counts)
              .unionByName(consolidation.counts_to_rows(line_counts))
              .unionByName(consolidation.counts_to_rows(consolidation.resolution_counts(resolved))))
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    _write_consolidation(spark, folder, resolved, raw_registry, counts)
    outputs.write_parquet(archives.skipped_members(classified, members, rows, cells), f"{folder}/skipped_members")
    outputs.write_parquet(archives.unreadable_archives(fetched), f"{folder}/unreadable_archives")
    outputs.publish(spark, out, run_id)
    return folder


def run_folder_etl(spark: SparkSession, archive_folder: str, registry_file: str, out: str, decimal_comma: bool = False) -> str:
    """``run_quarterly_etl`` over the ZIP files below a folder and a ';'-separated registry file.

    Archives that cannot be opened and members that give no claims lines are listed with the outputs.
    """
    registry_rows = files.read_registry_csv(spark, registry_file).checkpoint()
    return run_quarterly_etl(spark, archives.read_archive_folder(spark, archive_folder), registry_rows, out, decimal_comma)


def read_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/aggregated_rows")


def quarterly_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Aggregated output of a full run over the fetched archives."""
    folder = run_quarterly_etl(spark, tables.read_table(spark, root, tables.LEDGER_ARCHIVES),
                               inputs.raw_registry(spark, root), new_run_dir(spark, "quarterly_etl"))
    return read_aggregated(spark, folder)
