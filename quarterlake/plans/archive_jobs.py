"""Jobs over the fetched ledger archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import resends
from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import archives, outputs, tables


def _members(spark: SparkSession, root: str) -> DataFrame:
    """Expanded members, checkpointed: every later branch reads them without unzipping again."""
    ensure_checkpoint_dir(spark)
    return archives.archive_members(tables.read_table(spark, root, tables.LEDGER_ARCHIVES)).checkpoint()


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    return archives.archive_members(tables.read_table(spark, root, tables.LEDGER_ARCHIVES))


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    return archives.unreadable_archives(tables.read_table(spark, root, tables.LEDGER_ARCHIVES))


def classify_members(spark: SparkSession, root: str) -> DataFrame:
    return archives.classify_members(_members(spark, root))


def detect_member_dialects(spark: SparkSession, root: str) -> DataFrame:
    members = _members(spark, root)
    return archives.detect_dialects(members)


def spreadsheet_member_rows(spark: SparkSession, root: str) -> DataFrame:
    members = _members(spark, root)
    return archives.spreadsheet_rows(archives.sheet_cells(members))


def archive_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    members = _members(spark, root)
    classified = archives.classify_members(members)
    rows, _ = archives.member_rows(members)
    return archives.claim_lines(classified, rows)


def skipped_members(spark: SparkSession, root: str) -> DataFrame:
    members = _members(spark, root)
    classified = archives.classify_members(members)
    rows, cells = archives.member_rows(members)
    return archives.skipped_members(classified, members, rows, cells)


def archive_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Claims totals that a resent archive changes.

    Every resend, changed or not, is listed in ``resends`` in the run's folder.
    """
    folder = new_run_dir(spark, "archive_corrections")
    fetches = tables.read_table(spark, root, tables.LEDGER_ARCHIVES)
    outputs.write_parquet(resends.resends(fetches), f"{folder}/resends")
    return resends.corrections(spark.read.parquet(f"{folder}/resends"), archive_claim_lines(spark, root))
