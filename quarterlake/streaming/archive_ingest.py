"""Fetched archives ingested as a stream, each archive row exactly once.

Each micro-batch of archive rows is expanded and read like the batch job
(``quarterlake.sources.archives``); its claims lines and skipped members are
appended as one committed batch. An archive fetched again under a new
``archive_id`` is a new row of the stream and is processed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import archives, tables
from quarterlake.streaming import commits

CLAIMS_SCHEMA = ("archive_id bigint, member_index int, record bigint, reg_ans string, valor_texto string, "
                 "descricao string, trimestre string, ano int")
SKIPPED_SCHEMA = "archive_id bigint, member_index int, member_name string, reason string"


def start(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    ensure_checkpoint_dir(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, out, batch_id):
            return
        members = archives.archive_members(batch).checkpoint()
        classified = archives.classify_members(members)
        rows, cells = archives.member_rows(members)
        rows = rows.checkpoint()
        commits.write_batch_once(spark, out, batch_id, {
            "claims": archives.claim_lines(classified, rows),
            "skipped": archives.skipped_members(classified, members, rows, cells)})
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def archive_stream(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    return tables.stream_table(spark, root, tables.LEDGER_ARCHIVES, files_per_trigger)


def ingested_claims(spark: SparkSession, out: str) -> DataFrame:
    return commits.read_committed(spark, out, "claims", CLAIMS_SCHEMA)


def skipped(spark: SparkSession, out: str) -> DataFrame:
    return commits.read_committed(spark, out, "skipped", SKIPPED_SCHEMA)


def stream_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every archive of the table through the stream and return the stored claims lines."""
    base = new_run_dir(spark, "stream_archive_ingest")
    start(spark, archive_stream(spark, root), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return ingested_claims(spark, f"{base}/out")
