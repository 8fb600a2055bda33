"""Operator-list requests answered as they are logged.

The request log is read as a stream; the registry is a fixed table. Each
micro-batch is validated (invalid requests are quarantined with their reason)
and its valid list requests are answered with the batch job's paging, then
committed once. The registry is numbered in list order once, when the stream starts.
No watermark is used, so requests logged late are answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators import browse
from quarterlake.plans import inputs
from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import tables
from quarterlake.streaming import commits

PAGES_SCHEMA = ("request_id bigint, posicao int, cnpj string, razao_social string, registro_ans string, "
                "modalidade string, uf string")


def start(spark: SparkSession, source: DataFrame, registry: DataFrame, out: str, checkpoint: str,
          trigger: dict | None = None):
    ensure_checkpoint_dir(spark)
    numbered = browse.numbered_registry(registry).checkpoint()

    def sink(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, out, batch_id):
            return
        validated = browse.validate_requests(batch).checkpoint()
        commits.write_batch_once(spark, out, batch_id, {
            "pages": browse.list_pages(validated, numbered, numbered),
            "quarantine": validated.filter(~F.col("valid")).select(
                "request_id", "route", "page", "page_limit", "reason")})
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def request_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    return tables.stream_table(spark, root, tables.SEARCH_REQUESTS, files_per_trigger)


def answered_pages(spark: SparkSession, out: str) -> DataFrame:
    return commits.read_committed(spark, out, "pages", PAGES_SCHEMA)


def stream_request_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged request through the stream and return the answered pages."""
    base = new_run_dir(spark, "stream_request_answers")
    start(spark, request_stream(spark, root), inputs.operator_registry(spark, root), f"{base}/out",
          f"{base}/checkpoint").awaitTermination()
    return answered_pages(spark, f"{base}/out")
