"""Operator-quarter claim totals maintained as ledger lines arrive, in any order.

Each micro-batch keeps its claims lines, drops those whose (file_name, line_no) an earlier
batch has committed, and commits the new lines' keys together with the sums they add. Keys
are stored by ledger file, so a batch reads only those of its own files. There is no watermark and no state in memory: a file may arrive any time after its quarter, and a
copy of a line counts once however late it comes. The totals are the sums of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.amounts import amount_or_zero, round_cents
from quarterlake.functions.keys import operator_key
from quarterlake.functions.periods import period_from_name
from quarterlake.operators import cleaning
from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import tables
from quarterlake.streaming import commits

KEY = ["reg_ans", "trimestre", "ano"]
LINE = ["file_name", "line_no"]
LINES_SCHEMA = "file_name string, line_no bigint"
SUMS_SCHEMA = "reg_ans string, trimestre string, ano int, valor decimal(38,6), num_lines bigint"


def _claims(lines: DataFrame, decimal_comma: bool) -> DataFrame:
    """Each claims line once, with its identity, key, period and amount."""
    trimestre, ano = period_from_name(F.col("file_name"))
    return (lines.filter(cleaning.is_claim(F.col("descricao")))
            .select(*LINE, operator_key(F.col("reg_ans")).alias("reg_ans"), trimestre.alias("trimestre"),
                    ano.alias("ano"), amount_or_zero(F.col("vl_saldo_final"), decimal_comma).alias("valor"))
            .filter(F.col("reg_ans").isNotNull() & (F.col("valor") > 0)).dropDuplicates(LINE))


def start(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
          decimal_comma: bool = False):
    """Start the query; every batch's new lines and sums go to ``out`` exactly once."""
    ensure_checkpoint_dir(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = [r.file_name for r in batch.select("file_name").distinct().collect()]
        known = commits.read_committed(spark, out, "lines", LINES_SCHEMA, batch_id).filter(F.col("file_name").isin(files))
        new = _claims(batch, decimal_comma).join(known, LINE, "left_anti").checkpoint()
        sums = new.groupBy(*KEY).agg(F.sum("valor").cast("decimal(38,6)").alias("valor"), F.count(F.lit(1)).alias("num_lines"))
        commits.write_batch_once(spark, out, batch_id, {"lines": new.select(*LINE), "sums": sums},
                                 {"lines": "file_name"})

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The total of every group over all committed batches."""
    sums = commits.read_committed(spark, out, "sums", SUMS_SCHEMA)
    return sums.groupBy(*KEY).agg(round_cents(F.sum("valor")).alias("valor_despesas"), F.sum("num_lines").alias("num_lines"))


def ledger_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    return tables.stream_table(spark, root, tables.LEDGER_LINES, files_per_trigger)


def stream_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the whole ledger table to the end and return the totals."""
    base = new_run_dir(spark, "stream_ledger_totals")
    q = start(spark, ledger_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return current_totals(spark, f"{base}/out")
