"""Exactly-once output of micro-batches without overwriting or deleting files.

``foreachBatch`` may replay a batch after a failure, even while an earlier attempt is
still being written. Each attempt writes into a fresh folder and then adds an empty
marker file. A batch that has a marker is skipped. Attempts of one batch hold the same
rows, since they depend on the batch and on earlier ones only, and readers take one
attempt of each batch. So each batch's rows appear exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterlake.sources.outputs import _fs

COMMITS = "_commits"


def _marker_dir(out: str) -> str:
    return f"{out.rstrip('/')}/{COMMITS}"


def _part_dir(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/parts/{name}"


def committed(spark: SparkSession, out: str, before: int | None = None) -> list[str]:
    """One attempt of every committed batch, or of those before one batch."""
    p, fs = _fs(spark, _marker_dir(out))
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    attempts = {int(name.split("_")[0]): name for name in names}
    return [attempts[batch] for batch in sorted(attempts) if before is None or batch < before]


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return any(int(name.split("_")[0]) == batch_id for name in committed(spark, out))


def write_batch_once(spark: SparkSession, out: str, batch_id: int, parts: dict[str, DataFrame],
                     partition_by: dict[str, str] | None = None) -> bool:
    """Write the named frames of one batch unless the batch was committed before.

    ``partition_by`` names the column by which a frame is stored, so that readers can skip folders.
    """
    if is_committed(spark, out, batch_id):
        return False
    attempt = f"{batch_id:012d}_{uuid.uuid4().hex[:12]}"
    for name, df in parts.items():
        column = (partition_by or {}).get(name)
        writer = df.write.partitionBy(column) if column else df.write
        writer.parquet(f"{_part_dir(out, name)}/attempt={attempt}")
    p, fs = _fs(spark, f"{_marker_dir(out)}/{attempt}")
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)
    return True


def read_committed(spark: SparkSession, out: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of one named output over all committed batches, or those before one batch."""
    attempts = committed(spark, out, before)
    if not attempts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", _part_dir(out, name)).parquet(
        *[f"{_part_dir(out, name)}/attempt={a}" for a in attempts])
    return rows.select(StructType.fromDDL(schema).names)
