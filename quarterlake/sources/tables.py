"""Scans of the stored Parquet tables.

Every table lives at ``<root>/<name>.parquet``. Reads are plain Parquet scans, so
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
LEDGER_ARCHIVES = "ledger_archives"
REGISTRY_RAW = "registry_raw"
EXPENSE_FACTS = "expense_facts"
SEARCH_REQUESTS = "search_requests"
LISTING_PAGES = "listing_pages"
ARCHIVE_LOG = "archive_log"

BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A stored table read as a file stream, ``files_per_trigger`` files per micro-batch.

    With None, a micro-batch takes ``BATCH_BYTES`` of files: a batch has a fixed cost, which one
    batch for each of many small files would pay again and again.
    A table stored as one file is streamed from its folder, restricted to that file name.
    """
    path = table_path(root, name)
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger
              else reader.option("maxBytesPerTrigger", BATCH_BYTES))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
