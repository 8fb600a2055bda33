"""Writing job outputs so that readers never see a partial run.

Every run writes into its own fresh folder ``<out>/runs/<run_id>/``. Only when
all of its outputs are written does it take the next free version number, by creating
``<out>/_versions/<number>``, and add an empty marker file ``<out>/_published/<number>_<run_id>``;
readers take the run of the highest number, which is the one published last.
Nothing is overwritten or deleted: a failed run leaves an unmarked folder that no
reader looks at, and a rerun simply publishes a new, identical version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"
VERSIONS = "_versions"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "_" + uuid.uuid4().hex[:12]


def run_folder(out: str, run_id: str) -> str:
    return f"{out.rstrip('/')}/runs/{run_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def next_version(spark: SparkSession, out: str) -> int:
    """The lowest version number above all that were taken."""
    p, fs = _fs(spark, f"{out.rstrip('/')}/{VERSIONS}")
    taken = [int(s.getPath().getName()) for s in fs.listStatus(p)] if fs.exists(p) else []
    return max(taken, default=0) + 1


def publish(spark: SparkSession, out: str, run_id: str, version: int | None = None) -> None:
    """Make the run visible to readers, as the newest version.

    ``version`` is what ``next_version`` gave when the run read its input: the run is then
    published only if no other one was since. Of several runs that try at once one succeeds.
    """
    number = version or next_version(spark, out)
    while True:
        p, fs = _fs(spark, f"{out.rstrip('/')}/{VERSIONS}/{number:012d}")
        fs.mkdirs(p.getParent())
        try:
            taken = fs.createNewFile(p)
        except Py4JJavaError:  # some file systems raise instead when the file exists
            taken = False
            if not fs.exists(p):
                raise
        if taken:
            break
        if version:
            raise RuntimeError(f"a newer version of {out} was published during this run; run it again")
        number += 1
    p, fs = _fs(spark, f"{out.rstrip('/')}/{PUBLISHED}/{number:012d}_{run_id}")
    fs.mkdirs(p.getParent())
    fs.createNewFile(p)


def latest_run(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest published run, or None."""
    p, fs = _fs(spark, f"{out.rstrip('/')}/{PUBLISHED}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return run_folder(out, names[-1].split("_", 1)[1]) if names else None


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Headed CSV, double-quote quoting; an empty frame still gives a header.

    Values are written exactly: Spark's CSV writer trims white space unless told not to.
    """
    w = (df.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
