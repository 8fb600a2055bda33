"""Keep-first, top-k and dense numbering without single-task bottlenecks.

* ``keep_first`` keeps one row per key. It is a ``row_number() == 1`` filter, which
  Spark plans as a partial group limit before the shuffle, so a key holding a large
  share of the rows costs one row per map partition, not one task holding them all.
* ``top_per_group`` is the same plan with a larger limit.
* ``dense_ids`` numbers rows 1..n in a total order. An unpartitioned window would
  run on one task; instead the rows are range-partitioned on the order, numbered
  inside each partition, and shifted by the counts of the partitions before them.
  The numbered rows are checkpointed so that the per-partition counts and the
  numbers come from one materialized copy, even if a task is recomputed.
* ``rank_within`` turns dense ids over (group, order) into 1-based positions inside
  each group, again without one task per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order`` (give a total order)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
                  position: str = "posicao") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id",
              num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... with no gaps in a total ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    # Range partitioning samples its input in a separate pass; checkpointing the
    # input first keeps an expensive upstream plan from running twice.
    tagged = (df.checkpoint(eager=True).repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_loc", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)))
    # One row per partition: small by construction, so it is broadcast.
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_off", F.coalesce(
                   F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(id_col, (F.col("_off") + F.col("_loc") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_pid", "_loc", "_off"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                position: str = "posicao") -> DataFrame:
    """1-based position of each row inside its group, in a total ``order``."""
    ranked = dense_ids(df, [*_cols(groups), *_cols(order)], id_col="_gid")
    names = [f"_g{i}" for i in range(len(groups))]
    starts = ranked.groupBy(*groups).agg(F.min("_gid").alias("_start")).toDF(*names, "_start")
    cond = [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(groups, names)]
    return (ranked.join(starts, cond)
            .withColumn(position, F.col("_gid") - F.col("_start") + F.lit(1))
            .drop("_gid", "_start", *names))
