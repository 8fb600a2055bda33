"""Connected components of an edge table, for links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarterlake.session import new_run_dir


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of edges (a, b).

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours, then its smaller ones, on to the smallest neighbour it knows. The number
    of passes grows with the logarithm of the longest chain. Hubs are aggregated before
    the shuffle, and a hub's edges can be split over tasks. Each pass is written to the
    shared folder, so a lost executor costs at most one pass. Edges with a null end and
    loops are ignored.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    a, b = F.col("a"), F.col("b")

    def save(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.where(a != b).distinct().write.parquet(f"{folder}/{name}")
        saved = spark.read.parquet(f"{folder}/{name}")
        state = saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return saved, tuple(state)

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))

    down = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    current, state = save(down, "0")
    step = 0
    while True:
        step += 1
        both = current.union(current.select(b.alias("a"), a.alias("b")))
        large = both.where(b > a).join(smallest(both), "a").select(b.alias("a"), F.col("m").alias("b"))
        # Nodes without larger neighbours hand nothing on: their own edge to the smallest stays.
        large = large.union(smallest(both).select("a", F.col("m").alias("b")))
        large, _ = save(large, f"{step}-large")
        small = large.join(smallest(large), "a").select(
            F.explode(F.array(F.struct(a, F.col("m").alias("b")), F.struct(b.alias("a"), F.col("m").alias("b")))).alias("e"))
        current, new_state = save(small.select("e.a", "e.b"), f"{step}-small")
        if new_state == state:
            break
        state = new_state
    roots = current.select(b.alias("node")).distinct()
    return (current.groupBy(a.alias("node")).agg(F.min("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
