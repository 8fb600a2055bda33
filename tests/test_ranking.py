"""Dense numbering and in-group positions against a plain sort."""

from pyspark.sql import functions as F

from quarterlake.operators.ranking import dense_ids, keep_first, rank_within, top_per_group


def _rows(spark):
    # A hot group holding most rows, NULL groups and ties broken by the id.
    data = [(i, "hot" if i % 4 else (None if i % 3 == 0 else f"g{i % 5}"), (i * 7919) % 101) for i in range(600)]
    return spark.createDataFrame(data, "id long, g string, v long")


def test_dense_ids_are_a_total_order(spark):
    df = _rows(spark).repartition(13)
    got = [(r.v, r.id_, r.n) for r in dense_ids(df, [F.col("v"), F.col("id")], id_col="n", num_partitions=7)
           .select("v", F.col("id").alias("id_"), "n").collect()]
    got.sort(key=lambda t: t[2])
    assert [t[2] for t in got] == list(range(1, 601))
    assert [(v, i) for v, i, _ in got] == sorted((v, i) for v, i, _ in got)


def test_rank_within_matches_sorting(spark):
    rows = _rows(spark).collect()
    got = {r.id: r.posicao for r in rank_within(_rows(spark), ["g"], [F.col("v").desc(), F.col("id")]).collect()}
    want = {}
    for g in {r.g for r in rows}:
        members = sorted((r for r in rows if r.g == g), key=lambda r: (-r.v, r.id))
        want.update({r.id: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_keep_first_and_top(spark):
    df = _rows(spark)
    first = {r.g: r.id for r in keep_first(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    rows = df.collect()
    for g, i in first.items():
        assert i == min((r for r in rows if r.g == g), key=lambda r: (r.v, r.id)).id
    top = top_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3)
    assert top.groupBy("g").count().agg(F.max("count")).first()[0] == 3
