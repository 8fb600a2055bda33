"""Picks documents by a list of ids without shuffling the texts of all the others.

The ids are hashed into a bitmap of at most 8 MB, however many there are, which every
task gets. Only the documents it marks are joined with the ids themselves, so the result
is exact; a bitmap that fills up merely marks more documents than needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarterlake.session import new_run_dir

_BITS = 1 << 26


def _marked(docs: DataFrame, ids: DataFrame, key: Column | None) -> DataFrame:
    """``row`` (all columns of ``docs``), ``key`` and ``marked``: false where the key is surely not in ``ids``."""
    place = lambda x: F.pmod(F.xxhash64(x.cast("long")), F.lit(_BITS)) + 1
    bitmap = (ids.groupBy(F.bitmap_bucket_number(place(F.col("doc_id"))).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col("doc_id")))).alias("bitmap")))
    key = F.col("doc_id") if key is None else key
    # As one column, the document's own columns cannot clash with the ones used here.
    rows = docs.select(F.struct("*").alias("row"), key.cast("long").alias("key"))
    bit = F.bitmap_bit_position(place(F.col("key")))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)) & F.col("key").isNotNull()
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place(F.col("key")))).join(F.broadcast(bitmap), "bucket", "left")
            .select("row", "key", marked.alias("marked")))


def split_rows(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all rows of ``docs`` with a ``doc_id`` in ``ids`` and perhaps some others, the rest)."""
    marked = _marked(docs, ids, None)
    return marked.where("marked").select("row.*"), marked.where("not marked").select("row.*")


def possible_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a ``doc_id`` in ``ids``, and perhaps some others."""
    return split_rows(docs, ids)[0]


def rows_without(docs: DataFrame, ids: DataFrame, key: Column | None = None) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` (or ``key``) is not in the ``doc_id`` column of ``ids``; rows without one stay."""
    marked = _marked(docs, ids, key)
    # Of the marked rows only those marked by mistake stay. They are few, so hardly any text is shuffled to find them.
    mistaken = marked.where("marked").select(F.col("key").alias("doc_id")).distinct().join(ids.select("doc_id"), "doc_id", "left_anti")
    folder = new_run_dir(docs.sparkSession, "id_marks")
    mistaken.write.parquet(folder)
    mistaken = docs.sparkSession.read.parquet(folder)
    suspects = _marked(docs, mistaken, key).where("marked").join(mistaken.select(F.col("doc_id").alias("key")), "key", "left_semi")
    return marked.where("not marked").select("row.*").union(suspects.select("row.*"))
