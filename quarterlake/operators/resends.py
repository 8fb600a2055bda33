"""Archives that were fetched again under the same name, and what the resend corrects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.operators.cleaning import claims_from_rows, quarterly_totals

_GROUP = ["reg_ans", "trimestre", "ano"]


def resends(fetches: DataFrame) -> DataFrame:
    """Every fetch after the first of its name, with the one before it and whether the bytes differ."""
    in_order = Window.partitionBy("archive_name").orderBy("fetched_at", "archive_id")
    # Digests instead of contents go through the shuffle.
    stamped = fetches.select("archive_id", "archive_name", "fetched_at", F.sha2("content", 256).alias("digest"))
    return (stamped.withColumn("previous_archive_id", F.lag("archive_id").over(in_order))
            .withColumn("changed", F.lag("digest").over(in_order) != F.col("digest"))
            .filter(F.col("previous_archive_id").isNotNull())
            .select("archive_id", "previous_archive_id", "archive_name", "changed"))


def corrections(resent: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Claims totals that differ between a resent archive and the fetch before it.

    ``claim_lines`` are the archives' claims lines as written. A group that only one of
    the two fetches has is listed with a NULL on the other side. Repeated lines all count.
    """
    claims = claims_from_rows(claim_lines).filter(F.col("reg_ans").isNotNull() & (F.col("valor") > 0))
    totals = quarterly_totals(claims, by=["archive_id", *_GROUP]).withColumnRenamed("valor_despesas", "total")
    pairs = resent.filter("changed").select("archive_id", "previous_archive_id")
    none = F.lit(None).cast("decimal(20,2)")
    now = totals.join(pairs, "archive_id").select("archive_id", "previous_archive_id", *_GROUP, none.alias("previous_total"), "total")
    before = (totals.withColumnsRenamed({"archive_id": "previous_archive_id", "total": "previous_total"})
              .join(pairs, "previous_archive_id").select("archive_id", "previous_archive_id", *_GROUP, "previous_total", none.alias("total")))
    return (now.unionByName(before).groupBy("archive_id", "previous_archive_id", *_GROUP)
            .agg(F.max("previous_total").alias("previous_total"), F.max("total").alias("total"))
            .filter(~F.col("previous_total").eqNullSafe(F.col("total"))))
