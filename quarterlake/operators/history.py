"""What changed between loads and between dated registry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.keys import operator_key
from quarterlake.functions.periods import period_ordinal, quarter_end
from quarterlake.functions.text import strip
from quarterlake.operators.facts import FACT_KEY

COMPARED = ["cnpj", "razao_social", "modalidade", "uf"]


def fact_versions(facts: DataFrame) -> DataFrame:
    """Rows of every (cnpj, ano, trimestre) loaded more than once, numbered in load order.

    ``difference`` is the change from the version before, 0 where a rerun changed nothing.
    """
    repeated = facts.groupBy(*FACT_KEY).count().filter(F.col("count") > 1).drop("count")
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"r.{k}")) for k in FACT_KEY]
    in_order = Window.partitionBy(*FACT_KEY).orderBy("id")
    rows = facts.alias("f").join(repeated.alias("r"), same, "left_semi")
    before = F.lag("valor_despesas").over(in_order)
    return rows.select("cnpj", "ano", "trimestre", F.row_number().over(in_order).cast("bigint").alias("version"), "id",
                       "valor_despesas", "created_at",
                       (F.col("valor_despesas") - before).cast("decimal(16,2)").alias("difference"))


def registry_changes(snapshots: DataFrame) -> DataFrame:
    """Operator keys that a dated registry file adds, changes or drops against the file before it.

    Of a key's rows in one file the first in file order counts. Applying the changes in
    date order to an empty registry rebuilds every file.
    """
    uf = F.upper(strip(F.col("uf")))
    values = F.struct(F.coalesce(F.regexp_replace("cnpj", "[^0-9]", ""), F.lit("")).alias("cnpj"),
                      "razao_social", "modalidade", F.when(uf != "", uf).alias("uf"))
    files = (snapshots.select("file_date", "line_id", operator_key(F.col("registro_operadora")).alias("reg_ans"), values.alias("row"))
             .filter(F.col("reg_ans").isNotNull()).groupBy("file_date", "reg_ans").agg(F.min_by("row", "line_id").alias("row")))
    # One row per published file, so the unpartitioned window stays small.
    dates = snapshots.select("file_date").distinct().select(
        "file_date", F.lead("file_date").over(Window.orderBy("file_date")).alias("next"))
    older = (files.join(dates, "file_date").filter(F.col("next").isNotNull())
             .select(F.col("next").alias("file_date"), "reg_ans", F.col("row").alias("old")))
    both = files.withColumnRenamed("row", "new").join(older, ["file_date", "reg_ans"], "full")
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    changed = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (both.withColumn("change", change).withColumn("changed_columns", changed)
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .select("file_date", "reg_ans", "change", F.expr("coalesce(new, old)").alias("row"), "changed_columns")
            .select("file_date", "reg_ans", "change", *[f"row.{c}" for c in COMPARED], "changed_columns"))


def facts_as_registered(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every fact with the name, category and state its operator had at that quarter's end.

    A fact's registry file is the newest one dated on or before the last day of its quarter.
    An operator missing there is not looked up in another file, so a newer file never
    changes what earlier quarters show.
    """
    # One date per published file reaches every task.
    dates = snapshots.agg(F.collect_set("file_date")).scalar()
    end = quarter_end(period_ordinal(F.col("ano"), F.col("trimestre")))
    dated = current.withColumn("_dates", dates).withColumn("_end", end).withColumn(
        "file_date", F.array_max(F.filter("_dates", lambda d: d <= F.col("_end"))))
    uf = F.upper(strip(F.col("uf")))
    rows = (snapshots.groupBy("file_date", F.regexp_replace("cnpj", "[^0-9]", "").alias("cnpj"))
            .agg(F.min_by(F.struct("razao_social", "modalidade", F.when(uf != "", uf).alias("uf")), "line_id").alias("row")))
    return dated.drop("razao_social").join(rows, ["file_date", "cnpj"], "left").select(
        "id", "cnpj", "ano", "trimestre", "valor_despesas", "file_date", F.col("row").isNotNull().alias("listed"),
        "row.razao_social", "row.modalidade", "row.uf")
