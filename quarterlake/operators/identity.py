"""Operators linked through shared registrations, as connected components.

The graph has a node per operator key and per 14-digit tax id; each registry row
carrying both links them. Components are found by iterated min-label
propagation over the edge table plus a shortcut step: every key first takes the
smallest label among the keys sharing a tax id with it, then the label of its
label. Labels only decrease and always name a key of the same component, so the
fixed point gives every key its component's smallest key; the shortcut makes a
chain of n keys converge in O(log n) rounds instead of n. Every round is a few
joins and partial aggregates over the edge table, and labels are checkpointed
each round so that the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.keys import operator_key
from quarterlake.functions.taxid import is_fourteen_digits
from quarterlake.operators.registry import with_tax_id
from quarterlake.session import ensure_checkpoint_dir


def identity_groups(raw_registry: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(reg_ans, group_id, num_keys, num_cnpjs) for every registry key."""
    ensure_checkpoint_dir(raw_registry.sparkSession)
    rows = with_tax_id(raw_registry).select(
        operator_key(F.col("registro_operadora")).alias("reg_ans"), "cnpj_digits")
    keys = rows.filter(F.col("reg_ans").isNotNull()).select("reg_ans").distinct()
    edges = rows.filter(F.col("reg_ans").isNotNull() & is_fourteen_digits(F.col("cnpj_digits"))).select(
        "reg_ans", F.col("cnpj_digits").alias("cnpj")).distinct().checkpoint()
    labels = keys.withColumn("label", F.col("reg_ans")).checkpoint()
    for _ in range(max_rounds):
        by_cnpj = edges.join(labels, "reg_ans").groupBy("cnpj").agg(F.min("label").alias("label"))
        pulled = edges.join(by_cnpj, "cnpj").groupBy("reg_ans").agg(F.min("label").alias("pulled"))
        step = labels.join(pulled, "reg_ans", "left").select(
            "reg_ans", F.col("label").alias("_old"), F.least("label", F.coalesce("pulled", "label")).alias("label"))
        hop = step.select(F.col("reg_ans").alias("_via"), F.col("label").alias("_next"))
        new = (step.join(hop, step["label"] == hop["_via"], "left")
               .select("reg_ans", F.least("label", F.coalesce("_next", "label")).alias("label"), "_old")
               .withColumn("_moved", F.col("label") < F.col("_old")).drop("_old")
               .checkpoint())
        moved = new.filter("_moved").limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            break
    else:
        raise RuntimeError("identity groups did not converge")
    cnpj_groups = edges.join(labels, "reg_ans").select("cnpj", "label").distinct()
    sizes = (labels.groupBy("label").agg(F.count(F.lit(1)).alias("num_keys"))
             .join(cnpj_groups.groupBy("label").agg(F.count(F.lit(1)).alias("num_cnpjs")), "label", "left"))
    return labels.join(sizes, "label").select(
        "reg_ans", F.col("label").alias("group_id"), F.col("num_keys").cast("bigint"),
        F.coalesce("num_cnpjs", F.lit(0)).cast("bigint").alias("num_cnpjs"))
