"""Loads and upkeep of the stored tables, and comparisons against them.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``): each run writes a fresh folder there and publishes it
only when complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators import analytics, facts, loads, registry
from quarterlake.operators.identity import identity_groups
from quarterlake.operators.ranking import dense_ids
from quarterlake.plans import inputs
from quarterlake.session import ensure_checkpoint_dir, new_run_dir
from quarterlake.sources import files, outputs


def stamp_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated facts with dense ids in load order and one load time."""
    return loads.stamp_rows(inputs.consolidated(spark, root))


def store_operator_registry(spark: SparkSession, raw_registry: DataFrame, out: str) -> str:
    """Validate and store the registry; returns the published run folder."""
    ensure_checkpoint_dir(spark)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    stored, bad = loads.registry_load(registry.operator_registry(raw_registry))
    stored = stored.checkpoint()
    outputs.write_parquet(bad, f"{folder}/quarantine")
    outputs.write_parquet(stored, f"{folder}/operadoras_cadastro")
    outputs.publish(spark, out, run_id)
    return folder


def load_operator_registry(spark: SparkSession, root: str) -> DataFrame:
    folder = store_operator_registry(spark, inputs.raw_registry(spark, root), new_run_dir(spark, "registry"))
    return spark.read.parquet(f"{folder}/operadoras_cadastro")


FACT_SCHEMA = ("id bigint, cnpj string, razao_social string, trimestre string, ano int, "
               "valor_despesas decimal(15,2), created_at timestamp")
MANIFEST_SCHEMA = "ano int, trimestre string, path string"


def _manifest(spark: SparkSession, table: str) -> DataFrame | None:
    """For every period of the newest published version, the folder of the load that wrote it; or None."""
    folder = outputs.latest_run(spark, table)
    if folder is None:
        return None
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/_manifest")


def read_facts(spark: SparkSession, table: str, periods: list[tuple[int, str]] | None = None) -> DataFrame:
    """The stored expense table as of its newest published load, optionally only some periods.

    Only the manifest (one row per period) reaches the driver. Each load's folder is
    partitioned by ano and trimestre, so filters on them skip whole folders.
    """
    manifest = _manifest(spark, table)
    by_load: dict[str, list[Column]] = {}
    for r in manifest.collect() if manifest is not None else []:
        if periods is None or (r.ano, r.trimestre) in periods:
            by_load.setdefault(r.path, []).append(F.col("ano").eqNullSafe(F.lit(r.ano)) & F.col("trimestre").eqNullSafe(F.lit(r.trimestre)))
    if not by_load:
        return spark.createDataFrame([], FACT_SCHEMA)
    loads_ = [spark.read.schema(FACT_SCHEMA).parquet(path).filter(reduce(Column.__or__, live)).select(*facts.FACT_COLUMNS)
              for path, live in sorted(by_load.items())]
    return reduce(DataFrame.unionByName, loads_)


def store_expense_facts(spark: SparkSession, initial: DataFrame, new_facts: DataFrame,
                        registry_cnpjs: DataFrame, table: str) -> str:
    """Merge new facts into the stored table at ``table`` and publish the new version.

    The current table is the newest published version, or ``initial`` when the
    table has none yet. Validation (column rules, repeated keys, registry
    references) runs before anything is written; quarantined facts are written
    with their reason. Only the periods the load touches are written, partitioned by
    ano and trimestre; the version's manifest points every other period at the folder of
    the version that last wrote it. An empty trimestre is stored as NULL. A failed load publishes nothing, so readers
    keep the previous version and a rerun starts from it. A load also fails when
    another one was published while it ran, since it would hide that one's facts.
    """
    ensure_checkpoint_dir(spark)
    version = outputs.next_version(spark, table)
    previous = _manifest(spark, table)
    current = read_facts(spark, table) if previous is not None else initial
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(table, run_id)
    to_load, quarantined = loads.validate_new_facts(new_facts, registry_cnpjs)
    to_load = to_load.checkpoint()
    first_id = (current.agg(F.max("id")).first()[0] or 0) + 1
    merged, new_rows = loads.merge_facts(current, to_load, first_id)
    if previous is None:
        touched = merged
    else:
        touched = merged.join(new_rows.select("ano", "trimestre").distinct(), ["ano", "trimestre"], "left_semi")
    outputs.write_parquet(quarantined, f"{folder}/quarantine")
    outputs.write_parquet(touched.select(*facts.FACT_COLUMNS).hint("rebalance", "ano", "trimestre"), f"{folder}/data", ["ano", "trimestre"])
    # Periods are few: years times quarters.
    written = spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/data").select("ano", "trimestre").distinct().collect()
    entries = {(r.ano, r.trimestre): f"{folder}/data" for r in written}
    if previous is not None:
        for r in previous.collect():
            entries.setdefault((r.ano, r.trimestre), r.path)
    manifest = spark.createDataFrame([(a, t, p) for (a, t), p in entries.items()], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.json(f"{folder}/_manifest")
    outputs.publish(spark, table, run_id, version)
    return folder


def load_expense_facts(spark: SparkSession, root: str) -> DataFrame:
    raw = inputs.raw_registry(spark, root)
    table = new_run_dir(spark, "expense_facts")
    store_expense_facts(spark, inputs.stored_facts(spark, root), inputs.consolidated(spark, root),
                        registry.registry_cnpjs(raw), table)
    return read_facts(spark, table)


STAGED_REGISTRY = "cnpj string, registro_ans string, razao_social string, modalidade string, uf string"
STAGED_FACTS = "CNPJ string, RazaoSocial string, Trimestre string, Ano int, ValorDespesas decimal(15,2)"


def load_stage_files(spark: SparkSession, registry_file: str, facts_file: str, out: str) -> str:
    """Fill the three stored tables from the stage files of a run; returns the version's folder.

    Both files are headed, comma-separated UTF-8. Text that is no number in ``Ano`` or
    ``ValorDespesas`` fails the load before anything is written. Registry rows that break a
    column rule, have no tax id or repeat one, and facts that break one, repeat a key or name an unknown
    tax id, are quarantined with the reason. The registry, the expenses, their summary, both
    quarantines and the tables' row counts become visible together, as one version.
    """
    ensure_checkpoint_dir(spark)
    version = outputs.next_version(spark, out)
    staged = files.read_typed_csv(spark, facts_file, STAGED_FACTS).toDF("cnpj", "razao_social", "trimestre", "ano", "valor_despesas").checkpoint()
    dim = files.read_typed_csv(spark, registry_file, STAGED_REGISTRY).withColumn("src_row", F.monotonically_increasing_id()).checkpoint()
    first = dim.filter(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(F.min("src_row").alias("src_row"))
    stored, bad = loads.registry_load(dim.join(first, "src_row", "left_semi"))
    why = F.when(F.col("cnpj").isNull(), F.lit("no tax id")).otherwise(F.lit("repeated tax id"))
    repeated = dim.join(first, "src_row", "left_anti").withColumn("rules", F.array(why))
    good, quarantined = loads.validate_new_facts(staged, stored.select("cnpj"))
    loaded = dense_ids(good, [F.col(c) for c in facts.FACT_KEY]).withColumn("created_at", loads.load_time()).select(*facts.FACT_COLUMNS)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    tables = {"operadoras_cadastro": stored, "despesas_consolidadas": loaded}
    for name, df in tables.items():
        outputs.write_parquet(df, f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")
    outputs.write_parquet(analytics.summary_table(tables["despesas_consolidadas"], tables["operadoras_cadastro"]), f"{folder}/despesas_agregadas")
    tables["despesas_agregadas"] = spark.read.parquet(f"{folder}/despesas_agregadas")
    outputs.write_parquet(bad.unionByName(repeated), f"{folder}/quarantined_operators")
    outputs.write_parquet(quarantined, f"{folder}/quarantined_facts")
    outputs.write_parquet(reduce(DataFrame.unionByName, [_row_count(df, name) for name, df in tables.items()]), f"{folder}/row_counts")
    outputs.publish(spark, out, run_id, version)
    return folder


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias("tabela"), "registros")


def summary_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.summary_table(inputs.current_facts(spark, root), inputs.operator_registry(spark, root))


def store_summary_table(spark: SparkSession, summary: DataFrame, out: str) -> str:
    """Write the summary as a new published version that replaces the previous one for readers."""
    ensure_checkpoint_dir(spark)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    outputs.write_parquet(summary, f"{folder}/despesas_agregadas")
    outputs.publish(spark, out, run_id)
    return folder


def summary_table(spark: SparkSession, root: str) -> DataFrame:
    folder = store_summary_table(spark, summary_rows(spark, root), new_run_dir(spark, "summary"))
    return spark.read.parquet(f"{folder}/despesas_agregadas")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three stored tables after a load."""
    raw = inputs.raw_registry(spark, root)
    stored_registry, _ = loads.registry_load(registry.operator_registry(raw))
    to_load, _ = loads.validate_new_facts(inputs.consolidated(spark, root), registry.registry_cnpjs(raw))
    stored = inputs.stored_facts(spark, root)
    first_id = (stored.agg(F.max("id")).first()[0] or 0) + 1
    merged, _ = loads.merge_facts(stored, to_load, first_id)
    summary = summary_rows(spark, root)

    return (_row_count(stored_registry, "operadoras_cadastro").unionByName(_row_count(merged, "despesas_consolidadas"))
            .unionByName(_row_count(summary, "despesas_agregadas")))


def cascade_delete(spark: SparkSession, stored: DataFrame, registry_dim: DataFrame, deleted: DataFrame,
                   out: str) -> str:
    """Write the registry and facts without the deleted operators as a new version."""
    ensure_checkpoint_dir(spark)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    new_registry, new_facts = facts.delete_operators(stored, registry_dim, deleted)
    outputs.write_parquet(new_registry, f"{folder}/operadoras_cadastro")
    outputs.write_parquet(new_facts, f"{folder}/despesas_consolidadas")
    outputs.publish(spark, out, run_id)
    return folder


def cascade_delete_operators(spark: SparkSession, root: str) -> DataFrame:
    """Deletes the operators whose state is 'XX' by default."""
    dim = inputs.operator_registry(spark, root)
    folder = cascade_delete(spark, inputs.stored_facts(spark, root), dim,
                            dim.filter(F.col("uf") == "XX").select("cnpj"), new_run_dir(spark, "cascade_delete"))
    return spark.read.parquet(f"{folder}/despesas_consolidadas")


def cascade_rekey(spark: SparkSession, stored: DataFrame, registry_dim: DataFrame, mapping: DataFrame,
                  out: str) -> str:
    """Write rekeyed facts and registry, and the key duplicates the change creates."""
    ensure_checkpoint_dir(spark)
    run_id = outputs.new_run_id()
    folder = outputs.run_folder(out, run_id)
    mapping = mapping.checkpoint()
    new_facts = facts.rekey(stored, mapping)
    new_registry = facts.rekey(registry_dim, mapping)
    outputs.write_parquet(new_facts, f"{folder}/despesas_consolidadas")
    outputs.write_parquet(new_registry, f"{folder}/operadoras_cadastro")
    outputs.write_parquet(facts.new_duplicates(stored, new_facts, facts.FACT_KEY), f"{folder}/fact_key_duplicates")
    outputs.write_parquet(facts.new_duplicates(registry_dim, new_registry, ["cnpj"]),
                          f"{folder}/registry_key_duplicates")
    outputs.publish(spark, out, run_id)
    return folder


def cascade_rekey_operators(spark: SparkSession, root: str) -> DataFrame:
    """Pads tax ids that lost their leading zeros, in facts and registry alike."""
    stored = inputs.stored_facts(spark, root)
    folder = cascade_rekey(spark, stored, inputs.operator_registry(spark, root), facts.zero_padding_mapping(stored),
                           new_run_dir(spark, "cascade_rekey"))
    return spark.read.parquet(f"{folder}/despesas_consolidadas")


def operator_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity_groups(inputs.raw_registry(spark, root))


def ledger_vs_stored(stored_current: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Key-by-key comparison of freshly consolidated facts with the stored ones."""
    key = facts.FACT_KEY
    ledger = (consolidated.filter(F.col("trimestre").isNotNull() & F.col("ano").isNotNull())
              .groupBy(*key).agg(F.sum("valor_despesas").cast("decimal(20,2)").alias("ledger_value")))
    periods = ledger.select("ano", "trimestre").distinct()
    stored = stored_current.join(periods, ["ano", "trimestre"], "left_semi").select(
        *key, F.col("valor_despesas").alias("stored_value"))
    both = stored.join(ledger, key, "full_outer")
    status = (F.when(F.col("stored_value").isNull(), F.lit("new"))
              .when(F.col("ledger_value").isNull(), F.lit("missing"))
              .when(F.col("stored_value") != F.col("ledger_value"), F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.select("cnpj", "ano", "trimestre", "stored_value", "ledger_value", status.alias("status"))


def loaded_vs_ledger_diff(spark: SparkSession, root: str) -> DataFrame:
    return ledger_vs_stored(inputs.current_facts(spark, root), inputs.consolidated(spark, root))


