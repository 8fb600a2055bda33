"""The three stored-table reports written as Spark SQL.

The current facts and the registry dimension are registered as the temporary
views ``despesas_consolidadas`` and ``operadoras_cadastro``; each report is one
SQL statement in ``spark_sql/`` planned by Catalyst like any DataFrame job.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.plans import inputs

_DIR = Path(__file__).with_name("spark_sql")
REPORTS = ["top_growth", "state_distribution", "above_average"]


def report_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def run_reports(spark: SparkSession, current: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    current.createOrReplaceTempView("despesas_consolidadas")
    registry.createOrReplaceTempView("operadoras_cadastro")
    return {name: spark.sql(report_sql(name)) for name in REPORTS}


def sql_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """All three reports as (report, row, JSON of the row's columns)."""
    results = run_reports(spark, inputs.current_facts(spark, root), inputs.operator_registry(spark, root))
    out = None
    for name, df in results.items():
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
