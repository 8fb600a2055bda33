"""The Spark SQL reports agree with the DataFrame jobs.

Top growth is written with two opposite row_number windows in SQL and with
min_by / max_by in the DataFrame job; both forms must give the same rows.
"""

import json
from decimal import Decimal

import pytest

from quarterlake.plans import sql_reports, stored_reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_reports_match_jobs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = {}
    for r in sql_reports.sql_reports_run(spark, root).collect():
        out.setdefault(r.report, []).append(json.loads(r.row, parse_float=Decimal))
    growth = sorted((d["razao_social"], d["cnpj"], Decimal(d["despesa_inicial"]), Decimal(d["despesa_final"]),
                     Decimal(d["crescimento_percentual"])) for d in out["top_growth"])
    assert growth == _rows(stored_reports.top_growth(spark, root))
    states = sorted((d["uf"], Decimal(d["total_despesas"]), Decimal(d["media_por_operadora"]), d["num_operadoras"],
                     d["num_registros_trimestrais"]) for d in out["state_distribution"])
    assert states == _rows(stored_reports.state_distribution(spark, root))
    (above,) = out["above_average"]
    job = stored_reports.above_average_operators(spark, root).first()
    assert (above["total_operadoras"], Decimal(above["media_geral_despesas"])) == tuple(job)
