"""The approximate distinct counts stay within 5% of the exact ones."""

import pytest
from pyspark.sql import functions as F

from quarterlake.operators import cleaning
from quarterlake.plans import inputs, ledger_reports, stored_reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_operators_estimate(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {r.uf: r for r in stored_reports.approx_state_distribution(spark, root).collect()}
    exact = {r.uf: r for r in stored_reports.state_shares(spark, root).collect()}
    assert set(approx) == set(exact)
    for uf, r in approx.items():
        assert abs(r.num_operadoras_aprox - exact[uf].num_operadoras) <= 0.05 * exact[uf].num_operadoras
        assert r.total_despesas == exact[uf].total_despesas


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_operators_estimate(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {(r.ano, r.trimestre): r for r in ledger_reports.approx_active_operators_by_period(spark, root).collect()}
    claims = cleaning.claim_lines(inputs.ledger(spark, root))
    exact = {(r.ano, r.trimestre): r for r in claims.groupBy("ano", "trimestre").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("reg_ans").alias("k")).collect()}
    assert set(approx) == set(exact)
    for key, r in approx.items():
        assert r.num_lines == exact[key].n
        assert abs(r.num_operadores_aprox - exact[key].k) <= 0.05 * exact[key].k
