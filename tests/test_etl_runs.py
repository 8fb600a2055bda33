"""End-to-end runs: every output, failure before any write, identical reruns.

Uses the made-up fixture and archive of the neighbouring tests.
"""

import os

import pytest

from quarterlake.plans import etl_runs
from quarterlake.sources import outputs
from test_archives import make_archive
from test_fixture import LEDGER, REGISTRY


def _inputs(spark):
    raw = spark.createDataFrame(REGISTRY, "src_row bigint, registro_operadora string, cnpj string, "
                                          "razao_social string, modalidade string, uf string")
    lines = spark.createDataFrame(
        [(f, i + 2, None, None, k, "41", d, None, v) for i, (f, k, d, v) in enumerate(LEDGER)],
        "file_name string, line_no bigint, received_at timestamp, data string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")
    return lines, raw


def test_ledger_run_writes_all_outputs(spark, scratch):
    lines, raw = _inputs(spark)
    folder = etl_runs.run_ledger_etl(spark, lines, raw, scratch)
    for name in ["consolidated", "consolidated_gzip", "registry", "enriched", "aggregated",
                 "rejected_operator_quarters", "cleaning_counts"]:
        assert os.path.isdir(f"{folder}/{name}"), name
    assert any(f.endswith(".gz") for f in os.listdir(f"{folder}/consolidated_gzip"))
    facts = etl_runs.read_consolidated(spark, folder)
    assert facts.count() == 8
    assert spark.read.parquet(f"{folder}/rejected_operator_quarters").count() == 2
    again = etl_runs.run_ledger_etl(spark, lines, raw, scratch)
    assert again != folder and outputs.latest_run(spark, scratch) == again
    assert sorted(etl_runs.read_consolidated(spark, again).collect()) == sorted(facts.collect())


def test_ledger_run_without_valid_facts_writes_nothing(spark, scratch):
    lines, raw = _inputs(spark)
    with pytest.raises(etl_runs.EmptyStageError):
        etl_runs.run_ledger_etl(spark, lines.filter("reg_ans = '999999'"), raw, scratch)
    assert not os.path.exists(f"{scratch}/runs") and outputs.latest_run(spark, scratch) is None


def test_quarterly_run_from_archives(spark, scratch):
    _, raw = _inputs(spark)
    reg = spark.createDataFrame(
        [(0, "310001", "54991211000162", "ALFA SAUDE", "m", "SP"), (1, "310005", "92693118000160", "BETA", "m", "RJ"),
         (2, "310008", "00000000000191", "GAMA", "m", None)], raw.schema)
    fetched = spark.createDataFrame([(1, "1T2025.zip", make_archive())],
                                    "archive_id bigint, archive_name string, content binary")
    folder = etl_runs.run_quarterly_etl(spark, fetched, reg, scratch)
    agg = {(r.razao_social, r.uf): (str(r.total_despesas), r.num_registros)
           for r in etl_runs.read_aggregated(spark, folder).collect()}
    # 310001 in 1T2025: 100.50 + 40 (csv) + 1500.25 (workbook); its 2T2025 amount column is
    # VALOR_ORIGINAL, which holds -5, so that quarter has no positive line.
    assert agg == {("ALFA SAUDE", "SP"): ("1640.75", 1), ("BETA", "RJ"): ("11.00", 1)}
    skipped = spark.read.parquet(f"{folder}/skipped_members").count()
    assert skipped == 4
    empty = fetched.limit(0)
    with pytest.raises(etl_runs.EmptyStageError):
        etl_runs.run_quarterly_etl(spark, empty, reg, f"{scratch}/other")
    assert not os.path.exists(f"{scratch}/other")


def test_registry_csv_reader(spark, scratch):
    # Made-up registry file, headed as filed, with the other spelling of the key header.
    text = ("Registro_ANS ; CNPJ;Razao_Social;UF\n"
            "300713;54.991.211/0001-62;ALFA SAUDE;SP\n"
            "300713;54991211000162;ALFA ANTIGA;MG\n"
            '400001;92693118000160;"BETA; SEGUROS";RJ\n')
    path = f"{scratch}/registro.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    from quarterlake.sources.files import read_registry_csv
    rows = read_registry_csv(spark, path).orderBy("src_row").collect()
    assert [(r.src_row, r.registro_operadora, r.razao_social, r.uf, r.modalidade) for r in rows] == [
        (0, "300713", "ALFA SAUDE", "SP", None), (1, "300713", "ALFA ANTIGA", "MG", None),
        (2, "400001", "BETA; SEGUROS", "RJ", None)]
