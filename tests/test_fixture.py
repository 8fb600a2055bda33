"""A seven-operator fixture carried through consolidation and every stored-fact report.

All names, keys and tax ids here are made up for the test.
"""

from decimal import Decimal

import pytest

from quarterlake.operators import analytics, cleaning, consolidation, facts, loads, registry

REGISTRY = [  # src_row, registro_operadora, cnpj, razao_social, modalidade, uf
    (0, "300713", "54991211000162", "ALFA SAUDE", "Medicina de Grupo", "SP"),
    (1, "300713", "54991211000162", "ALFA ANTIGA", "Medicina de Grupo", "MG"),
    (2, "400001", "92693118000160", "BETA SEGUROS", "Seguradora", "RJ"),
    (3, "400002", "00000000000191", "GAMA ODONTO", "Odontologia", None),
    (4, "400003", "11222333000180", "DELTA VIDA", "Cooperativa", "SP"),
    (5, "400004", "11222333000181", "EPSILON MED", "Cooperativa", "SP"),
    (6, "400005", "12345678000195", "ZETA PLANOS", "Autogestao", "BA"),
]
LEDGER = [  # file, reg_ans, descricao, vl_saldo_final
    ("1T2025.csv", "300713", "EVENTOS CONHECIDOS", "600.00"),
    ("1T2025.csv", "300713", "Sinistros a liquidar", "21.00"),
    ("1T2025.csv", "300713", "EVENTOS (ESTORNO)", "-100.00"),
    ("1T2025.csv", "400001", "SINISTROS", "50000.00"),
    ("2T2025.csv", "300713", "EVENTOS", "3291.00"),
    ("2T2025.csv", "400001", "SINISTROS", "1234,56"),
    ("2T2025.csv", "400002", "EVENTOS", "1000.00"),
    ("3T2025.csv", "300713", "EVENTOS", "23670.00"),
    ("3T2025.csv", "400001", "SINISTROS", "40000.00"),
    ("3T2025.csv", "400002", "EVENTOS", "1500.00"),
    ("3T2025.csv", "400003", "EVENTOS", "700.00"),
    ("3T2025.csv", "400004", "EVENTOS", "918.00"),
    ("3T2025.csv", "999999", "EVENTOS", "800.00"),
    ("3T2025.csv", "400005", "DESPESAS ADMINISTRATIVAS", "5000.00"),
    ("3T2025.csv", "400005", None, "10.00"),
]


@pytest.fixture(scope="module")
def built(spark):
    raw = spark.createDataFrame(REGISTRY, "src_row bigint, registro_operadora string, cnpj string, "
                                          "razao_social string, modalidade string, uf string")
    lines = spark.createDataFrame(
        [(f, i + 2, "2025-01-01 00:00:00", "2025-01-01", k, "41", d, "0", v) for i, (f, k, d, v) in enumerate(LEDGER)],
        "file_name string, line_no bigint, received_at string, data string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")
    totals = cleaning.quarterly_totals(cleaning.claim_lines(lines))
    facts_df = consolidation.consolidate(totals, raw)
    dim = registry.operator_registry(raw)
    stored = loads.stamp_rows(facts_df).drop("reg_ans")
    current = facts.current_facts(stored, registry.registry_cnpjs(raw))
    return {"raw": raw, "lines": lines, "facts": facts_df, "dim": dim, "current": current}


def test_cleaning_counts(built):
    got = {r.metric: r.n for r in consolidation.cleaning_counts(built["lines"], built["raw"]).collect()}
    assert got == {"lines_read": 15, "claim_lines": 13, "blank_key": 0, "not_positive": 2, "unparseable": 1,
                   "operator_quarters": 10, "unmatched": 1, "empty_tax_id": 0, "invalid_tax_id": 1, "facts": 8}


def test_overview(built):
    r = analytics.overview(built["current"], built["dim"]).first()
    assert (r.total_operadoras, r.total_despesas, r.media_despesas, r.total_registros) == (
        6, Decimal("121000.00"), 15125.0, 8)


def test_top_growth(built):
    rows = [(r.razao_social, r.despesa_inicial, r.despesa_final, r.crescimento_percentual)
            for r in analytics.top_growth(built["current"]).collect()]
    assert rows == [("ALFA SAUDE", Decimal("621.00"), Decimal("23670.00"), Decimal("3711.59")),
                    ("GAMA ODONTO", Decimal("1000.00"), Decimal("1500.00"), Decimal("50.00")),
                    ("BETA SEGUROS", Decimal("50000.00"), Decimal("40000.00"), Decimal("-20.00"))]


def test_state_distribution_and_shares(built):
    dist = [tuple(r) for r in analytics.state_distribution(built["current"], built["dim"]).collect()]
    assert dist == [("RJ", Decimal("90000.00"), Decimal("45000.00"), 1, 2),
                    ("SP", Decimal("28500.00"), Decimal("7125.00"), 2, 4)]
    shares = [(r.uf, r.percentual) for r in analytics.state_shares(built["current"], built["dim"]).collect()]
    assert shares == [("RJ", 74.38), ("SP", 23.55)]


def test_above_average(built):
    r = analytics.above_average_count(built["current"]).first()
    assert (r.total_operadoras, r.media_geral_despesas) == (1, Decimal("15125.00"))


def test_summary_and_aggregate(built):
    summary = {(r.razao_social, r.uf): (r.total_despesas, r.media_despesas, r.desvio_padrao, r.num_registros)
               for r in analytics.summary_table(built["current"], built["dim"]).collect()}
    assert summary == {
        ("BETA SEGUROS", "RJ"): (Decimal("90000.00"), Decimal("45000.00"), Decimal("7071.07"), 2),
        ("ALFA SAUDE", "SP"): (Decimal("27582.00"), Decimal("9194.00"), Decimal("12607.46"), 3),
        ("GAMA ODONTO", "N/A"): (Decimal("2500.00"), Decimal("1250.00"), Decimal("353.55"), 2),
        ("EPSILON MED", "SP"): (Decimal("918.00"), Decimal("918.00"), None, 1)}
    agg = consolidation.aggregate_by_name_state(consolidation.enrich(built["facts"], built["dim"])).collect()
    assert [(r.razao_social, r.uf, r.num_registros, round(r.desvio_padrao, 2)) for r in agg] == [
        ("BETA SEGUROS", "RJ", 2, 7071.07), ("ALFA SAUDE", "SP", 3, 12607.46), ("EPSILON MED", "SP", 1, 0.0)]


def test_rejects_plus_facts_equal_totals(built):
    totals = cleaning.quarterly_totals(cleaning.claim_lines(built["lines"]))
    rejects = consolidation.consolidation_rejects(totals, built["raw"]).collect()
    assert sorted((r.reg_ans, r.reason) for r in rejects) == [("400003", "invalid tax id"), ("999999", "unmatched")]
    assert len(rejects) + built["facts"].count() == totals.count()


def test_empty_facts(built, spark):
    empty = built["current"].limit(0)
    assert tuple(analytics.above_average_count(empty).first()) == (0, None)
    r = analytics.overview(empty, built["dim"]).first()
    assert (r.total_despesas, r.media_despesas, r.total_registros) == (Decimal("0.00"), 0.0, 0)
    assert analytics.top_growth(empty).count() == 0
    doc = analytics.statistics_document(empty, built["dim"]).first()
    assert doc.top_operadoras == [] and doc.distribuicao_uf == []


def test_reversal_lines(built):
    got = [tuple(r) for r in cleaning.reversal_lines(built["lines"]).collect()]
    assert sorted(got) == [("300713", "1T", 2025, 1, 0, 1, Decimal("-100.00")),
                           ("400001", "2T", 2025, 1, 1, 0, Decimal("0.00"))]


def test_decimal_comma_keeps_comma_amounts(built):
    totals = cleaning.quarterly_totals(cleaning.claim_lines(built["lines"], decimal_comma=True))
    facts_df = consolidation.consolidate(totals, built["raw"])
    beta = {(r.trimestre, r.valor_despesas) for r in facts_df.filter("reg_ans = '400001'").collect()}
    assert beta == {("1T", Decimal("50000.00")), ("2T", Decimal("1234.56")), ("3T", Decimal("40000.00"))}
    counts = {r.metric: r.n for r in consolidation.cleaning_counts(built["lines"], built["raw"], True).collect()}
    assert (counts["not_positive"], counts["unparseable"], counts["facts"]) == (1, 0, 9)
