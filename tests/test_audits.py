"""Audits of stored expenses and ledgers, worked out by hand. All names and numbers are made up for the tests."""
import datetime as dt
from decimal import Decimal

from quarterlake.operators import audits, history

FACTS = "id long, cnpj string, razao_social string, trimestre string, ano int, valor_despesas decimal(15,2), created_at timestamp"


def facts(spark, rows):
    return spark.createDataFrame([(i, c, n, q, y, Decimal(v), None) for i, c, n, q, y, v in rows], FACTS)


def test_balance_breaks(spark):
    def line(file, no, opening, closing, key="7", account="1"):
        return (file, no, key, account, opening, closing)
    rows = [line("4T2024.csv", 1, "0", "1.234,56"), line("4T2024.csv", 1, "0", "1.234,56"),       # a copy counts once
            line("1T2025.csv", 1, "1234.56", "-10", "007"), line("1T2025_b.csv", 1, "n/d", "5", "7.0"),  # two files, other spellings
            line("2T2025.csv", 1, "-5.004", "3"), line("4T2025.csv", 1, "9", "9"),                 # 3T is missing
            line("2T2025.csv", 2, "-5,01", "3", account="2"), line("1T2025.csv", 2, "", "-5,00", account="2"),
            line("5T2025.csv", 1, "8", "8"), line("x.csv", 1, "8", "8"), line("3T2025.csv", 2, "1", "1", "nan")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, reg_ans string, cd_conta_contabil string, vl_saldo_inicial string, vl_saldo_final string")
    got = [tuple(r) for r in audits.balance_breaks(df).collect()]
    assert got == [("7", "2", 2025, "1T", Decimal("-5.00"), Decimal("-5.01"), Decimal("-0.01"))]
    assert audits.balance_breaks(df.limit(0)).count() == 0


def test_suspect_expenses_use_an_exact_median(spark):
    rows = [(i, "a", "A", q, 2024, v) for i, (q, v) in enumerate([("1T", "10"), ("2T", "10.01"), ("3T", "30.02"), ("4T", "3.34")])]
    rows += [(10 + i, "b", "B", q, 2024, v) for i, (q, v) in enumerate([("1T", "1"), ("2T", "1"), ("3T", "900")])]
    rows += [(20 + i, "c", "C", q, y, v) for i, (q, y, v) in enumerate(
        [("1T", 2024, "6"), ("2T", 2024, "6"), ("3T", 2024, "18"), ("4T", 2024, "2"), ("1T", 2025, "17.99")])]
    got = {r.id: (r.mediana, r.ratio) for r in audits.suspect_expenses(facts(spark, rows)).collect()}
    # a: the median is 10.005, so 30.02 is above three times it and 3.34 above a third; b has too few quarters.
    assert got.keys() == {2, 22, 23}
    assert got[2][0] == Decimal("10.005") and got[22] == (Decimal(6), 3.0)
    scaled = facts(spark, [(*r[:5], str(Decimal(r[5]) * 7)) for r in rows])
    assert {r.id for r in audits.suspect_expenses(scaled).collect()} == got.keys()


def test_orphan_repairs(spark):
    registry = spark.createDataFrame([("00000000000191", "Saúde & Vida S/A"), ("11111111000101", "Boa"), ("22222222000101", "Dupla"),
                                      ("22222222000202", "DUPLA."), ("33333333000101", None)], "cnpj string, razao_social string")
    rows = [(1, "191", "Boa", "1T", 2024, "1"), (2, "11111111999999", "saude vida s a", "1T", 2024, "1"), (3, "22222222999999", "Dupla", "1T", 2024, "1"),
            (4, "99999999999999", " SAÚDE--VIDA, S.A", "1T", 2024, "1"), (5, "x", None, "1T", 2024, "1"), (6, "11111111000101", "Boa", "1T", 2024, "1"),
            (7, "192", "bóa!", "1T", 2024, "1"), (8, "33333333000101\n", "..", "1T", 2024, "1")]
    got = {r.id: (r.repaired_cnpj, r.rule) for r in audits.orphan_repairs(facts(spark, rows), registry).collect()}
    assert got == {1: ("00000000000191", "zeros"), 2: ("11111111000101", "company"), 3: (None, None), 4: ("00000000000191", "name"),
                   5: (None, None), 7: ("11111111000101", "name"), 8: (None, None)}


def test_facts_as_registered_look_back_only(spark):
    day = dt.date
    files = [(1, day(2024, 3, 31), "1-2", "Old", "m", " sp "), (2, day(2024, 3, 31), "12", "Second row", "m", "RJ"), (3, day(2024, 7, 1), "12", "New", "n", ""),
             (4, day(2024, 10, 1), "99", "Other", "n", "MG"), (5, day(2024, 10, 1), None, "None", "n", "MG")]
    snapshots = spark.createDataFrame(files, "line_id long, file_date date, cnpj string, razao_social string, modalidade string, uf string")
    rows = [(i, "12", "x", q, y, "1") for i, (q, y) in enumerate([("4T", 2023), ("1T", 2024), ("2T", 2024), ("3T", 2024), ("4T", 2024)])]
    read = lambda s: {r.id: (r.file_date, r.listed, r.razao_social, r.uf) for r in history.facts_as_registered(facts(spark, rows), s).collect()}
    want = {0: (None, False, None, None), 1: (day(2024, 3, 31), True, "Old", "SP"), 2: (day(2024, 3, 31), True, "Old", "SP"),
            3: (day(2024, 7, 1), True, "New", None), 4: (day(2024, 10, 1), False, None, None)}
    assert read(snapshots) == want
    newest = snapshots.where("file_date < date'2024-10-01'")
    assert {k: v for k, v in read(newest).items() if k < 4} == {k: v for k, v in want.items() if k < 4}
    assert all(v == (None, False, None, None) for v in read(snapshots.limit(0)).values())


LEDGER = "file_name string, line_no long, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_final string"


def test_loss_ratios_count_subtotals_once(spark):
    rows = [("1T2025.csv", 1, "07", "41", "Eventos", "100"), ("1T2025.csv", 2, "7", "411", "EVENTO x", "60"), ("1T2025.csv", 3, "7", "4119", "evento", "1"),
            ("1T2025.csv", 4, "7", "42", "sinistro", "-0,005"), ("1T2025.csv", 4, "7", "42", "sinistro", "-0,005"), ("1T2025.csv", 5, "7", "", "evento", "5"),
            ("1T2025_b.csv", 1, "7", "3111", None, "1.000,00"), ("1T2025.csv", 6, "7", "31112", "x", "9"), ("1T2025.csv", 7, "7", "3112", "x", "n/d"),
            ("2T2025.csv", 1, "7", "3111", "x", "-4"), ("2T2025.csv", 2, "7", "1", "evento", "4"), ("3T2025.csv", 1, "7", "1", "evento", "4"),
            ("5T2025.csv", 1, "7", "1", "evento", "4"), ("3T2025.csv", 2, "nan", "1", "evento", "4"), ("3T2025.csv", 3, "8", "5", "x", "4")]
    got = {(r.reg_ans, r.trimestre): (r.claims, r.premiums, r.ratio) for r in audits.loss_ratios(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {("7", "1T"): (Decimal("105.00"), Decimal("1000.00"), 0.105), ("7", "2T"): (Decimal(4), Decimal(-4), None), ("7", "3T"): (Decimal(4), None, None)}


def test_non_filers_by_hand(spark):
    lines = spark.createDataFrame([("4T2023.csv", "2"), ("1T2024.csv", " 01"), ("2T2024.csv", "2.0"), ("3T2024.csv", None), ("x.csv", "1")], "file_name string, reg_ans string")
    day = dt.date
    snapshots = spark.createDataFrame([(1, day(2024, 3, 31), "1", "One"), (3, day(2024, 3, 31), "02", "later"), (2, day(2024, 3, 31), "2", None),
                                       (4, day(2024, 9, 1), "3", "Three"), (5, day(2024, 9, 1), "nan", "x")],
                                      "line_id long, file_date date, registro_operadora string, razao_social string")
    got = {(r.ano, r.trimestre, r.reg_ans, r.razao_social, r.last_filed) for r in audits.non_filers(lines, snapshots).collect()}
    assert got == {(2024, "1T", "2", None, "20234T"), (2024, "2T", "1", "One", "20241T"), (2024, "3T", "3", "Three", None)}
