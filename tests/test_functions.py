"""Column expressions on small hand-made rows, odd values included.

All tax ids, keys and amounts here are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from quarterlake.functions.amounts import parse_amount
from quarterlake.functions.keys import operator_key
from quarterlake.functions.periods import period_from_name
from quarterlake.functions.taxid import tax_id_digits, tax_id_reason
from quarterlake.operators.dates import parse_ledger_date
from quarterlake.operators.report import (format_money, format_money_short, format_tax_id, placeholder,
                                          truncate_text)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tax_ids(spark):
    values = ["54.991.211/0001-62", "00000000000191", "11222333000180", "00000000000000", "191", "", None,
              " 54991211000162 ", "5499121100016A2"]
    reasons = _one(spark, values, lambda c: tax_id_reason(tax_id_digits(c)))
    assert reasons == [None, None, "check digit", "repeated digit", "length", "empty", "empty", None, None]


def test_punctuation_never_changes_validity(spark):
    plain = ["54991211000162", "11222333000181", "12345678000195", "11222333000180"]
    punct = [f"{v[:2]}.{v[2:5]}.{v[5:8]}/{v[8:12]}-{v[12:]}" for v in plain]
    def reason(c):
        return tax_id_reason(tax_id_digits(c))
    assert _one(spark, plain, reason) == _one(spark, punct, reason)


def test_amounts(spark):
    values = ["1234.56", "1234,56", "1.234,56", "1.817E+05", " 12 ", "-5", "+7.5e-2", "n/d", "", None, "0",
              "5d", "NaN", "1e400"]
    dot = _one(spark, values, lambda c: parse_amount(c))
    assert dot[:7] == [Decimal("1234.56"), None, None, Decimal("181700"), Decimal("12"), Decimal("-5"),
                       Decimal("0.075")]
    assert dot[7:13] == [None, None, None, Decimal("0"), None, None]
    comma = _one(spark, values[:3], lambda c: parse_amount(c, decimal_comma=True))
    assert comma == [Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56")]


def test_operator_key(spark):
    values = ["041227", " 41227", "41227.0", "000", "nan", "", None, "ABC01", "12.5", "\t00310001 "]
    assert _one(spark, values, operator_key) == ["41227", "41227", "41227", "0", None, None, None, "ABC01",
                                                 "12.5", "310001"]


def test_period_from_name(spark):
    values = ["3T2025.CSV", "3t2025.csv", "5T2025.txt", "notes.pdf", "1T2024_p00_01.csv", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    t, a = period_from_name(F.col("v"))
    got = [tuple(r) for r in df.select(t, a).collect()]
    assert got == [("3T", 2025), (None, None), ("5T", 2025), (None, None), ("1T", 2024), (None, None)]


def test_ledger_dates(spark):
    values = ["2025-07-01", "01/07/2025", "2025-09-30T00:00:00", "0000-00-00", "2025-02-30", None, " 2024-01-01 "]
    got = _one(spark, values, lambda c: F.quarter(parse_ledger_date(c)))
    assert got == [3, 3, 3, None, None, None, 1]


def test_display_columns(spark):
    assert _one(spark, ["54991211000162", "191", None], format_tax_id) == ["54.991.211/0001-62", "191", None]
    money = _one(spark, [1234.5, 0.0, None, 1234567.891, 0.005], format_money, "double")
    nb = "R$\u00a0"
    assert money == [nb + "1.234,50", "R$ 0,00", "R$ 0,00", nb + "1.234.567,89", nb + "0,01"]
    short = _one(spark, [2.5e9, 1234567.0, 1234.0, 12.0, 0.0, None], format_money_short, "double")
    assert short == ["R$ 2.50 bi", "R$ 1.23 mi", "R$ 1.23 mil", "R$ 12.00", "R$ 0", "R$ 0"]
    assert _one(spark, ["x" * 31, "short", None], truncate_text) == ["x" * 30 + "...", "short", ""]
    assert _one(spark, ["SP", "", None], placeholder) == ["SP", "-", "-"]
