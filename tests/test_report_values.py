"""Reports over a handful of made-up facts, against values worked out by hand."""
from decimal import Decimal as D

import pytest

from quarterlake.operators import analytics, facts


@pytest.fixture(scope="module")
def current(spark):
    rows = [(1, "a", "A", "1T", 2024, D("10.00")), (2, "a", "A", "3T", 2024, D("30.00")),
            (3, "b", "B", "1T", 2024, D("5.01")), (4, "c", "C", "3T", 2024, D("30.00"))]
    return spark.createDataFrame(rows, "id bigint, cnpj string, razao_social string, trimestre string, ano int, "
                                       "valor_despesas decimal(15,2)")


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("a", "SP", "m"), ("b", "RJ", None)], "cnpj string, uf string, modalidade string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_totals(current, registry):
    assert _rows(analytics.period_totals(current)) == [
        (2024, "1T", D("15.01"), 2, 2, D("7.51")), (2024, "3T", D("60.00"), 2, 2, D("30.00"))]
    assert _rows(analytics.quarterly_state_totals(current, registry)) == [
        (2024, "1T", "RJ", D("5.01"), 1, 1), (2024, "1T", "SP", D("10.00"), 1, 1), (2024, "3T", "SP", D("30.00"), 1, 1)]
    assert _rows(analytics.modality_totals(current, registry)) == [
        ("m", D("40.00"), 1, 2, 53.33), (None, D("35.01"), 2, 2, 46.67)]


def test_ranks(current, registry):
    assert _rows(analytics.rank_by_quarter(current)) == [
        (2024, "1T", 1, "a", "A", D("10.00")), (2024, "1T", 2, "b", "B", D("5.01")),
        (2024, "3T", 1, "a", "A", D("30.00")), (2024, "3T", 2, "c", "C", D("30.00"))]
    assert _rows(analytics.top_operators(current, registry)) == [
        (1, "a", "A", D("40.00"), "SP"), (2, "c", "C", D("30.00"), None), (3, "b", "B", D("5.01"), "RJ")]


def test_gaps_and_repeated_keys(current):
    assert _rows(facts.missing_quarters(current)) == [("a", 1, ["20242T"])]
    assert _rows(facts.duplicate_keys(current.union(current.where("id = 3").selectExpr("id + 6", "* except (id)")))) == [
        ("b", 2024, "1T", 2, [3, 9])]
