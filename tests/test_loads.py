"""Loads, merges, cascades and serial ids on small tables made up for the test."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from quarterlake.operators import facts, loads
from quarterlake.operators.identity import identity_groups
from quarterlake.plans import table_loads
from quarterlake.sources import outputs

FACTS_SCHEMA = ("id bigint, cnpj string, razao_social string, trimestre string, ano int, "
                "valor_despesas decimal(15,2), created_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def _stored(spark):
    rows = [(1, "11111111000191", "A", "1T", 2024, Decimal("10.00"), T0),
            (2, "11111111000191", "A", "2T", 2024, Decimal("20.00"), T0),
            (3, "11111111000191", "A", "2T", 2024, Decimal("21.00"), T0),   # a rerun's copy
            (4, "2222222000100", "B", "1T", 2024, Decimal("5.00"), T0),     # lost leading zero
            (5, "33333333000133", "C", "5T", 2019, Decimal("-1.00"), T0)]   # breaks rules
    return spark.createDataFrame(rows, FACTS_SCHEMA)


def _new(spark):
    rows = [("r1", "11111111000191", "A", "2T", 2024, Decimal("99.00")),
            ("r2", "44444444000144", "D", "2T", 2024, Decimal("7.00")),
            ("r3", "55555555000155", "E", "2T", 2024, Decimal("1.00")),   # repeated key
            ("r4", "55555555000155", "E", "2T", 2024, Decimal("2.00")),
            ("r5", "66666666000166", "F", None, None, Decimal("3.00")),    # no period
            ("r6", "77777777000177", "G", "3T", 2024, Decimal("4.00"))]   # unregistered
    return spark.createDataFrame(rows, "reg_ans string, cnpj string, razao_social string, trimestre string, "
                                       "ano int, valor_despesas decimal(15,2)")


def _cnpjs(spark):
    return spark.createDataFrame([(c,) for c in ["11111111000191", "44444444000144", "55555555000155",
                                                 "66666666000166", "02222222000100"]], "cnpj string")


def test_validate_and_merge(spark):
    to_load, quarantined = loads.validate_new_facts(_new(spark), _cnpjs(spark))
    assert sorted((r.reg_ans, r.reason) for r in quarantined.collect()) == [
        ("r3", "repeated key"), ("r4", "repeated key"), ("r5", "rule"), ("r6", "unregistered cnpj")]
    merged, new_rows = loads.merge_facts(_stored(spark), to_load, 6)
    got = sorted((r.id, r.cnpj, r.trimestre, r.valor_despesas) for r in merged.collect())
    assert got == [(1, "11111111000191", "1T", Decimal("10.00")), (4, "2222222000100", "1T", Decimal("5.00")),
                   (5, "33333333000133", "5T", Decimal("-1.00")), (6, "11111111000191", "2T", Decimal("99.00")),
                   (7, "44444444000144", "2T", Decimal("7.00"))]
    # Loading the same facts again gives the same rows apart from id and created_at.
    again, _ = loads.merge_facts(merged, to_load, 8)
    def without_ids(df):
        return sorted(tuple(r)[1:6] for r in df.collect())
    assert without_ids(again) == without_ids(merged)


def test_loads_write_only_touched_periods(spark, scratch):
    folder = table_loads.store_expense_facts(spark, _stored(spark), _new(spark), _cnpjs(spark), scratch)
    assert outputs.latest_run(spark, scratch) == folder
    first = table_loads.read_facts(spark, scratch)
    assert first.count() == 5
    assert spark.read.parquet(f"{folder}/quarantine").count() == 4
    # A second load touching only 1T2024 writes one period folder and keeps the rest.
    later = spark.createDataFrame([("r9", "11111111000191", "A", "1T", 2024, Decimal("11.00"))],
                                  "reg_ans string, cnpj string, razao_social string, trimestre string, "
                                  "ano int, valor_despesas decimal(15,2)")
    second = table_loads.store_expense_facts(spark, _stored(spark), later, _cnpjs(spark), scratch)
    written = [p.name for p in Path(f"{second}/data").iterdir() if p.name.startswith("ano=")]
    assert len(written) == 1
    got = sorted((r.id, r.cnpj, r.trimestre, r.ano, r.valor_despesas) for r in table_loads.read_facts(spark, scratch).collect())
    assert got == [(4, "2222222000100", "1T", 2024, Decimal("5.00")), (5, "33333333000133", "5T", 2019, Decimal("-1.00")),
                   (6, "11111111000191", "2T", 2024, Decimal("99.00")), (7, "44444444000144", "2T", 2024, Decimal("7.00")),
                   (8, "11111111000191", "1T", 2024, Decimal("11.00"))]
    only = table_loads.read_facts(spark, scratch, periods=[(2024, "2T")])
    assert sorted(r.id for r in only.collect()) == [6, 7]


def test_a_load_does_not_hide_one_published_meanwhile(spark, scratch, monkeypatch):
    validate, published = loads.validate_new_facts, []

    def overtaken(*args):
        monkeypatch.setattr(loads, "validate_new_facts", validate)
        published.append(table_loads.store_expense_facts(spark, _stored(spark), _new(spark), _cnpjs(spark), scratch))
        return validate(*args)

    monkeypatch.setattr(loads, "validate_new_facts", overtaken)
    with pytest.raises(RuntimeError, match="newer version"):
        table_loads.store_expense_facts(spark, _stored(spark), _new(spark), _cnpjs(spark), scratch)
    assert [outputs.latest_run(spark, scratch)] == published


def test_stamp_rows_dense_in_load_order(spark):
    rows = [(f"k{i}", f"{i:014d}", "N", ["1T", "2T", None][i % 3], 2024 + i % 2, Decimal(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "reg_ans string, cnpj string, razao_social string, trimestre string, "
                                     "ano int, valor_despesas decimal(15,2)")
    stamped = loads.stamp_rows(df).collect()
    assert sorted(r.id for r in stamped) == list(range(1, 51))
    assert len({r.created_at for r in stamped}) == 1
    by_id = sorted(stamped, key=lambda r: r.id)
    def key(r):
        return (r.ano, r.trimestre is None, r.trimestre or "", r.cnpj, r.reg_ans)
    assert [key(r) for r in by_id] == sorted(key(r) for r in by_id)


def test_cascade_delete_and_rekey(spark):
    stored = _stored(spark)
    registry = spark.createDataFrame([("11111111000191", "SP"), ("02222222000100", "RJ")], "cnpj string, uf string")
    new_registry, kept = facts.delete_operators(stored, registry,
                                                spark.createDataFrame([("11111111000191",)], "cnpj string"))
    assert sorted(r.id for r in kept.collect()) == [4, 5]
    assert [r.cnpj for r in new_registry.collect()] == ["02222222000100"]
    mapping = facts.zero_padding_mapping(stored)
    rekeyed = facts.rekey(stored, mapping)
    assert rekeyed.count() == stored.count()
    assert {r.id: r.cnpj for r in rekeyed.collect()}[4] == "02222222000100"
    padded = stored.union(spark.createDataFrame(
        [(9, "02222222000100", "B", "1T", 2024, Decimal("6.00"), T0)], FACTS_SCHEMA))
    dups = facts.new_duplicates(padded, facts.rekey(padded, facts.zero_padding_mapping(padded)), facts.FACT_KEY)
    assert [(r.cnpj, r.num_rows) for r in dups.collect()] == [("02222222000100", 2)]


def test_identity_groups_follow_long_chains(spark):
    # k1-c1-k2-c2-k3-...: one chain of 12 keys, plus a lone key and a key with a bad tax id.
    rows, src = [], 0
    for i in range(12):
        rows.append((src, f"{500 + i}", f"{i:012d}01")); src += 1
        rows.append((src, f"{500 + i + 1}" if i < 11 else "500", f"{i:012d}01")); src += 1
    rows += [(100, "900", "99999999000199"), (101, "901", "123")]
    raw = spark.createDataFrame([(s, k, c, "x", "2020-01-01") for s, k, c in rows],
                                "src_row bigint, registro_operadora string, cnpj string, cidade string, "
                                "data_registro_ans string")
    got = {r.reg_ans: (r.group_id, r.num_keys, r.num_cnpjs) for r in identity_groups(raw).collect()}
    for i in range(12):
        assert got[str(500 + i)] == ("500", 12, 12)
    assert got["900"] == ("900", 1, 1)
    assert got["901"] == ("901", 1, 0)


def test_identity_groups_on_a_long_chain(spark):
    # 300 made-up keys chained through shared tax ids, smallest key at one end.
    rows = []
    for i in range(300):
        rows.append((2 * i, f"{1000 + i}", f"{i:012d}01"))
        rows.append((2 * i + 1, f"{1000 + i + 1}", f"{i:012d}01"))
    raw = spark.createDataFrame([(s, k, c, "x", "2020-01-01") for s, k, c in rows],
                                "src_row bigint, registro_operadora string, cnpj string, cidade string, "
                                "data_registro_ans string")
    got = {(r.group_id, r.num_keys, r.num_cnpjs) for r in identity_groups(raw).collect()}
    assert got == {("1000", 301, 300)}


def test_registry_load_quarantines_and_numbers_in_file_order(spark):
    # Made-up dimension rows: one with a three-letter state, one without a name.
    dim = spark.createDataFrame(
        [("33333333000133", "r3", "C", "m", "SP", 30), ("11111111000111", "r1", "A", "m", "RJ", 10),
         ("22222222000122", "r2", "B", "m", "SPX", 20), ("44444444000144", "r4", None, "m", None, 40),
         ("55555555000155", "r5", "E", "m", None, 50)],
        "cnpj string, registro_ans string, razao_social string, modalidade string, uf string, src_row bigint")
    stored, bad = loads.registry_load(dim)
    assert [(r.id, r.cnpj) for r in stored.orderBy("id").collect()] == [
        (1, "11111111000111"), (2, "33333333000133"), (3, "55555555000155")]
    assert len({r.created_at for r in stored.collect()}) == 1
    assert sorted((r.cnpj, r.rules) for r in bad.collect()) == [
        ("22222222000122", ["uf_formato"]), ("44444444000144", ["razao_social_not_null"])]
