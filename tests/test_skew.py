"""A tax id holding a third of all rows, with skew handling forced on.

Every row here is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from quarterlake.operators import analytics, facts

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_tax_id(skewed):
    spark = skewed
    rows, i = [], 0
    for q in range(3000):
        cnpj = "11111111000111" if q % 3 == 0 else f"{q % 97:014d}"
        ano, tri = 2020 + (q // 4) % 6, f"{q % 4 + 1}T"
        rows.append((i, cnpj, "N", tri, ano, Decimal(q % 50 + 1), dt.datetime(2024, 1, 1)))
        i += 1
    stored = spark.createDataFrame(rows, "id bigint, cnpj string, razao_social string, trimestre string, ano int, "
                                         "valor_despesas decimal(15,2), created_at timestamp").repartition(16)
    registered = {"11111111000111"} | {f"{k:014d}" for k in range(0, 97, 2)}
    known = spark.createDataFrame([(c,) for c in sorted(registered)], "cnpj string")
    current = facts.current_facts(stored, known)
    latest = {}
    for r in rows:
        key = (r[1], r[4], r[3])
        if r[1] in registered and (key not in latest or r[0] > latest[key][0]):
            latest[key] = r
    assert sorted(r.id for r in current.collect()) == sorted(r[0] for r in latest.values())
    orphans = {r.id for r in facts.orphans(stored, known).collect()}
    assert orphans == {r[0] for r in rows if r[1] not in registered}
    totals = {r.cnpj: r._s for r in analytics.operator_totals(current).collect()}
    want = {}
    for r in latest.values():
        want[r[1]] = want.get(r[1], Decimal(0)) + r[5]
    assert totals == want
