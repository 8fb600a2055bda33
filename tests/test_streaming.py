"""Streaming jobs across restarts, checked against their batch counterparts.

Ledger lines, requests and archives here are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

from quarterlake.operators import cleaning
from quarterlake.streaming import commits, ledger_totals, request_answers

LINE_SCHEMA = ("file_name string, line_no bigint, received_at timestamp, data string, reg_ans string, "
               "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string")


def _lines(spark, file_name, received, rows):
    return spark.createDataFrame(
        [(file_name, n, received, None, k, "41", d, None, v) for n, k, d, v in rows], LINE_SCHEMA)


def test_ledger_totals_resume_and_late_files(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first = _lines(spark, "1T2024.csv", dt.datetime(2024, 4, 20),
                   [(2, "310001", "EVENTOS", "10.00"), (3, "310001", "SINISTROS", "5.005"),
                    (3, "310001", "SINISTROS", "5.005"), (4, "0310002", "EVENTOS", "1,5")])
    first.write.parquet(f"{src}/a")
    schema = first.schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        ledger_totals.start(spark, stream, out, ckpt).awaitTermination()

    run()
    second = _lines(spark, "2T2024.csv", dt.datetime(2024, 7, 20), [(2, "310002", "EVENTOS", "7")])
    late = _lines(spark, "1T2024.csv", dt.datetime(2025, 6, 1), [(9, "310001", "EVENTOS", "1.00")])
    second.write.parquet(f"{src}/b")
    run()  # restart from the checkpoint: the first file is not counted again
    late.write.parquet(f"{src}/c")
    run()
    got = {(r.reg_ans, r.trimestre, r.ano): (r.valor_despesas, r.num_lines)
           for r in ledger_totals.current_totals(spark, out).collect()}
    batch = cleaning.quarterly_totals(cleaning.claim_lines(first.unionByName(second).unionByName(late)))
    want = {(r.reg_ans, r.trimestre, r.ano): (r.valor_despesas, r.num_lines) for r in batch.collect()}
    assert got == want
    assert got[("310001", "1T", 2024)] == (Decimal("16.01"), 3)


def test_late_filings(spark):
    on_time = _lines(spark, "1T2024.csv", dt.datetime(2024, 5, 1), [(2, "310001", "EVENTOS", "10")])
    late = _lines(spark, "2T2024_b.csv", dt.datetime(2025, 2, 1), [(2, "310001", "EVENTOS", "3"),
                                                                    (3, "310001", "RECEITAS", "4")])
    undated = _lines(spark, "notes.csv", dt.datetime(2030, 1, 1), [(2, "310001", "EVENTOS", "1")])
    got = [(r.file_name, str(r.period_end), r.days_late, r.num_lines, r.claim_lines, r.claims_total)
           for r in cleaning.late_filings(on_time.unionByName(late).unionByName(undated)).collect()]
    assert got == [("2T2024_b.csv", "2024-06-30", 216, 2, 1, Decimal("3.00"))]


def test_archive_ingest_exactly_once_across_restarts(spark, scratch):
    from quarterlake.sources import archives
    from quarterlake.streaming import archive_ingest
    from test_archives import make_archive
    data = make_archive()
    schema = "archive_id bigint, archive_name string, fetched_at timestamp, content binary"
    first = spark.createDataFrame([(1, "1T2025.zip", dt.datetime(2025, 4, 1), data)], schema)
    again = spark.createDataFrame([(2, "1T2025.zip", dt.datetime(2025, 5, 1), data)], schema)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first.write.parquet(f"{src}/a")

    def run():
        stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(src)
        archive_ingest.start(spark, stream, out, ckpt).awaitTermination()

    run()
    again.write.parquet(f"{src}/b")
    run()
    run()  # nothing new: no batch, nothing appended
    got = sorted(tuple(r) for r in archive_ingest.ingested_claims(spark, out).collect())
    both = first.unionByName(again)
    members = archives.archive_members(both)
    classified = archives.classify_members(members)
    rows, _ = archives.member_rows(members)
    want = sorted(tuple(r) for r in archives.claim_lines(classified, rows).collect())
    assert got == want and {r[0] for r in got} == {1, 2}
    assert archive_ingest.skipped(spark, out).count() == 8


def test_two_attempts_at_one_batch_give_its_rows_once(spark, scratch, monkeypatch):
    rows = spark.range(3)
    # Both attempts look for a marker before either has written one.
    monkeypatch.setattr(commits, "is_committed", lambda *args: False)
    for _ in range(2):
        assert commits.write_batch_once(spark, scratch, 7, {"rows": rows})
    assert sorted(r.id for r in commits.read_committed(spark, scratch, "rows", "id long").collect()) == [0, 1, 2]
    assert commits.read_committed(spark, scratch, "rows", "id long", before=7).count() == 0


def test_many_small_ledger_files_make_one_batch(spark, scratch):
    lines = _lines(spark, "1T2024.csv", dt.datetime(2024, 4, 20), [(n, "310001", "EVENTOS", "1.00") for n in range(40)])
    lines.repartition(5, "line_no").write.parquet(f"{scratch}/ledger_lines.parquet")
    ledger_totals.start(spark, ledger_totals.ledger_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert len(commits.committed(spark, f"{scratch}/out")) == 1
    assert [r.num_lines for r in ledger_totals.current_totals(spark, f"{scratch}/out").collect()] == [40]


def test_many_small_request_files_make_one_batch(spark, scratch):
    reg = spark.createDataFrame([("1" * 14, "r1", "NOME", "m", "SP")],
                                "cnpj string, registro_ans string, razao_social string, modalidade string, uf string")
    reqs = spark.range(12).selectExpr(
        "id AS request_id", "timestamp'2025-01-01' AS received_at", "timestamp'2025-01-01' AS logged_at", "'operadoras' AS route",
        "'nom' AS search", "string(null) AS uf", "string(null) AS cnpj", "1 AS page", "10 AS page_limit")
    reqs.repartition(3, "request_id").write.parquet(f"{scratch}/search_requests.parquet")
    request_answers.start(spark, request_answers.request_stream(spark, scratch), reg, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert len(commits.committed(spark, f"{scratch}/out")) == 1
    assert request_answers.answered_pages(spark, f"{scratch}/out").count() == 12
