"""Delimited files arrive as written; loads and runs from files. All content is made up for the tests."""
import io
import zipfile
from decimal import Decimal
from pathlib import Path

import pytest

from quarterlake.operators import resends
from quarterlake.plans import etl_runs, table_loads
from quarterlake.sources import archives, files, outputs

ODD = ['a\nb', 'a\r\nb', 'a\rb', ' "quoted" ', '""', "semi;colon, comma", "\ttab ", "0012", "é ß", "\\", 'end\\"', "'", "#x", "null"]


def quoted(values, sep=","):
    return sep.join('"' + v.replace('"', '""') + '"' for v in values)


def test_registry_names_arrive_unchanged(spark, scratch):
    lines = ["REGISTRO_OPERADORA;CNPJ;Razao_Social"] + [quoted([str(i), "1", v], ";") for i, v in enumerate(ODD)] + ['99;"";']
    Path(f"{scratch}/r.csv").write_bytes("\n".join(lines).encode())
    rows = files.read_registry_csv(spark, f"{scratch}/r.csv").orderBy("src_row").collect()
    assert [r.razao_social for r in rows] == [*ODD, None] and rows[-1].cnpj is None
    assert [r.src_row for r in rows] == list(range(len(ODD) + 1))


HEAD = "﻿CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas\n"


def stage(scratch, facts, operators):
    Path(f"{scratch}/facts.csv").write_bytes((HEAD + "\n".join(map(quoted, facts))).encode())
    text = "﻿cnpj,registro_ans,razao_social,modalidade,uf\n" + "\n".join(map(quoted, operators))
    Path(f"{scratch}/operators.csv").write_bytes(text.encode())
    return f"{scratch}/operators.csv", f"{scratch}/facts.csv", f"{scratch}/tables"


def test_stage_files_become_three_tables(spark, scratch):
    a, b = "0" * 13 + "1", "0" * 13 + "2"
    operators = [(a, "1", "A\nB", "m", "SP"), (b, "2", "", "m", "RJ"), (a, "3", "again", "m", "SP"), ("", "4", "no id", "m", "SP")]
    facts = [(a, ' "A" ', "1T", "2024", "10.50"), (a, "A", "2T", "2024", "1"), (a, "A", "2T", "2024", "1"), (a, "A", "5T", "2024", "1"),
             (b, "B", "1T", "2024", "1"), (a, "", "3T", "2024", "1")]
    folder = table_loads.load_stage_files(spark, *stage(scratch, facts, operators))
    read = lambda name: spark.read.parquet(f"{folder}/{name}").collect()
    assert [(r.cnpj, r.razao_social, r.trimestre, r.ano, r.valor_despesas) for r in read("despesas_consolidadas")] == [
        (a, ' "A" ', "1T", 2024, Decimal("10.50"))]
    assert [(r.cnpj, r.razao_social) for r in read("operadoras_cadastro")] == [(a, "A\nB")]
    assert {(r.cnpj, r.registro_ans, r.rules[0]) for r in read("quarantined_operators")} == {
        (b, "2", "razao_social_not_null"), (a, "3", "repeated tax id"), (None, "4", "no tax id")}
    assert sorted(r.reason for r in read("quarantined_facts")) == ["repeated key", "repeated key", "rule", "rule", "unregistered cnpj"]
    assert {r.tabela: r.registros for r in read("row_counts")} == {
        "operadoras_cadastro": 1, "despesas_consolidadas": 1, "despesas_agregadas": 1}


@pytest.mark.parametrize("year,amount", [("20x4", "1"), ("2024", "1,5")])
def test_bad_numbers_fail_before_anything_is_written(spark, scratch, year, amount):
    paths = stage(scratch, [("1", "A", "1T", year, amount)], [("1", "1", "A", "m", "SP")])
    with pytest.raises(Exception):
        table_loads.load_stage_files(spark, *paths)
    assert not Path(paths[2]).exists()


def test_two_runs_cannot_take_one_version(spark, scratch):
    outputs.publish(spark, scratch, "b")
    seen = outputs.next_version(spark, scratch)
    outputs.publish(spark, scratch, "a")
    assert outputs.latest_run(spark, scratch).endswith("/a")  # the last one published, not the last by name
    with pytest.raises(RuntimeError, match="newer version"):
        outputs.publish(spark, scratch, "c", seen)
    assert outputs.latest_run(spark, scratch).endswith("/a")


def archive(text, name="1T2025.csv"):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr(name, "REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n" + text)
    return buffer.getvalue()


def test_run_from_a_folder_of_archives(spark, scratch):
    Path(f"{scratch}/in").mkdir()
    Path(f"{scratch}/in/one.zip").write_bytes(archive("7;EVENTOS;5\r\n7;EVENTOS;5\r\n"))
    Path(f"{scratch}/in/broken.zip").write_bytes(archive("7;EVENTOS;5\r\n")[:60])
    Path(f"{scratch}/registry.csv").write_text('Registro_ANS;CNPJ;Razao_Social;UF\n007;54.991.211/0001-62;"ALFA\nSAUDE ";SP\n')
    folder = etl_runs.run_folder_etl(spark, f"{scratch}/in", f"{scratch}/registry.csv", f"{scratch}/out")
    assert [(r.reg_ans, r.razao_social, r.valor_despesas) for r in etl_runs.read_consolidated(spark, folder).collect()] == [
        ("7", "ALFA\nSAUDE ", Decimal("10.00"))]
    assert [r.archive_name for r in spark.read.parquet(f"{folder}/unreadable_archives").collect()] == ["broken.zip"]


def test_corrections_of_resent_archives(spark):
    first, second = "1;EVENTOS;5\r\n2;EVENTOS;7\r\n", "2;EVENTOS;7\r\n01;EVENTOS;5\r\n"
    versions = [(5, "a.zip", 1, archive(first)), (3, "a.zip", 2, archive(second)), (4, "a.zip", 2, archive(second)),
                (9, "a.zip", 3, archive("1;EVENTOS;6\r\n3;EVENTOS;1\r\n")), (1, "b.zip", 9, archive("1;EVENTOS;99\r\n"))]
    fetches = spark.createDataFrame([(i, n, t, bytearray(c)) for i, n, t, c in versions],
                                    "archive_id long, archive_name string, fetched_at long, content binary")
    members = archives.archive_members(fetches)
    classified = archives.classify_members(members)
    lines = archives.claim_lines(classified, archives.member_rows(members)[0])
    again = resends.resends(fetches)
    assert {(r.archive_id, r.previous_archive_id, r.changed) for r in again.collect()} == {(3, 5, True), (4, 3, False), (9, 4, True)}
    got = {(r.archive_id, r.previous_archive_id, r.reg_ans): (r.previous_total, r.total) for r in resends.corrections(again, lines).collect()}
    assert got == {(9, 4, "1"): (5, 6), (9, 4, "2"): (7, None), (9, 4, "3"): (None, 1)}
