"""Inputs that once gave wrong answers; all values are made up."""
import io
import zipfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from quarterlake.operators import cleaning, consolidation, facts, report
from quarterlake.sources import archives, listing
from quarterlake.streaming import ledger_totals


def _archive(members: dict[str, str], damage: str | None = None) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    data = buffer.getvalue()
    return data.replace(damage.encode(), b"#" * len(damage), 1) if damage else data


def test_short_money_is_rounded_once(spark):
    values = ["1234999999.99", "1235000000", "1234999.99", "1234.99", "999.99"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(20,2)")
    assert [r[0] for r in df.select(report.format_money_short(F.col("v"))).collect()] == [
        "R$ 1.23 bi", "R$ 1.24 bi", "R$ 1.23 mi", "R$ 1.23 mil", "R$ 999.99"]


def test_duplicates_that_a_change_adds_to(spark):
    before = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",)], "k string")
    after = spark.createDataFrame([("a",), ("a",), ("a",), ("c",), ("c",)], "k string")
    assert [tuple(r) for r in facts.new_duplicates(before, after, ["k"]).collect()] == [("a", 3)]


def test_only_digits_are_padded(spark):
    df = spark.createDataFrame([("123\n",), ("123",), ("1" * 14,)], "cnpj string")
    assert [r.old_cnpj for r in facts.zero_padding_mapping(df).collect()] == ["123"]


def test_links_outside_of_comments_and_in_long_tags(spark):
    html = f"<!-- <a href='no'> --><a x={'y' * 9000} href='yes'>t</a><A HREF=\"2\" title='>'></a><!-- <a href='open'>"
    df = spark.createDataFrame([("u", html)], "url string, html string")
    assert [(r.pos, r.href) for r in listing.links(df).orderBy("pos").collect()] == [(1, "yes"), (2, "2")]


def test_stray_quotes_and_damaged_members(spark):
    head = "DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n"
    good = head + '2025;1;EVENTOS 12" tubo;5\r\n2025;2;"EVENTOS; ""x""\r\ny";6\r\n\r\n2025;3;EVENTOS;7\r\n'
    damaged = head + "2025;9;EVENTOS damaged;8\r\n"
    zips = [(1, _archive({"1T2025.csv": good, "2T2025.csv": damaged}, damage="damaged"))]
    members = archives.archive_members(spark.createDataFrame(zips, "archive_id long, content binary"))
    classified = archives.classify_members(members)
    rows, cells = archives.member_rows(members)
    assert [(r.reg_ans, r.descricao, r.valor_texto) for r in rows.orderBy("record").collect()] == [
        ("1", 'EVENTOS 12" tubo', "5"), ("2", 'EVENTOS; "x"\r\ny', "6"), ("3", "EVENTOS", "7")]
    skipped = archives.skipped_members(classified, members, rows, cells).collect()
    assert [(r.member_name, r.reason) for r in skipped] == [("2T2025.csv", "unreadable")]


def test_folder_of_archives_and_those_that_cannot_be_opened(spark, scratch):
    whole = _archive({"1T2025.csv": "REG_ANS;VL_SALDO_FINAL\r\n1;5\r\n"})
    Path(f"{scratch}/2025").mkdir(parents=True)
    for name, data in [("a.zip", whole), ("2025/b.ZIP", whole[:40]), ("2025/text.zip", b"no zip"), ("notes.txt", b"x")]:
        Path(f"{scratch}/{name}").write_bytes(data)
    fetched = archives.read_archive_folder(spark, scratch)
    assert sorted(r.archive_name for r in fetched.collect()) == ["a.zip", "b.ZIP", "text.zip"]
    assert [r.member_name for r in archives.archive_members(fetched).collect()] == ["1T2025.csv"]
    assert sorted((r.archive_name, r.size) for r in archives.unreadable_archives(fetched).collect()) == [
        ("b.ZIP", 40), ("text.zip", 6)]


def test_totals_too_large_for_the_table_are_reported(spark):
    claims = spark.createDataFrame(
        [("1", "1T", 2025, Decimal("9e19")), ("2", "1T", 2025, Decimal("1e13")), ("3", "1T", 2025, Decimal("7.5"))],
        "reg_ans string, trimestre string, ano int, valor decimal(28,6)")
    registry = spark.createDataFrame(
        [(i, str(i), "11222333000181", "A", "A", "m", "c", "SP", "2020-01-01") for i in (1, 2, 3)],
        "src_row bigint, registro_operadora string, cnpj string, razao_social string, nome_fantasia string, "
        "modalidade string, cidade string, uf string, data_registro_ans string")
    totals = cleaning.quarterly_totals(claims)
    assert [(r.reg_ans, r.valor_despesas) for r in consolidation.consolidate(totals, registry).collect()] == [
        ("3", Decimal("7.50"))]
    rejects = consolidation.consolidation_rejects(totals, registry).orderBy("reg_ans").collect()
    assert [(r.reg_ans, r.valor_despesas, r.reason) for r in rejects] == [
        ("1", None, "total too large"), ("2", Decimal("1e13"), "total too large")]


def test_ledger_stream_takes_files_in_any_order(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/ledger_lines.parquet")
    lines.repartition(6, "file_name", "line_no").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    ledger_totals.start(spark, stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    lines.write.parquet(f"{scratch}/whole")
    whole = spark.readStream.schema(lines.schema).parquet(f"{scratch}/whole")
    ledger_totals.start(spark, whole, f"{scratch}/out2", f"{scratch}/ckpt2").awaitTermination()
    read = lambda out: sorted(map(str, ledger_totals.current_totals(spark, f"{scratch}/{out}").collect()))
    assert read("out") == read("out2") and read("out")
