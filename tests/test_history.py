"""Registry files are rebuilt from their changes, by hand and on the stored tables."""
import pytest
from pyspark.sql import functions as F

from quarterlake.functions.keys import operator_key
from quarterlake.operators.history import COMPARED, registry_changes


def test_changes_by_hand(spark):
    rows = [(1, "2024-01-01", "01", "1-2", "A", "m", "sp"), (2, "2024-01-01", "1", "9", "later row", "m", "RJ"), (3, "2024-01-01", "2", None, "B", "m", ""),
            (4, "2024-03-01", " 1", "12", "A", "m", " SP "), (5, "2024-03-01", "3", "", "C", None, None), (6, "2024-04-01", "3", None, "c", "m", None),
            (7, "2024-04-01", "nan", None, "x", None, None)]
    df = spark.createDataFrame(rows, "line_id long, file_date string, registro_operadora string, cnpj string, razao_social string, modalidade string, uf string")
    got = {(r.file_date, r.reg_ans): (r.change, r.razao_social, r.changed_columns) for r in registry_changes(df).collect()}
    assert got == {("2024-01-01", "1"): ("added", "A", []), ("2024-01-01", "2"): ("added", "B", []), ("2024-03-01", "2"): ("dropped", "B", []),
                   ("2024-03-01", "3"): ("added", "C", []), ("2024-04-01", "1"): ("dropped", "A", []),
                   ("2024-04-01", "3"): ("changed", "c", ["razao_social", "modalidade"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_rebuild_every_file(spark, data_dir, folder):
    snapshots = spark.read.parquet(f"{data_dir}/{folder}/registry_snapshots.parquet")
    changes = sorted(registry_changes(snapshots).collect(), key=lambda r: (str(r.file_date), r.reg_ans))
    keys = snapshots.select("file_date", operator_key(F.col("registro_operadora")).alias("k")).dropna().distinct().collect()
    state, dates = {}, sorted({r.file_date for r in keys})
    for date in dates:
        for r in (c for c in changes if c.file_date == date):
            assert (r.reg_ans in state) == (r.change != "added")
            state.pop(r.reg_ans, None)
            if r.change != "dropped":
                state[r.reg_ans] = [r[c] for c in COMPARED]
        assert set(state) == {r.k for r in keys if r.file_date == date}
