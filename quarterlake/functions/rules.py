"""Column rules of stored tables, checked in one pass.

A rule is a name and a test that a good row satisfies. Like a SQL CHECK
constraint, a test that evaluates to NULL passes; NOT NULL rules are written as
explicit ``isNotNull`` tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def breaks(test: Column) -> Column:
    """True only when the test is definitely false."""
    return F.coalesce(~test, F.lit(False))


def breaks_any(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for _, test in rules:
        out = out | breaks(test)
    return out


def violations(df: DataFrame, id_cols: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """One row per (row, broken rule): the id columns and the rule name."""
    names = F.array_compact(F.array(*[F.when(breaks(t), F.lit(n)) for n, t in rules]))
    return df.select(*id_cols, F.explode(names).alias("rule"))
