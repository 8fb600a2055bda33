"""The operator key (REG_ANS) in one comparable form.

Ledgers and registries write the same key as ``041227``, ``41227``, `` 41227`` or
``41227.0``. The key form strips white space, drops a ``.0`` that a numeric
export appended, and removes leading zeros from all-digit keys, so all of these
compare equal. Keys that are NULL, empty or ``nan`` after this have no form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlake.functions.text import strip


def operator_key(c: Column) -> Column:
    """Key form of an operator key column; NULL when the key is unusable."""
    s = strip(c)
    s = F.regexp_replace(s, r"^(\d+)\.0$", "$1")
    s = F.when(s.rlike(r"^\d+$"), F.regexp_replace(s, r"^0+(?=\d)", "")).otherwise(s)
    return F.when(s.isin("", "nan"), F.lit(None).cast("string")).otherwise(s)
