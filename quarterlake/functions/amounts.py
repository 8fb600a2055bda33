"""Money text to decimal.

Ledger amounts arrive as text in several notations. An amount is parsed only
when it is a signed decimal number with '.' as the decimal point and an optional
exponent; with ``decimal_comma`` a ',' decimal point with optional '.' thousand
groups (``1.234,56``) is accepted too. Parsing is exact (decimal, never double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlake.functions.text import strip

AMOUNT_TYPE = "decimal(28,6)"

_DOT_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_COMMA_NUMBER = r"^[+-]?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?$"


def parse_amount(c: Column, decimal_comma: bool = False) -> Column:
    """Parsed amount as ``decimal(28,6)``, or NULL when the text is not a number."""
    s = strip(c)
    dot = F.when(s.rlike(_DOT_NUMBER), s.try_cast(AMOUNT_TYPE))
    if not decimal_comma:
        return dot
    comma = F.when(
        s.rlike(_COMMA_NUMBER),
        F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".").try_cast(AMOUNT_TYPE),
    )
    return F.coalesce(dot, comma)


def amount_or_zero(c: Column, decimal_comma: bool = False) -> Column:
    """Parsed amount; anything unparseable, NULL included, counts as 0."""
    return F.coalesce(parse_amount(c, decimal_comma), F.lit(0).cast(AMOUNT_TYPE))


def round_cents(c: Column, precision: int = 20) -> Column:
    """Round half-up to cents and fix the decimal type; NULL when the amount does not fit it."""
    return F.round(c, 2).try_cast(f"decimal({precision},2)")
