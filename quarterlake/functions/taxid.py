"""Company tax id (CNPJ) normalization and validation as column arithmetic.

A CNPJ has 14 digits; the last two are weighted mod-11 check digits. The
validation is written with native expressions so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights: digit 13 weighs the first 12 digits, digit 14 the first 13.
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]

# Rejection reasons, in the order they are tested.
REASON_EMPTY = "empty"
REASON_LENGTH = "length"
REASON_REPEATED = "repeated digit"
REASON_CHECK = "check digit"


def tax_id_digits(c: Column) -> Column:
    """Every non-digit removed; NULL becomes ''. No padding."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")


def _digit(digits: Column, pos: int) -> Column:
    return F.ascii(F.substring(digits, pos, 1)) - F.lit(48)


def _check_digit(digits: Column, weights: list[int]) -> Column:
    total = reduce(lambda a, b: a + b,
                   [_digit(digits, i + 1) * F.lit(w) for i, w in enumerate(weights)])
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def tax_id_reason(digits: Column) -> Column:
    """NULL for a valid 14-digit tax id, else the first failing rule."""
    repeated = digits.rlike(r"^(\d)\1*$")
    check_ok = (_check_digit(digits, FIRST_DIGIT_WEIGHTS) == _digit(digits, 13)) & (
        _check_digit(digits, SECOND_DIGIT_WEIGHTS) == _digit(digits, 14))
    return (F.when(digits == "", F.lit(REASON_EMPTY))
            .when(F.length(digits) != 14, F.lit(REASON_LENGTH))
            .when(repeated, F.lit(REASON_REPEATED))
            .when(~check_ok, F.lit(REASON_CHECK)))


def tax_id_valid(digits: Column) -> Column:
    return tax_id_reason(digits).isNull()


def is_fourteen_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]{14}$"), F.lit(False))
