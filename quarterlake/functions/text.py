"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed at both ends of a value: ASCII controls and space,
# the no-break space and the other Unicode space separators, line and paragraph
# separators. Spark's one-argument trim() removes only the ASCII space.
WHITE_SPACE = ("\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (NULL stays NULL), without a regex."""
    return F.trim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def has_text(c: Column) -> Column:
    """True when the value holds at least one non-space character."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))
