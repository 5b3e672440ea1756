"""Text cleaning expressions, all evaluated JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def clean_text(col: Column) -> Column:
    """Trimmed text, NULL when nothing but white space is left."""
    trimmed = strip_unicode_space(col)
    return F.when(F.length(trimmed) > 0, trimmed)
