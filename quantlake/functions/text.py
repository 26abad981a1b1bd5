"""Text columns: symbol normalisation and comma-separated ticker lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlake.functions._cols import as_col

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(as_col(col), F.lit(UNICODE_WHITE_SPACE))


def normalize_symbol(col) -> Column:
    """Trim Unicode white space and upper-case; NULL when null or left empty.

    Upper-casing follows Unicode rules, so full-width letters stay full-width.
    """
    return F.nullif(F.upper(unicode_trim(col)), F.lit(""))


def ticker_items(col) -> Column:
    """Array of clean, distinct symbols typed as comma-separated text; empty items dropped."""
    items = F.transform(F.split(as_col(col), ","), lambda x: F.upper(unicode_trim(x)))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def normalize_symbol_list(col) -> Column:
    """Trim and upper-case every entry of an array of symbols; a NULL array is empty."""
    arr = F.coalesce(as_col(col), F.array().cast("array<string>"))
    cleaned = F.transform(arr, lambda x: F.upper(unicode_trim(x)))
    return F.filter(cleaned, lambda x: x.isNotNull() & (x != F.lit("")))
