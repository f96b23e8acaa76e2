"""String column helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All of Unicode's white space: plain ``trim`` leaves tabs and no-break spaces.
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Comparing a text with all kinds of white space is slow, so one that starts and ends with
    a visible ASCII character is taken as it is.
    """
    text = _col(c)
    bare = F.ascii(text).between(33, 126) & F.ascii(F.substring(text, -1, 1)).between(33, 126)
    return F.when(bare, text).otherwise(F.btrim(text, F.lit(_WHITE_SPACE)))


def norm_key(c: Column | str) -> Column:
    """Trimmed, lower-cased form used to look a raw label up in a synonym table."""
    return F.lower(strip_ws(c))


def upper_key(c: Column | str) -> Column:
    """Trimmed, upper-cased form of a business key."""
    return F.upper(strip_ws(c))


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters and lower-case the rest.

    ``initcap`` only splits on spaces (``sin_informacion`` would stay
    ``Sin_informacion``), so text with characters other than letters and spaces is cut into
    letter runs and other runs first, which takes many times longer.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).when(
        _col(c).rlike(r"^[\p{L} ]*\z"), F.initcap(_col(c))).otherwise(
        F.array_join(F.transform(runs, F.initcap), "")
    )


def first_char(c: Column | str) -> Column:
    return F.substring(_col(c), 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
