"""Normalisation of delivered text keys and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dept_key(col: str | Column = "dept_no") -> Column:
    """Department code as compared: surrounding spaces removed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space; a null part is left out."""
    return F.concat_ws(" ", F.col(first), F.col(last))


# The white-space characters removed or collapsed by the keys below: space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(col: str | Column) -> Column:
    """Remove white space of any kind at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def email_key(col: str | Column = "email") -> Column:
    """E-mail address as compared: trimmed of white space and lower-cased; empty is null."""
    e = F.lower(strip_space(col))
    return F.when(e == "", F.lit(None).cast("string")).otherwise(e)


def name_key(col: str | Column) -> Column:
    """Name as compared: trimmed, inner white space collapsed, case folded; empty is null.

    Runs of white space become one space in a single pass, after which trimming spaces
    is enough. The pass runs only on names that hold a double space or white space other
    than a space; plain substring tests leave every other name to a cheap trim.
    """
    c = F.col(col) if isinstance(col, str) else col
    irregular = c.contains("  ")
    for ch in WHITE_SPACE[1:]:
        irregular = irregular | c.contains(ch)
    collapsed = F.when(irregular, F.regexp_replace(c, r"\s+", " ")).otherwise(c)
    n = F.lower(F.trim(collapsed))
    return F.when(n == "", F.lit(None).cast("string")).otherwise(n)
