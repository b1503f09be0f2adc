"""Column expressions for the text that is sent to an encoder.

Two rules decide what an encoder sees:

* the *model input* (working copy) is the value with NULL and ``''`` made one
  space, so the encoder never gets empty input;
* the *gate*: a value that is *absent* gets a NULL vector. Absent means NULL
  or one of a list of tokens, compared exactly (case-sensitive, untrimmed).

All functions return native Spark Columns, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values, besides NULL, that count as "no text": the empty string and
# the literal token 'None' (what a Python writer prints for a missing value).
ABSENT_TOKENS: tuple[str, ...] = ("", "None")

# White space that separates tokens: runs of space, tab, CR and LF.
TOKEN_SEPARATOR = "[ \t\r\n]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c: str | Column, tokens: Sequence[str] = ABSENT_TOKENS) -> Column:
    """True where the value is NULL or exactly one of ``tokens``; never NULL."""
    col = _col(c)
    if not tokens:
        return col.isNull()
    return col.isNull() | col.isin(*tokens)


def fill_blank_text(c: str | Column) -> Column:
    """NULL and ``''`` become one space; every other value is kept as it is."""
    col = _col(c)
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(" "))


def stringify(c: str | Column, null_token: str = "None") -> Column:
    """Cast to text, writing NULL as ``null_token``.

    Decimals print in plain notation with their declared scale (``-5.00``).
    After this step a stored ``'None'`` and a NULL look alike, which is why
    it is opt-in rather than part of the default load.
    """
    return F.coalesce(_col(c).cast("string"), F.lit(null_token))


def char_count(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def tokens(c: str | Column, lower: bool = True) -> Column:
    """Non-empty pieces left by splitting on runs of space, tab, CR and LF."""
    col = _col(c)
    if lower:
        col = F.lower(col)
    return F.filter(F.split(col, TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def token_count(c: str | Column) -> Column:
    """Number of white-space tokens (runs of space, tab, CR, LF) in the value."""
    return F.size(tokens(c, lower=False))


def text_kind(c: str | Column) -> Column:
    """Classify a value as null, empty, none_token, blank or text."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == F.lit(""), F.lit("empty"))
        .when(col == F.lit("None"), F.lit("none_token"))
        .when(col.rlike(r"\A[ \t\r\n]+\z"), F.lit("blank"))
        .otherwise(F.lit("text"))
    )
