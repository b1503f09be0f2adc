"""Column expressions for fixed-length float vectors.

Spark has no vector type with a length, so a vector is ``array<float>``
and its length is checked explicitly. A vector travels to a database as a
text literal ``[a, b, ...]``; these helpers print and parse such literals
with native expressions only (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DIM = 768

VECTOR_TYPE = T.ArrayType(T.FloatType(), containsNull=True)

# A number in a vector literal: optional sign, decimal digits with an
# optional fraction (or a bare fraction), optional exponent in either case,
# with optional white space around it.
_WS = "[ \\t\\r\\n]*"
NUMBER_PATTERN = rf"^{_WS}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_WS}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_to_text(c: str | Column) -> Column:
    """``[a, b, ...]`` with every element in order; NULL stays NULL.

    Elements print as Java's shortest round-trip float text (``1.0E-5``,
    ``NaN``); reading that text back as a float gives exactly the stored
    value. A NULL element prints as ``null`` rather than being dropped.
    """
    v = _col(c)
    body = F.array_join(F.transform(v, lambda x: x.cast("string")), ", ", "null")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), body, F.lit("]"))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vector_is_valid(c: str | Column, dim: int = DEFAULT_DIM, allow_zero: bool = True) -> Column:
    """True for a non-NULL vector of ``dim`` finite elements (and not all
    zeros unless ``allow_zero``). NULL input gives false."""
    v = _col(c)
    ok = v.isNotNull() & (F.size(v) == F.lit(dim)) & F.forall(v, _finite)
    if not allow_zero:
        ok = ok & F.exists(v, lambda x: x != F.lit(0.0))
    return F.coalesce(ok, F.lit(False))


def vector_problem(c: str | Column, dim: int = DEFAULT_DIM) -> Column:
    """First problem of a non-NULL vector: wrong_dimension, non_finite or
    zero_vector; NULL when the vector is NULL or fine."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.size(v) != F.lit(dim), F.lit("wrong_dimension"))
        .when(~F.forall(v, _finite), F.lit("non_finite"))
        .when(F.forall(v, lambda x: x == F.lit(0.0)), F.lit("zero_vector"))
    )


def parse_vector_literal(c: str | Column, dim: int = DEFAULT_DIM) -> Column:
    """Parse ``[a, b, ...]`` text into ``struct<vector, valid>``.

    NULL text gives a NULL vector that is valid (nothing to load is not an
    error). Anything but exactly ``dim`` finite numbers in float range
    inside one pair of brackets, with nothing after the closing bracket,
    gives a NULL vector and ``valid = false``. Each number becomes the
    nearest float (the text is cast straight to float, not through double).
    """
    t = _col(c)
    # The shape is checked piece by piece (brackets, then each element) so
    # no single regular expression has to scan a long literal.
    body = F.regexp_replace(t, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    brackets_ok = (
        body.startswith("[")
        & body.endswith("]")
        & (F.length(body) >= 2)
        & ~inner.contains("[")
        & ~inner.contains("]")
    )
    parts = F.split(inner, ",")
    floats = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, "[\\t\\r\\n]", " ")).try_cast("float"))
    ok = (
        brackets_ok
        & (F.size(parts) == F.lit(dim))
        & F.forall(parts, lambda p: p.rlike(NUMBER_PATTERN))
        & F.forall(floats, _finite)
    )
    ok = F.coalesce(ok, F.lit(False))
    vector = F.when(t.isNotNull() & ok, floats).otherwise(F.lit(None).cast(VECTOR_TYPE))
    valid = F.when(t.isNull(), F.lit(True)).otherwise(ok)
    return F.struct(vector.alias("vector"), valid.alias("valid"))
