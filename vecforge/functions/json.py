"""Column expressions for JSON text.

A text is valid JSON if it holds exactly one value, and no object in it repeats
a key. Valid text can be read as a Variant or printed in one canonical form:
object keys sorted by code point at every level, no white space outside
strings, non-ASCII characters unescaped, and each number in one exact notation.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(c: str | Column) -> Column:
    """Variant for valid JSON text, NULL for NULL or invalid text.

    Spark's parser stops after the first value, so the text must also parse as
    the only element of a list and as the only field of an object.
    """
    t = _col(c)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when((F.size(listed) == 1) & named.isNotNull(), F.try_parse_json(t))


def _number(text: str) -> str:
    """A JSON number with its exact digits and no needless zeros or exponent."""
    sign, digits, exponent = Decimal(text).as_tuple()
    whole = "".join(map(str, digits)).lstrip("0")
    if not whole:
        return "0"
    kept = whole.rstrip("0")
    exponent += len(whole) - len(kept)
    if 0 <= exponent <= 40:
        out = kept + "0" * exponent
    elif -len(kept) - 10 <= exponent < 0:
        kept = kept.rjust(1 - exponent, "0")
        out = f"{kept[:exponent]}.{kept[exponent:]}"
    else:
        out = f"{kept}e{exponent}"
    return "-" + out if sign else out


class _Number:
    """A number by its canonical text."""

    def __init__(self, text: str):
        self.text = _number(text)


def _unique(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


def _write(value: object) -> str:
    if isinstance(value, _Number):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_write(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def canonical_text(text: str | None) -> str | None:
    """The canonical form of one JSON text, None if it is not valid."""
    if text is None:
        return None
    try:
        out = _write(json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_refuse, object_pairs_hook=_unique))
        out.encode()  # a lone surrogate is no character
        return out
    except (ValueError, RecursionError, ArithmeticError):
        return None


def text_values(text: str | None) -> list[str] | None:
    """All string values of one JSON text, None if it is not valid.

    Members come in code point order of their keys, elements in their own.
    """
    canonical = canonical_text(text)
    if canonical is None:
        return None
    found, left = [], [json.loads(canonical)]
    while left:
        value = left.pop()
        if isinstance(value, str):
            found.append(value)
        elif isinstance(value, dict):
            left.extend(reversed(value.values()))
        elif isinstance(value, list):
            left.extend(reversed(value))
    return found


@F.pandas_udf(ArrayType(StringType()))
def _values(texts: pd.Series) -> pd.Series:
    return texts.map(text_values, na_action="ignore")


def string_values(c: str | Column) -> Column:
    """Array of a JSON text's string values at every depth; NULL for NULL or invalid text."""
    return _values(_col(c))


@F.pandas_udf(StringType())
def _canonical(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_text, na_action="ignore")


def normalize_json(c: str | Column) -> Column:
    """``struct<json string, valid boolean>``: canonical text and validity.

    NULL input gives NULL for both fields; the JSON literal ``null`` is
    valid and prints as ``null``. Runs on Arrow batches, since Spark's own
    writer rounds long numbers and prints equal ones differently.
    """
    t = _col(c)
    text = _canonical(t)
    return F.struct(text.alias("json"), F.when(t.isNotNull(), text.isNotNull()).alias("valid"))


def json_type(v: Column) -> Column:
    """JSON type name of a Variant value: array, boolean, null, number,
    object or string."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .otherwise(F.lit("number"))
    )


def object_fields(v: Column) -> Column:
    """``map<string, variant>`` of a Variant object's top-level fields, NULL
    when the value is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")
