"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecforge.functions import json as J
from vecforge.functions import text as X
from vecforge.functions import vectors as V
from vecforge.functions.encoders import HashingEncoder


def nonzero(v):
    return {i: round(float(x), 6) for i, x in enumerate(v) if x != 0}


def test_hashing_encoder_known_values():
    enc = HashingEncoder().load()
    out = enc(["red widget", "Red  red widget", "small ring", "économie", "none", " "])
    assert nonzero(out[0]) == {469: -0.707107, 570: -0.707107}
    assert nonzero(out[1]) == {469: -0.447214, 570: -0.894427}
    assert nonzero(out[2]) == {409: -0.707107, 600: 0.707107}
    assert nonzero(out[3]) == {30: -1.0}
    assert nonzero(out[4]) == {76: 1.0}
    assert nonzero(out[5]) == {}
    assert out.dtype == np.float32 and out.shape == (6, 768)


def test_encoder_ignores_case_and_spacing_and_batching():
    enc = HashingEncoder().load()
    a = enc(["Alpha\tbeta\r\ngamma  alpha"])
    b = enc(["alpha beta gamma ALPHA"])
    assert np.array_equal(a, b)
    texts = [f"w{i} x{i % 7} y" for i in range(50)]
    whole = enc(texts)
    parts = np.vstack([enc(texts[i : i + 7]) for i in range(0, 50, 7)])
    assert np.array_equal(whole, parts)


def test_text_rules(spark):
    rows = [(1, "red widget"), (2, None), (3, ""), (4, " "), (5, "None"), (6, "none"), (7, "\t"), (8, "n/a")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {
        r.id: (r.inp, r.absent, r.kind)
        for r in df.select(
            "id",
            X.fill_blank_text("t").alias("inp"),
            X.is_absent("t").alias("absent"),
            X.text_kind("t").alias("kind"),
        ).collect()
    }
    assert got[1] == ("red widget", False, "text")
    assert got[2] == (" ", True, "null")
    assert got[3] == (" ", True, "empty")
    assert got[4] == (" ", False, "blank")
    assert got[5] == ("None", True, "none_token")
    assert got[6] == ("none", False, "text")
    assert got[7] == ("\t", False, "blank")
    assert got[8] == ("n/a", False, "text")


def test_stringify_decimal_and_null(spark):
    df = spark.createDataFrame(
        [(1, None), (2, "-5.00"), (3, "0.01"), (4, "1234567890.10")], "id long, a string"
    ).withColumn("a", F.col("a").cast("decimal(12,2)"))
    got = dict(df.select("id", X.stringify("a").alias("s")).collect())
    assert got == {1: "None", 2: "-5.00", 3: "0.01", 4: "1234567890.10"}


# Vector literals, well-formed and deliberately malformed, made up for the test.
LITERALS = [
    ("[1, 2, 3]", [1.0, 2.0, 3.0], True),
    ("[1e-05, 5.0E-4, 0]", [1e-05, 5e-4, 0.0], True),
    (" [ 1 ,2,\t3 ] ", [1.0, 2.0, 3.0], True),
    ("[+1.5, -.5, 2.]", [1.5, -0.5, 2.0], True),
    (None, None, True),
    ("[1, 2]", None, False),
    ("[]", None, False),
    ("[1, null, 3]", None, False),
    ("[NaN, 1, 2]", None, False),
    ("[1e39, 1, 2]", None, False),
    ("[1, x, 3]", None, False),
    ("", None, False),
    ("[1, 2, 3] x", None, False),
    ("[[1, 2, 3]]", None, False),
    ("[1, 2, 3, ]", None, False),
]


def test_parse_vector_literal(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(LITERALS)], "i int, t string")
    got = {r.i: (r.p.vector, r.p.valid) for r in df.select("i", V.parse_vector_literal("t", 3).alias("p")).collect()}
    for i, (_, vec, ok) in enumerate(LITERALS):
        v, valid = got[i]
        assert valid == ok, LITERALS[i]
        if vec is None:
            assert v is None, LITERALS[i]
        else:
            assert np.allclose(v, np.float32(vec)), LITERALS[i]


def test_vector_text_round_trip(spark):
    vals = [0.1, 1e-05, -3.4028235e38, 1.17549435e-38, 0.0, 123456.789, float("nan")]
    df = spark.createDataFrame([(1, vals), (2, None)], "id int, v array<float>")
    out = dict(df.select("id", V.vector_to_text("v").alias("t")).collect())
    assert out[2] is None
    text = out[1]
    assert text.startswith("[") and text.endswith("]")
    parts = text[1:-1].split(", ")
    assert len(parts) == len(vals)
    for p, x in zip(parts, vals):
        if math.isnan(x):
            assert p == "NaN"
        else:
            assert np.float32(float(p)) == np.float32(x)


def test_vector_problems(spark):
    dim = 4
    rows = [
        (1, [0.5, 0.5, 0.5, 0.5]),
        (2, [1.0, 0.0, 0.0]),
        (3, [float("nan"), 0.0, 0.0, 1.0]),
        (4, [0.0, 0.0, 0.0, 0.0]),
        (5, None),
        (6, [1.0, None, 0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    got = dict(df.select("id", V.vector_problem("v", dim).alias("p")).collect())
    assert got == {1: None, 2: "wrong_dimension", 3: "non_finite", 4: "zero_vector", 5: None, 6: "non_finite"}


# JSON texts, valid and deliberately broken, made up for the test.
JSON_CASES = [
    ('{"b":1,  "a":[1,2]}', '{"a":[1,2],"b":1}', True),
    ('"\\u00e9"', '"é"', True),
    ('{"a":1,"a":2}', None, False),
    ("not json", None, False),
    ("", None, False),
    ("null", "null", True),
    ('{"z": {"y": 1, "x": 2}}', '{"z":{"x":2,"y":1}}', True),
    ('{"a": 1', None, False),
    ("{'a': 1}", None, False),
]


def test_normalize_json(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(JSON_CASES)] + [(99, None)], "i int, t string")
    got = {r.i: (r.n.json, r.n.valid) for r in df.select("i", J.normalize_json("t").alias("n")).collect()}
    for i, (_, text, ok) in enumerate(JSON_CASES):
        assert got[i] == (text, ok), JSON_CASES[i]
    assert got[99] == (None, None)


@pytest.mark.parametrize("text,expected", [("a b\tc\r\nd", 4), ("  ", 0), ("x", 1)])
def test_token_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.token_count("t")).first()[0] == expected


def test_encoder_blank_only_batches():
    enc = HashingEncoder().load()
    out = enc([" ", "\t\r\n", "  "])
    assert out.shape == (3, 768) and not out.any()


def test_json_is_one_value_with_one_exact_text():
    same = [("100", "1e2"), ("100", "100.0"), ("0", "-0.0"), ("0.5", "5e-1"), ('{"a": 1, "b": [ ]}', '{"b":[],"a":1.0}')]
    for a, b in same:
        assert J.canonical_text(a) == J.canonical_text(b) is not None
    assert J.canonical_text('{"\\ud83d\\ude00":2,"\\uffee":1}') == '{"\uffee":1,"\U0001f600":2}'
    for number in ("123456789012345678901234567890123456789012", "1e400", "-0.25"):
        assert J.canonical_text(number) == number
    for text in ("", '{"a":1} xyz', "1 2", "{'a':1}", '{"a":1,"a":2}', "[1", "NaN"):
        assert J.canonical_text(text) is None


def test_encoder_does_not_keep_long_words():
    import tracemalloc

    encode = HashingEncoder(dim=8).load()
    tracemalloc.start()
    try:
        for i in range(2000):
            encode([f"{i:05d}" * 2000])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 1_000_000
    assert np.array_equal(encode(["ab " + "x" * 5000] * 2), HashingEncoder(dim=8).load()(["AB\t" + "X" * 5000] * 2))
