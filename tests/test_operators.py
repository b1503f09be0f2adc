"""Operators on small frames built here, including the awkward cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecforge.functions.encoders import FailingEncoder, HashingEncoder
from vecforge.operators import embed as E
from vecforge.operators import records as R
from vecforge.operators import rules as RU
from vecforge.operators import versions as W
from vecforge.sources import tables as S

SOURCE = [
    (1, "red widget", "small ring"),
    (2, None, "small ring"),
    (3, "red widget", None),
    (4, "", ""),
    (5, " ", "économie"),
    (6, "None", "none"),
]


def test_embed_text_columns_gate(spark):
    df = spark.createDataFrame(SOURCE, "id long, col1 string, col2 string")
    out = {r.id: r for r in E.embed_text_columns(df, ["col1", "col2"]).collect()}
    present = {i: (out[i].col1_embedding_vector is not None, out[i].col2_embedding_vector is not None) for i in out}
    assert present == {1: (True, True), 2: (False, True), 3: (True, False), 4: (False, False), 5: (True, True), 6: (False, True)}
    assert not any(out[5].col1_embedding_vector)
    assert out[1].col1 == "red widget" and out[2].col1 is None


def test_embed_refuses_existing_columns(spark):
    df = spark.createDataFrame([(1, "a", [0.0])], "id long, col1 string, col1_embedding_vector array<float>")
    with pytest.raises(E.SchemaClashError):
        E.embed_text_columns(df, ["col1"])
    df2 = spark.createDataFrame([(1, "a", "b")], "id long, col1 string, col1_embedding string")
    with pytest.raises(E.SchemaClashError):
        E.embedding_inputs(df2, ["col1"])


def test_embed_odd_column_names_and_empty_input(spark):
    df = spark.createDataFrame([(1, "a b")], "id long, `my col.x` string")
    out = E.embed_text_columns(df, ["my col.x"]).collect()
    assert len(out[0]["my col.x_embedding_vector"]) == 768
    empty = spark.createDataFrame([], "id long, col1 string")
    assert E.embed_text_columns(empty, ["col1"]).count() == 0


def test_embed_does_not_depend_on_partitions(spark):
    rows = [(i, f"word{i % 13} other{i % 5} Word{i % 13}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t string")
    a = {r.id: r.t_embedding_vector for r in E.embed_text_columns(df.repartition(1), ["t"]).collect()}
    b = {r.id: r.t_embedding_vector for r in E.embed_text_columns(df.repartition(7), ["t"]).collect()}
    assert a == b
    enc = HashingEncoder().load()
    for i, t in rows[:20]:
        assert np.array_equal(np.asarray(a[i], dtype=np.float32), enc([t])[0])


def test_encoder_failures_marked_per_row(spark):
    # Text containing the marker character is made up to make the encoder fail.
    df = spark.createDataFrame([(1, "good text"), (2, "bad\x00text"), (3, "also good")], "id long, t string")
    out = {
        r.id: r
        for r in E.embed_text_columns(df, ["t"], FailingEncoder(), error_column="err").collect()
    }
    assert out[2].err is not None and out[2].t_embedding_vector is None
    assert out[1].err is None and out[3].err is None and out[1].t_embedding_vector is not None


BAD_ROWS = [
    (1, 1, "a"),
    (2, 2, None),
    (3, 3, "toolongvalue"),
    (4, 1, "b"),
    (5, 2, "c"),
    (6, 6, "d"),
]
SPEC = RU.TableSpec(
    "t",
    (
        RU.ColumnRule("id", 1, "bigint", nullable=True, is_unique=True),
        RU.ColumnRule("col2", 2, "varchar(8)", nullable=False, max_chars=8),
    ),
)
EXPECTED = {1: None, 2: "not_null:col2", 3: "too_long:col2", 4: "duplicate_key:id", 5: None, 6: None}


def test_apply_rules_fixture(spark):
    df = spark.createDataFrame(BAD_ROWS, "seq long, id long, col2 string")
    got = {r.seq: r.reason for r in RU.apply_rules(df, SPEC, ["seq"]).collect()}
    assert got == EXPECTED


def test_apply_rules_exact_copies_and_null_keys(spark):
    rows = [(1, 10, "x"), (1, 10, "x"), (1, 10, "x"), (2, None, "y"), (2, None, "y")]
    df = spark.createDataFrame(rows, "seq long, id long, col2 string")
    out = RU.apply_rules(df, SPEC, ["seq"]).groupBy("id", "status").count().collect()
    counts = {(r.id, r.status): r["count"] for r in out}
    assert counts == {(10, "loaded"): 1, (10, "rejected"): 2, (None, "loaded"): 2}


def test_rule_violations_lists_every_rule(spark):
    spec = RU.TableSpec(
        "t",
        (
            RU.ColumnRule("id", 1, "bigint", is_unique=True),
            RU.ColumnRule("org", 2, "varchar(2)", max_chars=2),
            RU.ColumnRule("col2", 3, "varchar(3)", nullable=False, max_chars=3),
        ),
    )
    rows = [(1, 1, "abc", None), (2, 1, "a", "ok"), (3, 1, "b", "ok")]
    df = spark.createDataFrame(rows, "seq long, id long, org string, col2 string")
    got = sorted((r.seq, r.rule) for r in RU.rule_violations(df, spec, ["seq"]).collect())
    assert got == [(1, "not_null:col2"), (1, "too_long:org"), (3, "duplicate_key:id")]


def test_flatten_record_batches_cases(spark):
    rows = [
        (1, [(10, "a", "b"), None, (11, None, None)]),
        (2, []),
        (3, None),
        (4, [(None, None, None)]),
    ]
    df = spark.createDataFrame(
        rows, "batch_id long, records array<struct<record_id:long, col1:string, col2:string>>"
    ).withColumn("emitted_at", F.lit(None).cast("timestamp_ntz"))
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in R.flatten_record_batches(df).collect())
    assert got == [(1, 0, 10, "a", "b"), (1, 2, 11, None, None), (4, 0, None, None, None)]


def test_output_projection(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "x", "dropme")], "id long, Text string, extra string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("text_embedding_vector", T.ArrayType(T.FloatType()))])
    out = R.output_projection(df, target)
    assert out.columns == ["id", "text", "text_embedding_vector"]
    assert out.first().asDict() == {"id": 1, "text": None, "text_embedding_vector": None}


def test_key_ranges_cover_everything(spark):
    rows = [(k,) for k in [None, -50, 0, 1, 5, 99, 100, 1000, 10**12]]
    df = spark.createDataFrame(rows, "k long")
    for n, lo, hi in [(1, 0, 100), (4, 0, 100), (16, 10, 20), (3, 100, 0)]:
        got = sorted((r.k is None, r.k or 0) for r in S.partitioned_scan(df, "k", n, lo, hi).collect())
        assert got == sorted((k is None, k or 0) for (k,) in rows)


def test_page_slice_edges(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(25)], "k long, v long")
    assert [r.k for r in S.page_slice(df, ["k"], 2, 10).collect()] == list(range(20, 25))
    assert S.page_slice(df, ["k"], 3, 10).count() == 0
    assert [r.k for r in S.page_slice(df, ["k"], 0, 10).collect()] == list(range(10))


def test_latest_versions_and_late_changes(spark):
    from datetime import datetime as D

    changes = [
        # change_id, record_id, changed_at, arrived_at
        (1, 7, D(2024, 1, 1), D(2024, 1, 1, 1)),
        (2, 7, D(2024, 1, 3), D(2024, 1, 3, 1)),
        (3, 7, D(2024, 1, 2), D(2024, 1, 9)),
        (3, 7, D(2024, 1, 2), D(2024, 1, 10)),
        (4, 8, D(2024, 1, 5), D(2024, 1, 5)),
        (5, 7, D(2024, 1, 1, 12), D(2024, 3, 1)),
    ]
    df = spark.createDataFrame(changes, "change_id long, record_id long, changed_at timestamp_ntz, arrived_at timestamp_ntz")
    late = {r.change_id: r.newer_change_id for r in W.late_changes(df, bucket_seconds=3600).collect()}
    assert late == {3: 2, 5: 2}
    first = {r.change_id: (r.arrived_at, r.deliveries) for r in W.first_deliveries(df).collect()}
    assert first[3] == (D(2024, 1, 9), 2)


def test_encoder_gets_a_large_batch_in_small_slices():
    import pyarrow as pa

    from vecforge.operators import embed as E

    texts = pa.array(["x" * (E.SLICE_BYTES // 3)] * 8 + [None, "", "y" * (2 * E.SLICE_BYTES), "z"] + ["w"] * 25)
    skip = pa.array([False] * len(texts))
    parts = list(E._slices([texts, skip], 10))
    assert [t for p in parts for t in p[0].to_pylist()] == texts.to_pylist()
    assert [len(p[0]) for p in parts] == [3, 3, 4, 1, 10, 10, 6]
    assert [len(p[0]) for p in E._slices([texts.slice(0, 0), skip.slice(0, 0)], 10)] == [0]


def test_pages_of_a_shuffled_table_match_a_full_sort(spark):
    df = spark.range(400_000).selectExpr("id div 3 as a", "id % 3 as b").repartition(13, "b", "a")
    for page, size in ((0, 7), (13, 10_000), (39, 10_000), (40, 10_000), (3999, 100)):
        got = [r.a * 3 + r.b for r in S.page_slice(df, ["a", "b"], page, size).collect()]
        assert got == list(range(page * size, min(400_000, (page + 1) * size))), (page, size)


def test_duplicates_keep_one_row_per_key_when_row_order_changes(spark):
    # A random order differs between reads, as that of a shuffled or JDBC source may.
    df = spark.range(2000).selectExpr("id % 1000 as k", "1 as seq").orderBy(F.rand())
    spec = RU.TableSpec("t", (RU.ColumnRule("k", 1, "bigint", is_unique=True),))
    loaded = RU.apply_rules(df, spec, ["seq"]).where("status = 'loaded'")
    assert sorted(r.k for r in loaded.collect()) == list(range(1000))


def test_full_short_and_quoted_names_are_the_same_table(spark, tmp_path):
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "named")).saveAsTable("named_source")
    for name in ("default.named_source", "spark_catalog.default.named_source", "`named_source`", "NAMED_SOURCE", str(tmp_path / "named")):
        assert S.same_table(spark, "named_source", name), name
    assert not S.same_table(spark, "named_source", "named_destination")
    spark.sql("DROP TABLE named_source")


def test_full_refresh_sends_encoder_failures_to_dead_letters(spark):
    from vecforge.plans import vectorize as VZ
    from vecforge.session import new_work_dir

    # The NUL character in row 3 is made up to make the test encoder fail.
    rows = [(1, "alpha", "a"), (2, "beta", "b"), (3, "bad\x00text", "c"), (4, "gamma", None), (1, "alpha again", "a")]
    df = spark.createDataFrame(rows, "id long, col1 string, col2 string").withColumn("seq", F.monotonically_increasing_id())
    spec = RU.TableSpec(
        "t",
        (RU.ColumnRule("id", 1, "bigint", is_unique=True), RU.ColumnRule("col2", 2, "text", nullable=False)),
    )
    errors = new_work_dir(spark, "errors")
    result = VZ.vectorize_frame(
        spark, df, "tolerant_vectors", errors, "job-tolerant", rules=spec,
        location_root=new_work_dir(spark, "tables"), columns=["col1"], order_by=["seq"],
        encoder=FailingEncoder(), encoder_failures="dead_letter",
    )
    loaded = sorted(r.id for r in VZ.destination_frame(spark, result).collect())
    assert loaded == [1, 2]
    letters = VZ.dead_letter_frame(spark, result.error_folder).collect()
    messages = sorted(r.error_message.split(":")[0] for r in letters)
    assert messages == ["duplicate_key", "encoder_error", "not_null"]
    assert result.loaded_rows == 2 and result.rejected_rows == 3 and result.source_rows == 5


def test_a_failed_row_leaves_its_key_to_the_next_good_one(spark):
    from vecforge.functions.encoders import LengthLimitedEncoder
    from vecforge.plans import vectorize as VZ
    from vecforge.session import new_work_dir

    rows = [(1, "one two three four", 0), (1, "one  two ", 1), (1, "later", 2), (2, "a b c d", 0), (3, None, 0)]
    df = spark.createDataFrame(rows, "id long, col1 string, seq long")
    spec = RU.TableSpec("t", (RU.ColumnRule("id", 1, "bigint", is_unique=True),))
    result = VZ.vectorize_frame(
        spark, df, "limited_vectors", new_work_dir(spark, "errors"), "job-limited", rules=spec,
        location_root=new_work_dir(spark, "tables"), columns=["col1"], order_by=["seq"],
        encoder=LengthLimitedEncoder(max_tokens=3), encoder_failures="dead_letter",
    )
    loaded = {r.id: r for r in VZ.destination_frame(spark, result).collect()}
    assert {k: r.col1 for k, r in loaded.items()} == {1: "one  two ", 3: None}
    assert len(loaded[1].col1_embedding_vector) == 768 and loaded[3].col1_embedding_vector is None
    letters = VZ.dead_letter_frame(spark, result.error_folder).collect()
    assert sorted((r.records[0].id, r.error_message.split(":")[0]) for r in letters) == [
        (1, "duplicate_key"), (1, "encoder_error"), (2, "encoder_error"),
    ]


class CountingEncoder:
    """The default encoder, counting its inputs in a Spark accumulator and
    refusing any text the gate should have kept from it."""

    def __init__(self, calls, dim=768):
        self.calls = calls
        self.dim = dim
        self.batch_size = 7
        self.name = "counting"

    def load(self):
        fn = HashingEncoder(dim=self.dim).load()
        calls = self.calls

        def encode(texts):
            for t in texts:
                if t in ("", "None"):
                    raise AssertionError(f"gated text reached the encoder: {t!r}")
            calls.add(len(texts))
            return fn(texts)

        return encode


def test_encoder_sees_each_loaded_value_once(spark):
    from vecforge.plans import vectorize as VZ
    from vecforge.session import new_work_dir

    rows = [(i, None if i % 5 == 0 else ("None" if i % 5 == 1 else ("" if i % 5 == 2 else f"text {i}")),
             "ok" if i % 7 else None) for i in range(200)]
    rows += rows[:10]  # exact copies of ten rows
    df = spark.createDataFrame(rows, "id long, col1 string, col2 string").withColumn("seq", F.lit(0))
    spec = RU.TableSpec(
        "t", (RU.ColumnRule("id", 1, "bigint", is_unique=True), RU.ColumnRule("col2", 2, "text", nullable=False))
    )
    calls = spark.sparkContext.accumulator(0)
    result = VZ.vectorize_frame(
        spark, df.repartition(5), "counted_vectors", new_work_dir(spark, "errors"), "job-counted", rules=spec,
        location_root=new_work_dir(spark, "tables"), columns=["col1", "col2"], order_by=["seq"],
        encoder=CountingEncoder(calls), read_batch_size=13, write_batch_size=17,
    )
    dest = VZ.destination_frame(spark, result).collect()
    expected = sum((r.col1 not in (None, "", "None")) + (r.col2 not in (None, "", "None")) for r in dest)
    assert calls.value == expected
    assert result.loaded_rows == len(dest) == len({r.id for r in dest})
    assert result.loaded_rows + result.rejected_rows == len(rows)


def test_only_rows_that_load_take_their_keys(spark):
    import random

    rules = RU.TableSpec("t", (RU.ColumnRule("a", 1, "bigint", is_unique=True), RU.ColumnRule("b", 2, "bigint", nullable=True, is_unique=True)))
    rng = random.Random(6)
    pick = lambda n: rng.choice([None, *range(n)])
    cases = [[(1, 10), (1, 20), (2, 20)], [(i // 2, (i + 1) // 2) for i in range(8)], [(pick(25), pick(25)) for _ in range(70)], []]
    for rows in cases:
        df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "at long, a long, b long")
        taken, want = (set(), set()), {}
        for i, row in enumerate(rows):
            lost = [c for c, v, t in zip("ab", row, taken) if v in t]
            want[i] = f"duplicate_key:{lost[0]}" if lost else None
            if not lost:
                for v, t in zip(row, taken):
                    t |= {v} - {None}
        got = RU.apply_rules(df, rules, ["at"])
        assert got.columns == ["at", "a", "b", "reason", "status"] and {r.at: r.reason for r in got.collect()} == want
