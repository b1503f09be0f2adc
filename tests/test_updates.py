"""Jobs that add to what earlier loads stored, against plain Python."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecforge.functions.encoders import HashingEncoder
from vecforge.operators.passages import split_passages
from vecforge.operators.rules import ColumnRule, TableSpec
from vecforge.plans import load_jobs, text_store
from vecforge.plans.incremental import reembed_stale_vectors
from vecforge.session import new_work_dir
from vecforge.sinks import keyed
from vecforge.sinks.tables import read_back


@dataclass(frozen=True)
class NotingEncoder(HashingEncoder):
    """The default encoder, which appends every text it gets to a file."""

    log: str = ""

    def load(self):
        encode = super().load()

        def noting(texts):
            with open(self.log, "a", encoding="utf-8") as f:
                f.writelines(f"{t!r}\n" for t in texts)
            return encode(texts)

        return noting


@pytest.fixture
def noting(tmp_path):
    (tmp_path / "texts").touch()
    return NotingEncoder(log=str(tmp_path / "texts")), lambda: sorted((tmp_path / "texts").read_text(encoding="utf-8").splitlines())


RULES = TableSpec("profiles", (
    ColumnRule("id", 1, "bigint", is_unique=True), ColumnRule("col1", 2, "text"), ColumnRule("col2", 3, "text", nullable=False, max_chars=4),
))


def plain_passages(text, words, step):
    spans = [m.span() for m in re.finditer(r"[^ \t\r\n]+", text or "")]
    if text in (None, "", "None") or not spans:
        return []
    out, i = [], 0
    while True:
        part = spans[i * step : i * step + words]
        out.append((i, part[0][0], text[part[0][0] : part[-1][1]]))
        if i * step + words >= len(spans):
            return out
        i += 1


@pytest.mark.parametrize("words, step", [(200, 150), (4, 3), (4, 2), (3, 3), (1, 1)])
def test_passages_quote_the_text_and_cover_every_word(spark, words, step):
    text = lambda n: "".join(f"wörd{i}" + (" ", "\n\t", "  ", "\r\n")[i % 4] for i in range(n))
    texts = [None, "", "None", " \n", "\xa0", "one", "  one two\t", "𝒳 " * 7, "x" * 100_000]
    texts += [text(n) for n in (*range(1, 12), 199, 200, 201, 350, 351, 500, 501, 5_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, split_passages(rows, "text", words, step).collect()))
    assert got == [(d, *p) for d, t in enumerate(texts) for p in plain_passages(t, words, step)]


def test_passages_need_a_fitting_step(spark):
    for words, step in ((200, 99), (200, 201)):
        with pytest.raises(ValueError):
            split_passages(spark.createDataFrame([("a",)], "text string"), "text", words, step)


def test_each_text_is_encoded_once_and_stored_vectors_are_reused(spark, noting):
    encoder, seen = noting
    good, other, zero = [0.5] * 768, [0.25] * 768, [0.0] * 768
    day = lambda d: datetime(2025, 1, d)
    stored = spark.createDataFrame([
        (1, "both", "both", other, good, "encoder-v2", day(1)), (2, "both", None, good, None, "encoder-v2", day(1)),  # greatest key wins
        (3, "old model", "zero", good, zero, "encoder-v1", day(2)), (4, "short", "zero", [1.0], zero, "encoder-v2", day(2)),
        (5, "late", "late", good, other, "encoder-v2", day(3)), (6, "late", "unused", other, good, "encoder-v2", day(2)),  # first column wins
    ], "record_id long, col1 string, col2 string, col1_embedding_vector array<float>, col2_embedding_vector array<float>, model_name string, embedded_at timestamp_ntz")
    values = ["both", "both", "Both", "old model", "zero", "short", "late", "None", "none", "", None, " ", "new", "new", "é", "é"]
    column = spark.createDataFrame([(v,) for v in values], "any string")
    counted = text_store.count_texts(column, column.where("any = 'new'"))
    store = f"texts_{uuid.uuid4().hex[:8]}"
    text_store.create_text_store(spark, store, new_work_dir(spark, "tables"))
    add = lambda texts: text_store.add_missing_texts(spark, texts, store, text_store.reusable_vectors(stored, "encoder-v2"), encoder)
    add(counted)
    uses = Counter(v for v in values if v not in (None, "", "None")) + Counter({"new": 2})
    assert {r.text: r.uses for r in counted.collect()} == uses
    rows = {r.text: r for r in spark.table(store).collect()}
    assert set(rows) == set(uses) and spark.table(store).count() == len(uses)
    assert {t for t, r in rows.items() if r.reused} == {"both", "late"} and rows["both"].vector == good == rows["late"].vector
    assert seen() == sorted(repr(t) for t in uses if t not in ("both", "late"))
    assert all(np.array_equal(np.float32(r.vector), HashingEncoder().load()([t])[0]) for t, r in rows.items() if not r.reused)
    add(counted)
    assert len(seen()) == len(uses) - 2 and spark.table(store).count() == len(uses)
    add(counted.unionByName(spark.createDataFrame([("newest", 1)], "text string, uses long")))
    assert len(seen()) == len(uses) - 1 and spark.table(store).count() == len(uses) + 1


def test_only_rows_of_another_encoder_are_embedded_again(spark, noting):
    encoder, seen = noting
    bad, day = [float("nan"), 1.0], datetime(2025, 1, 1)
    rows = [
        (1, "a", "None", bad, None, "hashing-md5", day), (2, "b", "", bad, bad, "other", day), (3, "c", None, None, None, None, day),
        (4, "d", " ", bad, bad, "Hashing-md5", day), (5, "e", "f", bad, None, "hashing-md5 ", day), (6, None, "g", None, bad, "hashing-md5", None),
    ]
    name = f"models_{uuid.uuid4().hex[:8]}"
    table = spark.createDataFrame(rows, "record_id long, col1 string, col2 string, col1_embedding_vector array<float>, col2_embedding_vector array<float>, model_name string, embedded_at timestamp_ntz")
    keyed.create_keyed_table(spark, name, table, "record_id", new_work_dir(spark, "tables"), 16)
    assert sorted(k.record_id for k in reembed_stale_vectors(spark, name, encoder).collect()) == [2, 3, 4, 5]
    assert seen() == sorted(map(repr, ["b", "c", "d", " ", "e", "f"]))
    got = {r.record_id: r for r in keyed.read_keyed(spark, name).collect()}
    assert len(got) == 6 and all(repr(tuple(got[i])) == repr(rows[i - 1]) for i in (1, 6))
    assert all(got[i][:3] == rows[i - 1][:3] and got[i].model_name == encoder.name and got[i].embedded_at > day for i in (2, 3, 4, 5))
    assert got[2].col2_embedding_vector is None and np.array_equal(np.float32(got[2].col1_embedding_vector), HashingEncoder().load()(["b"])[0])
    assert reembed_stale_vectors(spark, name, encoder).count() == 0 and len(seen()) == 6


def test_jobs_over_the_sample_tables(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    got = load_jobs.vectorize_document_passages(spark, tables_dir)
    plain = {(r.doc_id, *p) for r in documents.select("doc_id", "text").collect() for p in plain_passages(r.text, 200, 150)}
    assert {tuple(r)[:4] for r in got.drop("passage_vector").collect()} == plain and got.where(F.size("passage_vector") != 768).count() == 0
    texts = load_jobs.shared_text_vectors(spark, tables_dir)
    assert texts.count() == texts.select("text").distinct().count() and texts.where("vector is null or uses < 1").count() == 0
